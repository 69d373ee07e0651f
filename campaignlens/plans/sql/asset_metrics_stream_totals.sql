-- Daily delivery totals per account over all channel asset rows, repeats once.
SELECT account_id, date, sum(impressions) AS impressions, sum(clicks) AS clicks,
  sum(conversions) AS conversions, sum(cost) / 1e6 AS cost, count(*) AS rows
FROM (SELECT DISTINCT * FROM adgroupad_asset_view WHERE advertising_channel_type = 'DEMAND_GEN')
GROUP BY account_id, date
