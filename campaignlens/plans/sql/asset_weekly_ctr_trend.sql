-- Weekly CTR per campaign asset with its change against the previous calendar week.
WITH am AS (
  SELECT DISTINCT date, impressions, conversions, conversions_value, clicks, ctr, cost, campaign_id,
         campaign_name, asset_type_inferred, account_id, account_name, asset_id, image_url
  FROM adgroupad_asset_view
  WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), w AS (
  SELECT campaign_id, asset_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
         max(account_id) AS account_id, sum(impressions) AS impressions, sum(clicks) AS clicks,
         CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr
  FROM am GROUP BY ALL
)
SELECT w.campaign_id, w.asset_id, w.week_start, w.account_id, w.impressions, w.clicks, w.ctr,
       p.ctr AS previous_ctr, w.ctr - p.ctr AS ctr_change
FROM w LEFT JOIN w p ON p.campaign_id = w.campaign_id AND p.asset_id = w.asset_id
  AND p.week_start = w.week_start - INTERVAL 7 DAY
