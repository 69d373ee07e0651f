-- Per account and audience type: delivery, cost, conversions, CTR and CPA.
WITH aud AS (
  SELECT DISTINCT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions,
         conversions_value, vt_conversions, roas, criterion_id, audience_type, audience_name
  FROM audience_metrics
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)
SELECT account_id, audience_type, sum(impressions) AS impressions, sum(clicks) AS clicks,
  sum(cost) / 1e6 AS cost, sum(conversions) AS conversions, sum(conversions_value) AS conversions_value,
  CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
  CASE WHEN sum(conversions) <> 0 THEN sum(cost) / 1e6 / sum(conversions) END AS cpa
FROM aud GROUP BY account_id, audience_type
