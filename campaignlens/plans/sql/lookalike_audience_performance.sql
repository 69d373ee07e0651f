-- Per account: audience rows on enabled lookalike criteria against all other criteria.
WITH aud AS (
  SELECT DISTINCT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions,
         conversions_value, vt_conversions, roas, criterion_id, audience_type, audience_name
  FROM audience_metrics
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), looks AS (
  SELECT DISTINCT criterion_id FROM ad_group_criterion
  WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE' AND status = 'ENABLED'
)
SELECT account_id,
  CASE WHEN looks.criterion_id IS NOT NULL THEN 'lookalike' ELSE 'other' END AS audience_kind,
  sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) / 1e6 AS cost,
  sum(conversions) AS conversions,
  CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
  CASE WHEN sum(conversions) <> 0 THEN sum(cost) / 1e6 / sum(conversions) END AS cpa
FROM aud LEFT JOIN looks ON looks.criterion_id = aud.criterion_id
GROUP BY ALL
