-- Per campaign: days limited by budget and budget utilisation.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)
SELECT account_id, campaign_id, count(*) AS days,
  count_if(bidding_strategy_system_status = 'LIMITED_BY_BUDGET') AS limited_days,
  count_if(bidding_strategy_system_status = 'LIMITED_BY_BUDGET') / count(*) AS limited_share,
  CASE WHEN sum(CASE WHEN budget_amount > 0 THEN budget_amount END) <> 0
       THEN CAST(sum(CASE WHEN budget_amount > 0 THEN cost END) AS DOUBLE) / sum(CASE WHEN budget_amount > 0 THEN budget_amount END) END AS utilisation
FROM s GROUP BY account_id, campaign_id
