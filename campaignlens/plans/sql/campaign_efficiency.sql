-- Per campaign: cost per conversion and return on spend next to its targets.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), t AS (
  SELECT account_id, campaign_id,
    max(CAST(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END, CASE WHEN campaign_troas > 0 THEN campaign_troas END,
      CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END, CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0) AS DOUBLE)) AS troas,
    max(COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END, CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
      CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END, CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6) AS tcpa,
    sum(cost) / 1e6 AS cost, sum(conversions) AS conversions, sum(conversions_value) AS conversions_value
  FROM s GROUP BY account_id, campaign_id)
SELECT account_id, campaign_id, cost, conversions, conversions_value,
  CASE WHEN conversions <> 0 THEN cost / conversions END AS cpa,
  CASE WHEN cost <> 0 THEN conversions_value / cost END AS roas, troas, tcpa,
  CASE WHEN conversions <> 0 AND tcpa <> 0 THEN cost / conversions / tcpa END AS cpa_vs_target
FROM t
