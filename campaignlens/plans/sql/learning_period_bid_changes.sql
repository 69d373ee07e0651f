-- Target moves beyond 15% made before 50 conversions had accrued.
WITH s2 AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), d AS (
  SELECT account_id, campaign_id, date,
    CAST(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END, CASE WHEN campaign_troas > 0 THEN campaign_troas END,
      CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END, CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0) AS DOUBLE) AS troas,
    COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END, CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
      CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END, CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6 AS tcpa
  FROM s2
), conv AS (
  SELECT campaign_id, date, COALESCE(sum(conversions) OVER (PARTITION BY campaign_id ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS cb
  FROM s2
), t AS (
  SELECT account_id, campaign_id, date, 'troas' AS target_type, troas AS target FROM d
  UNION ALL SELECT account_id, campaign_id, date, 'tcpa', tcpa FROM d
), a AS (
  SELECT *, lag(target) OVER (PARTITION BY campaign_id, target_type ORDER BY date) AS prev FROM t WHERE target <> 0
), lpc AS (
  SELECT a.account_id, a.campaign_id, a.date, a.target_type, prev AS previous_target, target AS new_target,
         target / prev - 1 AS change_ratio, conv.cb AS conversions_before
  FROM a JOIN conv ON conv.campaign_id = a.campaign_id AND conv.date = a.date
  WHERE prev IS NOT NULL AND target <> prev AND abs(target / prev - 1) > 0.15 AND conv.cb < 50
)
SELECT * FROM lpc
