-- Maximum daily resolved targets per campaign.
SELECT account_id, campaign_id,
  max(CAST(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END,
               CASE WHEN campaign_troas > 0 THEN campaign_troas END,
               CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END,
               CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0) AS DOUBLE)) AS troas,
  max(COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END,
               CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
               CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END,
               CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6) AS tcpa
FROM campaign_settings
WHERE advertising_channel_type = 'DEMAND_GEN'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
GROUP BY account_id, campaign_id
