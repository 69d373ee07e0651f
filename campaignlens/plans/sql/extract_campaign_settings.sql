-- Daily DEMAND_GEN campaign rows in the 90-day window ending the day before 2027-01-01.
SELECT DISTINCT date, account_id, account_name, campaign_id, campaign_name,
       shopping_disable_product_feed, shopping_merchant_id, bidding_strategy, budget_amount,
       bidding_strategy_mcv_troas, bidding_strategy_troas, campaign_mcv_troas, campaign_troas,
       bidding_strategy_mc_tcpa, bidding_strategy_tcpa, campaign_mc_tcpa, campaign_tcpa,
       cost, conversions, conversions_value, all_conversions_value, bidding_strategy_system_status
FROM campaign_settings
WHERE advertising_channel_type = 'DEMAND_GEN'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
