-- Daily conversions per action of enabled DEMAND_GEN campaigns, DEFAULT and NULL categories dropped.
SELECT DISTINCT date, account_id, campaign_id, conversion_action_category,
       conversion_action_name, conversion_action, number_of_conversions
FROM campaign_conversion_action_category
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND conversion_action_category <> 'DEFAULT'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
