-- Accounts with an enabled DEMAND_GEN campaign on any date.
SELECT DISTINCT account_id FROM campaign_settings
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
