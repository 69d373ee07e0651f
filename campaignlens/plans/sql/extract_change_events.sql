-- Update edits on enabled DEMAND_GEN campaigns dated within 28 days up to 2027-01-01.
SELECT DISTINCT account_id, date, campaign_id
FROM change_event
WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
  AND campaign_status = 'ENABLED'
  AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01'
