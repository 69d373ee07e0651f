-- Accounts with spend in the window but no link id.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)
SELECT account_id, count(DISTINCT campaign_id) AS campaigns, count(DISTINCT date) AS days, sum(cost) / 1e6 AS cost
FROM s WHERE account_id NOT IN (SELECT customer_id FROM ocid_mapping) GROUP BY account_id
