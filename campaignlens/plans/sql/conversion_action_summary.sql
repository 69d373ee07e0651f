-- Distinct recent action names and sorted categories per account with settings.
WITH cc AS (
  SELECT DISTINCT date, account_id, campaign_id, conversion_action_category, conversion_action_name,
         conversion_action, number_of_conversions
  FROM campaign_conversion_action_category
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND conversion_action_category <> 'DEFAULT' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), latest AS (
  SELECT DISTINCT cc.account_id, conversion_action_category, conversion_action_name,
         NULLIF(regexp_extract(conversion_action, '/([^/]+)/?$', 1), '') AS conversion_action_id
  FROM cc JOIN (SELECT account_id, max(date) AS d FROM cc GROUP BY account_id) m
    ON m.account_id = cc.account_id AND m.d = cc.date
), s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)
SELECT account_id, count(DISTINCT conversion_action_name) AS ca_name_count,
       array_to_string(list_sort(list(DISTINCT conversion_action_category)), ', ') AS ca_category_list
FROM latest WHERE account_id IN (SELECT account_id FROM s) GROUP BY account_id
