-- Per linked account: recent actions, categories, enhanced-conversion and attribution status.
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
), links AS (SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping), dda AS (
  SELECT DISTINCT account_id, conversion_action_id
  FROM conversion_action WHERE attribution_model = 'DATA_DRIVEN' AND status = 'ENABLED'
), summ AS (
  SELECT account_id, count(DISTINCT conversion_action_name) AS n,
         array_to_string(list_sort(list(DISTINCT conversion_action_category)), ', ') AS cats
  FROM latest WHERE account_id IN (SELECT account_id FROM s) GROUP BY account_id
), dda_acc AS (
  SELECT DISTINCT account_id FROM dda
  WHERE CAST(conversion_action_id AS VARCHAR) IN (SELECT conversion_action_id FROM latest)
)
SELECT a.account_id, a.account_name, links.ocid,
  COALESCE(CAST(summ.n AS VARCHAR), '0') AS ca_name_count,
  COALESCE(summ.cats, '--') AS ca_category_list,
  CASE WHEN acc.ecl_enabled THEN 'ENABLED' ELSE 'DISABLED' END AS ecl_status,
  CASE WHEN dda_acc.account_id IS NOT NULL THEN 'ENABLED' ELSE 'DISABLED' END AS dda_conversion_action_status
FROM (SELECT DISTINCT account_id, account_name FROM s) a
JOIN links ON links.account_id = a.account_id
LEFT JOIN summ ON summ.account_id = a.account_id
LEFT JOIN dda_acc ON dda_acc.account_id = a.account_id
LEFT JOIN ads_account acc ON acc.account_id = a.account_id
