-- Pairs of data-driven actions and latest-day actions matching on action id, per account.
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
), dda AS (
  SELECT DISTINCT account_id, attribution_model, conversion_action_name, conversion_action_id
  FROM conversion_action WHERE attribution_model = 'DATA_DRIVEN' AND status = 'ENABLED')
SELECT dda.account_id, count(*) AS dda_action_matches
FROM dda JOIN latest ON latest.conversion_action_id = CAST(dda.conversion_action_id AS VARCHAR)
GROUP BY dda.account_id
