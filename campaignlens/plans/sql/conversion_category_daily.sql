-- Daily conversions, actions and campaigns per account and category.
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
)
SELECT account_id, date, conversion_action_category, sum(number_of_conversions) AS conversions,
       count(DISTINCT conversion_action) AS actions, count(DISTINCT campaign_id) AS campaigns
FROM cc GROUP BY ALL
