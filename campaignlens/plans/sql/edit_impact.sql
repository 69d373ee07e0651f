-- Metrics of the 7 days before and after each day of edits, by joining every edit day with its days.
WITH e AS (
  SELECT account_id, campaign_id, CAST(date AS DATE) AS edit_date, count(*) AS edits
  FROM (SELECT DISTINCT account_id, date, campaign_id FROM change_event
        WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
          AND campaign_status = 'ENABLED'
          AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01')
  GROUP BY ALL
), s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), p AS (
  SELECT e.*, s.date, s.cost, s.conversions, s.date < edit_date AS earlier
  FROM e LEFT JOIN s ON e.account_id = s.account_id AND e.campaign_id = s.campaign_id
    AND s.date <> edit_date AND abs(date_diff('day', edit_date, s.date)) <= 7
), r AS (
  SELECT account_id, campaign_id, edit_date, edits,
    count(date) FILTER (earlier) AS days_before, count(date) FILTER (NOT earlier) AS days_after,
    coalesce(sum(cost) FILTER (earlier), 0) / 1e6 AS cost_before,
    coalesce(sum(cost) FILTER (NOT earlier), 0) / 1e6 AS cost_after,
    coalesce(sum(conversions) FILTER (earlier), 0) AS conversions_before,
    coalesce(sum(conversions) FILTER (NOT earlier), 0) AS conversions_after
  FROM p GROUP BY ALL
)
SELECT *, CASE WHEN conversions_before <> 0 AND conversions_after <> 0 AND cost_before <> 0
               THEN (cost_after / conversions_after) / (cost_before / conversions_before) END AS cpa_ratio
FROM r
