-- Weekly campaign cost against the previous calendar week.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), w AS (
  SELECT campaign_id, CAST(date_trunc('week', date) AS DATE) AS week_start, max(account_id) AS account_id,
         sum(cost) / 1e6 AS cost, count(*) AS days
  FROM s GROUP BY ALL)
SELECT w.campaign_id, w.week_start, w.account_id, w.cost, w.days, p.cost AS previous_cost,
  CASE WHEN p.cost <> 0 THEN w.cost / p.cost - 1 END AS change
FROM w LEFT JOIN w p ON p.campaign_id = w.campaign_id AND p.week_start = w.week_start - INTERVAL 7 DAY
