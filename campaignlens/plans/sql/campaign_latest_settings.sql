-- Each campaign's settings on its latest exported day.
WITH r AS (
  SELECT DISTINCT * FROM campaign_settings WHERE advertising_channel_type = 'DEMAND_GEN'
), m AS (SELECT campaign_id, min(date) AS first_date, max(date) AS latest_date FROM r GROUP BY campaign_id)
SELECT m.campaign_id, m.first_date, m.latest_date, r.account_id, r.account_name, r.campaign_name, r.campaign_status,
  r.bidding_strategy, r.budget_amount / 1e6 AS budget, r.bidding_strategy_system_status
FROM m JOIN r ON r.campaign_id = m.campaign_id AND r.date = m.latest_date
