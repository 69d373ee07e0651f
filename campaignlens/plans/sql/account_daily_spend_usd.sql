-- Daily spend and budget per account in US dollars at the current rate.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), latest_rates AS (
  SELECT body FROM fetched_payloads
  WHERE source = 'exchange_rates' AND http_status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
  ORDER BY fetched_at DESC LIMIT 1
), rates AS (
  SELECT upper(k) AS code, CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate
  FROM latest_rates, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3
)
SELECT s.account_id, s.date, a.currency_code, count(DISTINCT s.campaign_id) AS campaigns,
  CASE WHEN r.rate <> 0 THEN sum(s.cost) / 1e6 / r.rate END AS cost_usd,
  CASE WHEN r.rate <> 0 THEN sum(s.budget_amount) / 1e6 / r.rate END AS budget_usd
FROM s LEFT JOIN ads_account a ON a.account_id = s.account_id LEFT JOIN rates r ON r.code = a.currency_code
GROUP BY s.account_id, s.date, a.currency_code, r.rate
