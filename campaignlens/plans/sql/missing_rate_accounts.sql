-- Accounts with spend whose currency has no usable exchange rate.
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
), sp AS (SELECT account_id, sum(cost) AS c FROM s GROUP BY account_id)
SELECT * FROM (
  SELECT sp.account_id, a.currency_code,
    CASE WHEN a.account_id IS NULL OR a.currency_code IS NULL THEN 'no_account'
         WHEN r.code IS NULL THEN 'no_rate' WHEN r.rate = 0 THEN 'zero_rate' END AS reason,
    sp.c / 1e6 AS cost
  FROM sp LEFT JOIN ads_account a ON a.account_id = sp.account_id LEFT JOIN rates r ON r.code = a.currency_code)
WHERE reason IS NOT NULL
