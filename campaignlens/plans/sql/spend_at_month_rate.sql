-- Daily campaign cost in US dollars at the rate snapshot in force that day.
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), hist AS (
  SELECT date AS rate_date, target_currency, rate FROM (
    WITH ok AS (
      SELECT fetched_at, body FROM fetched_payloads
      WHERE source = 'exchange_rates' AND http_status = 200
        AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
        AND (CASE WHEN json_valid(body) THEN json_type(body, '$.date') END) = 'VARCHAR'
    ), pick AS (
      SELECT body FROM (SELECT body, row_number() OVER (PARTITION BY json_extract_string(body, '$.date') ORDER BY fetched_at DESC) AS rn FROM ok)
      WHERE rn = 1)
    SELECT CAST(json_extract_string(body, '$.date') AS DATE) AS date, upper(k) AS target_currency,
           CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate
    FROM pick, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3)
), x AS (
  SELECT s.date, s.account_id, s.campaign_id, s.cost, a.currency_code,
    (SELECT max(h.rate_date) FROM hist h WHERE h.target_currency = a.currency_code AND h.rate_date <= s.date) AS rate_date
  FROM s LEFT JOIN ads_account a ON a.account_id = s.account_id
)
SELECT x.date, x.account_id, x.campaign_id, x.rate_date,
  CASE WHEN h.rate <> 0 THEN x.cost / 1e6 / h.rate END AS cost_usd
FROM x LEFT JOIN hist h ON h.target_currency = x.currency_code AND h.rate_date = x.rate_date
