-- The latest successful USD rate snapshot.
WITH latest AS (
  SELECT body FROM fetched_payloads
  WHERE source = 'exchange_rates' AND http_status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
  ORDER BY fetched_at DESC LIMIT 1
)
SELECT 'USD' AS base_currency, upper(k) AS target_currency,
       CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate,
       CAST(json_extract_string(body, '$.date') AS DATE) AS date
FROM latest, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3
