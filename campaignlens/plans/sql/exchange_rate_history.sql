-- Every successful USD rate snapshot as rows; the later fetch wins per date.
WITH ok AS (
  SELECT fetched_at, body FROM fetched_payloads
  WHERE source = 'exchange_rates' AND http_status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.date') END) = 'VARCHAR'
), pick AS (
  SELECT body FROM (SELECT body, row_number() OVER (PARTITION BY json_extract_string(body, '$.date')
                                                   ORDER BY fetched_at DESC) AS rn FROM ok)
  WHERE rn = 1
)
SELECT CAST(json_extract_string(body, '$.date') AS DATE) AS date, upper(k) AS target_currency,
       CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate
FROM pick, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3
