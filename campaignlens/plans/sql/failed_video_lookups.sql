-- Videos whose latest stored lookup failed or gave no usable size.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY request_key) AS attempts
  FROM fetched_payloads WHERE source = 'video'
), l AS (
  SELECT request_key AS video_id, fetched_at, http_status, attempts,
    CASE WHEN json_valid(body) THEN json_type(body, '$.items') END AS items_type,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.items') END AS n_items,
    CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.items[0].player.embedWidth')) AS BIGINT) END AS w,
    CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.items[0].player.embedHeight')) AS BIGINT) END AS h
  FROM v WHERE rn = 1
), r AS (
  SELECT video_id, fetched_at, http_status, attempts,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN items_type IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
         WHEN n_items = 0 THEN 'no_item'
         WHEN w IS NULL OR h IS NULL OR h <= 0 THEN 'bad_size' END AS reason
  FROM l)
SELECT video_id, fetched_at, http_status, reason, attempts FROM r WHERE reason IS NOT NULL
