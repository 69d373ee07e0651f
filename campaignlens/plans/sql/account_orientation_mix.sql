-- Per account, counts and shares of video references by orientation.
WITH ads AS (
  SELECT DISTINCT aga_id, aga_type, account_id, campaign_id, ag_id, campaign_name, cc_config, cc_strategy,
         dmaa_descriptions, aga_headlines,
         list_transform(dmaa_portrait_mkt_imgs, lambda x: x.asset) AS dmaa_portrait_mkt_imgs,
         list_transform(dmaa_square_mkt_imgs, lambda x: x.asset) AS dmaa_square_mkt_imgs,
         list_transform(dmaa_mkt_imgs, lambda x: x.asset) AS dmaa_mkt_imgs,
         list_transform(dmaa_logo_imgs, lambda x: x.asset) AS dmaa_logo_imgs,
         list_transform(dvra_videos, lambda x: x.asset) AS vids
  FROM ad_group_ad
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
), refs AS (
  SELECT account_id, campaign_id, ag_id, aga_id, CAST(i AS INTEGER) AS position,
         TRY_CAST(string_split(vids[i], '/')[-1] AS BIGINT) AS asset_id
  FROM ads, range(1, len(vids) + 1) AS r(i) WHERE vids IS NOT NULL
), vid AS (
  SELECT asset_id, max(video_id) AS video_id FROM asset WHERE asset_type = 'YOUTUBE_VIDEO' GROUP BY asset_id
), latest_video AS (
  SELECT request_key AS video_id, body FROM (
    SELECT request_key, body, row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) AS rn
    FROM fetched_payloads WHERE source = 'video' AND http_status = 200)
  WHERE rn = 1
), parsed AS (
  SELECT video_id,
    CASE WHEN json_valid(body) THEN json_type(body, '$.items') END AS items_type,
    CASE WHEN json_valid(body) THEN json_array_length(body, '$.items') END AS n_items,
    CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.items[0].player.embedWidth')) AS BIGINT) END AS w,
    CASE WHEN json_valid(body) THEN TRY_CAST(trim(json_extract_string(body, '$.items[0].player.embedHeight')) AS BIGINT) END AS h
  FROM latest_video
), ratio AS (
  SELECT video_id,
    CAST(CASE WHEN items_type IS DISTINCT FROM 'ARRAY' THEN NULL
         WHEN n_items = 0 THEN 0.0
         WHEN w IS NULL OR h IS NULL OR h <= 0 THEN NULL
         WHEN 199 * h < 200 * w AND 200 * w <= 201 * h THEN 1.0
         WHEN 200 * w > 201 * h THEN greatest((200 * w + h) // (2 * h) / 100.0, 1.01)
         ELSE least((200 * w + h) // (2 * h) / 100.0, 0.99) END AS DOUBLE) AS aspect_ratio
  FROM parsed
), rr AS (
  SELECT refs.*, vid.video_id, ratio.aspect_ratio,
         CASE WHEN ratio.aspect_ratio > 1 THEN 'landscape' WHEN ratio.aspect_ratio = 1 THEN 'square'
              WHEN ratio.aspect_ratio < 1 THEN 'portrait' END AS orientation
  FROM refs LEFT JOIN vid ON vid.asset_id = refs.asset_id LEFT JOIN ratio ON ratio.video_id = vid.video_id
), c AS (
  SELECT account_id, count(*) AS "references", count_if(orientation = 'landscape') AS landscape,
         count_if(orientation = 'square') AS square, count_if(orientation = 'portrait') AS portrait,
         count_if(orientation IS NULL) AS unknown
  FROM rr GROUP BY account_id)
SELECT *, CASE WHEN landscape + square + portrait > 0 THEN landscape / (landscape + square + portrait) END AS landscape_share,
          CASE WHEN landscape + square + portrait > 0 THEN square / (landscape + square + portrait) END AS square_share,
          CASE WHEN landscape + square + portrait > 0 THEN portrait / (landscape + square + portrait) END AS portrait_share
FROM c
