-- Video references of each campaign's distinct video lists, with video id and ratio.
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
), lists AS (
  SELECT DISTINCT account_id, campaign_id, list_transform(vids, lambda x: string_split(x, '/')[-1]) AS ids
  FROM ads WHERE len(vids) > 0
), va AS (
  SELECT DISTINCT CAST(asset_id AS VARCHAR) AS asset_id, video_id FROM asset WHERE asset_type = 'YOUTUBE_VIDEO'
), refs2 AS (SELECT account_id, campaign_id, unnest(ids) AS asset_id FROM lists)
SELECT refs2.account_id, refs2.campaign_id, refs2.asset_id, va.video_id,
       CASE WHEN va.video_id IS NULL THEN 0.0 ELSE COALESCE(ratio.aspect_ratio, 0.0) END AS aspect_ratio
FROM refs2 LEFT JOIN va ON va.asset_id = refs2.asset_id LEFT JOIN ratio ON ratio.video_id = va.video_id
