-- Creative counts, video orientation counts and flags per linked campaign.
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
), s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), links AS (SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping), counts AS (
  SELECT campaign_id, campaign_name, account_id,
    COALESCE(sum(len(dmaa_descriptions)), 0) AS dmaa_descriptions_count,
    COALESCE(sum(len(aga_headlines)), 0) AS aga_headlines_count,
    COALESCE(sum(len(dmaa_square_mkt_imgs)), 0) AS dmaa_square_mkt_imgs_count,
    COALESCE(sum(len(dmaa_mkt_imgs)), 0) AS dmaa_mkt_imgs_count,
    COALESCE(sum(len(dmaa_logo_imgs)), 0) AS dmaa_logo_imgs_count,
    COALESCE(sum(len(dmaa_portrait_mkt_imgs)), 0) AS dmaa_portrait_mkt_imgs_count
  FROM ads GROUP BY campaign_id, campaign_name, account_id
), feed AS (
  SELECT DISTINCT campaign_id, account_name,
    CASE WHEN shopping_disable_product_feed = false AND shopping_merchant_id IS NOT NULL THEN 'YES' ELSE 'NO' END AS has_product_feed
  FROM s
), vc AS (
  SELECT account_id, campaign_id, count_if(aspect_ratio > 1) AS l, count_if(aspect_ratio = 1) AS q,
         count_if(aspect_ratio < 1) AS p
  FROM rr GROUP BY account_id, campaign_id
)
SELECT counts.campaign_id, counts.campaign_name, feed.account_name, feed.has_product_feed, counts.account_id, links.ocid,
  dmaa_descriptions_count, aga_headlines_count, dmaa_square_mkt_imgs_count, dmaa_mkt_imgs_count,
  dmaa_logo_imgs_count, dmaa_portrait_mkt_imgs_count,
  COALESCE(vc.l, 0) AS landscape_video_count, COALESCE(vc.q, 0) AS square_video_count,
  COALESCE(vc.p, 0) AS portrait_video_count,
  CASE WHEN (dmaa_square_mkt_imgs_count > 0 OR dmaa_logo_imgs_count > 0 OR dmaa_portrait_mkt_imgs_count > 0)
        AND (COALESCE(vc.l, 0) + COALESCE(vc.q, 0) + COALESCE(vc.p, 0) > 0) THEN 'YES' ELSE 'NO' END AS has_image_plus_video
FROM counts JOIN links ON links.account_id = counts.account_id
JOIN feed ON feed.campaign_id = counts.campaign_id
LEFT JOIN vc ON vc.account_id = counts.account_id AND vc.campaign_id = counts.campaign_id
