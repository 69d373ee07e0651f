-- Per account and asset label: totals and click-through rate from the asset report.
WITH am AS (
  SELECT DISTINCT date, impressions, conversions, conversions_value, clicks, ctr, cost, campaign_id,
         campaign_name, asset_type_inferred, account_id, account_name, asset_id, image_url
  FROM adgroupad_asset_view
  WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0 AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), ads AS (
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
), links AS (SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping), labels AS (
  SELECT asset_id, CASE WHEN max(aspect_ratio) = 1 THEN 'SQUARE VIDEO' WHEN max(aspect_ratio) > 1 THEN 'HORIZONTAL VIDEO'
                        ELSE 'VERTICAL VIDEO' END AS label
  FROM rr WHERE asset_id IS NOT NULL GROUP BY asset_id
), g AS (
  SELECT am.account_id, account_name, campaign_id, campaign_name, date, am.asset_id, vid.video_id, image_url,
         CASE WHEN contains(asset_type_inferred, '~') THEN string_split(asset_type_inferred, '~')[-1] ELSE '' END AS field,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(conversions) AS conversions,
         sum(conversions_value) AS conversions_value, sum(ctr) AS ctr, sum(cost) AS cost
  FROM am LEFT JOIN vid ON vid.asset_id = am.asset_id
  GROUP BY ALL
), m6 AS (
  SELECT g.account_id, links.ocid, account_name, campaign_id, campaign_name, date, g.asset_id,
    CASE WHEN field = 'YOUTUBE_VIDEO' THEN 'http://i3.ytimg.com/vi/' || video_id || '/hqdefault.jpg' ELSE image_url END AS image_url,
    COALESCE(labels.label, CASE field WHEN 'SQUARE_MARKETING_IMAGE' THEN 'SQUARE IMAGE'
         WHEN 'PORTRAIT_MARKETING_IMAGE' THEN 'VERTICAL IMAGE' WHEN 'MARKETING_IMAGE' THEN 'HORIZONTAL IMAGE'
         WHEN 'BUSINESS_NAME' THEN 'BUSINESS NAME' WHEN 'UNKNOWN' THEN 'CALL TO ACTION' ELSE field END) AS asset_type_inferred,
    impressions, clicks, conversions, conversions_value, ctr, cost / 1e6 AS cost
  FROM g JOIN links ON links.account_id = g.account_id LEFT JOIN labels ON labels.asset_id = g.asset_id
)
SELECT account_id, asset_type_inferred, count(DISTINCT asset_id) AS assets, sum(impressions) AS impressions,
  sum(clicks) AS clicks, sum(conversions) AS conversions, sum(conversions_value) AS conversions_value,
  sum(cost) AS cost, CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr
FROM m6 GROUP BY ALL
