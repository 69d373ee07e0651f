-- Rows each published report holds for as_of 2027-01-01.
SELECT 'campaign_data' AS report_name, (SELECT count(*) FROM (
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), t AS (
  SELECT account_id, campaign_id,
    max(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END,
                 CASE WHEN campaign_troas > 0 THEN campaign_troas END,
                 CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END,
                 CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0)) AS troas,
    max(COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END,
                 CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
                 CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END,
                 CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6) AS tcpa
  FROM s GROUP BY account_id, campaign_id
), ch AS (
  SELECT campaign_id,
    CASE WHEN bool_or(cc_config = 'SELECTED_CHANNELS') THEN 'Customised Coverage'
         WHEN bool_or(cc_strategy = 'ALL_OWNED_AND_OPERATED_CHANNELS') THEN 'Owned Channels'
         ELSE 'All Channels' END AS selected_channels
  FROM ad_group_ad
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
  GROUP BY campaign_id
), ev AS (
  SELECT account_id, campaign_id, CAST(date AS DATE) AS d, count(*) AS n
  FROM (SELECT DISTINCT account_id, date, campaign_id FROM change_event
        WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
          AND campaign_status = 'ENABLED'
          AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01')
  GROUP BY ALL
), lk AS (
  SELECT DISTINCT campaign_id FROM audience_metrics
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
    AND criterion_id IN (SELECT criterion_id FROM ad_group_criterion
                         WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE'
                           AND status = 'ENABLED')
), latest AS (
  SELECT body FROM fetched_payloads
  WHERE source = 'exchange_rates' AND http_status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
  ORDER BY fetched_at DESC LIMIT 1
), rates AS (
  SELECT upper(k) AS code, CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate
  FROM latest, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3
), acct AS (
  SELECT a.account_id, r.rate FROM ads_account a LEFT JOIN rates r ON r.code = a.currency_code
), links AS (
  SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping
)
SELECT s.date, s.account_id, s.account_name, s.campaign_id, s.campaign_name, s.bidding_strategy,
  s.shopping_disable_product_feed, s.shopping_merchant_id,
  CASE WHEN acct.rate <> 0 THEN s.budget_amount / 1e6 / acct.rate END AS budget_amount,
  t.troas, t.tcpa,
  CASE WHEN acct.rate <> 0 THEN s.cost / 1e6 / acct.rate END AS cost,
  s.conversions, links.ocid, ev.n AS change_count_by_date, ch.selected_channels,
  CASE WHEN lk.campaign_id IS NOT NULL THEN 'YES' ELSE 'NO' END AS has_lookalike_audience,
  CASE WHEN s.bidding_strategy_system_status = 'LIMITED_BY_BUDGET' THEN 'YES' ELSE 'NO' END AS is_limited_by_budget
FROM s
LEFT JOIN t ON t.account_id = s.account_id AND t.campaign_id = s.campaign_id
LEFT JOIN ev ON ev.account_id = s.account_id AND ev.campaign_id = s.campaign_id AND ev.d = s.date
LEFT JOIN ch ON ch.campaign_id = s.campaign_id
LEFT JOIN lk ON lk.campaign_id = s.campaign_id
LEFT JOIN acct ON acct.account_id = s.account_id
LEFT JOIN links ON links.account_id = s.account_id
)) AS row_count
UNION ALL
SELECT 'video_aspect_ratio' AS report_name, (SELECT count(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'campaigns_assets_count' AS report_name, (SELECT count(*) FROM (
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
)) AS row_count
UNION ALL
SELECT 'account_conversion_action' AS report_name, (SELECT count(*) FROM (
WITH cc AS (
  SELECT DISTINCT date, account_id, campaign_id, conversion_action_category, conversion_action_name,
         conversion_action, number_of_conversions
  FROM campaign_conversion_action_category
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND conversion_action_category <> 'DEFAULT' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), latest AS (
  SELECT DISTINCT cc.account_id, conversion_action_category, conversion_action_name,
         NULLIF(regexp_extract(conversion_action, '/([^/]+)/?$', 1), '') AS conversion_action_id
  FROM cc JOIN (SELECT account_id, max(date) AS d FROM cc GROUP BY account_id) m
    ON m.account_id = cc.account_id AND m.d = cc.date
), s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), links AS (SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping), dda AS (
  SELECT DISTINCT account_id, conversion_action_id
  FROM conversion_action WHERE attribution_model = 'DATA_DRIVEN' AND status = 'ENABLED'
), summ AS (
  SELECT account_id, count(DISTINCT conversion_action_name) AS n,
         array_to_string(list_sort(list(DISTINCT conversion_action_category)), ', ') AS cats
  FROM latest WHERE account_id IN (SELECT account_id FROM s) GROUP BY account_id
), dda_acc AS (
  SELECT DISTINCT account_id FROM dda
  WHERE CAST(conversion_action_id AS VARCHAR) IN (SELECT conversion_action_id FROM latest)
)
SELECT a.account_id, a.account_name, links.ocid,
  COALESCE(CAST(summ.n AS VARCHAR), '0') AS ca_name_count,
  COALESCE(summ.cats, '--') AS ca_category_list,
  CASE WHEN acc.ecl_enabled THEN 'ENABLED' ELSE 'DISABLED' END AS ecl_status,
  CASE WHEN dda_acc.account_id IS NOT NULL THEN 'ENABLED' ELSE 'DISABLED' END AS dda_conversion_action_status
FROM (SELECT DISTINCT account_id, account_name FROM s) a
JOIN links ON links.account_id = a.account_id
LEFT JOIN summ ON summ.account_id = a.account_id
LEFT JOIN dda_acc ON dda_acc.account_id = a.account_id
LEFT JOIN ads_account acc ON acc.account_id = a.account_id
)) AS row_count
UNION ALL
SELECT 'audience_performance' AS report_name, (SELECT count(*) FROM (
WITH aud AS (
  SELECT DISTINCT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions,
         conversions_value, vt_conversions, roas, criterion_id, audience_type, audience_name
  FROM audience_metrics
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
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
), s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), links AS (SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping), ag AS (
  SELECT DISTINCT ads.ag_id, ads.account_id, ads.campaign_id, links.ocid FROM ads JOIN links ON links.account_id = ads.account_id
), names AS (SELECT DISTINCT account_name, account_id, campaign_id, campaign_name FROM s),
t AS (
  SELECT DISTINCT names.account_name, names.account_id, names.campaign_id, names.campaign_name, aud.date,
    aud.audience_name, aud.audience_type, ag.ocid, aud.impressions, aud.clicks, aud.cost / 1e6 AS cost,
    aud.conversions, aud.conversions_value, aud.vt_conversions, aud.roas
  FROM aud JOIN ag ON ag.ag_id = aud.ag_id
  LEFT JOIN names ON names.account_id = ag.account_id AND names.campaign_id = ag.campaign_id
)
SELECT account_name, account_id, campaign_id, campaign_name, date, audience_name, audience_type, ocid,
  sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) AS cost, sum(conversions) AS conversions,
  sum(conversions_value) AS conversions_value, sum(vt_conversions) AS vt_conversions, sum(roas) AS roas
FROM t GROUP BY ALL
)) AS row_count
UNION ALL
SELECT 'assets_performance' AS report_name, (SELECT count(*) FROM (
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
SELECT * FROM m6
)) AS row_count
