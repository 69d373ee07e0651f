-- Per account: share of audit checks passed per audit and overall.
WITH cd AS (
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
), ac AS (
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
), s2 AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN' AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), d AS (
  SELECT account_id, campaign_id, date,
    CAST(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END, CASE WHEN campaign_troas > 0 THEN campaign_troas END,
      CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END, CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0) AS DOUBLE) AS troas,
    COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END, CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
      CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END, CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6 AS tcpa
  FROM s2
), conv AS (
  SELECT campaign_id, date, COALESCE(sum(conversions) OVER (PARTITION BY campaign_id ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS cb
  FROM s2
), t AS (
  SELECT account_id, campaign_id, date, 'troas' AS target_type, troas AS target FROM d
  UNION ALL SELECT account_id, campaign_id, date, 'tcpa', tcpa FROM d
), a AS (
  SELECT *, lag(target) OVER (PARTITION BY campaign_id, target_type ORDER BY date) AS prev FROM t WHERE target <> 0
), lpc AS (
  SELECT a.account_id, a.campaign_id, a.date, a.target_type, prev AS previous_target, target AS new_target,
         target / prev - 1 AS change_ratio, conv.cb AS conversions_before
  FROM a JOIN conv ON conv.campaign_id = a.campaign_id AND conv.date = a.date
  WHERE prev IS NOT NULL AND target <> prev AND abs(target / prev - 1) > 0.15 AND conv.cb < 50
), bba AS (
  SELECT m.account_id, m.campaign_id, m.d AS latest_date, cd.budget_amount AS latest_budget_usd,
         cd.budget_amount >= 100.0 AS budget_ok, COALESCE(m.l, false) AS has_lookalike
  FROM (SELECT account_id, campaign_id, max(date) AS d, bool_or(has_lookalike_audience = 'YES') AS l
        FROM cd GROUP BY account_id, campaign_id) m
  JOIN cd ON cd.account_id = m.account_id AND cd.campaign_id = m.campaign_id AND cd.date = m.d
), ca AS (
  SELECT account_id, campaign_id, campaign_name, account_name, has_product_feed,
    has_image_plus_video = 'YES' AS image_plus_video,
    greatest(3 - dmaa_portrait_mkt_imgs_count, 0) AS vertical_images_short,
    greatest(3 - dmaa_mkt_imgs_count, 0) AS horizontal_images_short,
    greatest(3 - portrait_video_count, 0) AS vertical_videos_short,
    greatest(3 - landscape_video_count, 0) AS horizontal_videos_short,
    greatest(3 - dmaa_descriptions_count, 0) AS descriptions_short,
    greatest(3 - aga_headlines_count, 0) AS headlines_short
  FROM ac
), ca2 AS (
  SELECT *, CAST(CAST(image_plus_video AS INTEGER) + CAST(vertical_images_short = 0 AS INTEGER)
    + CAST(horizontal_images_short = 0 AS INTEGER) + CAST(vertical_videos_short = 0 AS INTEGER)
    + CAST(horizontal_videos_short = 0 AS INTEGER) + CAST(descriptions_short = 0 AS INTEGER)
    + CAST(headlines_short = 0 AS INTEGER) AS INTEGER) AS checks_passed
  FROM ca
), checks AS (
  SELECT 'campaign_data' AS audit, account_id, campaign_id,
    COALESCE(CAST(budget_ok AS INTEGER), 0) + CAST(has_lookalike AS INTEGER)
      + CASE WHEN campaign_id IN (SELECT campaign_id FROM lpc) THEN 0 ELSE 1 END AS passed,
    CASE WHEN budget_ok IS NULL THEN 2 ELSE 3 END AS total
  FROM bba
  UNION ALL
  SELECT 'campaigns_assets_count', account_id, campaign_id, checks_passed, 7 FROM ca2
), scores AS (
  SELECT audit, account_id, sum(passed) / sum(total) AS score FROM checks GROUP BY audit, account_id
)
SELECT account_id,
  max(CASE WHEN audit = 'campaign_data' THEN score END) AS campaign_score,
  max(CASE WHEN audit = 'campaigns_assets_count' THEN score END) AS creative_score,
  (SELECT count(DISTINCT c.campaign_id) FROM checks c WHERE c.account_id = scores.account_id) AS audited_campaigns,
  avg(score) AS overall
FROM scores GROUP BY account_id
