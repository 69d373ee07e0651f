-- Rows each landed extract holds for as_of 2027-01-01.
SELECT 'extract_campaign_settings' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT date, account_id, account_name, campaign_id, campaign_name,
       shopping_disable_product_feed, shopping_merchant_id, bidding_strategy, budget_amount,
       bidding_strategy_mcv_troas, bidding_strategy_troas, campaign_mcv_troas, campaign_troas,
       bidding_strategy_mc_tcpa, bidding_strategy_tcpa, campaign_mc_tcpa, campaign_tcpa,
       cost, conversions, conversions_value, all_conversions_value, bidding_strategy_system_status
FROM campaign_settings
WHERE advertising_channel_type = 'DEMAND_GEN'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)) AS row_count
UNION ALL
SELECT 'extract_ads' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT aga_id, aga_type,
       list_transform(dmaa_portrait_mkt_imgs, lambda x: x.asset) AS dmaa_portrait_mkt_imgs,
       list_transform(dmaa_square_mkt_imgs, lambda x: x.asset) AS dmaa_square_mkt_imgs,
       list_transform(dmaa_mkt_imgs, lambda x: x.asset) AS dmaa_mkt_imgs,
       list_transform(dmaa_logo_imgs, lambda x: x.asset) AS dmaa_logo_imgs,
       dmaa_descriptions, aga_headlines,
       list_transform(dvra_videos, lambda x: x.asset) AS dvra_videos,
       dvra_long_headlines,
       list_transform(dvra_logo_imgs, lambda x: x.asset) AS dvra_logo_imgs,
       dvra_descriptions, dvra_headlines, account_id, campaign_id, ag_id, campaign_name,
       cc_config, cc_strategy
FROM ad_group_ad
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND ad_status = 'ENABLED'
)) AS row_count
UNION ALL
SELECT 'extract_audience_metrics' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions,
       conversions_value, vt_conversions, roas, criterion_id, audience_type, audience_name
FROM audience_metrics
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)) AS row_count
UNION ALL
SELECT 'extract_asset_metrics' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT date, impressions, conversions, conversions_value, clicks, ctr, cost,
       campaign_id, campaign_name, asset_type_inferred, account_id, account_name, asset_id,
       image_url
FROM adgroupad_asset_view
WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)) AS row_count
UNION ALL
SELECT 'extract_conversion_categories' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT date, account_id, campaign_id, conversion_action_category,
       conversion_action_name, conversion_action, number_of_conversions
FROM campaign_conversion_action_category
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND conversion_action_category <> 'DEFAULT'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
)) AS row_count
UNION ALL
SELECT 'extract_change_events' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT account_id, date, campaign_id
FROM change_event
WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
  AND campaign_status = 'ENABLED'
  AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01'
)) AS row_count
UNION ALL
SELECT 'extract_lookalike_criteria' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT criterion_id,
       TRY_CAST(string_split(user_list, '/')[-1] AS BIGINT) AS user_list_id
FROM ad_group_criterion
WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE' AND status = 'ENABLED'
)) AS row_count
UNION ALL
SELECT 'extract_video_assets' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT account_id, asset_id, video_id FROM asset WHERE asset_type = 'YOUTUBE_VIDEO'
)) AS row_count
UNION ALL
SELECT 'extract_dda_actions' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT account_id, attribution_model AS dda_conversion_action, conversion_action_name,
       conversion_action_id
FROM conversion_action WHERE attribution_model = 'DATA_DRIVEN' AND status = 'ENABLED'
)) AS row_count
UNION ALL
SELECT 'extract_customers' AS table_name, (SELECT count(*) FROM (
SELECT account_id, account_name, currency_code, ecl_enabled FROM ads_account
)) AS row_count
UNION ALL
SELECT 'account_link_ids' AS table_name, (SELECT count(*) FROM (
SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping
)) AS row_count
