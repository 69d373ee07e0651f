-- Validation counts over the landed exports, every applicable check listed.
SELECT 'ads_account' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM ads_account) AS total_rows, (SELECT count(*) FROM ads_account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ads_account)) AS bad_rows
UNION ALL
SELECT 'ocid_mapping' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM ocid_mapping) AS total_rows, (SELECT count(*) FROM ocid_mapping) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ocid_mapping)) AS bad_rows
UNION ALL
SELECT 'campaign_settings' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM campaign_settings) AS total_rows, (SELECT count(*) FROM campaign_settings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_settings)) AS bad_rows
UNION ALL
SELECT 'campaign_settings', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM campaign_settings
UNION ALL
SELECT 'campaign_settings', 'outside_window', count(*), count_if(date IS NULL OR NOT (date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY)) FROM campaign_settings
UNION ALL
SELECT 'ad_group_ad' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM ad_group_ad) AS total_rows, (SELECT count(*) FROM ad_group_ad) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_group_ad)) AS bad_rows
UNION ALL
SELECT 'ad_group_ad', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM ad_group_ad
UNION ALL
SELECT 'asset' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM asset) AS total_rows, (SELECT count(*) FROM asset) - (SELECT count(*) FROM (SELECT DISTINCT * FROM asset)) AS bad_rows
UNION ALL
SELECT 'adgroupad_asset_view' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM adgroupad_asset_view) AS total_rows, (SELECT count(*) FROM adgroupad_asset_view) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adgroupad_asset_view)) AS bad_rows
UNION ALL
SELECT 'adgroupad_asset_view', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM adgroupad_asset_view
UNION ALL
SELECT 'adgroupad_asset_view', 'outside_window', count(*), count_if(date IS NULL OR NOT (date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY)) FROM adgroupad_asset_view
UNION ALL
SELECT 'adgroupad_asset_view', 'malformed_resource', count(*), count_if(NOT contains(asset_type_inferred, '~')) FROM adgroupad_asset_view
UNION ALL
SELECT 'ad_group_criterion' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM ad_group_criterion) AS total_rows, (SELECT count(*) FROM ad_group_criterion) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_group_criterion)) AS bad_rows
UNION ALL
SELECT 'audience_metrics' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM audience_metrics) AS total_rows, (SELECT count(*) FROM audience_metrics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audience_metrics)) AS bad_rows
UNION ALL
SELECT 'audience_metrics', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM audience_metrics
UNION ALL
SELECT 'audience_metrics', 'outside_window', count(*), count_if(date IS NULL OR NOT (date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY)) FROM audience_metrics
UNION ALL
SELECT 'conversion_action' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM conversion_action) AS total_rows, (SELECT count(*) FROM conversion_action) - (SELECT count(*) FROM (SELECT DISTINCT * FROM conversion_action)) AS bad_rows
UNION ALL
SELECT 'campaign_conversion_action_category' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM campaign_conversion_action_category) AS total_rows, (SELECT count(*) FROM campaign_conversion_action_category) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_conversion_action_category)) AS bad_rows
UNION ALL
SELECT 'campaign_conversion_action_category', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM campaign_conversion_action_category
UNION ALL
SELECT 'campaign_conversion_action_category', 'outside_window', count(*), count_if(date IS NULL OR NOT (date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY)) FROM campaign_conversion_action_category
UNION ALL
SELECT 'campaign_conversion_action_category', 'malformed_resource', count(*), count_if(NOT contains(conversion_action, '/')) FROM campaign_conversion_action_category
UNION ALL
SELECT 'change_event' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM change_event) AS total_rows, (SELECT count(*) FROM change_event) - (SELECT count(*) FROM (SELECT DISTINCT * FROM change_event)) AS bad_rows
UNION ALL
SELECT 'change_event', 'other_channel', count(*), count_if(advertising_channel_type IS DISTINCT FROM 'DEMAND_GEN') FROM change_event
UNION ALL
SELECT 'fetched_payloads' AS table_name, 'exact_repeat' AS check_name, (SELECT count(*) FROM fetched_payloads) AS total_rows, (SELECT count(*) FROM fetched_payloads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fetched_payloads)) AS bad_rows
UNION ALL
SELECT 'fetched_payloads', 'failed_fetch', count(*), count_if(http_status IS DISTINCT FROM 200) FROM fetched_payloads
