-- The audience report with account, campaign and audience names masked.
WITH ap AS (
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
)
SELECT
  CASE WHEN account_name IS NOT NULL THEN substr(account_name, 1, 2) || 'xxxxx' || substr(account_name, -1, 1) END AS account_name,
  account_id, campaign_id,
  CASE WHEN account_name IS NOT NULL THEN substr(campaign_name, 1, 2) || 'yyyyyyyyyyy' || substr(campaign_name, -1, 1) ELSE campaign_name END AS campaign_name,
  date,
  CASE WHEN account_name IS NOT NULL THEN substr(audience_name, 1, 2) || 'xxxxx' || substr(audience_name, -1, 1) ELSE audience_name END AS audience_name,
  audience_type, ocid, impressions, clicks, cost, conversions, conversions_value, vt_conversions, roas
FROM ap
