-- Summed text and image list sizes per campaign of enabled ads.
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
)
SELECT campaign_id, campaign_name, account_id,
  COALESCE(sum(len(dmaa_descriptions)), 0) AS dmaa_descriptions_count,
  COALESCE(sum(len(aga_headlines)), 0) AS aga_headlines_count,
  COALESCE(sum(len(dmaa_square_mkt_imgs)), 0) AS dmaa_square_mkt_imgs_count,
  COALESCE(sum(len(dmaa_mkt_imgs)), 0) AS dmaa_mkt_imgs_count,
  COALESCE(sum(len(dmaa_logo_imgs)), 0) AS dmaa_logo_imgs_count,
  COALESCE(sum(len(dmaa_portrait_mkt_imgs)), 0) AS dmaa_portrait_mkt_imgs_count
FROM ads GROUP BY campaign_id, campaign_name, account_id
