-- Enabled ads of enabled DEMAND_GEN campaigns with asset lists as resource names.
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
