-- Channel coverage label per campaign with enabled ads.
SELECT campaign_id,
  CASE WHEN bool_or(cc_config = 'SELECTED_CHANNELS') THEN 'Customised Coverage'
       WHEN bool_or(cc_strategy = 'ALL_OWNED_AND_OPERATED_CHANNELS') THEN 'Owned Channels'
       ELSE 'All Channels' END AS selected_channels
FROM ad_group_ad
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
GROUP BY campaign_id
