-- Campaigns with an audience row on an enabled lookalike criterion.
SELECT DISTINCT campaign_id FROM audience_metrics
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
  AND criterion_id IN (SELECT criterion_id FROM ad_group_criterion
                       WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE'
                         AND status = 'ENABLED')
