-- One row per element of each enabled ad's video list.
WITH ads AS (
  SELECT DISTINCT account_id, campaign_id, ag_id, aga_id,
         list_transform(dvra_videos, lambda x: x.asset) AS vids
  FROM ad_group_ad
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
)
SELECT account_id, campaign_id, ag_id, aga_id, CAST(i AS INTEGER) AS position,
       TRY_CAST(string_split(vids[i], '/')[-1] AS BIGINT) AS asset_id
FROM ads, range(1, len(vids) + 1) AS r(i)
WHERE vids IS NOT NULL
