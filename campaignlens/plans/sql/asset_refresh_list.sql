-- Assets with less than half the click-through rate of their peers, by joining each with all others.
WITH m AS (
  SELECT *, string_split(string_split(asset_type_inferred, '/')[-1], '~') AS n FROM (
    SELECT DISTINCT * EXCLUDE (advertising_channel_type) FROM adgroupad_asset_view
    WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0
      AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY)
), g AS (
  SELECT account_id, campaign_id, n[4] AS field_type, asset_id, count(DISTINCT (n[1], n[2])) AS ads,
         sum(impressions) AS impressions, sum(clicks) AS clicks, sum(cost) / 1e6 AS cost
  FROM m WHERE len(n) = 4 AND (n[1], n[2]) IN (
    SELECT (CAST(ag_id AS VARCHAR), CAST(aga_id AS VARCHAR)) FROM ad_group_ad
    WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED')
  GROUP BY ALL
), p AS (
  SELECT g.*, sum(o.impressions) AS peer_impressions, sum(o.clicks) AS peer_clicks
  FROM g JOIN g AS o ON g.account_id = o.account_id AND g.campaign_id = o.campaign_id
    AND g.field_type = o.field_type AND g.asset_id <> o.asset_id
  GROUP BY ALL
)
SELECT account_id, campaign_id, field_type, asset_id, ads, CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks AS BIGINT) AS clicks, cost, clicks / impressions AS ctr,
       peer_clicks / peer_impressions AS peer_ctr
FROM p WHERE impressions >= 1000 AND peer_impressions >= 1000
  AND clicks / impressions < 0.5 * (peer_clicks / peer_impressions)
