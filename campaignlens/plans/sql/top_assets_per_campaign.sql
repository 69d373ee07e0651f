-- The three assets with most conversions per campaign.
WITH am AS (
  SELECT DISTINCT date, impressions, conversions, conversions_value, clicks, ctr, cost, campaign_id,
         campaign_name, asset_type_inferred, account_id, account_name, asset_id, image_url
  FROM adgroupad_asset_view
  WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0 AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), tot AS (
  SELECT campaign_id, asset_id, max(account_id) AS account_id, sum(conversions) AS conversions,
         sum(clicks) AS clicks, sum(cost) AS cost
  FROM am GROUP BY campaign_id, asset_id
)
SELECT campaign_id, rank, account_id, asset_id, conversions, clicks, cost / 1e6 AS cost FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY conversions DESC, clicks DESC, asset_id) AS INTEGER) AS rank
  FROM tot) WHERE rank <= 3
