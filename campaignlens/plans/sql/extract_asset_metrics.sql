-- Positive-cost DEMAND_GEN ad-asset rows in the window.
SELECT DISTINCT date, impressions, conversions, conversions_value, clicks, ctr, cost,
       campaign_id, campaign_name, asset_type_inferred, account_id, account_name, asset_id,
       image_url
FROM adgroupad_asset_view
WHERE advertising_channel_type = 'DEMAND_GEN' AND cost > 0
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
