-- Daily audience rows of enabled DEMAND_GEN campaigns in the window.
SELECT DISTINCT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions,
       conversions_value, vt_conversions, roas, criterion_id, audience_type, audience_name
FROM audience_metrics
WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
  AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
