-- Update edits per account, campaign and calendar day in the 28-day change window.
SELECT account_id, campaign_id, CAST(date AS DATE) AS change_date, count(*) AS change_count
FROM (SELECT DISTINCT account_id, date, campaign_id FROM change_event
      WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
        AND campaign_status = 'ENABLED'
        AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01')
GROUP BY ALL
