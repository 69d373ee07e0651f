-- Daily update-edit counts per campaign over the whole change log, repeats once.
SELECT account_id, campaign_id, CAST(date AS DATE) AS change_date, count(*) AS change_count
FROM (SELECT DISTINCT * FROM change_event
      WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
        AND campaign_status = 'ENABLED')
GROUP BY ALL
