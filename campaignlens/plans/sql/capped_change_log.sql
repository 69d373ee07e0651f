-- Newest 10000 update edits per account.
SELECT account_id, rank, date, campaign_id FROM (
  SELECT account_id, date, campaign_id,
         row_number() OVER (PARTITION BY account_id ORDER BY date DESC, campaign_id) AS rank
  FROM (SELECT DISTINCT account_id, date, campaign_id FROM change_event
        WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
          AND campaign_status = 'ENABLED'
          AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01'))
WHERE rank <= 10000
