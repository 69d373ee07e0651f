-- Enabled data-driven-attribution conversion actions.
SELECT DISTINCT account_id, attribution_model AS dda_conversion_action, conversion_action_name,
       conversion_action_id
FROM conversion_action WHERE attribution_model = 'DATA_DRIVEN' AND status = 'ENABLED'
