-- Per campaign: latest daily budget in USD against 100, and the lookalike flag.
WITH cd AS (
WITH s AS (
  SELECT DISTINCT * EXCLUDE (advertising_channel_type, campaign_status) FROM campaign_settings
  WHERE advertising_channel_type = 'DEMAND_GEN'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
), t AS (
  SELECT account_id, campaign_id,
    max(COALESCE(CASE WHEN campaign_mcv_troas > 0 THEN campaign_mcv_troas END,
                 CASE WHEN campaign_troas > 0 THEN campaign_troas END,
                 CASE WHEN bidding_strategy_mcv_troas > 0 THEN bidding_strategy_mcv_troas END,
                 CASE WHEN bidding_strategy_troas > 0 THEN bidding_strategy_troas END, 0)) AS troas,
    max(COALESCE(CASE WHEN campaign_mc_tcpa > 0 THEN campaign_mc_tcpa END,
                 CASE WHEN campaign_tcpa > 0 THEN campaign_tcpa END,
                 CASE WHEN bidding_strategy_mc_tcpa > 0 THEN bidding_strategy_mc_tcpa END,
                 CASE WHEN bidding_strategy_tcpa > 0 THEN bidding_strategy_tcpa END, 0) / 1e6) AS tcpa
  FROM s GROUP BY account_id, campaign_id
), ch AS (
  SELECT campaign_id,
    CASE WHEN bool_or(cc_config = 'SELECTED_CHANNELS') THEN 'Customised Coverage'
         WHEN bool_or(cc_strategy = 'ALL_OWNED_AND_OPERATED_CHANNELS') THEN 'Owned Channels'
         ELSE 'All Channels' END AS selected_channels
  FROM ad_group_ad
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
  GROUP BY campaign_id
), ev AS (
  SELECT account_id, campaign_id, CAST(date AS DATE) AS d, count(*) AS n
  FROM (SELECT DISTINCT account_id, date, campaign_id FROM change_event
        WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
          AND campaign_status = 'ENABLED'
          AND CAST(date AS DATE) BETWEEN DATE '2027-01-01' - INTERVAL 28 DAY AND DATE '2027-01-01')
  GROUP BY ALL
), lk AS (
  SELECT DISTINCT campaign_id FROM audience_metrics
  WHERE advertising_channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND date BETWEEN DATE '2027-01-01' - INTERVAL 90 DAY AND DATE '2027-01-01' - INTERVAL 1 DAY
    AND criterion_id IN (SELECT criterion_id FROM ad_group_criterion
                         WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE'
                           AND status = 'ENABLED')
), latest AS (
  SELECT body FROM fetched_payloads
  WHERE source = 'exchange_rates' AND http_status = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.usd') END) = 'OBJECT'
  ORDER BY fetched_at DESC LIMIT 1
), rates AS (
  SELECT upper(k) AS code, CAST(json_extract(json_extract(body, '$.usd'), '$."' || k || '"') AS DOUBLE) AS rate
  FROM latest, unnest(json_keys(body, '$.usd')) AS u(k) WHERE length(k) <= 3
), acct AS (
  SELECT a.account_id, r.rate FROM ads_account a LEFT JOIN rates r ON r.code = a.currency_code
), links AS (
  SELECT DISTINCT customer_id AS account_id, ocid FROM ocid_mapping
)
SELECT s.date, s.account_id, s.account_name, s.campaign_id, s.campaign_name, s.bidding_strategy,
  s.shopping_disable_product_feed, s.shopping_merchant_id,
  CASE WHEN acct.rate <> 0 THEN s.budget_amount / 1e6 / acct.rate END AS budget_amount,
  t.troas, t.tcpa,
  CASE WHEN acct.rate <> 0 THEN s.cost / 1e6 / acct.rate END AS cost,
  s.conversions, links.ocid, ev.n AS change_count_by_date, ch.selected_channels,
  CASE WHEN lk.campaign_id IS NOT NULL THEN 'YES' ELSE 'NO' END AS has_lookalike_audience,
  CASE WHEN s.bidding_strategy_system_status = 'LIMITED_BY_BUDGET' THEN 'YES' ELSE 'NO' END AS is_limited_by_budget
FROM s
LEFT JOIN t ON t.account_id = s.account_id AND t.campaign_id = s.campaign_id
LEFT JOIN ev ON ev.account_id = s.account_id AND ev.campaign_id = s.campaign_id AND ev.d = s.date
LEFT JOIN ch ON ch.campaign_id = s.campaign_id
LEFT JOIN lk ON lk.campaign_id = s.campaign_id
LEFT JOIN acct ON acct.account_id = s.account_id
LEFT JOIN links ON links.account_id = s.account_id
), bba AS (
  SELECT m.account_id, m.campaign_id, m.d AS latest_date, cd.budget_amount AS latest_budget_usd,
         cd.budget_amount >= 100.0 AS budget_ok, COALESCE(m.l, false) AS has_lookalike
  FROM (SELECT account_id, campaign_id, max(date) AS d, bool_or(has_lookalike_audience = 'YES') AS l
        FROM cd GROUP BY account_id, campaign_id) m
  JOIN cd ON cd.account_id = m.account_id AND cd.campaign_id = m.campaign_id AND cd.date = m.d
)
SELECT * FROM bba
