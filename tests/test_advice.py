"""Advice against plain SQL over the audits' own reference SQL, and on made-up campaigns."""

from datetime import date

import pytest

from campaignlens.plans import queries
from campaignlens.plans.oracles import oracle_sql_texts
from compare import differences, duck
from conftest import data_dir
from rawdata import write_tables

SQL = oracle_sql_texts()

LOOKALIKES = """
WITH used AS (
  SELECT a.account_id, a.campaign_id, l.user_list_id, a.conversions, a.cost
  FROM extract_audience_metrics a JOIN extract_lookalike_criteria l USING (criterion_id)
  WHERE l.user_list_id IS NOT NULL
), lists AS (
  SELECT account_id, user_list_id, count(DISTINCT campaign_id) AS campaigns,
         sum(CAST(conversions AS DECIMAL(20, 6))) AS conversions, sum(cost) AS cost
  FROM used GROUP BY ALL HAVING sum(conversions) > 0
), best AS (
  SELECT * FROM lists
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY conversions DESC, cost, user_list_id) = 1
)
SELECT b.account_id, b.campaign_id, user_list_id, campaigns, CAST(conversions AS DOUBLE),
       cost / 1e6 / CAST(conversions AS DOUBLE)
FROM bid_budget_audit b LEFT JOIN best USING (account_id) WHERE NOT has_lookalike"""

ALERTS = """
WITH c AS (
  SELECT day, b.account_id, b.campaign_id, latest_date, latest_budget_usd, unnest([
    {'k': 'budget', 'ok': budget_ok}, {'k': 'lookalike', 'ok': has_lookalike},
    {'k': 'budget_limit', 'ok': is_limited_by_budget = 'NO'}]) AS c
  FROM audits b JOIN reports r USING (day, account_id, campaign_id) WHERE r.date = b.latest_date
)
SELECT n.account_id, n.campaign_id, n.c.k, CASE WHEN n.c.ok THEN 'resolved' ELSE 'new' END,
       n.latest_date, n.latest_budget_usd, ocid
FROM c n LEFT JOIN c t ON t.day = 'then' AND t.account_id = n.account_id AND t.campaign_id = n.campaign_id
  AND t.c.k = n.c.k LEFT JOIN account_link_ids l ON l.account_id = n.account_id
WHERE n.day = 'now' AND ((NOT n.c.ok AND coalesce(t.c.ok, true)) OR (n.c.ok AND NOT t.c.ok))"""

EFFECT = """
WITH spent AS (
  SELECT account_id, campaign_id, sum(cost) AS cost, sum(conversions) AS conversions
  FROM campaign_data WHERE cost IS NOT NULL GROUP BY ALL
), checks AS (
  SELECT account_id, campaign_id, 'budget' AS k, budget_ok AS ok FROM bid_budget_audit
  UNION ALL SELECT account_id, campaign_id, 'lookalike', has_lookalike FROM bid_budget_audit
  UNION ALL SELECT account_id, campaign_id, 'steady_bids',
    campaign_id NOT IN (SELECT campaign_id FROM learning_period_bid_changes) FROM spent
  UNION ALL SELECT account_id, campaign_id, k, bool_and(ok) FROM (
    SELECT account_id, campaign_id, unnest([
      {'k': 'image_plus_video', 'ok': image_plus_video}, {'k': 'vertical_images', 'ok': vertical_images_short = 0},
      {'k': 'horizontal_images', 'ok': horizontal_images_short = 0},
      {'k': 'vertical_videos', 'ok': vertical_videos_short = 0},
      {'k': 'horizontal_videos', 'ok': horizontal_videos_short = 0},
      {'k': 'descriptions', 'ok': descriptions_short = 0}, {'k': 'headlines', 'ok': headlines_short = 0}],
      recursive := true) FROM creative_audit) GROUP BY ALL
), a AS (
  SELECT k, account_id, count(*) FILTER (ok) AS p, count(*) FILTER (NOT ok) AS f,
    sum(cost) FILTER (ok) AS pc, sum(cost) FILTER (NOT ok) AS fc,
    sum(conversions) FILTER (ok) AS pn, sum(conversions) FILTER (NOT ok) AS fn
  FROM spent JOIN checks USING (account_id, campaign_id) WHERE ok IS NOT NULL GROUP BY ALL
)
SELECT names.k, count(account_id), coalesce(sum(p), 0)::BIGINT, coalesce(sum(f), 0)::BIGINT,
  sum(pc) / nullif(sum(pn), 0), sum(fc) / nullif(sum(fn), 0),
  count(*) FILTER (pc / nullif(pn, 0) < fc / nullif(fn, 0))
FROM (SELECT unnest(['budget', 'lookalike', 'steady_bids', 'image_plus_video', 'vertical_images',
  'horizontal_images', 'vertical_videos', 'horizontal_videos', 'descriptions', 'headlines']) AS k) names
LEFT JOIN (SELECT * FROM a WHERE p > 0 AND f > 0) a ON a.k = names.k GROUP BY ALL"""


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def over(folder, *names):
    con = duck(folder)
    for name in names:
        con.execute(f"CREATE TABLE {name} AS {SQL[name]}")
    return con


def test_lookalike_suggestions(spark, folder):
    con = over(folder, "extract_audience_metrics", "extract_lookalike_criteria", "bid_budget_audit")
    found = queries.lookalike_suggestions(spark, folder).collect()
    assert any(r["user_list_id"] for r in found)
    assert not differences(found, con.execute(LOOKALIKES).fetchall())


def test_unspent_budget_goes_to_the_best_limited_campaign(spark):
    def days(campaign, cost, conversions, budget=10, status=None, last=31, **other):  # made-up campaigns
        return [{"account_id": 1, "campaign_id": campaign, "date": date(2026, 12, d), "campaign_status": "ENABLED",
                 "advertising_channel_type": "DEMAND_GEN", "cost": cost * 1_000_000, "conversions": conversions,
                 "budget_amount": budget and budget * 1_000_000, "bidding_strategy_system_status": status, **other}
                for d in (1, last - 1, last)]

    limited = "LIMITED_BY_BUDGET"
    rows = [*days(1, 10, 5.0, status=limited), *days(2, 10, 5.0, status=limited), *days(3, 10, 2.0, status=limited),
            *days(4, 4, 1.0), *days(5, 4, 2.0), *days(6, 4, 0.0), *days(7, 12, 1.0), *days(8, 4, 1.0, None),
            *days(9, 4, 1.0, last=30), *days(10, 4, 1.0, campaign_status="PAUSED"),
            *days(11, 4, 0.0, account_id=2)]
    folder = write_tables({"campaign_settings": rows + rows[:30]})
    found = sorted(map(tuple, queries.budget_shift_plan(spark, folder).collect()))
    assert found == [(1, 4, 1, 6.0, 4.0, 2.0), (1, 6, 1, 6.0, None, 2.0)]
