"""Exact thresholds, long account chains, strict payloads and faithful extracts.

All rows are made up for these tests."""

from datetime import date, datetime

import pytest

from campaignlens.operators.audit import learning_period_bid_changes
from campaignlens.operators.campaigns import convert_currency
from campaignlens.operators.graph import shared_asset_account_groups
from campaignlens.sources.payloads import failed_video_lookups, ingest_video_ratios
from campaignlens.sources.sinks import InvalidBatch, append_insights, export_csv
from campaignlens.operators.spend import rate_calendar


def test_a_chain_of_250_accounts_is_one_group(spark):
    rows = [(a, asset) for a in range(1, 251) for asset in (a, a + 1)]
    out = shared_asset_account_groups(spark.createDataFrame(rows, "account_id long, asset_id long"))
    assert {(r["group_id"], r["group_size"]) for r in out.collect()} == {(1, 250)}


@pytest.mark.parametrize("old,new,conversions,flagged", [
    (100.0, 85.0, [1.0], False),          # exactly 15 %
    (3.0, 3.45, [1.0], False),
    (3.0, 3.46, [1.0], True),
    (100.0, 50.0, [0.1] * 500, False),    # exactly 50 conversions before the move
    (100.0, 50.0, [0.1] * 499, True),
])
def test_learning_period_thresholds_are_exact(spark, old, new, conversions, flagged):
    days = [date.fromordinal(738000 + i) for i in range(len(conversions) + 1)]
    settings = spark.createDataFrame([(1, 2, d, c) for d, c in zip(days, [*conversions, 0.0])],
                                     "account_id long, campaign_id long, date date, conversions double")
    targets = spark.createDataFrame([(1, 2, days[0], old, 0.0), (1, 2, days[-1], new, 0.0)],
                                    "account_id long, campaign_id long, date date, troas double, tcpa double")
    assert (learning_period_bid_changes(targets, settings).count() == 1) is flagged


@pytest.mark.parametrize("body,reason", [
    ('{"items":[{"player":{"embedWidth":"16","embedHeight":"9"}}]} oops', "bad_body"),
    ('{"items":[{"player":', "bad_body"),
    ('{"kind":"x"}', "bad_size"),
    ('{"items":[]}', "no_item"),
    ('{"items":[{"player":{"embedWidth":"16","embedHeight":"9"}}]}', None),
])
def test_only_whole_json_bodies_count(spark, body, reason):
    rows = spark.createDataFrame([("video", "v", datetime(2027, 1, 1), 200, body)],
                                 "source string, request_key string, fetched_at timestamp, "
                                 "http_status int, body string")
    assert [r["reason"] for r in failed_video_lookups(rows).collect()] == ([reason] if reason else [])
    ratio = ingest_video_ratios(rows).first()["aspect_ratio"]
    assert (ratio is not None and ratio > 0) is (reason is None)


def test_csv_extract_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    names = [" Spring ", 'the "big" one', "two\nlines", "a,b"]
    path = export_csv(spark.createDataFrame([(n,) for n in names], "name string"), str(tmp_path), "x")
    back = spark.read.csv(path, header=True, multiLine=True, escape='"')
    assert sorted(r["name"] for r in back.collect()) == sorted(names)


@pytest.mark.parametrize("row", [("t", "x" * 401, "h"), ("t", "x", "h" * 50), ("t", "", "h"), (None, "x", "h")])
def test_insight_batches_that_would_be_cut_or_blank_are_rejected(spark, tmp_path, row):
    rows = spark.createDataFrame([row, ("t", "fine", "fine")],
                                 "table string, insights string, headline string")
    with pytest.raises(InvalidBatch):
        append_insights(rows, str(tmp_path / "log"), date(2027, 1, 1))
    assert not (tmp_path / "log").exists()


def test_rate_calendar_stays_within_the_window(spark):
    history = spark.createDataFrame([(date(1, 1, 1), "EUR", 0.5), (date(2026, 12, 30), "EUR", 0.4)],
                                    "date date, target_currency string, rate double")
    out = rate_calendar(history, date(2026, 12, 28), date(2027, 1, 1)).orderBy("date").collect()
    assert [r["rate"] for r in out] == [0.5, 0.5, 0.4, 0.4, 0.4]


def test_costs_without_a_usable_rate_convert_to_null(spark):
    facts = spark.createDataFrame([(a, 2_000_000) for a in (1, 2, 3, 4)], "account_id long, cost long")
    customers = spark.createDataFrame([(1, "EUR"), (2, "XXX"), (3, "ZQ")],
                                      "account_id long, currency_code string")
    rates = spark.createDataFrame([("EUR", 0.5), ("ZQ", 0.0)], "target_currency string, rate double")
    got = {r["account_id"]: r["cost"] for r in convert_currency(facts, customers, rates, ["cost"]).collect()}
    assert got == {1: 4.0, 2: None, 3: None, 4: None}
