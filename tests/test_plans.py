"""Plan shape and invariants: no Python in the report paths, no cartesian
products, windows partitioned, window filters pushed into the scans, and
results that do not depend on the number of shuffle partitions."""

import re

import pytest

from campaignlens.plans import queries
from conftest import data_dir

REPORTS = ["campaign_data", "video_aspect_ratio", "campaigns_assets_count",
           "account_conversion_action", "audience_performance", "assets_performance",
           "learning_period_bid_changes", "top_assets_per_campaign", "capped_change_log",
           "spend_at_month_rate", "weekly_cost_change", "raw_quality_report", "rank_accounts"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_cartesian_or_unpartitioned_window(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), line


@pytest.mark.parametrize("name,table", [("campaign_data", "campaign_settings"),
                                        ("assets_performance", "adgroupad_asset_view"),
                                        ("audience_performance", "audience_metrics")])
def test_window_bounds_reach_the_scan(spark, name, table):
    df = getattr(queries, name)(spark, data_dir("sf0.01"))
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # Each scan's details block lists its location, then its pushed filters.
    blocks = formatted.split("Scan parquet")
    scans = [b for b in blocks if f"{table}.parquet" in b.split("ReadSchema")[0]]
    assert scans
    assert any("GreaterThanOrEqual(date,2026-10-03)" in b and "LessThanOrEqual(date,2026-12-31)" in b
               for b in scans)


@pytest.mark.parametrize("name,table,unused", [
    ("shared_video_usage", "ad_group_ad", ["aga_headlines", "dmaa_mkt_imgs", "campaign_name"]),
    ("budget_limited_share", "campaign_settings", ["campaign_name", "campaign_troas"])])
def test_unused_columns_are_not_read(spark, name, table, unused):
    df = getattr(queries, name)(spark, data_dir("sf0.01"))
    formatted = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scans = [b.split("ReadSchema")[1].splitlines()[0] for b in formatted.split("Scan parquet")
             if f"{table}.parquet" in b.split("ReadSchema")[0]]
    assert scans
    for column in unused:
        assert not any(f"{column}:" in scan for scan in scans), column


def test_report_row_count_equals_extract(spark):
    folder = data_dir("sf0.01")
    assert (queries.campaign_data(spark, folder).count()
            == queries.extract_campaign_settings(spark, folder).count())


@pytest.mark.parametrize("name", ["campaign_data", "assets_performance", "audience_performance",
                                  "campaigns_assets_count"])
def test_results_do_not_depend_on_partitioning(spark, name):
    from compare import differences

    folder = data_dir("sf0.01")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(getattr(queries, name)(spark, folder).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Sums of doubles may differ in the last bits with the summation order.
    assert not differences(results[0], results[1])
