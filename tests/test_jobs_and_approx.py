"""Jobs (landing, refresh, insights, streams), the approximate queries and
the account graph, each against an exact or brute-force version."""

import math
import shutil
import tempfile
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignlens.plans import jobs, queries
from campaignlens.plans.inputs import ReportInputs
from campaignlens.sources import sinks
from campaignlens.sources.landing import SchemaMismatch
from campaignlens.streaming import jobs as stream_jobs
from conftest import data_dir
from rawdata import write_tables


def test_landing_counts_match_queries_and_rerun_is_stable(spark):
    folder = data_dir("sf0.01")
    first = {r["table_name"]: r["row_count"] for r in jobs.export_landing(spark, folder).collect()}
    assert first["extract_campaign_settings"] == queries.extract_campaign_settings(spark, folder).count()
    assert first["extract_ads"] == queries.extract_ads(spark, folder).count()
    assert len(first) == 11
    again = {r["table_name"]: r["row_count"] for r in jobs.export_landing(spark, folder).collect()}
    assert again == first


def test_landing_fails_on_mistyped_column_and_writes_nothing(spark, tmp_path):
    folder = tempfile.mkdtemp(prefix="raw-")
    src = data_dir("sf0.001")
    for f in ["ads_account", "ocid_mapping", "campaign_settings", "ad_group_ad", "asset",
              "adgroupad_asset_view", "ad_group_criterion", "audience_metrics",
              "conversion_action", "campaign_conversion_action_category", "change_event",
              "fetched_payloads"]:
        shutil.copyfile(f"{src}/{f}.parquet", f"{folder}/{f}.parquet")
    # Made-up damage for the test: the cost column lands as text.
    table = pq.read_table(f"{folder}/campaign_settings.parquet")
    idx = table.schema.get_field_index("cost")
    table = table.set_column(idx, "cost", table.column("cost").cast("string"))
    pq.write_table(table, f"{folder}/campaign_settings.parquet")
    out = str(tmp_path / "landing")
    with pytest.raises(SchemaMismatch):
        jobs.land_extracts(spark, folder, out)
    assert not (tmp_path / "landing").exists()


def test_daily_refresh_publishes_six_reports(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "reports")
    paths = jobs.refresh_reports(ReportInputs(spark, folder), out)
    assert sorted(paths) == sorted(jobs.REPORTS)
    published = sinks.read_published(spark, out, "campaign_data")
    assert published.count() == queries.campaign_data(spark, folder).count()
    # A second run publishes a new version with the same rows.
    jobs.refresh_reports(ReportInputs(spark, folder), out)
    assert sinks.current_version_path(spark, out, "campaign_data") != paths["campaign_data"]
    assert sinks.read_published(spark, out, "campaign_data").count() == published.count()


def test_enrichment_patch_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "reports")
    jobs.refresh_reports(ReportInputs(spark, folder), out)
    before = {name: sinks.read_published(spark, out, name).collect()
              for name in ("campaigns_assets_count", "assets_performance")}
    inputs = ReportInputs(spark, folder)
    jobs.enrich_published_reports(spark, inputs, out)
    jobs.enrich_published_reports(spark, inputs, out)
    for name, rows in before.items():
        after = sinks.read_published(spark, out, name).collect()
        assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, map(tuple, after)))


def test_insight_rows_name_the_ranked_accounts(spark, tmp_path):
    folder = data_dir("sf0.01")
    batch = jobs.insight_generation_run(spark, folder).collect()
    assert sorted(r["table"] for r in batch) == ["campaign_data", "campaigns_assets_count"]
    ranked = queries.rank_accounts(spark, folder).collect()
    for row in batch:
        assert 0 < len(row["insights"]) <= 400 and 0 < len(row["headline"]) < 50
        for r in ranked:
            if r["audit"] == row["table"]:
                assert str(r["account_id"]) in row["insights"]


def test_insights_append_twice_keeps_both(spark, tmp_path):
    from datetime import date

    path = str(tmp_path / "insights")
    batch = spark.createDataFrame([("campaign_data", "summary", "headline", None)],
                                  "table string, insights string, headline string, date date")
    sinks.append_insights(batch, path, date(2027, 1, 1))
    sinks.append_insights(batch, path, date(2027, 1, 1))
    assert spark.read.parquet(path).count() == 2


def test_rate_refresh_keeps_previous_snapshot_when_nothing_parses(spark, tmp_path):
    from datetime import datetime

    from rawdata import rate_payload

    out = str(tmp_path / "rates")
    good = write_tables({"fetched_payloads": [rate_payload({"eur": 0.5})]})
    payloads = spark.read.parquet(f"{good}/fetched_payloads.parquet")
    assert jobs.refresh_exchange_rates(spark, payloads, out).count() == 1
    bad = write_tables({"fetched_payloads": [
        {"source": "exchange_rates", "request_key": "usd", "fetched_at": datetime(2027, 1, 1),
         "http_status": 200, "body": "<html>not json</html>"}]})
    payloads = spark.read.parquet(f"{bad}/fetched_payloads.parquet")
    assert [r["target_currency"] for r in jobs.refresh_exchange_rates(spark, payloads, out).collect()] == ["EUR"]


def _exact_stream_counts(folder, files="change_event.parquet/*.parquet"):
    con = duckdb.connect()
    return sorted(con.execute(f"""
        SELECT account_id, campaign_id, CAST(date AS DATE), count(*) FROM (
          SELECT DISTINCT * FROM read_parquet('{folder}/{files}')
          WHERE resource_change_operation = 'UPDATE' AND advertising_channel_type = 'DEMAND_GEN'
            AND campaign_status = 'ENABLED') GROUP BY ALL""").fetchall())


def test_stream_counts_survive_restart_and_cross_batch_repeats(spark, tmp_path):
    src = pq.read_table(f"{data_dir('sf0.01')}/change_event.parquet")
    landing = tmp_path / "landing" / "change_event.parquet"
    landing.mkdir(parents=True)
    n = src.num_rows
    # Arrivals out of order, with a batch that repeats rows of an earlier one.
    chunks = [src.slice(n // 2, n - n // 2), src.slice(0, n // 3), src.slice(n // 3, n // 2 - n // 3),
              src.slice(0, n // 4)]
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, landing / f"part-{i}.parquet")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    root = str(tmp_path / "landing")
    stream_jobs.change_event_stream_counts(spark, root, out, ck, files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, landing / f"part-{i}.parquet")
    result = stream_jobs.change_event_stream_counts(spark, root, out, ck, files_per_trigger=1)
    got = sorted(tuple(r) for r in result.select("account_id", "campaign_id", "change_date",
                                                 "change_count").collect())
    assert got == _exact_stream_counts(str(tmp_path / "landing"))


@pytest.mark.parametrize("own_folders", [False, True])
def test_stream_counts_follow_a_rewritten_file(spark, tmp_path, own_folders):
    src = pq.read_table(f"{data_dir('sf0.01')}/change_event.parquet")
    places = [str(tmp_path / "out"), str(tmp_path / "ck")] if own_folders else []
    (tmp_path / "landing").mkdir()
    for rows in (src.slice(0, src.num_rows // 3), src.slice(src.num_rows // 4)):
        pq.write_table(rows, tmp_path / "landing" / "change_event.parquet")
        for _ in range(2):  # the second call has nothing new to read
            result = stream_jobs.change_event_stream_counts(spark, str(tmp_path / "landing"), *places)
            got = sorted(tuple(r) for r in result.select("account_id", "campaign_id", "change_date",
                                                         "change_count").collect())
            assert got == _exact_stream_counts(str(tmp_path / "landing"), "change_event.parquet")


def test_approx_distinct_videos_within_tolerance(spark):
    folder = data_dir("sf0.01")
    approx = {r["account_id"]: r["distinct_videos"]
              for r in queries.approx_distinct_videos_per_account(spark, folder).collect()}
    exact = {r["account_id"]: r["n"] for r in queries.video_reference_ratios(spark, folder)
             .filter(F.col("video_id").isNotNull()).groupBy("account_id")
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.1 * n


def test_approx_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    values = defaultdict(list)
    for r in queries.extract_campaign_settings(spark, folder).select("account_id", "cost").collect():
        values[r["account_id"]].append(r["cost"] / 1e6)
    for r in queries.approx_daily_cost_quantiles(spark, folder).collect():
        vs = sorted(values[r["account_id"]])
        assert r["days"] == len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(vs))
            slack = max(1, round(0.01 * len(vs)))
            ok = [vs[i - 1] for i in range(max(1, target - slack), min(len(vs), target + slack) + 1)]
            assert got in ok or abs(got - vs[target - 1]) <= 0.05 * abs(vs[target - 1])


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_asset = defaultdict(set)
    for account, asset in pairs:
        by_asset[asset].add(account)
    shared = defaultdict(set)
    for asset, accounts in by_asset.items():
        if len(accounts) > 1:
            first = min(accounts)
            for a in accounts:
                parent[find(a)] = find(first)
                shared[a].add(asset)
    groups = defaultdict(set)
    for a in shared:
        groups[find(a)].add(a)
    out = {}
    for members in groups.values():
        for a in members:
            out[a] = (min(members), len(members), len(shared[a]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_account_groups_match_union_find(spark, scale):
    folder = data_dir(scale)
    pairs = [(r["account_id"], r["asset_id"])
             for r in spark.read.parquet(f"{folder}/asset.parquet").collect()]
    expected = _components(pairs)
    got = {r["account_id"]: (r["group_id"], r["group_size"], r["shared_assets"])
           for r in queries.shared_asset_account_groups(spark, folder).collect()}
    assert got == expected


def test_account_groups_follow_chains(spark):
    # Made-up library: 1-2 share asset 7, 2-3 share asset 8, 4 shares nothing.
    rows = [{"account_id": a, "asset_id": s, "asset_type": "IMAGE", "asset_name": "x"}
            for a, s in [(1, 7), (2, 7), (2, 8), (3, 8), (4, 9), (4, 9)]]
    folder = write_tables({"asset": rows})
    got = sorted(tuple(r) for r in queries.shared_asset_account_groups(spark, folder).collect())
    assert got == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]


def test_capped_change_log_matches_brute_force(spark):
    from campaignlens.operators.extract import cap_change_events

    folder = data_dir("sf0.01")
    changes = ReportInputs(spark, folder).changes
    got = sorted(tuple(r) for r in cap_change_events(changes, n=3).collect())
    everything = sorted(((r["account_id"], r["date"], r["campaign_id"]) for r in changes.collect()),
                        key=lambda t: (t[0], -t[1].timestamp(), t[2]))
    expected, seen = [], defaultdict(int)
    for account, when, campaign in everything:
        seen[account] += 1
        if seen[account] <= 3:
            expected.append((account, seen[account], when, campaign))
    assert got == sorted(expected)


def _fake_fetch(keys):
    import json

    import pandas as pd

    # Made-up API answers for the test: every video is 500 x 281.
    bodies = [json.dumps({"items": [{"player": {"embedWidth": "500", "embedHeight": "281"}}]})
              for _ in keys]
    return pd.DataFrame({"request_key": keys, "http_status": 200, "body": bodies})


def test_enrichment_fetches_only_missing_videos_once(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    # The fetch function lives in this test module, which Python workers
    # cannot import; ship it by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    folder = data_dir("sf0.01")
    log = str(tmp_path / "responses")
    pending = queries.pending_video_lookups(spark, folder).count()
    assert pending > 0
    jobs.video_enrichment_run(spark, folder, fetch=_fake_fetch, response_log=log).collect()
    assert spark.read.parquet(log).count() == pending
    jobs.video_enrichment_run(spark, folder, fetch=_fake_fetch, response_log=log).collect()
    assert spark.read.parquet(log).count() == pending


def test_asset_stream_totals_survive_restart(spark, tmp_path):
    src = pq.read_table(f"{data_dir('sf0.01')}/adgroupad_asset_view.parquet")
    landing = tmp_path / "landing" / "adgroupad_asset_view.parquet"
    landing.mkdir(parents=True)
    n = src.num_rows
    # Later arrivals overlap earlier ones, so repeats cross batches and restarts.
    chunks = [src.slice(n // 3, n), src.slice(0, n // 2), src.slice(n // 4, n // 4)]
    out, ck, root = str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "landing")
    pq.write_table(chunks[0], landing / "part-0.parquet")
    stream_jobs.asset_metrics_stream_totals(spark, root, out, ck, files_per_trigger=1)
    for i, chunk in enumerate(chunks[1:], start=1):
        pq.write_table(chunk, landing / f"part-{i}.parquet")
    result = stream_jobs.asset_metrics_stream_totals(spark, root, out, ck, files_per_trigger=1)
    expected = duckdb.connect().execute(f"""
        SELECT account_id, date, sum(impressions), sum(clicks), count(*) FROM (
          SELECT DISTINCT * FROM read_parquet('{landing}/*.parquet')
          WHERE advertising_channel_type = 'DEMAND_GEN') GROUP BY ALL""").fetchall()
    got = sorted(tuple(r) for r in result.select("account_id", "date", "impressions", "clicks",
                                                 "rows").collect())
    assert got == sorted(expected)
