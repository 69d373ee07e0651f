"""Fetch jobs, published reports and backfills, against SQL over the same tables.

Replies of the services are made up, by the tables or by these tests."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from campaignlens.plans import jobs, queries
from campaignlens.plans.inputs import ReportInputs
from campaignlens.plans.oracles import oracle_sql_texts
from campaignlens.sources.landing import SchemaMismatch
from campaignlens.sources.requests import RequestLog, recorded_service
from campaignlens.sources.schemas import RAW_SCHEMAS, SERVICE_REPLIES_SCHEMA
from compare import differences, duck
from conftest import data_dir
from rawdata import assets, write_tables

SQL = oracle_sql_texts()
SIZE = '{"items":[{"player":{"embedWidth":"480","embedHeight":"%s"}}]}'


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tmp_path):
    """A link to a data set under a name of its own, so that each test has its own log."""
    (tmp_path / "landed").symlink_to(data_dir(request.param))
    return str(tmp_path / "landed")


def with_replies(folder, source, keys):
    """DuckDB over ``folder``, with the replies to ``keys`` among the stored responses."""
    con = duck(folder)
    con.execute("CREATE TABLE keys AS SELECT unnest(?::VARCHAR[]) AS k", [keys])
    con.execute(f"""CREATE OR REPLACE VIEW fetched_payloads AS
        SELECT source, request_key, fetched_at, http_status, body FROM read_parquet('{folder}/fetched_payloads.parquet')
        UNION ALL SELECT source, request_key, TIMESTAMP '2099-01-01', http_status, body
        FROM read_parquet('{folder}/service_replies.parquet')
        WHERE source = '{source}' AND request_key IN (SELECT k FROM keys)""")
    return con


def test_stopped_fetch_asks_for_the_rest(spark, folder):
    pending = {r[0] for r in queries.pending_video_lookups(spark, folder).select("video_id").collect()}
    asked = []

    def unsteady(keys):
        found = [r[0] for r in keys.collect()]
        if len(asked) == 2:
            raise ConnectionError("made up: the service is gone")
        asked.append(set(found))
        return spark.createDataFrame([(k, 200, SIZE % 480) for k in found],
                                     "request_key string, http_status int, body string")

    with pytest.raises(ConnectionError):
        jobs.video_fetch_refresh(spark, folder, service=unsteady, batch=len(pending) // 5 + 1)
    before = set.union(*asked)
    assert {r["request_key"] for r in RequestLog.beside(spark, folder).read().collect()} == before
    asked = [None] * 3
    jobs.video_fetch_refresh(spark, folder, service=unsteady, batch=len(pending) // 5 + 1)
    rest = set.union(*asked[3:])
    assert before and not rest & before and rest | before == pending


def test_fetched_rates_become_the_snapshot(spark, folder):
    expected = with_replies(folder, "exchange_rates", ["usd"]).execute(SQL["exchange_rate_refresh"]).fetchall()
    rates = jobs.exchange_rate_fetch(spark, folder)
    assert not differences(rates.collect(), expected)
    kept = sorted(map(tuple, rates.collect()))

    def answer(status, body):
        rows = [("usd", "exchange_rates", status, body)] if status else []
        return recorded_service(spark.createDataFrame(rows, SERVICE_REPLIES_SCHEMA), "exchange_rates")

    good = '{"date":"2027-02-01","usd":{"eur":0.5}}'
    for status, body in [(500, good), (200, "[]"), (200, good[:-1]), (200, '{"usd":3}'), (None, None)]:
        again = jobs.exchange_rate_fetch(spark, folder, answer(status, body))
        assert sorted(map(tuple, again.collect())) == kept
    assert RequestLog.beside(spark, folder).read().count() == 5
    new = jobs.exchange_rate_fetch(spark, folder, answer(200, good)).collect()
    assert [tuple(r) for r in new] == [("USD", "EUR", 0.5, date(2027, 2, 1))]


@pytest.mark.parametrize("name", jobs.REPORTS)
def test_published_report_equals_its_query(spark, name):
    folder = data_dir("sf0.01")
    returned = getattr(jobs, f"publish_{name}")(spark, folder)
    published = jobs.sinks.read_published(spark, jobs._reports_root(spark), name)
    plain = getattr(queries, name)(spark, folder)
    assert returned.columns == plain.columns
    assert not differences(returned.collect(), plain.collect())
    assert not differences(published.collect(), returned.collect())


def test_one_bad_part_file_fails_the_landing(spark, tmp_path):
    folder = write_tables({})
    table = pq.read_table(f"{folder}/change_event.parquet")
    parts = tmp_path / "exports" / "change_event.parquet"
    parts.mkdir(parents=True)
    for i in range(4):  # made-up damage: one part lacks a column
        pq.write_table(table.drop_columns(["campaign_status"]) if i == 2 else table, parts / f"part-{i}.parquet")
    for other in set(RAW_SCHEMAS) - {"change_event"}:
        (tmp_path / "exports" / f"{other}.parquet").symlink_to(f"{folder}/{other}.parquet")
    with pytest.raises(SchemaMismatch, match="part-2.*campaign_status"):
        jobs.land_extracts(spark, str(tmp_path / "exports"), str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def test_json_without_a_size_is_not_a_bad_body(spark):
    bodies = {"null": "bad_size", "[]": "bad_size", "12": "bad_size", '"x"': "bad_size", "{}": "bad_size",
              '{"items":[]}': "no_item", "": "bad_body", '{"items"': "bad_body", "{} {}": "bad_body",
              "1,2": "bad_body", SIZE % 0: "bad_size", SIZE % 9: None}
    folder = write_tables({"fetched_payloads": [
        {"source": "video", "request_key": body, "fetched_at": datetime(2026, 12, 1), "http_status": 200,
         "body": body} for body in bodies]})
    found = {r["video_id"]: r["reason"] for r in queries.failed_video_lookups(spark, folder).collect()}
    assert found == {body: reason for body, reason in bodies.items() if reason}


def test_exactly_half_the_rate_is_not_listed(spark):
    # Made-up campaign: asset 1 has half the rate of asset 2, asset 3 less, asset 4 too few impressions.
    def row(asset, clicks, impressions, name=None):
        return {"date": date(2026, 12, 1), "account_id": 1, "campaign_id": 2, "asset_id": asset, "cost": 5_000_000,
                "clicks": clicks, "impressions": impressions, "advertising_channel_type": "DEMAND_GEN",
                "asset_type_inferred": name or f"customers/1/adGroupAdAssetViews/7~8~{asset}~LOGO"}

    ad = {"account_id": 1, "campaign_id": 2, "ag_id": 7, "aga_id": 8, "ad_status": "ENABLED",
          "campaign_status": "ENABLED", "advertising_channel_type": "DEMAND_GEN", "dvra_videos": assets(1)}

    def listed(*rows):
        folder = write_tables({"adgroupad_asset_view": list(rows), "ad_group_ad": [ad, ad]})
        return [tuple(r) for r in queries.asset_refresh_list(spark, folder).collect()]

    assert listed(row(1, 10, 1000), row(2, 20, 1000), row(2, 20, 1000)) == []
    assert listed(row(1, 9, 1000), row(2, 20, 1000), row(4, 0, 999, "LOGO")) == [
        (1, 2, "LOGO", 1, 1, 1000, 9, 5.0, 0.009, 0.02)]
    assert listed(row(1, 9, 1000), row(2, 20, 999)) == []


def test_edit_periods_overlap_and_leave_out_the_edit_day(spark):
    # Made-up campaign with a cost of 1 on its first day, 2 on the second and so on; edits on days 9 and 11.
    common = {"account_id": 1, "campaign_id": 2, "advertising_channel_type": "DEMAND_GEN", "campaign_status": "ENABLED"}
    days = [{**common, "date": date(2026, 12, d), "cost": d * 1_000_000, "conversions": 1.0} for d in range(1, 16)]
    edits = [{**common, "date": datetime(2026, 12, d, hour), "resource_change_operation": "UPDATE"}
             for d, hour in [(9, 1), (9, 23), (11, 0), (30, 5)]]
    folder = write_tables({"campaign_settings": days + days[:3], "change_event": edits + edits[:1]})
    found = {r["edit_date"].day: tuple(r)[3:] for r in queries.edit_impact(spark, folder).collect()}
    assert found == {9: (2, 7, 6, 35.0, 75.0, 7.0, 6.0, 12.5 / 5), 11: (1, 7, 4, 49.0, 54.0, 7.0, 4.0, 13.5 / 7),
                     30: (1, 0, 0, 0.0, 0.0, 0.0, 0.0, None)}


def test_window_is_a_parameter_of_every_extract(spark):
    folder = data_dir("sf0.01")
    inputs = ReportInputs(spark, folder, window=(40, 20))
    for extract in (inputs.settings, inputs.audience, inputs.asset_metrics, inputs.conversions):
        days = {r["date"] for r in extract.select("date").distinct().collect()}
        assert days and date(2026, 11, 22) <= min(days) and max(days) <= date(2026, 12, 12)
