"""Small hand-built cases for the rules that are easy to get wrong.

All names, ids and payloads here are made up for the tests.
"""

from datetime import date, datetime, timedelta

import pytest

from campaignlens.plans import jobs, queries
from campaignlens.sources.sinks import InvalidBatch, append_insights
from rawdata import (AS_OF, DAY, account, ad, assets, rate_payload, setting, video_payload,
                     write_tables)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_currency_conversion_and_missing_rate(spark):
    folder = write_tables({
        "campaign_settings": [setting(cost=2_000_000, campaign_tcpa=4_000_000),
                              setting(account_id=2, campaign_id=20, cost=2_000_000)],
        "ads_account": [account(), account(account_id=2, currency_code="XXX")],
        "fetched_payloads": [rate_payload({"eur": 0.5})],
    })
    out = {r["campaign_id"]: r for r in queries.campaign_data(spark, folder).collect()}
    assert out[10]["cost"] == pytest.approx(4.0)
    assert out[10]["tcpa"] == pytest.approx(4.0)
    assert out[20]["cost"] is None


def test_rate_codes_longer_than_three_are_dropped(spark):
    folder = write_tables({"fetched_payloads": [
        rate_payload({"eur": 0.5, "op": 2.0, "1inch": 3.0}),
        # A failed later fetch does not replace the snapshot.
        {"source": "exchange_rates", "request_key": "usd", "http_status": 503,
         "fetched_at": datetime(2026, 12, 2), "body": "upstream timeout"},
    ]})
    got = rows(jobs.exchange_rate_refresh(spark, folder), "target_currency", "rate")
    assert got == [("EUR", 0.5), ("OP", 2.0)]


def test_first_positive_target_and_zero_default(spark):
    folder = write_tables({"campaign_settings": [
        setting(campaign_mcv_troas=0.0, campaign_troas=None, bidding_strategy_mcv_troas=2.5,
                bidding_strategy_troas=9.0),
        setting(campaign_id=11),
    ]})
    got = rows(queries.campaign_targets(spark, folder), "campaign_id", "troas", "tcpa")
    assert got == [(10, 2.5, 0.0), (11, 0.0, 0.0)]


def test_day_without_edits_has_null_count(spark):
    day = date(2026, 12, 20)
    edit = {"account_id": 1, "campaign_id": 10, "resource_change_operation": "UPDATE",
            "change_resource_type": "CAMPAIGN", "advertising_channel_type": "DEMAND_GEN",
            "campaign_status": "ENABLED"}
    folder = write_tables({
        "campaign_settings": [setting(date=day), setting(date=day + timedelta(days=1)),
                              setting(date=date(2026, 12, 1))],
        # The 1 December edit is outside the 28-day change window.
        "change_event": [dict(edit, date=datetime(2026, 12, 20, 9)),
                         dict(edit, date=datetime(2026, 12, 1, 9))],
    })
    got = rows(queries.campaign_data(spark, folder), "date", "change_count_by_date")
    assert got == [(date(2026, 12, 1), None), (day, 1), (day + timedelta(days=1), None)]


def test_channel_labels(spark):
    folder = write_tables({
        "campaign_settings": [setting(), setting(campaign_id=11)],
        "ad_group_ad": [ad(cc_config=None, cc_strategy=None)],
    })
    got = rows(queries.campaign_data(spark, folder), "campaign_id", "selected_channels")
    assert got == [(10, "All Channels"), (11, None)]


def test_repeated_link_and_asset_rows_do_not_multiply(spark):
    view = {"date": DAY, "impressions": 10, "conversions": 1.0, "conversions_value": 1.0,
            "clicks": 3, "ctr": 0.3, "cost": 1_000_000, "campaign_id": 10,
            "campaign_name": "Spring", "asset_type_inferred": "customers/1/x/1~2~7~HEADLINE",
            "account_id": 1, "account_name": "Acme", "asset_id": 7,
            "advertising_channel_type": "DEMAND_GEN"}
    folder = write_tables({
        "adgroupad_asset_view": [view],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}, {"customer_id": 1, "ocid": "o1"}],
        "asset": [{"account_id": 1, "asset_id": 7, "asset_type": "TEXT", "asset_name": "t"}] * 2,
        "campaign_settings": [setting()] * 2,
    })
    perf = queries.assets_performance(spark, folder).collect()
    assert len(perf) == 1 and perf[0]["clicks"] == 3
    assert queries.campaign_data(spark, folder).count() == 1


def test_identical_video_lists_collapse_in_report_but_count_twice(spark):
    folder = write_tables({
        "ad_group_ad": [ad(aga_id=1, dvra_videos=assets(5)), ad(aga_id=2, dvra_videos=assets(5))],
        "asset": [{"account_id": 1, "asset_id": 5, "asset_type": "YOUTUBE_VIDEO",
                   "video_id": "vid00000005", "asset_name": "v"}],
        "fetched_payloads": [video_payload("vid00000005", 500, 500)],
        "campaign_settings": [setting()],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}],
    })
    assert queries.video_aspect_ratio(spark, folder).count() == 1
    counts = queries.campaigns_assets_count(spark, folder).collect()
    assert [r["square_video_count"] for r in counts] == [2]


def test_unknown_videos_are_portrait_or_uncounted_and_vertical(spark):
    folder = write_tables({
        "ad_group_ad": [ad(dvra_videos=assets(5, 6))],
        "asset": [{"account_id": 1, "asset_id": 5, "asset_type": "YOUTUBE_VIDEO",
                   "video_id": "vid00000005", "asset_name": "v"},
                  {"account_id": 1, "asset_id": 6, "asset_type": "YOUTUBE_VIDEO",
                   "video_id": None, "asset_name": "w"}],
        "fetched_payloads": [video_payload("vid00000005", 0, 0, items=False)],
    })
    counts = jobs.video_enrichment_run(spark, folder).collect()
    assert [(r["landscape_video_count"], r["square_video_count"], r["portrait_video_count"])
            for r in counts] == [(0, 0, 1)]
    labels = rows(queries.video_asset_labels(spark, folder), "asset_id", "label")
    assert labels == [(5, "VERTICAL VIDEO"), (6, "VERTICAL VIDEO")]


@pytest.mark.parametrize("w,h,ratio,orientation", [
    (500, 497, 1.01, "landscape"), (500, 498, 1.0, "square"), (500, 502, 1.0, "square"),
    (500, 503, 0.99, "portrait"), (201, 200, 1.0, "square"), (199, 200, 0.99, "portrait"),
    (500, 500, 1.0, "square"), (250, 500, 0.5, "portrait"), (500, 250, 2.0, "landscape"),
])
def test_ratio_rounding_band(spark, w, h, ratio, orientation):
    folder = write_tables({"fetched_payloads": [video_payload("v1", w, h)]})
    got = queries.video_ratio_ingest(spark, folder).collect()
    assert [(r["aspect_ratio"], r["orientation"]) for r in got] == [(ratio, orientation)]


def test_malformed_video_bodies(spark):
    folder = write_tables({"fetched_payloads": [
        video_payload("zero", 500, 0),
        video_payload("text", "wide", 500),
        {"source": "video", "request_key": "cut", "fetched_at": datetime(2026, 12, 1),
         "http_status": 200, "body": '{"items":[{"player":{"embedWidth":"5'},
        video_payload("gone", 500, 500, status=404),
    ]})
    got = rows(queries.video_ratio_ingest(spark, folder), "video_id", "aspect_ratio")
    assert got == [("cut", None), ("text", None), ("zero", None)]
    failed = rows(queries.failed_video_lookups(spark, folder), "video_id", "reason")
    assert failed == [("cut", "bad_body"), ("gone", "http_error"), ("text", "bad_size"),
                      ("zero", "bad_size")]


def test_landscape_images_alone_do_not_make_image_plus_video(spark):
    folder = write_tables({
        "ad_group_ad": [ad(dmaa_mkt_imgs=assets(1, 2), dvra_videos=assets(5))],
        "asset": [{"account_id": 1, "asset_id": 5, "asset_type": "YOUTUBE_VIDEO",
                   "video_id": "v5", "asset_name": "v"}],
        "fetched_payloads": [video_payload("v5", 500, 281)],
        "campaign_settings": [setting(shopping_merchant_id=7, shopping_disable_product_feed=None)],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}],
    })
    out = queries.campaigns_assets_count(spark, folder).collect()
    assert [(r["has_image_plus_video"], r["has_product_feed"], r["landscape_video_count"])
            for r in out] == [("NO", "NO", 1)]


def _conversion(day, action, category="PURCHASE", name=None):
    return {"date": day, "account_id": 1, "campaign_id": 10,
            "conversion_action_category": category, "conversion_action_name": name or f"a{action}",
            "conversion_action": f"customers/1/conversionActions/{action}",
            "number_of_conversions": 1.0, "advertising_channel_type": "DEMAND_GEN",
            "campaign_status": "ENABLED"}


def test_latest_day_actions_and_defaults(spark):
    folder = write_tables({
        "campaign_settings": [setting(), setting(account_id=2, campaign_id=20, account_name="B")],
        "campaign_conversion_action_category": [
            _conversion(DAY, 1), _conversion(DAY, 2, "LEAD"), _conversion(DAY - timedelta(days=3), 3)],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}, {"customer_id": 2, "ocid": "o2"}],
        "ads_account": [account(), account(account_id=2, ecl_enabled=None)],
        "conversion_action": [{"account_id": 2, "conversion_action_id": 99,
                               "conversion_action_name": "x", "attribution_model": "DATA_DRIVEN",
                               "status": "ENABLED"}],
    })
    got = rows(queries.account_conversion_action(spark, folder), "account_id", "ca_name_count",
               "ca_category_list", "ecl_status", "dda_conversion_action_status")
    assert got == [(1, "2", "LEAD, PURCHASE", "ENABLED", "DISABLED"),
                   (2, "0", "--", "DISABLED", "DISABLED")]


def test_audience_rows_fan_out_is_undone(spark):
    aud = {"date": DAY, "campaign_id": 10, "account_id": 1, "ag_id": 1000, "impressions": 10,
           "clicks": 1, "cost": 1_000_000, "conversions": 1.0, "conversions_value": 2.0,
           "vt_conversions": 0, "roas": 2.0, "criterion_id": 5, "audience_type": "INTEREST",
           "audience_name": "Cooks", "advertising_channel_type": "DEMAND_GEN",
           "campaign_status": "ENABLED"}
    folder = write_tables({
        "audience_metrics": [aud, dict(aud, ag_id=1001)],
        "ad_group_ad": [ad(aga_id=i) for i in range(3)] + [ad(aga_id=9, ag_id=1001)],
        "campaign_settings": [setting(date=DAY - timedelta(days=d)) for d in range(5)],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}],
    })
    out = queries.audience_performance(spark, folder).collect()
    assert [(r["impressions"], r["cost"]) for r in out] == [(10, 1.0)]


def test_field_type_and_labels(spark):
    base = {"date": DAY, "impressions": 10, "conversions": 1.0, "conversions_value": 1.0,
            "clicks": 1, "ctr": 0.1, "cost": 1_000_000, "campaign_id": 10,
            "campaign_name": "Spring", "account_id": 1, "account_name": "Acme",
            "advertising_channel_type": "DEMAND_GEN"}
    folder = write_tables({
        "adgroupad_asset_view": [
            dict(base, asset_id=1, asset_type_inferred="a/1~2~HEADLINE"),
            dict(base, asset_id=2, asset_type_inferred="HEADLINE"),
            dict(base, asset_id=3, asset_type_inferred="a/1~2~SQUARE_MARKETING_IMAGE"),
            dict(base, asset_id=4, asset_type_inferred="a/1~2~YOUTUBE_VIDEO")],
        "asset": [{"account_id": 1, "asset_id": 4, "asset_type": "YOUTUBE_VIDEO",
                   "video_id": "v4", "asset_name": "v"}],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}],
    })
    got = rows(queries.assets_performance(spark, folder), "asset_id", "asset_type_inferred",
               "image_url")
    assert got == [(1, "HEADLINE", None), (2, "", None), (3, "SQUARE IMAGE", None),
                   (4, "YOUTUBE_VIDEO", "http://i3.ytimg.com/vi/v4/hqdefault.jpg")]


def test_insight_batch_with_empty_field_writes_nothing(spark, tmp_path):
    batch = spark.createDataFrame(
        [("campaign_data", "fine", "ok", date(2027, 1, 1)),
         ("campaigns_assets_count", "fine", "", date(2027, 1, 1))],
        "table string, insights string, headline string, date date")
    with pytest.raises(InvalidBatch):
        append_insights(batch, str(tmp_path / "insights"))
    assert not (tmp_path / "insights").exists()


def test_demo_masking(spark):
    folder = write_tables({"campaign_settings": [
        setting(account_name="Acme", campaign_name="Spring sale"),
        setting(campaign_id=11, account_name="A", campaign_name="Z"),
        setting(campaign_id=12, account_name=None, campaign_name="Kept")]})
    got = rows(queries.demo_name_masking(spark, folder), "campaign_id", "account_name",
               "campaign_name")
    assert got == [(10, "Acxxxxxe", "Spyyyyyyyyyyye"), (11, "AxxxxxA", "ZyyyyyyyyyyyZ"),
                   (12, None, "Kept")]


def test_bid_budget_export_merges_same_named_campaigns(spark):
    folder = write_tables({
        "campaign_settings": [setting(), setting(campaign_id=11)],
        "ads_account": [account()],
        "fetched_payloads": [rate_payload({"eur": 1.0})],
    })
    out = queries.campaign_data(spark, folder)
    from campaignlens.operators.audit import bid_budget_rollup
    assert bid_budget_rollup(out).count() == 1


@pytest.mark.parametrize("before,new,flagged", [(49.0, 116.0, True), (50.0, 116.0, False),
                                                (49.0, 115.0, False)])
def test_learning_period_rule(spark, before, new, flagged):
    day0 = DAY - timedelta(days=5)
    folder = write_tables({"campaign_settings": [
        setting(date=day0, campaign_troas=100.0, conversions=before),
        setting(date=day0 + timedelta(days=1), campaign_troas=new, conversions=0.0)]})
    out = queries.learning_period_bid_changes(spark, folder).collect()
    assert (len(out) == 1) == flagged


def test_quality_report_lists_zero_checks(spark):
    folder = write_tables({"campaign_settings": [setting(), setting()]})
    got = {(r["table_name"], r["check_name"]): r["bad_rows"]
           for r in queries.raw_quality_report(spark, folder).collect()}
    assert got[("campaign_settings", "exact_repeat")] == 1
    assert got[("campaign_settings", "other_channel")] == 0
    assert got[("ads_account", "exact_repeat")] == 0
    assert ("fetched_payloads", "failed_fetch") in got


def test_window_bounds_are_inclusive(spark):
    folder = write_tables({"campaign_settings": [
        setting(date=AS_OF - timedelta(days=90)), setting(date=AS_OF - timedelta(days=1), campaign_id=11),
        setting(date=AS_OF, campaign_id=12), setting(date=AS_OF - timedelta(days=91), campaign_id=13)]})
    got = rows(queries.extract_campaign_settings(spark, folder), "campaign_id")
    assert got == [(10,), (11,)]


def test_huge_and_bad_values_do_not_fail_the_job(spark):
    from rawdata import rate_payload

    folder = write_tables({"fetched_payloads": [
        video_payload("big", 10**17, 10**17 - 1),
        rate_payload({"eur": 0.5}, day="not a date"),
    ]})
    got = [(r["video_id"], r["aspect_ratio"]) for r in queries.video_ratio_ingest(spark, folder).collect()]
    assert got == [("big", 1.0)]
    assert [r["date"] for r in jobs.exchange_rate_refresh(spark, folder).collect()] == [None]


def test_scoping_to_eligible_accounts(spark):
    from campaignlens.plans.inputs import ReportInputs

    folder = write_tables({
        "campaign_settings": [setting(), setting(account_id=2, campaign_id=20,
                                                 campaign_status="PAUSED")],
        "ocid_mapping": [{"customer_id": 1, "ocid": "o1"}, {"customer_id": 2, "ocid": "o2"}],
    })
    scoped = ReportInputs(spark, folder, eligible_only=True)
    assert rows(scoped.settings, "account_id") == [(1,)]
    assert rows(scoped.links, "account_id") == [(1,)]
    assert rows(ReportInputs(spark, folder).settings, "account_id") == [(1,), (2,)]
