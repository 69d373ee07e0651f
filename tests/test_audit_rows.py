"""Audits and analyses on made-up accounts, with rows worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from campaignlens.operators import performance
from campaignlens.plans import queries
from campaignlens.plans.inputs import ReportInputs
from rawdata import DAY, account, ad, assets, rate_payload, setting, video_payload, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_budget_audit_scores_the_latest_day_alone(spark):
    early, late = date(2026, 11, 1), date(2026, 12, 31)
    folder = write_tables({
        "ads_account": [account(), account(account_id=2, currency_code="XXX")],
        "fetched_payloads": [rate_payload({"eur": 0.5})],
        "ad_group_criterion": [{"criterion_id": 5, "ad_group_id": 1, "account_id": 1, "criterion_type": "USER_LIST",
                                "status": "ENABLED", "user_list": "customers/1/userLists/9",
                                "user_list_type": "LOOKALIKE"}],
        "audience_metrics": [{"date": DAY, "account_id": 1, "campaign_id": 11, "ag_id": 1, "criterion_id": 5,
                              "advertising_channel_type": "DEMAND_GEN", "campaign_status": "ENABLED"}],
        "campaign_settings": [
            setting(date=early, budget_amount=10_000_000), setting(date=late, budget_amount=50_000_000),
            setting(campaign_id=11, date=early, budget_amount=90_000_000),
            setting(campaign_id=11, date=late, budget_amount=49_999_999),
            setting(campaign_id=12, date=early, budget_amount=90_000_000), setting(campaign_id=12, date=late),
            setting(account_id=2, campaign_id=20, date=late, budget_amount=900_000_000)]})
    assert rows(queries.bid_budget_audit(spark, folder)) == [
        (1, 10, late, 100.0, True, False), (1, 11, late, 99.999998, False, True), (1, 12, late, None, None, False),
        (2, 20, late, None, None, False)]
    assert rows(queries.missing_rate_accounts(spark, folder)) == [(2, "XXX", "no_rate", 2.0)]


def test_reasons_of_missing_rates(spark):
    folder = write_tables({
        "ads_account": [account(), account(account_id=2, currency_code="JPY"), account(account_id=3, currency_code="GBP")],
        "fetched_payloads": [rate_payload({"eur": 0.5, "jpy": 0})],
        "campaign_settings": [setting(account_id=a, campaign_id=a) for a in (1, 2, 3, 4)]})
    assert rows(queries.missing_rate_accounts(spark, folder)) == [
        (2, "JPY", "zero_rate", 2.0), (3, "GBP", "no_rate", 2.0), (4, None, "no_account", 2.0)]


def test_efficiency_without_conversions_cost_or_target(spark):
    folder = write_tables({"campaign_settings": [
        setting(conversions=3.0, cost=6_000_000, conversions_value=12.0, campaign_tcpa=4_000_000),
        setting(date=date(2026, 12, 2), conversions=1.0, cost=2_000_000, conversions_value=4.0),
        setting(campaign_id=11, conversions=0.0), setting(campaign_id=12, cost=0)]})
    assert rows(queries.campaign_efficiency(spark, folder)) == [
        (1, 10, 8.0, 4.0, 16.0, 2.0, 2.0, 0.0, 4.0, 0.5), (1, 11, 2.0, 0.0, 2.0, None, 1.0, 0.0, 0.0, None),
        (1, 12, 0.0, 1.0, 2.0, 0.0, None, 0.0, 0.0, None)]


def test_creative_audit_counts_what_is_short_of_three(spark):
    images = assets(1, 2, 3)
    folder = write_tables({
        "ocid_mapping": [{"customer_id": 1, "ocid": "x"}], "campaign_settings": [setting()],
        "asset": [{"account_id": 1, "asset_id": 7, "asset_type": "YOUTUBE_VIDEO", "video_id": "v"}],
        "fetched_payloads": [video_payload("v", 9, 16)],
        "ad_group_ad": [ad(dmaa_portrait_mkt_imgs=images, dmaa_mkt_imgs=images[:2], aga_headlines=["a"] * 4),
                        ad(aga_id=101, dvra_videos=assets(7, 7), dmaa_descriptions=["a", "b"])]})
    found = queries.creative_audit(spark, folder).first().asDict()
    assert {k: v for k, v in found.items() if k.endswith("_short")} == {
        "vertical_images_short": 0, "horizontal_images_short": 1, "vertical_videos_short": 1,
        "horizontal_videos_short": 3, "descriptions_short": 1, "headlines_short": 0}
    assert found["image_plus_video"] is True and found["checks_passed"] == 3


def test_a_lost_click_fails_the_reconciliation(spark):
    folder = write_tables({
        "ocid_mapping": [{"customer_id": 1, "ocid": "x"}],
        "adgroupad_asset_view": [
            {"date": DAY, "account_id": a, "campaign_id": a, "asset_id": 5, "cost": 3_000_000, "clicks": 2,
             "impressions": 9, "asset_type_inferred": "1~2~5~LOGO", "advertising_channel_type": "DEMAND_GEN"}
            for a in (1, 2)]})
    assert rows(queries.report_click_reconciliation(spark, folder)) == [
        (1, True, 2, 2, 9, 9, 3.0, 3.0), (2, False, 2, 0, 9, 0, 3.0, 0.0)]  # account 2 has no link id
    inputs = ReportInputs(spark, folder)
    damaged = inputs.assets_performance.withColumn("clicks", F.col("clicks") - 1)
    with pytest.raises(performance.ReconciliationError):
        performance.check_reconciliation(
            performance.report_click_reconciliation(inputs.asset_metrics, damaged, inputs.links))
