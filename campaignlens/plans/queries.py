"""Named queries over a folder of landed exports.

Each function takes a session and the folder holding the exports (one
Parquet file per table) and returns a lazy DataFrame; report-building
parameters keep their documented defaults.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from campaignlens import DEFAULT_AS_OF
from campaignlens.operators import (advice, audit, campaigns, creatives, extract, graph, measurement,
                                    performance, quality, spend)
from campaignlens.plans.inputs import ReportInputs
from campaignlens.session import checkpoint_root
from campaignlens.sources import payloads


_COST = ["account_id", "cost"]
_TARGETS = ["account_id", "bidding_strategy", "bidding_strategy_mcv_troas", "bidding_strategy_troas",
            "campaign_mcv_troas", "campaign_troas", "bidding_strategy_mc_tcpa",
            "bidding_strategy_tcpa", "campaign_mc_tcpa", "campaign_tcpa"]


def _inputs(spark: SparkSession, root: str, as_of: date) -> ReportInputs:
    return ReportInputs(spark, root, as_of)


def _videos(spark: SparkSession, root: str) -> ReportInputs:
    """Inputs of queries that use nothing of the ads but their video lists."""
    return _inputs(spark, root, DEFAULT_AS_OF).narrow(
        ads=["account_id", "campaign_id", "dvra_videos"])


# Extracts -----------------------------------------------------------------

def extract_campaign_settings(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily channel campaign rows of the 90-day window, any status, repeats removed."""
    return _inputs(spark, root, as_of).settings


def extract_ads(spark, root) -> DataFrame:
    """Enabled ads of enabled channel campaigns, asset lists as resource names."""
    return _inputs(spark, root, DEFAULT_AS_OF).ads


def extract_audience_metrics(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily audience rows of enabled channel campaigns in the window."""
    return _inputs(spark, root, as_of).audience


def extract_asset_metrics(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Positive-cost daily ad-asset rows of the channel in the window."""
    return _inputs(spark, root, as_of).asset_metrics


def extract_conversion_categories(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily conversions per action of enabled campaigns, DEFAULT and NULL categories dropped."""
    return _inputs(spark, root, as_of).conversions


def extract_change_events(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Update edits on enabled channel campaigns in the 28 days up to ``as_of``."""
    return _inputs(spark, root, as_of).changes


def extract_lookalike_criteria(spark, root) -> DataFrame:
    """Enabled lookalike user-list criteria with their list id."""
    return _inputs(spark, root, DEFAULT_AS_OF).lookalikes


def extract_video_assets(spark, root) -> DataFrame:
    """Video assets of each account with their video ids."""
    return _inputs(spark, root, DEFAULT_AS_OF).video_assets


def extract_dda_actions(spark, root) -> DataFrame:
    """Enabled conversion actions with data-driven attribution."""
    return _inputs(spark, root, DEFAULT_AS_OF).dda


def extract_customers(spark, root) -> DataFrame:
    """Account names, currencies and enhanced-conversions flags."""
    return _inputs(spark, root, DEFAULT_AS_OF).customers


def account_link_ids(spark, root) -> DataFrame:
    """One dashboard link id per mapped account."""
    return _inputs(spark, root, DEFAULT_AS_OF).links


def account_discovery(spark, root) -> DataFrame:
    """Accounts with at least one enabled channel campaign: the accounts to extract."""
    return extract.eligible_accounts(_inputs(spark, root, DEFAULT_AS_OF).raw["campaign_settings"])


def capped_change_log(spark, root, as_of=DEFAULT_AS_OF, n: int = 10000) -> DataFrame:
    """The newest ``n`` update edits of each account, ranked."""
    return extract.cap_change_events(_inputs(spark, root, as_of).changes, n)


# Payloads -----------------------------------------------------------------

def exchange_rate_history(spark, root) -> DataFrame:
    """Every successful monthly USD rate snapshot as rows."""
    return _inputs(spark, root, DEFAULT_AS_OF).rate_history


def video_ratio_ingest(spark, root) -> DataFrame:
    """One aspect ratio and orientation per video id from stored responses."""
    return _inputs(spark, root, DEFAULT_AS_OF).ratios


def failed_video_lookups(spark, root) -> DataFrame:
    """Videos whose latest stored lookup failed or gave no usable size."""
    return payloads.failed_video_lookups(_inputs(spark, root, DEFAULT_AS_OF).raw["fetched_payloads"])


# Campaigns and spend --------------------------------------------------------

def campaign_data(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The campaign × day report: USD spend and budget, targets, edits, channels, flags, link id."""
    return _inputs(spark, root, as_of).campaign_data


def daily_bid_targets(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resolved tROAS and tCPA of every campaign day."""
    return _inputs(spark, root, as_of).narrow(_TARGETS).daily_targets


def campaign_targets(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One tROAS and one tCPA per campaign over the window."""
    return _inputs(spark, root, as_of).narrow(_TARGETS).targets


def campaign_channel_coverage(spark, root) -> DataFrame:
    """Channel coverage label per campaign with enabled ads."""
    return campaigns.campaign_channel_coverage(_inputs(spark, root, DEFAULT_AS_OF).narrow(
        ads=["account_id", "campaign_id", "cc_config", "cc_strategy"]).ads)


def daily_change_counts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Update edits per account, campaign and calendar day."""
    return campaigns.daily_change_counts(_inputs(spark, root, as_of).changes)


def edit_impact(spark, root, as_of=DEFAULT_AS_OF, span: int = 7) -> DataFrame:
    """Cost and conversions of a campaign in the ``span`` days before and after each day of edits."""
    i = _inputs(spark, root, as_of).narrow([*_COST, "conversions"])
    return campaigns.edit_impact(i.changes, i.settings, span)


def lookalike_campaigns(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Campaigns that served an enabled lookalike audience."""
    i = _inputs(spark, root, as_of).narrow(audience=["campaign_id"])
    return campaigns.lookalike_campaigns(i.audience, i.lookalikes)


def account_daily_spend_usd(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily spend and budget per account in USD at the current rate."""
    i = _inputs(spark, root, as_of).narrow([*_COST, "budget_amount"])
    return spend.account_daily_spend_usd(i.settings, i.customers, i.rates)


def budget_limited_share(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign: days limited by budget and budget utilisation."""
    return spend.budget_limited_share(_inputs(spark, root, as_of).narrow(
        [*_COST, "budget_amount", "bidding_strategy_system_status"]).settings)


def spend_at_month_rate(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily campaign cost in USD at the snapshot in force on that day."""
    i = _inputs(spark, root, as_of).narrow(_COST)
    return spend.spend_at_month_rate(i.settings, i.customers, i.rate_history,
                                     as_of - timedelta(days=90), as_of)


def campaign_efficiency(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per campaign: realised CPA and ROAS next to the bid targets."""
    i = _inputs(spark, root, as_of).narrow(
        [*_TARGETS, "cost", "conversions", "conversions_value"])
    return spend.campaign_efficiency(i.settings, i.targets)


def weekly_cost_change(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly campaign cost against the previous calendar week."""
    return spend.weekly_cost_change(_inputs(spark, root, as_of).narrow(_COST).settings)


def unmapped_account_activity(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts with spend in the window but no dashboard link id."""
    i = _inputs(spark, root, as_of).narrow(_COST)
    return spend.unmapped_account_activity(i.settings, i.raw["ocid_mapping"])


def missing_rate_accounts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts with spend whose currency has no usable rate."""
    i = _inputs(spark, root, as_of).narrow(_COST)
    return spend.missing_rate_accounts(i.settings, i.customers, i.rates)


def campaign_latest_settings(spark, root) -> DataFrame:
    # Exact repeats need no removal here: min and max_by give the same result
    # with or without them, so the full history is never shuffled whole.
    """Each campaign's settings and budget on its latest exported day."""
    raw = _inputs(spark, root, DEFAULT_AS_OF).raw["campaign_settings"]
    return spend.campaign_latest_settings(extract.in_channel(raw))


def approx_daily_cost_quantiles(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and p90 of daily campaign cost per account."""
    return spend.approx_daily_cost_quantiles(_inputs(spark, root, as_of).narrow(_COST).settings)


# Creatives ------------------------------------------------------------------

def video_references(spark, root) -> DataFrame:
    """One row per video reference of enabled ads, with its position."""
    return _videos(spark, root).references


def video_reference_ratios(spark, root) -> DataFrame:
    """Each video reference with video id, aspect ratio and orientation."""
    return _videos(spark, root).reference_ratios


def video_asset_labels(spark, root) -> DataFrame:
    """Orientation label per video asset used by enabled ads."""
    return _videos(spark, root).labels


def creative_counts(spark, root) -> DataFrame:
    """Text and image references per campaign of enabled ads."""
    return creatives.creative_counts(_inputs(spark, root, DEFAULT_AS_OF).ads)


def account_orientation_mix(spark, root) -> DataFrame:
    """Per account, video references by orientation, with shares."""
    return creatives.account_orientation_mix(_videos(spark, root).reference_ratios)


def unused_video_assets(spark, root) -> DataFrame:
    """Video assets no enabled ad of the same account references."""
    i = _videos(spark, root)
    return creatives.unused_video_assets(i.video_assets, i.references)


def shared_video_usage(spark, root) -> DataFrame:
    """How widely each video is used across accounts, campaigns and ads."""
    return creatives.shared_video_usage(_videos(spark, root).reference_ratios)


def pending_video_lookups(spark, root) -> DataFrame:
    """Referenced videos with no successful stored response yet."""
    i = _videos(spark, root)
    return creatives.pending_video_lookups(i.reference_ratios, i.raw["fetched_payloads"])


def approx_distinct_videos_per_account(spark, root) -> DataFrame:
    """Approximate distinct videos referenced per account."""
    return creatives.approx_distinct_videos_per_account(
        _videos(spark, root).reference_ratios)


def video_aspect_ratio(spark, root) -> DataFrame:
    """Video references of each campaign's distinct video lists with ratios."""
    return _inputs(spark, root, DEFAULT_AS_OF).video_aspect_ratio


def campaigns_assets_count(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Creative and video counts per linked campaign, with feed and image-plus-video flags."""
    return _inputs(spark, root, as_of).assets_count()


def shared_asset_account_groups(spark, root) -> DataFrame:
    """Groups of accounts connected through shared asset ids."""
    return graph.shared_asset_account_groups(_inputs(spark, root, DEFAULT_AS_OF).raw["asset"])


# Measurement ----------------------------------------------------------------

def latest_conversion_actions(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conversion actions on each account's latest reporting day."""
    return _inputs(spark, root, as_of).latest_actions


def conversion_action_summary(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct recent action names and their categories per account."""
    i = _inputs(spark, root, as_of)
    return measurement.conversion_action_summary(i.latest_actions, i.settings)


def dda_adoption(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Data-driven actions active on the latest day, per account."""
    i = _inputs(spark, root, as_of)
    return measurement.dda_adoption(i.latest_actions, i.dda)


def account_conversion_action(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per linked account: recent actions, categories and measurement status."""
    return _inputs(spark, root, as_of).account_conversion_action


def conversion_category_daily(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily conversions per account and conversion category."""
    return measurement.conversion_category_daily(_inputs(spark, root, as_of).narrow(conversions=[
        "account_id", "conversion_action_category", "number_of_conversions"]).conversions)


# Performance ----------------------------------------------------------------

def audience_performance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audience metrics per account, campaign, day, audience and link id."""
    return _inputs(spark, root, as_of).audience_performance


def assets_performance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Asset metrics per day with preview URL, readable label and link id."""
    return _inputs(spark, root, as_of).assets_performance


def audience_type_performance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivery, cost and conversions per account and audience type."""
    return performance.audience_type_performance(_inputs(spark, root, as_of).narrow(audience=[
        "account_id", "audience_type", "impressions", "clicks", "cost", "conversions",
        "conversions_value"]).audience)


def asset_label_performance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals and click-through rate per account and asset label."""
    return performance.asset_label_performance(_inputs(spark, root, as_of).assets_performance)


def top_assets_per_campaign(spark, root, as_of=DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` assets with most conversions per campaign."""
    i = _inputs(spark, root, as_of).narrow(asset_metrics=[
        "campaign_id", "asset_id", "account_id", "conversions", "clicks", "cost"])
    return performance.top_assets_per_campaign(i.asset_metrics, k)


def asset_refresh_list(spark, root, as_of=DEFAULT_AS_OF, min_impressions: int = 1000,
                       share: float = 0.5) -> DataFrame:
    """Assets of running ads that draw far fewer clicks than their campaign's others of the same kind."""
    i = _inputs(spark, root, as_of).narrow(ads=[], asset_metrics=performance.REFRESH_COLUMNS)
    return performance.asset_refresh_list(i.asset_metrics, i.ads, min_impressions, share)


def report_click_reconciliation(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Asset report sums against the extract per account; fails if a mapped account differs."""
    i = _inputs(spark, root, as_of)
    rows = performance.report_click_reconciliation(i.asset_metrics, i.assets_performance, i.links)
    checkpoint_root(spark)
    return performance.check_reconciliation(rows.checkpoint())  # a row per account, read twice


def raw_quality_report(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validation counts over every landed export."""
    return quality.raw_quality_report(_inputs(spark, root, as_of).raw, as_of)


# Audit ----------------------------------------------------------------------

def bid_budget_audit(spark, root, as_of=DEFAULT_AS_OF, min_budget: float = 100.0) -> DataFrame:
    """Per campaign: latest budget against the minimum, and the lookalike flag."""
    i = _inputs(spark, root, as_of)
    return audit.bid_budget_audit_from_extracts(i.settings, i.customers, i.rates,
                                                i.lookalike_campaigns, min_budget)


def learning_period_bid_changes(spark, root, as_of=DEFAULT_AS_OF, max_change: float = 0.15,
                                learning: float = 50.0) -> DataFrame:
    """Large target moves made during the learning period."""
    i = _inputs(spark, root, as_of)
    return audit.learning_period_bid_changes(i.daily_targets, i.settings, max_change, learning)


def creative_audit(spark, root, as_of=DEFAULT_AS_OF, minimum: int = 3) -> DataFrame:
    """Per campaign: creative shortfalls and checks passed."""
    return audit.creative_audit(_inputs(spark, root, as_of).assets_count(), minimum)


def rank_accounts(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts needing action, best adopters and the best campaign per audit."""
    return _inputs(spark, root, as_of).rankings


def account_health_scorecard(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account: share of audit checks passed per audit and overall."""
    return audit.account_health_scorecard(_inputs(spark, root, as_of).audit_checks)


def demo_name_masking(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The campaign report with names masked for demonstrations."""
    return audit.mask_names(_inputs(spark, root, as_of).campaign_data,
                            {"account_name": audit.ACCOUNT_FILLER,
                             "campaign_name": audit.CAMPAIGN_FILLER})


def audience_name_masking(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The audience report with names masked for demonstrations."""
    return audit.mask_names(_inputs(spark, root, as_of).audience_performance,
                            {"account_name": audit.ACCOUNT_FILLER,
                             "audience_name": audit.ACCOUNT_FILLER,
                             "campaign_name": audit.CAMPAIGN_FILLER})


def lookalike_audience_performance(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, lookalike audiences against all others: delivery, cost, CTR and CPA."""
    i = _inputs(spark, root, as_of)
    return performance.lookalike_audience_performance(i.audience, i.lookalikes)


def asset_weekly_ctr_trend(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly CTR per campaign asset with its change against the previous week."""
    return performance.asset_weekly_ctr_trend(_inputs(spark, root, as_of).narrow(asset_metrics=[
        "campaign_id", "asset_id", "date", "account_id", "impressions", "clicks"]).asset_metrics)


# Advice ---------------------------------------------------------------------

def budget_shift_plan(spark, root, as_of=DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Unspent daily budget, and the account's most efficient campaign that could use it."""
    i = _inputs(spark, root, as_of).narrow(advice.BUDGET_COLUMNS)
    return advice.budget_shift_plan(i.settings, as_of, days)


def lookalike_suggestions(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The lookalike list to add to each campaign that has none."""
    i = _inputs(spark, root, as_of).narrow(["account_id", "budget_amount"], audience=[
        "account_id", "campaign_id", "conversions", "cost"])
    return advice.lookalike_suggestions(i.budget_audit, i.audience, i.lookalikes)


def best_practice_effect(spark, root, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cost per conversion of campaigns that follow each best practice, and of others."""
    i = _inputs(spark, root, as_of)
    return advice.best_practice_effect(i.settings, i.customers, i.rates, i.budget_audit, i.bid_changes,
                                       i.creative_audit)
