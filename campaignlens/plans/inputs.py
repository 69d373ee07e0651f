"""The derived tables one report run shares.

``ReportInputs`` wires the landed exports under one folder to the extracts
and intermediate tables for one ``as_of`` date. Every attribute is a lazy
DataFrame built once per instance, so reports that share an intermediate
(the extracts, the video ratios, the campaign report) share its plan and
Spark reuses identical exchanges within one query.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from campaignlens import DEFAULT_AS_OF
from campaignlens.operators import (audit, campaigns, creatives, extract, measurement,
                                    performance)
from campaignlens.sources import payloads
from campaignlens.session import checkpoint_root
from campaignlens.sources.landing import RawTables
from campaignlens.sources.sinks import publish_table


class ReportInputs:
    def __init__(self, spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                 validate: bool = False, eligible_only: bool = False,
                 window: tuple[int, int] = extract.WINDOW):
        """``window`` is the first and last reporting day, in days before ``as_of``.

        With ``eligible_only``, every input is narrowed to the accounts
        that have an enabled campaign in the channel (``account_discovery``),
        as a scoped extraction run would land them."""
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.window = window
        accounts = None
        if eligible_only:  # found once; every table joins with it
            checkpoint_root(spark)
            accounts = extract.eligible_accounts(RawTables(spark, root)["campaign_settings"]).checkpoint()
        self.raw = RawTables(spark, root, validate=validate, accounts=accounts)

    def materialize(self, *names: str) -> "ReportInputs":
        """Compute the named intermediates once and keep them as Parquet tables in
        the shared checkpoint folder. A job that builds several reports then
        removes the repeats of each shared extract once, and every report reads
        only the columns that it uses."""
        home = f"{checkpoint_root(self.spark)}/extracts"
        for name in names:
            df = getattr(self, name)
            path = publish_table(df, home, name)
            self.__dict__[name] = self.spark.read.schema(df.schema).parquet(path)
        return self

    def narrow(self, settings: list[str] | None = None,
               ads: list[str] | None = None, audience: list[str] | None = None,
               asset_metrics: list[str] | None = None,
               conversions: list[str] | None = None) -> "ReportInputs":
        """Read only these columns (and the key) of an extract, for a query that
        needs no others: its scan and the removal of repeats stay narrow."""
        when = {"as_of": self.as_of, "window": self.window}
        if settings is not None:
            self.settings = extract.extract_campaign_settings(
                self.raw["campaign_settings"], columns=settings, **when)
        if audience is not None:
            self.audience = extract.extract_audience_metrics(
                self.raw["audience_metrics"], columns=audience, **when)
        if asset_metrics is not None:
            self.asset_metrics = extract.extract_asset_metrics(
                self.raw["adgroupad_asset_view"], columns=asset_metrics, **when)
        if conversions is not None:
            self.conversions = extract.extract_conversion_categories(
                self.raw["campaign_conversion_action_category"], columns=conversions, **when)
        if ads is not None:
            self.ads = extract.extract_ads(self.raw["ad_group_ad"], ads)
        return self

    # Extracts -------------------------------------------------------------
    @cached_property
    def settings(self) -> DataFrame:
        return extract.extract_campaign_settings(self.raw["campaign_settings"], self.as_of,
                                                 window=self.window)

    @cached_property
    def ads(self) -> DataFrame:
        return extract.extract_ads(self.raw["ad_group_ad"])

    @cached_property
    def audience(self) -> DataFrame:
        return extract.extract_audience_metrics(self.raw["audience_metrics"], self.as_of,
                                                window=self.window)

    @cached_property
    def asset_metrics(self) -> DataFrame:
        return extract.extract_asset_metrics(self.raw["adgroupad_asset_view"], self.as_of,
                                             window=self.window)

    @cached_property
    def conversions(self) -> DataFrame:
        return extract.extract_conversion_categories(
            self.raw["campaign_conversion_action_category"], self.as_of, window=self.window)

    @cached_property
    def changes(self) -> DataFrame:
        return extract.extract_change_events(self.raw["change_event"], self.as_of)

    @cached_property
    def lookalikes(self) -> DataFrame:
        return extract.extract_lookalike_criteria(self.raw["ad_group_criterion"])

    @cached_property
    def video_assets(self) -> DataFrame:
        return extract.extract_video_assets(self.raw["asset"])

    @cached_property
    def dda(self) -> DataFrame:
        return extract.extract_dda_actions(self.raw["conversion_action"])

    @cached_property
    def customers(self) -> DataFrame:
        return extract.extract_customers(self.raw["ads_account"])

    @cached_property
    def links(self) -> DataFrame:
        return extract.account_link_ids(self.raw["ocid_mapping"])

    # Payloads -------------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        return payloads.current_exchange_rates(self.raw["fetched_payloads"])

    @cached_property
    def rate_history(self) -> DataFrame:
        return payloads.exchange_rate_history(self.raw["fetched_payloads"])

    @cached_property
    def ratios(self) -> DataFrame:
        return payloads.ingest_video_ratios(self.raw["fetched_payloads"])

    # Campaigns ------------------------------------------------------------
    @cached_property
    def daily_targets(self) -> DataFrame:
        return campaigns.resolve_bid_targets(self.settings)

    @cached_property
    def targets(self) -> DataFrame:
        return campaigns.campaign_targets(self.daily_targets)

    @cached_property
    def campaign_data(self) -> DataFrame:
        return campaigns.campaign_data(self.settings, self.ads, self.audience, self.lookalikes,
                                       self.changes, self.customers, self.links, self.rates)

    # Creatives ------------------------------------------------------------
    @cached_property
    def references(self) -> DataFrame:
        return creatives.explode_video_assets(self.ads)

    @cached_property
    def reference_ratios(self) -> DataFrame:
        return creatives.attach_video_ratios(self.references, self.video_assets, self.ratios)

    @cached_property
    def video_counts(self) -> DataFrame:
        return creatives.orientation_counts(self.reference_ratios)

    @cached_property
    def labels(self) -> DataFrame:
        return creatives.video_asset_labels(self.reference_ratios)

    def assets_count(self, campaign_data: DataFrame | None = None) -> DataFrame:
        """Creative counts per campaign. The feed flags come from the published
        campaign report when one is given; otherwise from the settings extract,
        whose rows carry the same names and feed fields one to one."""
        return creatives.campaigns_assets_count(
            self.ads, campaign_data if campaign_data is not None else self.settings,
            self.links, self.video_counts)

    @cached_property
    def video_aspect_ratio(self) -> DataFrame:
        return creatives.video_aspect_ratio(self.ads, self.video_assets, self.ratios)

    # Measurement and performance ------------------------------------------
    @cached_property
    def latest_actions(self) -> DataFrame:
        return measurement.latest_conversion_actions(self.conversions)

    @cached_property
    def account_conversion_action(self) -> DataFrame:
        return measurement.account_conversion_action(self.settings, self.links,
                                                     self.latest_actions, self.customers, self.dda)

    @cached_property
    def audience_performance(self) -> DataFrame:
        return performance.audience_performance(self.audience, self.ads, self.settings, self.links)

    @cached_property
    def assets_performance(self) -> DataFrame:
        return performance.assets_performance(self.asset_metrics, self.video_assets, self.links,
                                              self.labels)

    # Audit ----------------------------------------------------------------
    @cached_property
    def lookalike_campaigns(self) -> DataFrame:
        return campaigns.lookalike_campaigns(self.audience, self.lookalikes)

    @cached_property
    def budget_audit(self) -> DataFrame:
        return audit.bid_budget_audit_from_extracts(self.settings, self.customers, self.rates,
                                                    self.lookalike_campaigns)

    @cached_property
    def bid_changes(self) -> DataFrame:
        return audit.learning_period_bid_changes(self.daily_targets, self.settings)

    @cached_property
    def creative_audit(self) -> DataFrame:
        return audit.creative_audit(self.assets_count())

    @cached_property
    def audit_checks(self) -> DataFrame:
        """One row per audited campaign and audit (a small table), materialised
        once with a reliable checkpoint so that the rankings, the scorecard and
        the insight rows do not each rebuild both reports."""
        checkpoint_root(self.spark)
        return audit.audit_checks(self.budget_audit, self.bid_changes,
                                  self.creative_audit).checkpoint()

    @cached_property
    def rankings(self) -> DataFrame:
        return audit.rank_accounts(self.audit_checks)
