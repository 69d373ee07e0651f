"""Scheduled jobs: landing the extracts, the daily report refresh, the
monthly rate refresh, video enrichment, insight generation and the CSV
extracts for analysis.

Jobs write under the warehouse folder the session names (see
``campaignlens.session.warehouse_root``) and return a small DataFrame that
describes what they published, read back from the written tables.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens import DEFAULT_AS_OF
from campaignlens.operators import advice, audit, creatives, performance
from campaignlens.operators.insight_text import Model, audit_findings, recorded_model, written_insights
from campaignlens.plans.inputs import ReportInputs
from campaignlens.session import checkpoint_root, warehouse_root
from campaignlens.sources import sinks
from campaignlens.sources.landing import table_path
from campaignlens.sources.payloads import current_exchange_rates
from campaignlens.sources.requests import (BATCH_REQUESTS, RequestLog, Service, client_service,
                                           recorded_service)
from campaignlens.sources.schemas import (EXCHANGE_RATES_SCHEMA, MODEL_REPLIES_SCHEMA,
                                          SERVICE_REPLIES_SCHEMA)

REPORTS = ["campaign_data", "video_aspect_ratio", "campaigns_assets_count",
           "account_conversion_action", "audience_performance", "assets_performance"]

EXTRACTS = ["extract_campaign_settings", "extract_ads", "extract_audience_metrics",
            "extract_asset_metrics", "extract_conversion_categories", "extract_change_events",
            "extract_lookalike_criteria", "extract_video_assets", "extract_dda_actions",
            "extract_customers", "account_link_ids"]

_EXTRACT_ATTRS = {
    "extract_campaign_settings": "settings", "extract_ads": "ads",
    "extract_audience_metrics": "audience", "extract_asset_metrics": "asset_metrics",
    "extract_conversion_categories": "conversions", "extract_change_events": "changes",
    "extract_lookalike_criteria": "lookalikes", "extract_video_assets": "video_assets",
    "extract_dda_actions": "dda", "extract_customers": "customers",
    "account_link_ids": "links",
}


def _row_counts(spark: SparkSession, paths: dict[str, str], name_col: str) -> DataFrame:
    """``name, row_count`` per written table, counted from what was written."""
    frames = [spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias(name_col), "row_count") for name, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_extracts(spark: SparkSession, root: str, out_root: str,
                  as_of: date = DEFAULT_AS_OF) -> dict[str, str]:
    """Validate every export's schema, then write each extract as a new
    version of its table. A schema problem fails before anything is written."""
    inputs = ReportInputs(spark, root, as_of, validate=True)
    inputs.raw.validate_all()
    return {name: sinks.publish_table(getattr(inputs, _EXTRACT_ATTRS[name]), out_root, name)
            for name in EXTRACTS}


def export_landing(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Land every extract for ``as_of`` under the warehouse; rows written per table."""
    out_root = f"{warehouse_root(spark)}/landing"
    return _row_counts(spark, land_extracts(spark, root, out_root, as_of), "table_name")


def refresh_reports(inputs: ReportInputs, out_root: str) -> dict[str, str]:
    """Build and publish the six report tables from ``inputs``.

    The creative-count report is built from the campaign report as published
    in this run, so the two always agree. Extracts that several reports share
    are materialised once first."""
    inputs.materialize("settings", "ads", "audience")
    paths = {"campaign_data": sinks.publish_table(inputs.campaign_data, out_root, "campaign_data")}
    published = inputs.spark.read.parquet(paths["campaign_data"])
    for name in REPORTS[1:]:
        report = (inputs.assets_count(published) if name == "campaigns_assets_count"
                  else getattr(inputs, name))
        paths[name] = sinks.publish_table(report, out_root, name)
    return paths


def _reports_root(spark: SparkSession) -> str:
    return f"{warehouse_root(spark)}/reports"


def daily_report_refresh(spark: SparkSession, root: str,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Build and publish the six reports for ``as_of``; rows published per report.

    Replies that the fetch jobs have logged for these exports are read with the landed ones."""
    inputs = ReportInputs(spark, root, as_of)
    _read_log(inputs, RequestLog.beside(spark, root))
    return _row_counts(spark, refresh_reports(inputs, _reports_root(spark)), "report_name")


def report_backfill(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                    start_days: int = 180, end_days: int = 1) -> DataFrame:
    """Build the six reports for a window of your own, such as a past season, over the
    accounts that the daily extraction covers.

    The window runs from ``start_days`` to ``end_days`` before ``as_of``. Its tables are
    published apart from the daily ones, under ``backfills`` and the three parameters, so a
    rerun replaces them by equal ones. Returns rows, cost and first and last day of each
    report and account, read back from there."""
    inputs = ReportInputs(spark, root, as_of, eligible_only=True, window=(start_days, end_days))
    out_root = f"{warehouse_root(spark)}/backfills/{as_of}_{start_days}_{end_days}"
    frames = []
    for name, path in refresh_reports(inputs, out_root).items():
        report = spark.read.parquet(path)
        cost = F.sum("cost") if "cost" in report.columns else F.lit(None)
        first, last = ((F.min("date"), F.max("date")) if "date" in report.columns
                       else (F.lit(None), F.lit(None)))
        frames.append(report.groupBy("account_id").agg(
            F.count("*").alias("row_count"), cost.cast("double").alias("cost"),
            first.cast("date").alias("first_date"), last.cast("date").alias("last_date"))
            .select(F.lit(name).alias("report_name"), "*"))
    return reduce(DataFrame.unionByName, frames)


def _publish(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    return spark.read.parquet(sinks.publish_table(report, _reports_root(spark), name))


def publish_campaign_data(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the published campaign report and return it as published."""
    return _publish(spark, "campaign_data", ReportInputs(spark, root, as_of).campaign_data)


def publish_video_aspect_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Replace the published report of video references and return it as published."""
    return _publish(spark, "video_aspect_ratio", ReportInputs(spark, root).video_aspect_ratio)


def publish_campaigns_assets_count(spark: SparkSession, root: str,
                                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the published report of creative counts and return it as published."""
    return _publish(spark, "campaigns_assets_count", ReportInputs(spark, root, as_of).assets_count())


def publish_account_conversion_action(spark: SparkSession, root: str,
                                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the published report of conversion measurement and return it as published."""
    return _publish(spark, "account_conversion_action",
                    ReportInputs(spark, root, as_of).account_conversion_action)


def publish_audience_performance(spark: SparkSession, root: str,
                                 as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the published audience report and return it as published."""
    return _publish(spark, "audience_performance", ReportInputs(spark, root, as_of).audience_performance)


def publish_assets_performance(spark: SparkSession, root: str,
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Replace the published asset report and return it as published."""
    return _publish(spark, "assets_performance", ReportInputs(spark, root, as_of).assets_performance)


def refresh_exchange_rates(spark: SparkSession, payloads: DataFrame, out_root: str) -> DataFrame:
    """Make the latest parsable snapshot the current ``exchange_rates`` table.

    The new table is the fresh snapshot plus any rows of the current table
    that have no target currency (those are never replaced). It is written in
    full before readers switch to it. When no payload parses, nothing is
    written and the previous snapshot stays."""
    fresh = current_exchange_rates(payloads)
    if fresh.limit(1).count() > 0:
        previous = sinks.current_version_path(spark, out_root, "exchange_rates")
        table = fresh
        if previous is not None:
            kept = (spark.read.schema(EXCHANGE_RATES_SCHEMA).parquet(previous)
                    .filter(F.col("target_currency").isNull()))
            table = kept.unionByName(fresh)
        sinks.publish_table(table, out_root, "exchange_rates")
    current = sinks.current_version_path(spark, out_root, "exchange_rates")
    if current is None:
        return spark.createDataFrame([], EXCHANGE_RATES_SCHEMA)
    return spark.read.schema(EXCHANGE_RATES_SCHEMA).parquet(current)


def exchange_rate_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the current exchange-rate table from the stored rate payloads."""
    inputs = ReportInputs(spark, root)
    return refresh_exchange_rates(spark, inputs.raw["fetched_payloads"],
                                  f"{warehouse_root(spark)}/rates")


def enrich_published_reports(spark: SparkSession, inputs: ReportInputs, out_root: str) -> None:
    """Patch published creative-count and asset reports with the video counts
    and labels: a join and a new version in place of per-row updates. Running
    it again gives the same tables."""
    counts_path = sinks.current_version_path(spark, out_root, "campaigns_assets_count")
    if counts_path is not None:
        patched = creatives.apply_video_counts(spark.read.parquet(counts_path),
                                               inputs.video_counts)
        sinks.publish_table(patched.select(*creatives.ASSETS_COUNT_COLUMNS), out_root,
                            "campaigns_assets_count")
    assets_path = sinks.current_version_path(spark, out_root, "assets_performance")
    if assets_path is not None:
        patched = performance.relabel_video_assets(spark.read.parquet(assets_path),
                                                   inputs.labels)
        sinks.publish_table(patched, out_root, "assets_performance")


def _read_log(inputs: ReportInputs, log: RequestLog) -> ReportInputs:
    inputs.raw.replace("fetched_payloads", log.with_landed(inputs.raw["fetched_payloads"]))
    return inputs


def _recorded(spark: SparkSession, root: str, source: str) -> Service:
    replies = spark.read.schema(SERVICE_REPLIES_SCHEMA).parquet(table_path(root, "service_replies"))
    return recorded_service(replies, source)


def _fetch_pending(inputs: ReportInputs, log: RequestLog, service: Service, **options) -> ReportInputs:
    """Request every referenced video without a successful response once; the inputs of the
    same reports with all responses stored since."""
    known = _read_log(inputs, log).raw["fetched_payloads"]
    pending = creatives.pending_video_lookups(inputs.reference_ratios, known)
    log.request(pending.select(F.col("video_id").alias("request_key")), "video", service, known, **options)
    return _read_log(ReportInputs(inputs.spark, inputs.root, inputs.as_of), log)


def video_enrichment_run(spark: SparkSession, root: str, fetch=None,
                         response_log: str | None = None) -> DataFrame:
    """Orientation counts per (account, campaign) from the stored responses,
    applied to the published reports when they exist.

    With a ``response_log`` folder, responses logged there are read together with
    the landed ones. With a ``fetch`` function too (see ``client_service``), videos that
    enabled ads reference but that have no successful response are requested first. Their
    responses are logged in batches, so a stopped run resumes with what is still missing."""
    inputs = ReportInputs(spark, root)
    if response_log is not None:
        log = RequestLog(spark, response_log)
        inputs = (_read_log(inputs, log) if fetch is None
                  else _fetch_pending(inputs, log, client_service(fetch)))
    enrich_published_reports(spark, inputs, _reports_root(spark))
    return inputs.video_counts


def video_fetch_refresh(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                        service: Service | None = None, batch: int = BATCH_REQUESTS) -> DataFrame:
    """Ask for the size of every referenced video that still lacks one, then republish
    the creative-count and the asset report; returns the former as published.

    ``service`` answers the requests, by default from the recorded replies that landed as
    ``service_replies``. Replies go to the log beside these exports, with the id of the run,
    and the daily refresh reads them from there. A video without an answer, or with a status
    other than 200, stays pending for the next run."""
    service = service or _recorded(spark, root, "video")
    inputs = _fetch_pending(ReportInputs(spark, root, as_of), RequestLog.beside(spark, root), service,
                            batch=batch)
    _publish(spark, "assets_performance", inputs.assets_performance)
    return _publish(spark, "campaigns_assets_count", inputs.assets_count())


def exchange_rate_fetch(spark: SparkSession, root: str, service: Service | None = None) -> DataFrame:
    """Ask for the current US dollar rates, log the reply whatever it is, and make it the
    current exchange-rate table; returns that table.

    After an unusable reply, or none, the snapshot stays as it was. ``service`` is as in
    ``video_fetch_refresh``."""
    service = service or _recorded(spark, root, "exchange_rates")
    log, landed = RequestLog.beside(spark, root), ReportInputs(spark, root).raw["fetched_payloads"]
    key = spark.createDataFrame([("usd",)], "request_key string")
    log.request(key, "exchange_rates", service, log.with_landed(landed))
    return refresh_exchange_rates(spark, log.with_landed(landed), f"{warehouse_root(spark)}/rates")


def insight_generation_run(spark: SparkSession, root: str,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Audit both reports, validate the two insight rows and append them."""
    inputs = ReportInputs(spark, root, as_of)
    # The batch is two rows; checkpointing it means validation, the append
    # and the returned rows all read one computed result.
    batch = audit.build_insights(inputs.rankings, as_of).checkpoint()
    return sinks.append_insights(batch, f"{warehouse_root(spark)}/insights", as_of)


def insight_text_llm(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF,
                     model: Model | None = None) -> DataFrame:
    """Audit both reports, let a language model write the summary and the headline of each
    from what the audits found, and append the two rows to the insights log.

    ``model`` answers the prompts (see ``insight_text``), by default from the recorded replies
    that landed as ``model_replies``. Where a reply can't be used, the text of
    ``insight_generation_run`` stands in; two more columns tell which texts are the model's."""
    inputs = ReportInputs(spark, root, as_of)
    if model is None:
        model = recorded_model(spark.read.schema(MODEL_REPLIES_SCHEMA).parquet(table_path(root, "model_replies")))
    checks = inputs.audit_checks
    rankings = inputs.rankings.checkpoint()
    batch = written_insights(audit.build_insights(rankings, as_of),
                             audit_findings(rankings, checks, inputs.customers), model,
                             sinks.INSIGHT_CHARS, sinks.HEADLINE_CHARS).checkpoint()
    sinks.append_insights(batch, f"{warehouse_root(spark)}/insights", as_of)
    return batch


def audit_alert_run(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Campaigns that newly fail a check of the bid and budget audit, or pass it again, since
    ``days`` days before; appended to the alert log, where a rerun adds nothing twice."""
    checkpoint_root(spark)
    now, then = (ReportInputs(spark, root, day).narrow(
        ["account_id", "budget_amount", "bidding_strategy_system_status"], audience=["campaign_id"])
        for day in (as_of, as_of - timedelta(days=days)))
    alerts = advice.audit_alerts((now.budget_audit, now.settings), (then.budget_audit, then.settings),
                                 now.links).checkpoint()
    sinks.append_new(alerts.withColumn("as_of", F.lit(as_of)), f"{warehouse_root(spark)}/alerts",
                     ["as_of", "account_id", "campaign_id", "check_name"])
    return alerts


def creative_coverage_export(spark: SparkSession, root: str,
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write the creative-coverage extract as CSV and return its rows."""
    checkpoint_root(spark)
    rows = audit.creative_coverage_extract(ReportInputs(spark, root, as_of).assets_count()).checkpoint()
    sinks.export_csv(rows, f"{warehouse_root(spark)}/exports", "creative_coverage")
    return rows


def bid_budget_export(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write the bid and budget extract as CSV, newest date first, and return its rows."""
    checkpoint_root(spark)
    rows = audit.newest_first(
        audit.bid_budget_rollup(ReportInputs(spark, root, as_of).campaign_data)).checkpoint()
    sinks.export_csv(rows, f"{warehouse_root(spark)}/exports", "bid_budget")
    return rows
