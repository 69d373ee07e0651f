"""Audience and asset performance reports and the analyses built on them.

Dimensions (ads, settings names, video ids, link ids) are reduced to one
row per join key before they meet the metric rows, so no metric row is
multiplied by ads × days only to be de-duplicated afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.columns import (last_segment, micros_to_units, safe_ratio,
                                            text_to_long)
from campaignlens.operators.campaigns import attach_link_ids
from campaignlens.operators.creatives import resolve_video_ids

AUDIENCE_METRICS = ["impressions", "clicks", "cost", "conversions", "conversions_value",
                    "vt_conversions", "roas"]
AUDIENCE_KEYS = ["account_name", "account_id", "campaign_id", "campaign_name", "date",
                 "audience_name", "audience_type", "ocid"]

FIELD_LABELS = {
    # Readable labels of asset field types in the asset report.
    "SQUARE_MARKETING_IMAGE": "SQUARE IMAGE",
    "PORTRAIT_MARKETING_IMAGE": "VERTICAL IMAGE",
    "MARKETING_IMAGE": "HORIZONTAL IMAGE",
    "BUSINESS_NAME": "BUSINESS NAME",
    "UNKNOWN": "CALL TO ACTION",
}
PREVIEW_PREFIX = "http://i3.ytimg.com/vi/"
PREVIEW_SUFFIX = "/hqdefault.jpg"


def attribute_audience_rows(audience: DataFrame, ads: DataFrame, settings: DataFrame,
                            links: DataFrame) -> DataFrame:
    """Give each audience row its ad's linked account and campaign names.

    Ad groups are reduced to distinct (ad group, account, campaign) and
    settings to distinct names before the join, so a row is multiplied only
    by its distinct name variants, never by ads × days; identical tuples,
    even from different ad groups, count once."""
    ad_groups = attach_link_ids(ads.select("ag_id", "account_id", "campaign_id").distinct(),
                                links, "inner")
    names = settings.select(
        F.col("account_id").alias("s_account_id"), F.col("campaign_id").alias("s_campaign_id"),
        F.col("account_name").alias("s_account_name"),
        F.col("campaign_name").alias("s_campaign_name")).distinct()
    dims = (ad_groups.join(names, (ad_groups.account_id == names.s_account_id)
                           & (ad_groups.campaign_id == names.s_campaign_id), "left")
            .select("ag_id", "ocid", "s_account_name", "s_account_id", "s_campaign_id",
                    "s_campaign_name")
            .distinct())
    tuples = (audience.join(dims, "ag_id", "inner")
              .select(F.col("s_account_name").alias("account_name"),
                      F.col("s_account_id").alias("account_id"),
                      F.col("s_campaign_id").alias("campaign_id"),
                      F.col("s_campaign_name").alias("campaign_name"),
                      "date", "audience_name", "audience_type", "ocid",
                      "impressions", "clicks", micros_to_units("cost").alias("cost"),
                      "conversions", "conversions_value", "vt_conversions", "roas")
              .distinct())
    return tuples


def audience_rollup(attributed: DataFrame) -> DataFrame:
    """Sum the audience metrics per report key; ``roas`` is a sum of ratios."""
    return attributed.groupBy(*AUDIENCE_KEYS).agg(*[F.sum(m).alias(m) for m in AUDIENCE_METRICS])


def audience_performance(audience: DataFrame, ads: DataFrame, settings: DataFrame,
                         links: DataFrame) -> DataFrame:
    """Audience metrics per account, campaign, day, audience and link id."""
    return audience_rollup(attribute_audience_rows(audience, ads, settings, links))


def asset_field_type(c: str = "asset_type_inferred"):
    """Field type: text after the last '~' of the resource name, '' without one."""
    return F.when(F.col(c).contains("~"), F.substring_index(F.col(c), "~", -1)).otherwise(F.lit(""))


ASSET_KEYS = ["account_id", "account_name", "campaign_id", "campaign_name", "date", "asset_id",
              "image_url", "field"]


def asset_rollup(asset_metrics: DataFrame) -> DataFrame:
    """Sum asset metrics per account, campaign, day, asset, image URL and field
    type (derived first and grouped on); ``ctr`` is a sum of ratios and cost
    stays in micros. A map-side combined aggregate."""
    return (asset_metrics.withColumn("field", asset_field_type())
            .groupBy(*ASSET_KEYS).agg(
                F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                F.sum("conversions").alias("conversions"),
                F.sum("conversions_value").alias("conversions_value"),
                F.sum("ctr").alias("ctr"), F.sum("cost").alias("cost")))


def asset_preview_url(field: str = "field", video_id: str = "video_id",
                      image_url: str = "image_url"):
    """Preview image of a report row: the video thumbnail for video fields
    (NULL without a video id), else the image URL."""
    thumb = F.concat(F.lit(PREVIEW_PREFIX), F.col(video_id), F.lit(PREVIEW_SUFFIX))
    return F.when(F.col(field) == "YOUTUBE_VIDEO", thumb).otherwise(F.col(image_url))


def label_asset_type(c: str = "field"):
    """Readable label of an asset field type; unknown types pass through."""
    expr = None
    for field, label in FIELD_LABELS.items():
        expr = (F.when(F.col(c) == field, F.lit(label)) if expr is None
                else expr.when(F.col(c) == field, F.lit(label)))
    return expr.otherwise(F.col(c))


def assets_performance(asset_metrics: DataFrame, video_assets: DataFrame, links: DataFrame,
                       labels: DataFrame) -> DataFrame:
    """Asset metrics per account, campaign, day, asset and field type, with a
    preview URL, a readable type label and the link id. Video assets used by
    enabled ads carry their orientation label instead of the field label."""
    # The video id and the orientation label are functions of the asset id, so
    # the rows are grouped first (map-side combined) and then meet one
    # per-asset table in a single join.
    per_asset = (resolve_video_ids(video_assets)
                 .join(labels.select("asset_id", F.col("label").alias("_video_label")),
                       "asset_id", "full"))
    linked = (attach_link_ids(asset_rollup(asset_metrics), links, "inner")
              .join(per_asset, "asset_id", "left"))
    return linked.select(
        "account_id", "ocid", "account_name", "campaign_id", "campaign_name", "date", "asset_id",
        asset_preview_url().alias("image_url"),
        F.coalesce(F.col("_video_label"), label_asset_type()).alias("asset_type_inferred"),
        "impressions", "clicks", "conversions", "conversions_value", "ctr",
        micros_to_units("cost").alias("cost"))


def relabel_video_assets(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Give report rows of video assets used by enabled ads their orientation
    label (matched on asset id alone); other rows keep their label. ``labels``
    has one row per asset, so no row is repeated, and applying it twice gives
    the same table."""
    relabel = labels.select("asset_id", F.col("label").alias("_video_label"))
    return (report.join(relabel, "asset_id", "left")
            .withColumn("asset_type_inferred",
                        F.coalesce(F.col("_video_label"), F.col("asset_type_inferred")))
            .select(*report.columns))


def audience_type_performance(audience: DataFrame) -> DataFrame:
    """Delivery, cost and conversions per account and audience type; ratios from the sums."""
    agg = audience.groupBy("account_id", "audience_type").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("_cost"), F.sum("conversions").alias("conversions"),
        F.sum("conversions_value").alias("conversions_value"))
    cost = micros_to_units("_cost")
    return agg.select("account_id", "audience_type", "impressions", "clicks", cost.alias("cost"),
                      "conversions", "conversions_value",
                      safe_ratio(F.col("clicks").cast("double"), "impressions").alias("ctr"),
                      safe_ratio(cost, "conversions").alias("cpa"))


def asset_label_performance(report: DataFrame) -> DataFrame:
    """Totals per account and label from the asset report, CTR from the sums."""
    agg = report.groupBy("account_id", "asset_type_inferred").agg(
        F.count_distinct("asset_id").alias("assets"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversions_value").alias("conversions_value"), F.sum("cost").alias("cost"))
    return agg.withColumn(
        "ctr", safe_ratio(F.col("clicks").cast("double"), "impressions"))


def top_assets_per_campaign(asset_metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` assets with most conversions per campaign. Totals are
    aggregated first; the per-campaign ranking then applies a top-k limit
    before its sort."""
    totals = asset_metrics.groupBy("campaign_id", "asset_id").agg(
        F.max("account_id").alias("account_id"),
        F.sum("conversions").alias("conversions"), F.sum("clicks").alias("clicks"),
        F.sum("cost").alias("_cost"))
    w = Window.partitionBy("campaign_id").orderBy(
        F.col("conversions").desc(), F.col("clicks").desc(), F.col("asset_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("campaign_id", "rank", "account_id", "asset_id", "conversions", "clicks",
                         micros_to_units("_cost").alias("cost"))


def report_click_reconciliation(asset_metrics: DataFrame, report: DataFrame,
                                links: DataFrame) -> DataFrame:
    """Extract against report sums per account; mapped accounts must agree."""
    extract = asset_metrics.groupBy("account_id").agg(
        F.sum("clicks").alias("extract_clicks"),
        F.sum("impressions").alias("extract_impressions"),
        F.sum("cost").alias("_extract_cost"))
    rep = report.groupBy("account_id").agg(
        F.sum("clicks").alias("_report_clicks"),
        F.sum("impressions").alias("_report_impressions"),
        F.sum("cost").alias("_report_cost"))
    mapped = links.select("account_id", F.lit(True).alias("_mapped")).distinct()
    rows = extract.join(rep, "account_id", "left").join(mapped, "account_id", "left")
    return rows.select(
        "account_id", F.col("_mapped").isNotNull().alias("mapped"),
        "extract_clicks", F.coalesce("_report_clicks", F.lit(0)).cast("bigint").alias("report_clicks"),
        "extract_impressions",
        F.coalesce("_report_impressions", F.lit(0)).cast("bigint").alias("report_impressions"),
        micros_to_units("_extract_cost").alias("extract_cost"),
        F.coalesce("_report_cost", F.lit(0.0)).alias("report_cost"))


class ReconciliationError(AssertionError):
    """A mapped account's report sums differ from its extract."""


def check_reconciliation(reconciled: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Fail when any mapped account's sums differ; return the rows otherwise.
    The check is one distributed count, not a driver-side scan."""
    bad = reconciled.filter(
        F.col("mapped") & ((F.col("extract_clicks") != F.col("report_clicks"))
                           | (F.col("extract_impressions") != F.col("report_impressions"))
                           | (F.abs(F.col("extract_cost") - F.col("report_cost"))
                              > F.lit(tolerance) * F.greatest(F.abs("extract_cost"), F.lit(1.0)))))
    n = bad.count()
    if n:
        raise ReconciliationError(f"{n} mapped account(s) do not reconcile")
    return reconciled


def lookalike_audience_performance(audience: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Per account, delivery and cost of audience rows on lookalike criteria
    against all other criteria, with CTR and CPA from the sums: evidence for
    the lookalike best-practice rule. Criteria match on id alone."""
    looks = lookalikes.select("criterion_id").distinct().withColumn("_look", F.lit(True))
    kind = F.when(F.col("_look").isNotNull(), F.lit("lookalike")).otherwise(F.lit("other"))
    agg = (audience.join(looks, "criterion_id", "left")
           .groupBy("account_id", kind.alias("audience_kind"))
           .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                F.sum("cost").alias("_cost"), F.sum("conversions").alias("conversions")))
    cost = micros_to_units("_cost")
    return agg.select("account_id", "audience_kind", "impressions", "clicks", cost.alias("cost"),
                      "conversions",
                      safe_ratio(F.col("clicks").cast("double"), "impressions").alias("ctr"),
                      safe_ratio(cost, "conversions").alias("cpa"))


def asset_weekly_ctr_trend(asset_metrics: DataFrame) -> DataFrame:
    """Weekly impressions, clicks and CTR per (campaign, asset), with the CTR
    change against the previous calendar week: a creative-fatigue signal. The
    previous week is an equi-join on ``week_start - 7``, so a gap week gives
    NULL."""
    weekly = (asset_metrics
              .groupBy("campaign_id", "asset_id",
                       F.date_trunc("week", "date").cast("date").alias("week_start"))
              .agg(F.max("account_id").alias("account_id"),
                   F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
              .withColumn("ctr", safe_ratio(F.col("clicks").cast("double"), "impressions")))
    prev = weekly.select("campaign_id", "asset_id",
                         F.date_add("week_start", 7).alias("week_start"),
                         F.col("ctr").alias("previous_ctr"))
    rows = weekly.join(prev, ["campaign_id", "asset_id", "week_start"], "left")
    return rows.select("campaign_id", "asset_id", "week_start", "account_id", "impressions",
                       "clicks", "ctr", "previous_ctr",
                       (F.col("ctr") - F.col("previous_ctr")).alias("ctr_change"))


#: Columns of the asset metrics that ``asset_refresh_list`` reads.
REFRESH_COLUMNS = ["account_id", "campaign_id", "asset_id", "asset_type_inferred", "impressions",
                   "clicks", "cost"]


def asset_refresh_list(asset_metrics: DataFrame, ads: DataFrame, min_impressions: int = 1000,
                       share: float = 0.5) -> DataFrame:
    """Assets of running ads whose click-through rate is below ``share`` of that of their
    peers: the campaign's other assets of the same field type.

    The peers' rate is the group's total less the asset's own part, so no asset is paired
    with another. Assets and peers with fewer than ``min_impressions`` are not judged."""
    name = F.split(last_segment("asset_type_inferred"), "~")
    rows = asset_metrics.withColumn("_name", name).filter(F.size("_name") == 4).select(
        "account_id", "campaign_id", "asset_id", F.col("_name")[3].alias("field_type"),
        text_to_long(F.col("_name")[0]).alias("ag_id"), text_to_long(F.col("_name")[1]).alias("aga_id"),
        "impressions", "clicks", "cost")
    rows = rows.join(ads.select("ag_id", "aga_id"), ["ag_id", "aga_id"], "left_semi")
    sums = {m: F.sum(m).alias(m) for m in ("impressions", "clicks", "cost")}
    kind = ["account_id", "campaign_id", "field_type"]
    assets = (rows.groupBy(*kind, "asset_id", "ag_id", "aga_id").agg(*sums.values())
              .groupBy(*kind, "asset_id").agg(F.count("*").alias("ads"), *sums.values()))
    group = Window.partitionBy(*kind)
    others = {f"_peer_{m}": F.sum(m).over(group) - F.col(m) for m in ("impressions", "clicks")}
    judged = assets.withColumns(others).filter(
        (F.col("impressions") >= min_impressions) & (F.col("_peer_impressions") >= min_impressions))
    rated = judged.select(*kind, "asset_id", "ads", "impressions", "clicks",
                          micros_to_units("cost").alias("cost"),
                          safe_ratio("clicks", "impressions").alias("ctr"),
                          safe_ratio("_peer_clicks", "_peer_impressions").alias("peer_ctr"))
    return rated.filter(F.col("ctr") < share * F.col("peer_ctr"))
