"""Best-practice audit of the campaign and creative reports.

The rules (a daily budget of at least 100 USD, a lookalike audience, no
large bid moves during the learning period, image plus video and at least
three of each key creative kind) are computed as DataFrame checks; accounts
are scored by the share of checks they pass and ranked with a top-k sort.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.columns import mask_text

CREATIVE_CHECKS = 7
CAMPAIGN_AUDIT = "campaign_data"
CREATIVE_AUDIT = "campaigns_assets_count"

SHORTFALLS = [
    ("vertical_images_short", "dmaa_portrait_mkt_imgs_count"),
    ("horizontal_images_short", "dmaa_mkt_imgs_count"),
    ("vertical_videos_short", "portrait_video_count"),
    ("horizontal_videos_short", "landscape_video_count"),
    ("descriptions_short", "dmaa_descriptions_count"),
    ("headlines_short", "aga_headlines_count"),
]


def bid_budget_audit(campaign_data: DataFrame, min_budget: float = 100.0) -> DataFrame:
    """Latest daily budget (USD) against ``min_budget`` and the lookalike flag,
    per campaign. An unknown latest budget is not scored."""
    agg = campaign_data.groupBy("account_id", "campaign_id").agg(
        F.max("date").alias("latest_date"),
        F.max_by("budget_amount", "date").alias("latest_budget_usd"),
        F.bool_or(F.col("has_lookalike_audience") == "YES").alias("has_lookalike"))
    return agg.select(
        "account_id", "campaign_id", "latest_date", "latest_budget_usd",
        (F.col("latest_budget_usd") >= F.lit(float(min_budget))).alias("budget_ok"),
        F.coalesce(F.col("has_lookalike"), F.lit(False)).alias("has_lookalike"))


def bid_budget_audit_from_extracts(settings: DataFrame, customers: DataFrame, rates: DataFrame,
                                   lookalike_campaigns: DataFrame,
                                   min_budget: float = 100.0) -> DataFrame:
    """The same audit computed without building the daily report: each
    campaign's latest day and budget are aggregated from the extract first,
    and only those per-campaign rows meet the rates and the lookalike list.
    The report's USD budget is micros ÷ 1e6 ÷ the account's single rate and its
    lookalike flag is constant per campaign, so the results are equal."""
    from campaignlens.operators.campaigns import account_rates, to_usd

    per_campaign = settings.groupBy("account_id", "campaign_id").agg(
        F.max("date").alias("latest_date"),
        F.max_by("budget_amount", "date").alias("budget_amount"))
    money = account_rates(customers, rates).select("account_id", "rate")
    looks = lookalike_campaigns.select("campaign_id").withColumn("_look", F.lit(True))
    rows = (per_campaign.join(money, "account_id", "left")
            .join(looks, "campaign_id", "left")
            .withColumn("latest_budget_usd", to_usd("budget_amount")))
    return rows.select(
        "account_id", "campaign_id", "latest_date", "latest_budget_usd",
        (F.col("latest_budget_usd") >= F.lit(float(min_budget))).alias("budget_ok"),
        F.col("_look").isNotNull().alias("has_lookalike"))


def _exact(column: str) -> Column:
    """As a decimal, so that sums and thresholds have no rounding error."""
    return F.col(column).cast("decimal(20,6)")


def learning_period_bid_changes(daily_targets: DataFrame, settings: DataFrame,
                                max_change: float = 0.15, learning: float = 50.0) -> DataFrame:
    """Target moves beyond ``max_change`` made before ``learning`` conversions.

    Windows are per campaign (keyed by account and campaign; a campaign
    belongs to one account), whose rows are bounded by the reporting window,
    so no large group lands in one task."""
    by_campaign = Window.partitionBy("account_id", "campaign_id").orderBy("date")
    conv = settings.select(
        "account_id", "campaign_id", "date",
        F.coalesce(F.sum(_exact("conversions")).over(
            by_campaign.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("conversions_before"))
    targets = daily_targets.select(
        "account_id", "campaign_id", "date",
        F.explode(F.array(
            F.struct(F.lit("troas").alias("target_type"), F.col("troas").alias("target")),
            F.struct(F.lit("tcpa").alias("target_type"), F.col("tcpa").alias("target"))))
        .alias("t")).select("account_id", "campaign_id", "date", "t.target_type", "t.target")
    active = targets.filter(F.col("target") != 0)
    w = Window.partitionBy("account_id", "campaign_id", "target_type").orderBy("date")
    moves = (active.withColumn("previous_target", F.lag("target").over(w))
             .filter(F.col("previous_target").isNotNull()
                     & (F.col("target") != F.col("previous_target")))
             .withColumn("change_ratio", F.col("target") / F.col("previous_target") - 1))
    flagged = (moves.join(conv, ["account_id", "campaign_id", "date"], "left")
               .filter((F.abs(_exact("target") - _exact("previous_target"))
                        > F.lit(Decimal(str(max_change))) * F.abs(_exact("previous_target")))
                       & (F.col("conversions_before") < F.lit(Decimal(str(learning))))))
    return flagged.select("account_id", "campaign_id", "date", "target_type", "previous_target",
                          F.col("target").alias("new_target"), "change_ratio",
                          F.col("conversions_before").cast("double").alias("conversions_before"))


def creative_audit(assets_count: DataFrame, minimum: int = 3) -> DataFrame:
    """Shortfalls against ``minimum`` of each key creative kind, and checks passed of seven."""
    shorts = {name: F.greatest(F.lit(minimum) - F.col(src), F.lit(0)).cast("bigint")
              for name, src in SHORTFALLS}
    rows = assets_count.select(
        "account_id", "campaign_id", "campaign_name", "account_name", "has_product_feed",
        (F.col("has_image_plus_video") == "YES").alias("image_plus_video"),
        *[expr.alias(name) for name, expr in shorts.items()])
    passed = F.col("image_plus_video").cast("int")
    for name, _ in SHORTFALLS:
        passed = passed + (F.col(name) == 0).cast("int")
    return rows.withColumn("checks_passed", passed.cast("int"))


def audit_checks(budget_audit: DataFrame, bid_changes: DataFrame,
                 creative: DataFrame) -> DataFrame:
    """Per audited row: ``audit, account_id, campaign_id, passed, total`` and the names of the
    checks that it ``failed``."""

    def failed(checks: dict[str, Column]) -> Column:
        return F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()]))

    changed = bid_changes.select("campaign_id").distinct().withColumn("_moved", F.lit(True))
    campaign_rows = budget_audit.join(changed, "campaign_id", "left").select(
        F.lit(CAMPAIGN_AUDIT).alias("audit"), "account_id", "campaign_id",
        (F.coalesce(F.col("budget_ok").cast("int"), F.lit(0))
         + F.col("has_lookalike").cast("int")
         + F.col("_moved").isNull().cast("int")).alias("passed"),
        (F.when(F.col("budget_ok").isNull(), 2).otherwise(3)).alias("total"),
        failed({"daily budget": ~F.col("budget_ok"), "lookalike audience": ~F.col("has_lookalike"),
                "steady bids": F.col("_moved").isNotNull()}).alias("failed"))
    creative_rows = creative.select(
        F.lit(CREATIVE_AUDIT).alias("audit"), "account_id", "campaign_id",
        F.col("checks_passed").alias("passed"), F.lit(CREATIVE_CHECKS).alias("total"),
        failed({"image plus video": ~F.col("image_plus_video")} | {
            name.removesuffix("_short").replace("_", " "): F.col(name) > 0 for name, _ in SHORTFALLS})
        .alias("failed"))
    return campaign_rows.unionByName(creative_rows)


def account_scores(checks: DataFrame) -> DataFrame:
    """Share of checks passed per audit and account."""
    agg = checks.groupBy("audit", "account_id").agg(
        F.sum("passed").alias("passed"), F.sum("total").alias("total"))
    return agg.select("audit", "account_id",
                      F.try_divide(F.col("passed").cast("double"), F.col("total")).alias("score"))


def _top(df: DataFrame, role: str, k: int, keys: list) -> DataFrame:
    """The first ``k`` rows by the ascending sort ``keys``, numbered 1..k.

    ``orderBy().limit(k)`` is a per-partition top-k merged once; the at most
    ``k`` survivors are numbered by sorting them as one small array on the
    same keys, so nothing ever gathers more than ``k`` rows."""
    cols = df.columns
    top = df.withColumn("_key", F.struct(*keys)).orderBy("_key").limit(k)
    ranked = (top.groupBy()
              .agg(F.array_sort(F.collect_list(F.struct("_key", F.struct(*cols).alias("row"))))
                   .alias("rows"))
              .select(F.posexplode("rows").alias("pos", "r")))
    return ranked.select(*[F.col(f"r.row.{c}").alias(c) for c in cols],
                         (F.col("pos") + 1).cast("int").alias("rank"), F.lit(role).alias("role"))


def rank_accounts(checks: DataFrame, k: int = 3) -> DataFrame:
    """Per audit, the ``k`` accounts most in need of action and the best
    adopter by share of checks passed (ties to the lower account id), and for
    the creative audit the campaign passing most checks (ties to the lower
    campaign id, then account id)."""
    scores = account_scores(checks)
    out = []
    for name in (CAMPAIGN_AUDIT, CREATIVE_AUDIT):
        s = scores.filter(F.col("audit") == name).filter(F.col("score").isNotNull())
        out.append(_top(s, "needs_action", k, [F.col("score"), F.col("account_id")]))
        out.append(_top(s, "best_adopter", 1, [-F.col("score"), F.col("account_id")]))
    best = checks.filter(F.col("audit") == CREATIVE_AUDIT).select(
        "audit", "account_id", "campaign_id", F.col("passed").alias("checks_passed"),
        (F.col("passed") / F.lit(float(CREATIVE_CHECKS))).alias("score"))
    out.append(_top(best, "best_campaign", 1, [-F.col("checks_passed"), F.col("campaign_id"),
                                                F.col("account_id")]))
    cols = ["audit", "role", "rank", "account_id", "campaign_id", "score"]
    frames = [f.withColumn("campaign_id", F.col("campaign_id") if "campaign_id" in f.columns
                           else F.lit(None).cast("bigint")).select(*cols) for f in out]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def account_health_scorecard(checks: DataFrame) -> DataFrame:
    """Per account: the score of each audit and their mean."""
    scores = account_scores(checks)
    pivot = scores.groupBy("account_id").agg(
        F.max(F.when(F.col("audit") == CAMPAIGN_AUDIT, F.col("score"))).alias("campaign_score"),
        F.max(F.when(F.col("audit") == CREATIVE_AUDIT, F.col("score"))).alias("creative_score"))
    campaigns = checks.groupBy("account_id").agg(
        F.count_distinct("campaign_id").alias("audited_campaigns"))
    overall = F.try_divide(
        F.coalesce("campaign_score", F.lit(0.0)) + F.coalesce("creative_score", F.lit(0.0)),
        F.col("campaign_score").isNotNull().cast("int")
        + F.col("creative_score").isNotNull().cast("int"))
    return (pivot.join(campaigns, "account_id", "left")
            .select("account_id", "campaign_score", "creative_score", "audited_campaigns",
                    overall.alias("overall")))


_AUDIT_TITLES = {
    # Wording of the insight rows, per audited report.
    CAMPAIGN_AUDIT: ("Bid and budget audit", "Bid & budget"),
    CREATIVE_AUDIT: ("Creative audit", "Creatives"),
}


def build_insights(rankings: DataFrame, as_of: date) -> DataFrame:
    """One insight row per audited report, from templates: a summary
    naming the ranked accounts by id, and a short headline."""
    spark = rankings.sparkSession
    base = spark.createDataFrame([(a,) for a in _AUDIT_TITLES], "audit string")
    titles = F.create_map(*[F.lit(x) for a, (t, _) in _AUDIT_TITLES.items() for x in (a, t)])
    heads = F.create_map(*[F.lit(x) for a, (_, h) in _AUDIT_TITLES.items() for x in (a, h)])
    entry = F.format_string("%d (%.2f)", F.col("account_id"), F.col("score"))
    per_audit = rankings.groupBy("audit").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("role") == "needs_action",
                                               F.struct("rank", entry.alias("t"))))),
            lambda s: s["t"]), ", ").alias("needs"),
        F.max(F.when(F.col("role") == "best_adopter", entry)).alias("best"),
        F.max(F.when(F.col("role") == "best_campaign",
                     F.format_string("campaign %d of account %d (%.2f)", F.col("campaign_id"),
                                     F.col("account_id"), F.col("score")))).alias("campaign"),
        F.count_if(F.col("role") == "needs_action").alias("n_needs"))
    rows = base.join(per_audit, "audit", "left")
    summary = F.concat_ws(
        " ",
        F.concat(titles[F.col("audit")], F.lit(".")),
        F.when(F.col("n_needs") > 0,
               F.concat(F.lit("Accounts needing action (score): "), F.col("needs"), F.lit(".")))
        .otherwise(F.lit("No accounts were audited.")),
        F.when(F.col("best").isNotNull(),
               F.concat(F.lit("Best adopter: "), F.col("best"), F.lit("."))),
        F.when(F.col("campaign").isNotNull(),
               F.concat(F.lit("Best campaign: "), F.col("campaign"), F.lit("."))))
    headline = F.concat(heads[F.col("audit")], F.lit(": "),
                        F.coalesce(F.col("n_needs"), F.lit(0)).cast("string"),
                        F.lit(" accounts need action"))
    return rows.select(F.col("audit").alias("table"),
                       summary.alias("insights"),
                       headline.alias("headline"),
                       F.lit(as_of).alias("date"))


def mask_names(df: DataFrame, fillers: dict[str, str], guard: str = "account_name") -> DataFrame:
    """Demo masking: first two characters + filler + last character, for rows
    whose ``guard`` column is not NULL. Not anonymisation."""
    masked = {c: F.when(F.col(guard).isNotNull(), mask_text(c, filler)).otherwise(F.col(c))
              for c, filler in fillers.items()}
    return df.withColumns(masked)


ACCOUNT_FILLER = "xxxxx"
CAMPAIGN_FILLER = "yyyyyyyyyyy"


def bid_budget_rollup(campaign_data: DataFrame) -> DataFrame:
    """Daily bid and budget by (campaign name, account name), newest first.
    ``cpa`` is the average target, not cost per conversion."""
    return campaign_data.groupBy("campaign_name", "account_name", "date").agg(
        F.max("budget_amount").alias("budget_amount"), F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"), F.avg("tcpa").alias("cpa"))


def newest_first(df: DataFrame) -> DataFrame:
    """Order an extract by date, newest first (a range-partitioned sort)."""
    return df.orderBy(F.col("date").desc())


def creative_coverage_extract(assets_count: DataFrame) -> DataFrame:
    """The creative-count report with readable column names."""
    return assets_count.select(
        "campaign_name", "account_name", "has_product_feed",
        F.col("dmaa_descriptions_count").alias("descriptions"),
        F.col("aga_headlines_count").alias("headlines"),
        F.col("dmaa_square_mkt_imgs_count").alias("square_images"),
        F.col("dmaa_mkt_imgs_count").alias("landscape_images"),
        F.col("dmaa_logo_imgs_count").alias("logos"),
        F.col("dmaa_portrait_mkt_imgs_count").alias("portrait_images"),
        F.col("landscape_video_count").alias("landscape_videos"),
        F.col("square_video_count").alias("square_videos"),
        F.col("portrait_video_count").alias("portrait_videos"),
        "has_image_plus_video")
