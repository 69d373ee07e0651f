"""What to do next, from the audits and extracts: where to move budget, which lookalike
list to add, which campaigns to look at today, and whether the best practices pay off.

Rows are reduced to one per campaign, and the choice of an account to one row, before
they meet, so campaigns of one account are never paired with each other."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import micros_to_units, safe_ratio
from campaignlens.operators.audit import SHORTFALLS
from campaignlens.operators.campaigns import account_rates, attach_link_ids, to_usd

CAMPAIGN = ["account_id", "campaign_id"]
#: Columns of the campaign settings that ``budget_shift_plan`` reads.
BUDGET_COLUMNS = ["account_id", "campaign_status", "bidding_strategy_system_status", "budget_amount",
                  "cost", "conversions"]
PRACTICES = ["budget", "lookalike", "steady_bids", "image_plus_video",
             *(name.removesuffix("_short") for name, _ in SHORTFALLS)]


def budget_shift_plan(settings: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Daily budget that campaigns leave unspent, and the account's most efficient campaign
    that is limited by its budget and could use it.

    Looks at the last ``days`` days of campaigns that still ran yesterday. Only campaigns with a
    higher cost per conversion than the receiver, or without conversions, give budget away."""
    recent = settings.filter(F.col("date") >= F.lit(as_of - timedelta(days=days)))
    yesterday = F.col("date") == F.lit(as_of - timedelta(days=1))
    known = F.col("budget_amount").isNotNull()
    limited = F.col("bidding_strategy_system_status") == "LIMITED_BY_BUDGET"
    campaigns = recent.groupBy(*CAMPAIGN).agg(
        F.bool_or(yesterday & (F.col("campaign_status") == "ENABLED")).alias("running"),
        F.coalesce(F.bool_or(yesterday & limited), F.lit(False)).alias("limited"),
        safe_ratio(micros_to_units(F.sum("cost")), F.sum("conversions")).alias("cpa"),
        safe_ratio(micros_to_units(F.sum(F.when(known, F.col("budget_amount") - F.col("cost")))),
                   F.count("budget_amount")).alias("unspent")).filter("running")
    receivers = (campaigns.filter(F.col("limited") & F.col("cpa").isNotNull()).groupBy("account_id")
                 .agg(F.min(F.struct("cpa", "campaign_id")).alias("to")))
    return (campaigns.join(receivers, "account_id")
            .filter(~F.col("limited") & (F.col("unspent") > 0)
                    & (F.col("cpa").isNull() | (F.col("cpa") > F.col("to.cpa"))))
            .select("account_id", F.col("campaign_id").alias("from_campaign_id"),
                    F.col("to.campaign_id").alias("to_campaign_id"), F.col("unspent").alias("amount"),
                    F.col("cpa").alias("from_cpa"), F.col("to.cpa").alias("to_cpa")))


def lookalike_suggestions(budget_audit: DataFrame, audience: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """For each campaign without a lookalike audience, the lookalike list with most conversions
    in its account's other campaigns; NULL where the account uses none that converts."""
    used = audience.join(lookalikes.filter(F.col("user_list_id").isNotNull()), "criterion_id")
    conversions = F.sum(F.col("conversions").cast("decimal(20,6)"))  # exact, so that ties are ties
    lists = (used.groupBy(*CAMPAIGN, "user_list_id")
             .agg(conversions.alias("conversions"), F.sum("cost").alias("cost"))
             .groupBy("account_id", "user_list_id")
             .agg(F.count("*").alias("campaigns"), F.sum("conversions").alias("conversions"),
                  F.sum("cost").alias("cost")).filter(F.col("conversions") > 0))
    best = lists.groupBy("account_id").agg(F.min_by(
        F.struct("user_list_id", "campaigns", "conversions", "cost"),
        F.struct(-F.col("conversions"), "cost", "user_list_id")).alias("best"))
    found = F.col("best.conversions").cast("double")
    return (budget_audit.filter(~F.col("has_lookalike")).join(best, "account_id", "left")
            .select(*CAMPAIGN, "best.user_list_id", "best.campaigns", found.alias("conversions"),
                    safe_ratio(micros_to_units("best.cost"), found).alias("cpa")))


def _alert_checks(budget_audit: DataFrame, settings: DataFrame) -> DataFrame:
    """The audit's rows with the checks that alerts are about; NULL is unknown."""
    limited = F.coalesce(F.col("bidding_strategy_system_status") == "LIMITED_BY_BUDGET", F.lit(False))
    latest = settings.groupBy(*CAMPAIGN).agg(F.max_by(limited, "date").alias("limited"))
    return budget_audit.join(latest, CAMPAIGN).withColumn("checks", F.create_map(
        F.lit("budget"), F.col("budget_ok"), F.lit("lookalike"), F.col("has_lookalike"),
        F.lit("budget_limit"), ~F.col("limited")))


def audit_alerts(now: tuple[DataFrame, DataFrame], then: tuple[DataFrame, DataFrame],
                 links: DataFrame) -> DataFrame:
    """Checks that campaigns newly fail, and checks that they failed ``then`` and pass ``now``.

    Both are a bid and budget audit and the settings that it is of."""
    before = _alert_checks(*then).select(*CAMPAIGN, F.col("checks").alias("before"))
    rows = _alert_checks(*now).join(before, CAMPAIGN, "left").select(
        "*", F.explode("checks").alias("check_name", "passes"))
    passed = F.try_element_at("before", F.col("check_name"))
    change = (F.when(~F.col("passes") & F.coalesce(passed, F.lit(True)), "new")
              .when(F.col("passes") & ~passed, "resolved"))
    changed = rows.withColumn("change", change).filter(F.col("change").isNotNull())
    return attach_link_ids(changed, links).select(*CAMPAIGN, "check_name", "change", "latest_date",
                                                  "latest_budget_usd", "ocid")


def best_practice_effect(settings: DataFrame, customers: DataFrame, rates: DataFrame,
                         budget_audit: DataFrame, bid_changes: DataFrame, creative: DataFrame) -> DataFrame:
    """Per best practice, cost per conversion of the campaigns that follow it against others of
    the same accounts. Accounts whose campaigns all follow it, or none, say nothing and are left out."""
    spent = (settings.groupBy(*CAMPAIGN).agg(F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"))
             .join(account_rates(customers, rates), "account_id").withColumn("cost", to_usd("cost"))
             .filter(F.col("cost").isNotNull()).select(*CAMPAIGN, "cost", "conversions"))
    moved = bid_changes.select(*CAMPAIGN).distinct().withColumn("moved", F.lit(True))
    judged: dict[str, Column] = {"image_plus_video": F.col("image_plus_video")} | {
        name.removesuffix("_short"): F.col(name) == 0 for name, _ in SHORTFALLS}
    creatives = creative.groupBy(*CAMPAIGN).agg(*[F.bool_and(ok).alias(name) for name, ok in judged.items()])
    checks = {"budget": F.col("budget_ok"), "lookalike": F.col("has_lookalike"),
              "steady_bids": F.col("moved").isNull()} | {name: F.col(name) for name in judged}
    rows = (spent.join(budget_audit, CAMPAIGN, "left").join(moved, CAMPAIGN, "left")
            .join(creatives, CAMPAIGN, "left")
            .select("account_id", "cost", "conversions", F.explode(F.create_map(
                *[x for name, ok in checks.items() for x in (F.lit(name), ok)])).alias("check_name", "passes"))
            .filter(F.col("passes").isNotNull()))
    sides = {"passing": F.col("passes"), "failing": ~F.col("passes")}
    accounts = rows.groupBy("check_name", "account_id").agg(*[
        expr for side, own in sides.items() for expr in (
            F.count_if(own).alias(f"{side}_campaigns"),
            F.sum(F.when(own, F.col("cost"))).alias(f"{side}_cost"),
            F.sum(F.when(own, F.col("conversions"))).alias(f"{side}_conversions"))])
    mixed = accounts.filter((F.col("passing_campaigns") > 0) & (F.col("failing_campaigns") > 0))

    def cpa(side: str, total=F.col) -> Column:
        return safe_ratio(total(f"{side}_cost"), total(f"{side}_conversions"))

    found = mixed.groupBy("check_name").agg(
        F.count("*").alias("accounts"), *[F.sum(f"{side}_campaigns").alias(f"{side}_campaigns") for side in sides],
        *[cpa(side, F.sum).alias(f"{side}_cpa") for side in sides],
        F.count_if(cpa("passing") < cpa("failing")).alias("accounts_better"))
    every = settings.sparkSession.createDataFrame([(name,) for name in PRACTICES], "check_name string")
    counts = ["accounts", "passing_campaigns", "failing_campaigns", "accounts_better"]
    return every.join(found, "check_name", "left").fillna(0, counts).select(
        "check_name", *counts[:3], "passing_cpa", "failing_cpa", counts[3])
