"""Spend, budget and efficiency analyses over the daily campaign extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.columns import micros_to_units, safe_ratio
from campaignlens.operators.campaigns import convert_currency, to_usd


def account_daily_spend_usd(settings: DataFrame, customers: DataFrame,
                            rates: DataFrame) -> DataFrame:
    """Daily spend and budget per account in USD at the current rate.

    Micros are summed per account and day first (a partial aggregate), and the
    rate is applied to the sums: the rate is constant within an account.
    """
    daily = (settings.groupBy("account_id", "date")
             .agg(F.count_distinct("campaign_id").alias("campaigns"),
                  F.sum("cost").alias("cost"),
                  F.sum("budget_amount").alias("budget")))
    converted = convert_currency(daily, customers, rates, ["cost", "budget"])
    return converted.select("account_id", "date", "currency_code", "campaigns",
                            F.col("cost").alias("cost_usd"), F.col("budget").alias("budget_usd"))


def budget_limited_share(settings: DataFrame) -> DataFrame:
    """Per campaign: days, days limited by budget and cost over budget on budgeted days."""
    limited = F.coalesce(F.col("bidding_strategy_system_status") == "LIMITED_BY_BUDGET",
                         F.lit(False))
    budgeted = F.col("budget_amount") > 0
    agg = settings.groupBy("account_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(limited).alias("limited_days"),
        F.sum(F.when(budgeted, F.col("cost"))).alias("_cost"),
        F.sum(F.when(budgeted, F.col("budget_amount"))).alias("_budget"))
    return agg.select(
        "account_id", "campaign_id", "days", "limited_days",
        (F.col("limited_days") / F.col("days")).alias("limited_share"),
        safe_ratio(F.col("_cost").cast("double"), "_budget").alias("utilisation"))


def rate_calendar(history: DataFrame, since: date, until: date) -> DataFrame:
    """Expand rate snapshots into one row per (currency, day) they are in force,
    from the snapshot date to the day before the currency's next snapshot (or
    ``until``), within ``since`` to ``until``. The result grows with days × currencies only, not with facts,
    and turns the as-of lookup into an equi-join."""
    w = Window.partitionBy("target_currency").orderBy("date")
    spans = history.select(
        "target_currency", "rate", F.col("date").alias("rate_date"),
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(until)).alias("last_day"))
    days = spans.filter((F.col("last_day") >= F.greatest("rate_date", F.lit(since)))
                        & (F.col("rate_date") <= F.lit(until))).select(
        "target_currency", "rate", "rate_date",
        F.explode(F.sequence(F.greatest("rate_date", F.lit(since)),
                             F.least("last_day", F.lit(until)))).alias("date"))
    return days


def spend_at_month_rate(settings: DataFrame, customers: DataFrame, history: DataFrame,
                        since: date, until: date) -> DataFrame:
    """Daily campaign cost in USD at the snapshot in force on that day.

    ``settings`` has the days from ``since`` to ``until``. The rate calendar
    holds one row per currency code and day of that window at most, whatever the number of cost rows, so it is broadcast and the
    cost rows are never shuffled by currency (a few currencies carry most
    rows)."""
    calendar = rate_calendar(history, since, until).withColumnRenamed("target_currency", "currency_code")
    rows = (settings.select("date", "account_id", "campaign_id", "cost")
            .join(customers.select("account_id", "currency_code"), "account_id", "left")
            .join(F.broadcast(calendar), ["currency_code", "date"], "left"))
    return rows.select("date", "account_id", "campaign_id", "rate_date",
                       to_usd("cost").alias("cost_usd"))


def campaign_efficiency(settings: DataFrame, targets: DataFrame) -> DataFrame:
    """Realised CPA and ROAS per campaign next to its resolved targets."""
    agg = settings.groupBy("account_id", "campaign_id").agg(
        F.sum("cost").alias("_cost"), F.sum("conversions").alias("conversions"),
        F.sum("conversions_value").alias("conversions_value"))
    rows = agg.join(targets, ["account_id", "campaign_id"], "left")
    cost = micros_to_units("_cost")
    cpa = safe_ratio(cost, "conversions")
    return rows.select(
        "account_id", "campaign_id", cost.alias("cost"), "conversions", "conversions_value",
        cpa.alias("cpa"), safe_ratio("conversions_value", cost).alias("roas"),
        "troas", "tcpa", safe_ratio(cpa, "tcpa").alias("cpa_vs_target"))


def weekly_cost_change(settings: DataFrame) -> DataFrame:
    """Weekly cost per campaign against the previous calendar week.

    The previous week is found by an equi-join on ``week_start - 7``, not by a
    window, so a gap week gives NULL rather than an older week."""
    weekly = (settings
              .groupBy("campaign_id", F.date_trunc("week", "date").cast("date").alias("week_start"))
              .agg(F.first("account_id", ignorenulls=True).alias("account_id"),
                   F.sum("cost").alias("_cost"), F.count(F.lit(1)).alias("days"))
              .withColumn("cost", micros_to_units("_cost")))
    prev = weekly.select("campaign_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("cost").alias("previous_cost"))
    rows = weekly.join(prev, ["campaign_id", "week_start"], "left")
    return rows.select("campaign_id", "week_start", "account_id", "cost", "days",
                       "previous_cost",
                       (safe_ratio("cost", "previous_cost") - 1).alias("change"))


def unmapped_account_activity(settings: DataFrame, ocid_mapping: DataFrame) -> DataFrame:
    """Accounts with spend but no link id, which link-joined reports drop."""
    mapped = ocid_mapping.select(F.col("customer_id").alias("account_id"))
    agg = (settings.join(mapped, "account_id", "left_anti")
           .groupBy("account_id")
           .agg(F.count_distinct("campaign_id").alias("campaigns"),
                F.count_distinct("date").alias("days"),
                F.sum("cost").alias("_cost")))
    return agg.select("account_id", "campaigns", "days", micros_to_units("_cost").alias("cost"))


def missing_rate_accounts(settings: DataFrame, customers: DataFrame,
                          rates: DataFrame) -> DataFrame:
    """Accounts with spend whose currency has no usable rate."""
    spend = settings.groupBy("account_id").agg(F.sum("cost").alias("_cost"))
    rate = rates.select(F.col("target_currency").alias("currency_code"), "rate",
                        F.lit(True).alias("_has_rate"))
    accounts = customers.select("account_id", "currency_code", F.lit(True).alias("_known"))
    rows = (spend.join(accounts, "account_id", "left")
            .join(F.broadcast(rate), "currency_code", "left"))
    reason = (F.when(F.col("_known").isNull() | F.col("currency_code").isNull(),
                     F.lit("no_account"))
              .when(F.col("_has_rate").isNull(), F.lit("no_rate"))
              .when(F.col("rate") == 0, F.lit("zero_rate")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("account_id", "currency_code", "reason",
                    micros_to_units("_cost").alias("cost")))


def campaign_latest_settings(campaign_rows: DataFrame) -> DataFrame:
    """Each campaign's latest exported day; ``max_by`` is a partial aggregate,
    so no campaign's history is gathered in one place."""
    latest = F.struct("date", "account_id", "account_name", "campaign_name", "campaign_status",
                      "bidding_strategy", "budget_amount", "bidding_strategy_system_status")
    agg = campaign_rows.groupBy("campaign_id").agg(
        F.min("date").alias("first_date"), F.max_by(latest, "date").alias("s"))
    return agg.select(
        "campaign_id", "first_date", F.col("s.date").alias("latest_date"), "s.account_id",
        "s.account_name", "s.campaign_name", "s.campaign_status", "s.bidding_strategy",
        micros_to_units("s.budget_amount").alias("budget"), "s.bidding_strategy_system_status")


def approx_daily_cost_quantiles(settings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 of daily campaign cost per account, from a
    mergeable quantile sketch (no per-account sort)."""
    cost = micros_to_units("cost")
    agg = settings.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx(cost, [0.5, 0.9], accuracy).alias("q"))
    return agg.select("account_id", "days", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))
