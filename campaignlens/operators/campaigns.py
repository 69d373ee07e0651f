"""Campaign × day report: spend and budget in USD, bid targets, edits,
channel coverage, lookalike and budget-limit flags.

Per-campaign attributes (targets, channel label, lookalike flag, rate, link
id, daily edit counts) are aggregated and gathered into one row per campaign
before they meet the daily rows in a single join. Which strategy runs is
left to adaptive execution, which broadcasts a side only once its measured
size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.columns import first_positive, micros_to_units, safe_ratio, yes_no

TROAS_ORDER = ["campaign_mcv_troas", "campaign_troas", "bidding_strategy_mcv_troas",
               "bidding_strategy_troas"]
TCPA_ORDER = ["campaign_mc_tcpa", "campaign_tcpa", "bidding_strategy_mc_tcpa",
              "bidding_strategy_tcpa"]

def resolved_troas():
    """First positive tROAS in campaign-then-strategy order, else 0."""
    return first_positive(*TROAS_ORDER).cast("double")


def resolved_tcpa():
    """First positive tCPA in the same order, in currency units, else 0."""
    return micros_to_units(first_positive(*TCPA_ORDER))


def resolve_bid_targets(settings: DataFrame) -> DataFrame:
    """Resolved tROAS and tCPA (currency units) of each campaign day; never NULL."""
    return settings.select("date", "account_id", "campaign_id", "bidding_strategy",
                           resolved_troas().alias("troas"), resolved_tcpa().alias("tcpa"))


def campaign_targets(daily_targets: DataFrame) -> DataFrame:
    """One tROAS and one tCPA per campaign: the maximum daily value."""
    return (daily_targets.groupBy("account_id", "campaign_id")
            .agg(F.max("troas").alias("troas"), F.max("tcpa").alias("tcpa")))


def campaign_channel_coverage(ads: DataFrame) -> DataFrame:
    """Coverage label per campaign from its enabled ads' channel controls."""
    agg = ads.groupBy("campaign_id").agg(
        F.bool_or(F.coalesce(F.col("cc_config") == "SELECTED_CHANNELS", F.lit(False))).alias("sel"),
        F.bool_or(F.coalesce(F.col("cc_strategy") == "ALL_OWNED_AND_OPERATED_CHANNELS",
                             F.lit(False))).alias("owned"))
    label = (F.when(F.col("sel"), F.lit("Customised Coverage"))
             .when(F.col("owned"), F.lit("Owned Channels"))
             .otherwise(F.lit("All Channels")))
    return agg.select("campaign_id", label.alias("selected_channels"))


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Edits per account, campaign and calendar day."""
    return (changes.groupBy("account_id", "campaign_id", F.to_date("date").alias("change_date"))
            .agg(F.count(F.lit(1)).alias("change_count")))


def lookalike_campaigns(audience: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Campaigns with an audience row on a lookalike criterion (id match only)."""
    criteria = lookalikes.select("criterion_id").distinct()
    return (audience.select("campaign_id", "criterion_id")
            .join(criteria, "criterion_id", "left_semi")
            .select("campaign_id").distinct())


def account_rates(customers: DataFrame, rates: DataFrame) -> DataFrame:
    """Account → currency → rate. Rates hold one row per currency code, a set
    bounded by the currencies in existence, so they are broadcast."""
    rate = rates.select(F.col("target_currency").alias("currency_code"), "rate")
    return (customers.select("account_id", "currency_code")
            .join(F.broadcast(rate), "currency_code", "left"))


def budget_limited_flag(status: str = "bidding_strategy_system_status"):
    """'YES' when the bidding system reports the campaign limited by budget;
    any other status, NULL included, gives 'NO'."""
    return yes_no(F.coalesce(F.col(status) == "LIMITED_BY_BUDGET", F.lit(False)))


def attach_link_ids(df: DataFrame, links: DataFrame, how: str = "left") -> DataFrame:
    """Add the dashboard link id by account. ``links`` holds one row per
    account (distinct mapping rows), so the join never multiplies ``df``.
    An inner join drops accounts without a link id."""
    return df.join(links.select("account_id", "ocid"), "account_id", how)


def convert_currency(df: DataFrame, customers: DataFrame, rates: DataFrame,
                     cols: list[str]) -> DataFrame:
    """Convert micros columns to US dollars by the account's currency: add
    ``currency_code`` and ``rate`` and replace each of ``cols`` with
    micros ÷ 1e6 ÷ rate (NULL without a rate or with a zero rate)."""
    money = account_rates(customers, rates).select("account_id", "currency_code", "rate")
    return df.join(money, "account_id", "left").withColumns({c: to_usd(c) for c in cols})


def to_usd(micros_col: str, rate_col: str = "rate"):
    """Micros ÷ 1e6 ÷ rate; NULL without a rate or with a zero rate."""
    return safe_ratio(micros_to_units(micros_col), rate_col)


def campaign_attributes(settings: DataFrame, ads: DataFrame, audience: DataFrame,
                        lookalikes: DataFrame, changes: DataFrame, customers: DataFrame,
                        links: DataFrame, rates: DataFrame) -> DataFrame:
    """Everything the campaign report adds to a daily row, gathered into one
    row per (account, campaign): resolved targets, channel label, lookalike
    flag, the account's rate and link id, and the campaign's daily edit counts
    as a date → count map (at most one entry per day of the 28-day change
    window). The daily rows then need a single join."""
    targets = campaign_targets(resolve_bid_targets(settings))
    channels = campaign_channel_coverage(ads)
    looks = lookalike_campaigns(audience, lookalikes).withColumn("_look", F.lit(True))
    edits = (daily_change_counts(changes)
             .filter(F.col("change_date").isNotNull())
             .groupBy("account_id", "campaign_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("change_date", "change_count")))
                  .alias("_edits")))
    money = account_rates(customers, rates).select("account_id", "rate")
    per_campaign = (targets
                    .join(channels, "campaign_id", "left")
                    .join(looks, "campaign_id", "left")
                    .join(edits, ["account_id", "campaign_id"], "left")
                    .join(money, "account_id", "left"))
    return attach_link_ids(per_campaign, links, "left")


def campaign_data(settings: DataFrame, ads: DataFrame, audience: DataFrame,
                  lookalikes: DataFrame, changes: DataFrame, customers: DataFrame,
                  links: DataFrame, rates: DataFrame) -> DataFrame:
    """The flagship campaign × day report.

    ``settings``, ``ads``, ``audience`` and ``changes`` are the extracts;
    ``links`` the distinct link ids; ``rates`` the current snapshot. The daily
    rows meet the per-campaign attributes in one join, so the large side is
    shuffled at most once more whatever join strategy runs (not once per
    attribute).
    """
    attrs = campaign_attributes(settings, ads, audience, lookalikes, changes, customers, links,
                                rates)
    joined = settings.join(attrs, ["account_id", "campaign_id"], "left")
    return joined.select(
        "date", "account_id", "account_name", "campaign_id", "campaign_name",
        "bidding_strategy", "shopping_disable_product_feed", "shopping_merchant_id",
        to_usd("budget_amount").alias("budget_amount"),
        "troas", "tcpa",
        to_usd("cost").alias("cost"),
        "conversions", "ocid",
        F.try_element_at("_edits", F.col("date")).alias("change_count_by_date"),
        "selected_channels",
        yes_no(F.col("_look").isNotNull()).alias("has_lookalike_audience"),
        budget_limited_flag().alias("is_limited_by_budget"),
    )


def edit_impact(changes: DataFrame, settings: DataFrame, span: int = 7) -> DataFrame:
    """What followed each day of edits: the campaign's days, cost and conversions in the
    ``span`` days before it and in those after it, and how cost per conversion changed.

    Edit days and metric days of a campaign lie on one time line, and a frame of days before
    and after each row adds up the metrics, so no edit is paired with its days. A day
    counts for every edit day that it is near to."""
    key = ["account_id", "campaign_id"]
    edits = changes.groupBy(*key, F.col("date").cast("date").alias("date")).agg(F.count("*").alias("edits"))
    days = settings.select(*key, "date", F.lit(1).alias("days"), "cost", "conversions")
    line = (edits.unionByName(days, allowMissingColumns=True)
            .withColumn("_day", F.unix_date("date")))
    order = Window.partitionBy(*key).orderBy("_day")
    periods = {"before": order.rangeBetween(-span, -1), "after": order.rangeBetween(1, span)}
    totals = {f"{m}_{when}": F.coalesce(F.sum(m).over(frame), F.lit(0))
              for m in ("days", "cost", "conversions") for when, frame in periods.items()}

    def cpa(when: str):
        return safe_ratio(f"cost_{when}", f"conversions_{when}")

    money = {name: micros_to_units(name) for name in ("cost_before", "cost_after")}
    return (line.withColumns(totals).filter(F.col("edits").isNotNull()).withColumns(money)
            .select(*key, F.col("date").alias("edit_date"), "edits", *totals,
                    safe_ratio(cpa("after"), cpa("before")).alias("cpa_ratio")))
