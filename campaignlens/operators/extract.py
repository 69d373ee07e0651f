"""Extraction queries over landed exports.

Each function applies one export query's projection and filters to the raw
table: the channel, status and reporting-window predicates are plain column
comparisons against literals, so Catalyst pushes them into the Parquet scan.
Exact repeated rows are removed, because exports may land a row twice.

Removing repeats costs one shuffle per fact table. It is a plain
``distinct``, which Spark plans as a partial aggregate: every task drops its
own copies before the shuffle, so even a row repeated across a third of a
table reaches the exchange at most once per task. (Partitioning on a few key
columns first would let later steps reuse the exchange, but it would ship
every copy of a repeated row to one task.)
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.columns import in_window, last_segment, text_to_long

#: First and last reporting day, in days before the reporting date.
WINDOW = (90, 1)

CHANNEL = "DEMAND_GEN"
ENABLED = "ENABLED"

SETTINGS_COLUMNS = [
    "date", "account_id", "account_name", "campaign_id", "campaign_name",
    "shopping_disable_product_feed", "shopping_merchant_id", "bidding_strategy",
    "budget_amount", "bidding_strategy_mcv_troas", "bidding_strategy_troas",
    "campaign_mcv_troas", "campaign_troas", "bidding_strategy_mc_tcpa",
    "bidding_strategy_tcpa", "campaign_mc_tcpa", "campaign_tcpa", "cost", "conversions",
    "conversions_value", "all_conversions_value", "bidding_strategy_system_status",
]

ASSET_LISTS = [
    "dmaa_portrait_mkt_imgs", "dmaa_square_mkt_imgs", "dmaa_mkt_imgs", "dmaa_logo_imgs",
    "dvra_videos", "dvra_logo_imgs",
]

ADS_COLUMNS = [
    "aga_id", "aga_type", "dmaa_portrait_mkt_imgs", "dmaa_square_mkt_imgs", "dmaa_mkt_imgs",
    "dmaa_logo_imgs", "dmaa_descriptions", "aga_headlines", "dvra_videos",
    "dvra_long_headlines", "dvra_logo_imgs", "dvra_descriptions", "dvra_headlines",
    "account_id", "campaign_id", "ag_id", "campaign_name", "cc_config", "cc_strategy",
]

AUDIENCE_COLUMNS = [
    "date", "campaign_id", "account_id", "ag_id", "impressions", "clicks", "cost",
    "conversions", "conversions_value", "vt_conversions", "roas", "criterion_id",
    "audience_type", "audience_name",
]

ASSET_METRIC_COLUMNS = [
    "date", "impressions", "conversions", "conversions_value", "clicks", "ctr", "cost",
    "campaign_id", "campaign_name", "asset_type_inferred", "account_id", "account_name",
    "asset_id", "image_url",
]

CONVERSION_COLUMNS = [
    "date", "account_id", "campaign_id", "conversion_action_category",
    "conversion_action_name", "conversion_action", "number_of_conversions",
]


def in_channel(df: DataFrame) -> DataFrame:
    """Rows of the campaign channel the reports cover."""
    return df.filter(F.col("advertising_channel_type") == CHANNEL)


def reporting_window(df: DataFrame, as_of: date, start: int = 90, end: int = 1,
                     column: str = "date") -> DataFrame:
    """Keep ``as_of - start <= date <= as_of - end``, both ends inclusive."""
    return df.filter(in_window(column, as_of, start, end))


def eligible_accounts(campaign_settings: DataFrame) -> DataFrame:
    """Accounts with at least one enabled campaign in the channel, any date."""
    return (in_channel(campaign_settings)
            .filter(F.col("campaign_status") == ENABLED)
            .select("account_id").distinct())


def _with_key(key: list[str], columns: list[str]) -> list[str]:
    return [*key, *(c for c in columns if c not in key)]


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row; a NULL hashes apart from every value."""
    cells = [cell for name in columns for cell in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(F.lit(seed), *cells).alias(f"_digest_{seed}") for seed in (1, 2)]


def extract_campaign_settings(campaign_settings: DataFrame, as_of: date,
                              columns: list[str] | None = None,
                              window: tuple[int, int] = WINDOW) -> DataFrame:
    """Daily settings and metrics in the channel and window, whatever the status.

    Rows of one campaign and day are copies, so with ``columns`` only these and
    that key are read and compared."""
    rows = reporting_window(in_channel(campaign_settings), as_of, *window)
    names = SETTINGS_COLUMNS if columns is None else _with_key(["campaign_id", "date"], columns)
    return rows.select(*names).distinct()


def extract_ads(ad_group_ad: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Enabled ads of enabled campaigns in the channel; asset lists become lists of
    resource names (order and repeats kept, NULL stays NULL).

    Rows of one ad in one ad group are copies, so with ``columns`` only these and
    that key are read and compared."""
    names = ADS_COLUMNS if columns is None else _with_key(["ag_id", "aga_id"], columns)
    rows = (in_channel(ad_group_ad)
            .filter((F.col("campaign_status") == ENABLED) & (F.col("ad_status") == ENABLED)))
    flattened = {name: F.transform(F.col(name), lambda x: x["asset"]) for name in ASSET_LISTS}
    return rows.withColumns(flattened).select(*names).distinct()


def extract_audience_metrics(audience_metrics: DataFrame, as_of: date,
                             columns: list[str] | None = None,
                             window: tuple[int, int] = WINDOW) -> DataFrame:
    """Daily audience rows of enabled campaigns in the channel and window.

    Rows of one ad group, criterion and day are copies, so with ``columns`` only these
    and that key are read and compared."""
    names = AUDIENCE_COLUMNS if columns is None else _with_key(["ag_id", "criterion_id", "date"], columns)
    rows = reporting_window(in_channel(audience_metrics), as_of, *window)
    return rows.filter(F.col("campaign_status") == ENABLED).select(*names).distinct()


def extract_asset_metrics(asset_view: DataFrame, as_of: date, columns: list[str] | None = None,
                          window: tuple[int, int] = WINDOW) -> DataFrame:
    """Positive-cost ad-asset rows in the channel and window; no status filter.

    The table has no key, so copies are rows that are equal in every column. With
    ``columns``, rows are told apart by these and a 128-bit digest of the whole row, which
    is all that moves between the tasks."""
    rows = reporting_window(in_channel(asset_view), as_of, *window).filter(F.col("cost") > 0)
    if columns is None:
        return rows.select(*ASSET_METRIC_COLUMNS).distinct()
    return (rows.select(*columns, *row_digest(ASSET_METRIC_COLUMNS)).distinct()
            .select(*columns))


def extract_conversion_categories(categories: DataFrame, as_of: date,
                                  columns: list[str] | None = None,
                                  window: tuple[int, int] = WINDOW) -> DataFrame:
    """Daily conversions per action of enabled campaigns; DEFAULT and NULL categories dropped.

    Rows of one campaign, action and day are copies, so with ``columns`` only these and
    that key are read and compared."""
    names = CONVERSION_COLUMNS if columns is None else _with_key(
        ["campaign_id", "conversion_action", "date"], columns)
    rows = reporting_window(in_channel(categories), as_of, *window)
    rows = rows.filter((F.col("campaign_status") == ENABLED)
                       & (F.col("conversion_action_category") != "DEFAULT"))
    return rows.select(*names).distinct()


def extract_change_events(change_event: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Update edits on enabled campaigns whose calendar date lies in
    ``[as_of - days, as_of]``. The timestamp bounds are literals so they reach
    the scan."""
    lo = as_of - timedelta(days=days)
    hi = as_of + timedelta(days=1)
    rows = (in_channel(change_event)
            .filter((F.col("resource_change_operation") == "UPDATE")
                    & (F.col("campaign_status") == ENABLED)
                    & (F.col("date") >= F.lit(lo).cast("timestamp_ntz"))
                    & (F.col("date") < F.lit(hi).cast("timestamp_ntz"))))
    return rows.select("account_id", "date", "campaign_id").distinct()


def extract_lookalike_criteria(criteria: DataFrame) -> DataFrame:
    """Enabled lookalike user-list criteria; the list id is the resource name's last segment."""
    rows = criteria.filter((F.col("criterion_type") == "USER_LIST")
                           & (F.col("user_list_type") == "LOOKALIKE")
                           & (F.col("status") == ENABLED))
    return rows.select(
        "criterion_id",
        text_to_long(last_segment("user_list")).alias("user_list_id"),
    ).distinct()


def extract_video_assets(asset: DataFrame) -> DataFrame:
    """(account, asset, video id) of video assets."""
    return (asset.filter(F.col("asset_type") == "YOUTUBE_VIDEO")
            .select("account_id", "asset_id", "video_id").distinct())


def extract_dda_actions(conversion_action: DataFrame) -> DataFrame:
    """Enabled conversion actions with data-driven attribution."""
    rows = conversion_action.filter((F.col("attribution_model") == "DATA_DRIVEN")
                                    & (F.col("status") == ENABLED))
    return rows.select(
        "account_id",
        F.col("attribution_model").alias("dda_conversion_action"),
        "conversion_action_name",
        "conversion_action_id",
    ).distinct()


def extract_customers(ads_account: DataFrame) -> DataFrame:
    """Account names, currencies and enhanced-conversions flags, unchanged."""
    return ads_account.select("account_id", "account_name", "currency_code", "ecl_enabled")


def account_link_ids(ocid_mapping: DataFrame) -> DataFrame:
    """Distinct (account, dashboard link id); repeated mapping rows count once."""
    return (ocid_mapping.select(F.col("customer_id").alias("account_id"), "ocid")
            .distinct())


def cap_change_events(changes: DataFrame, n: int = 10000) -> DataFrame:
    """The newest ``n`` edits of each account, ranked by date descending then
    campaign id.

    One account may hold a large share of all edits. Edits are first counted per
    account and day, which tells the day that the n-th newest one falls on; only edits
    from that day on are sorted, little more than ``n`` per account."""
    day = F.col("date").cast("date").alias("_day")
    newest_days = Window.partitionBy("account_id").orderBy(F.col("_day").desc())
    needed = (changes.groupBy("account_id", day).count()
              .withColumn("_newer", F.sum("count").over(newest_days) - F.col("count"))
              .filter(F.col("_newer") < n)
              .groupBy("account_id").agg(F.min("_day").alias("_since")))
    recent = changes.join(needed, "account_id").filter(F.col("date").cast("date") >= F.col("_since"))
    newest = Window.partitionBy("account_id").orderBy(F.col("date").desc(), F.col("campaign_id").asc())
    ranked = recent.withColumn("rank", F.row_number().over(newest).cast("bigint"))
    return ranked.filter(F.col("rank") <= n).select("account_id", "rank", "date", "campaign_id")
