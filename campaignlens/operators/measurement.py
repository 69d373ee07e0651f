"""Conversion measurement per account: recent conversion actions, their
categories, enhanced-conversions and data-driven-attribution status.

"Latest day per account" is computed as a per-account maximum (a partial
aggregate) joined back on (account, date), not as a window over each
account's rows: one large account would otherwise sort all of its rows in
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.campaigns import attach_link_ids

ACTION_ID_PATTERN = r"/([^/]+)/?$"


def action_id_from_resource(c: str):
    """Text after the last '/', a trailing '/' ignored; NULL when empty."""
    return F.nullif(F.regexp_extract(F.col(c), ACTION_ID_PATTERN, 1), F.lit(""))


def latest_conversion_actions(categories: DataFrame) -> DataFrame:
    """Distinct actions on each account's latest day, with the id from the resource name."""
    latest_day = categories.groupBy("account_id").agg(F.max("date").alias("date"))
    rows = categories.join(latest_day, ["account_id", "date"], "left_semi")
    return rows.select(
        "account_id", "conversion_action_category", "conversion_action_name",
        action_id_from_resource("conversion_action").alias("conversion_action_id"),
    ).distinct()


def conversion_action_summary(latest: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct recent action names and sorted categories per account that has
    campaign settings in the window."""
    with_settings = latest.join(settings.select("account_id").distinct(), "account_id",
                                "left_semi")
    return with_settings.groupBy("account_id").agg(
        F.count_distinct("conversion_action_name").alias("ca_name_count"),
        F.array_join(F.array_sort(F.collect_set("conversion_action_category")), ", ")
        .alias("ca_category_list"))


def dda_adoption(latest: DataFrame, dda: DataFrame) -> DataFrame:
    """Per data-driven-attribution account, the number of (DDA action, latest
    row) pairs matching on action id alone. Latest rows are first reduced to
    a count per action id, so the pairing is a join against one row per id."""
    per_id = (latest.filter(F.col("conversion_action_id").isNotNull())
              .groupBy("conversion_action_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = (dda.select("account_id",
                        F.col("conversion_action_id").cast("string").alias("conversion_action_id"))
             .join(per_id, "conversion_action_id", "inner"))
    return pairs.groupBy("account_id").agg(F.sum("n").cast("bigint").alias("dda_action_matches"))


def measurement_status(enabled: Column) -> Column:
    """'ENABLED' when ``enabled`` is true; false, NULL and missing give 'DISABLED'."""
    return F.when(enabled == F.lit(True), F.lit("ENABLED")).otherwise(F.lit("DISABLED"))


def account_conversion_action(settings: DataFrame, links: DataFrame, latest: DataFrame,
                              customers: DataFrame, dda: DataFrame) -> DataFrame:
    """One row per (linked account with settings, distinct account name)."""
    accounts = attach_link_ids(settings.select("account_id", "account_name").distinct(),
                               links, "inner")
    summary = conversion_action_summary(latest, settings)
    latest_ids = latest.select("conversion_action_id").filter(
        F.col("conversion_action_id").isNotNull()).distinct()
    dda_accounts = (dda.select("account_id",
                               F.col("conversion_action_id").cast("string")
                               .alias("conversion_action_id"))
                    .join(latest_ids, "conversion_action_id", "left_semi")
                    .select("account_id").distinct()
                    .withColumn("_dda", F.lit(True)))
    ecl = customers.select("account_id", "ecl_enabled")
    rows = (accounts.join(summary, "account_id", "left")
            .join(dda_accounts, "account_id", "left")
            .join(ecl, "account_id", "left"))
    return rows.select(
        "account_id", "account_name", "ocid",
        F.coalesce(F.col("ca_name_count").cast("string"), F.lit("0")).alias("ca_name_count"),
        F.coalesce(F.col("ca_category_list"), F.lit("--")).alias("ca_category_list"),
        measurement_status(F.col("ecl_enabled")).alias("ecl_status"),
        measurement_status(F.col("_dda").isNotNull()).alias("dda_conversion_action_status"),
    )


def conversion_category_daily(categories: DataFrame) -> DataFrame:
    """Daily conversions, distinct actions and campaigns per account and category."""
    return (categories.groupBy("account_id", "date", "conversion_action_category")
            .agg(F.sum("number_of_conversions").alias("conversions"),
                 F.count_distinct("conversion_action").alias("actions"),
                 F.count_distinct("campaign_id").alias("campaigns")))
