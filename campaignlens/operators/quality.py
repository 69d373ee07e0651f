"""Validation counts over the landed exports.

Each table is scanned once and grouped by all of its columns; one small
aggregate over the groups gives its row count, its distinct-row count and
the count of every applicable check, and the results are unpivoted into ``table_name, check_name, total_rows, bad_rows``.
Every applicable check is reported, zero or not.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.functions.columns import in_window
from campaignlens.operators.extract import CHANNEL, row_digest
from campaignlens.sources.schemas import RAW_SCHEMAS

RESOURCE_CHECKS = {
    # Tables whose resource-name column must hold a separator.
    "adgroupad_asset_view": ("asset_type_inferred", "~"),
    "campaign_conversion_action_category": ("conversion_action", "/"),
}


def _checks(name: str, as_of: date) -> dict[str, F.Column]:
    """Per-row predicates of the checks that apply to table ``name``."""
    schema = RAW_SCHEMAS[name]
    fields = {f.name: f.dataType for f in schema.fields}
    checks: dict[str, F.Column] = {}
    if "advertising_channel_type" in fields:
        checks["other_channel"] = F.coalesce(F.col("advertising_channel_type") != CHANNEL,
                                             F.lit(True))
    if isinstance(fields.get("date"), T.DateType):
        checks["outside_window"] = F.coalesce(~in_window("date", as_of), F.lit(True))
    if name in RESOURCE_CHECKS:
        column, sep = RESOURCE_CHECKS[name]
        checks["malformed_resource"] = F.coalesce(~F.col(column).contains(sep), F.lit(False))
    if name == "fetched_payloads":
        checks["failed_fetch"] = F.coalesce(F.col("http_status") != 200, F.lit(True))
    return checks


def table_quality(df: DataFrame, name: str, as_of: date) -> DataFrame:
    """Rows are first grouped by a 128-bit digest of all columns and the outcome of
    the checks (one narrow shuffle, map-side combined), which yields both the
    distinct-row count and, weighted by each group's size, the total and
    per-check counts."""
    checks = {k: F.col(k) for k in _checks(name, as_of)}
    lists = {f.name: F.to_json(f.name) for f in df.schema if isinstance(f.dataType, T.ArrayType)}
    groups = (df.withColumns(_checks(name, as_of)).withColumns(lists)
              .select(*row_digest(df.columns), *checks)
              .groupBy("_digest_1", "_digest_2", *checks).agg(F.count(F.lit(1)).alias("_n")))
    totals = groups.groupBy().agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(F.sum(F.when(c, F.col("_n"))), F.lit(0)).alias(k)
          for k, c in checks.items()])
    entries = [F.struct(F.lit("exact_repeat").alias("check_name"),
                        (F.col("total_rows") - F.col("distinct_rows")).alias("bad_rows"))]
    entries += [F.struct(F.lit(k).alias("check_name"), F.col(k).cast("bigint").alias("bad_rows"))
                for k in checks]
    return totals.select(F.lit(name).alias("table_name"), "total_rows",
                         F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.check_name", "total_rows", "e.bad_rows")


def raw_quality_report(raw, as_of: date) -> DataFrame:
    """One row per table and applicable check."""
    frames = [table_quality(raw[name], name, as_of) for name in RAW_SCHEMAS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
