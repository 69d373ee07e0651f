"""Row-multiset comparison of a Spark result with DuckDB, with float tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

RAW_TABLES = ["ads_account", "ocid_mapping", "campaign_settings", "ad_group_ad", "asset",
              "adgroupad_asset_view", "ad_group_criterion", "audience_metrics",
              "conversion_action", "campaign_conversion_action_category", "change_event",
              "fetched_payloads"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        missing = set(right) - set(left)
        extra = set(left) - set(right)
        return [f"row counts differ: spark {len(left)} duckdb {len(right)}",
                f"only in duckdb: {list(missing)[:limit]}", f"only in spark: {list(extra)[:limit]}"]
    out = []
    for a, b in zip(left, right):
        if not _close(a, b):
            out.append(f"spark {a} != duckdb {b}")
            if len(out) >= limit:
                break
    return out
