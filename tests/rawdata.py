"""Small landed-export folders written with pyarrow for hand-built test cases.

Every table of the declared schema set is written; tables not given are
written empty. Rows are dicts; missing columns are NULL.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from campaignlens.sources.schemas import RAW_SCHEMAS


def _arrow(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.DoubleType):
        return pa.float64()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return pa.struct([pa.field(f.name, _arrow(f.dataType)) for f in dtype.fields])
    raise TypeError(dtype)


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in RAW_SCHEMAS[name].fields])


def write_tables(tables: dict[str, list[dict]], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="raw-")
    for name in RAW_SCHEMAS:
        schema = arrow_schema(name)
        rows = tables.get(name, [])
        columns = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(columns, schema=schema), f"{folder}/{name}.parquet")
    return folder


def assets(*ids: int, account: int = 1) -> list[dict]:
    """An image or video list: structs holding asset resource names."""
    return [{"asset": f"customers/{account}/assets/{i}"} for i in ids]


AS_OF = date(2027, 1, 1)
DAY = date(2026, 12, 1)


def setting(**kw) -> dict:
    row = {"date": DAY, "account_id": 1, "account_name": "Acme", "campaign_id": 10,
           "campaign_name": "Spring", "bidding_strategy": "TARGET_CPA", "cost": 2_000_000,
           "conversions": 1.0, "conversions_value": 2.0, "all_conversions_value": 2.0,
           "advertising_channel_type": "DEMAND_GEN", "campaign_status": "ENABLED"}
    row.update(kw)
    return row


def ad(**kw) -> dict:
    row = {"aga_id": 100, "aga_type": "DEMAND_GEN_MULTI_ASSET_AD", "account_id": 1,
           "campaign_id": 10, "ag_id": 1000, "campaign_name": "Spring", "ad_status": "ENABLED",
           "campaign_status": "ENABLED", "advertising_channel_type": "DEMAND_GEN"}
    row.update(kw)
    return row


def account(**kw) -> dict:
    row = {"account_id": 1, "account_name": "Acme", "currency_code": "EUR", "ecl_enabled": True}
    row.update(kw)
    return row


def rate_payload(rates: dict[str, float], day: str = "2026-12-01",
                 fetched: datetime = datetime(2026, 12, 1, 2, 0)) -> dict:
    import json

    return {"source": "exchange_rates", "request_key": "usd", "fetched_at": fetched,
            "http_status": 200, "body": json.dumps({"date": day, "usd": rates})}


def video_payload(video_id: str, w, h, fetched: datetime = datetime(2026, 12, 1, 3, 0),
                  status: int = 200, items: bool = True) -> dict:
    import json

    body = {"kind": "videoListResponse",
            "items": ([{"id": video_id, "player": {"embedWidth": str(w), "embedHeight": str(h)}}]
                      if items else [])}
    return {"source": "video", "request_key": video_id, "fetched_at": fetched,
            "http_status": status, "body": json.dumps(body)}
