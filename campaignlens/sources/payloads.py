"""Stored HTTP responses turned into tables.

Exchange-rate and video lookups are fetched by a separate job and land in
``fetched_payloads`` as raw bodies. Parsing happens here, with ``from_json``
against a declared shape: a truncated or non-JSON body parses to NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import classify_orientation, two_decimal_ratio
from campaignlens.sources.schemas import RATE_PAYLOAD_SCHEMA, VIDEO_PAYLOAD_SCHEMA

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _whole_json(body: str, schema: str) -> Column:
    """The one JSON object that ``body`` holds; NULL if anything else is in it."""
    wrapped = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{schema}>")
    return F.when(F.size(wrapped) == 1, F.get(wrapped, 0))


def _is_json(body: str) -> Column:
    """Whether ``body`` holds one JSON value of any kind, and nothing else."""
    values = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<string>")
    return F.coalesce(F.size(values) == 1, F.lit(False))


def _rate_payloads(payloads: DataFrame) -> DataFrame:
    """Successful rate fetches whose body holds a ``usd`` object."""
    parsed = (payloads
              .filter((F.col("source") == "exchange_rates") & (F.col("http_status") == 200))
              .select("fetched_at", _whole_json("body", RATE_PAYLOAD_SCHEMA).alias("p")))
    return (parsed.filter(F.col("p.usd").isNotNull())
            .select("fetched_at", F.col("p.date").alias("date_text"), F.col("p.usd").alias("usd")))


def ingest_exchange_rates(snapshots: DataFrame) -> DataFrame:
    """Unpivot parsed USD rate snapshots (``date_text``, ``usd`` map) into one
    row per currency key of at most three characters, upper-cased; short codes
    that are not currencies pass, longer keys are dropped."""
    rows = snapshots.select(
        F.col("date_text").try_cast("date").alias("date"),
        F.explode("usd").alias("code", "rate"))
    return (rows.filter(F.length("code") <= 3)
            .select("date", F.upper("code").alias("target_currency"), "rate"))


def current_exchange_rates(payloads: DataFrame) -> DataFrame:
    """The latest successful USD snapshot as ``base_currency, target_currency,
    rate, date``. Failed or unparsable fetches are skipped, so one bad fetch
    never empties the table. The pick is a single partial aggregate over the
    (monthly, tiny) rate fetches."""
    latest = (_rate_payloads(payloads)
              .groupBy()
              .agg(F.max_by(F.struct("date_text", "usd"), "fetched_at").alias("s"))
              .filter(F.col("s").isNotNull())
              .select("s.date_text", "s.usd"))
    return ingest_exchange_rates(latest).select(
        F.lit("USD").alias("base_currency"), "target_currency", "rate", "date")


def exchange_rate_history(payloads: DataFrame) -> DataFrame:
    """Every successful snapshot as ``date, target_currency, rate``; when two
    payloads carry one date, the later fetch wins."""
    per_date = (_rate_payloads(payloads)
                .filter(F.col("date_text").isNotNull())
                .groupBy("date_text")
                .agg(F.max_by("usd", "fetched_at").alias("usd")))
    return ingest_exchange_rates(per_date).filter(F.col("date").isNotNull())


def latest_video_responses(payloads: DataFrame) -> DataFrame:
    """Per video id, the successful response with the greatest fetch time."""
    return (payloads
            .filter((F.col("source") == "video") & (F.col("http_status") == 200))
            .groupBy(F.col("request_key").alias("video_id"))
            .agg(F.max_by("body", "fetched_at").alias("body")))


def _video_size(body: str) -> dict:
    parsed = _whole_json(body, VIDEO_PAYLOAD_SCHEMA)
    player = F.get(parsed["items"], 0)["player"]
    w_text, h_text = player["embedWidth"], player["embedHeight"]
    return {
        "valid": _is_json(body),
        "items": parsed["items"],
        "w": F.when(w_text.rlike(_INTEGER_TEXT), F.trim(w_text).try_cast("bigint")),
        "h": F.when(h_text.rlike(_INTEGER_TEXT), F.trim(h_text).try_cast("bigint")),
    }


def ingest_video_ratios(payloads: DataFrame) -> DataFrame:
    """One aspect ratio and orientation per video id with a successful response.

    Empty ``items`` gives 0.0; a body that is not JSON, a missing player, a
    non-integer size or a height of 0 or less gives NULL.
    """
    size = _video_size("body")
    parsed = latest_video_responses(payloads).select(
        "video_id", size["items"].alias("items"), size["w"].alias("w"), size["h"].alias("h"))
    ratio = (F.when(F.col("items").isNull(), F.lit(None).cast("double"))
             .when(F.size("items") == 0, F.lit(0.0))
             .when(F.col("w").isNull() | F.col("h").isNull() | (F.col("h") <= 0),
                   F.lit(None).cast("double"))
             .otherwise(two_decimal_ratio("w", "h")))
    return (parsed.withColumn("aspect_ratio", ratio)
            .select("video_id", "aspect_ratio", classify_orientation("aspect_ratio").alias("orientation")))


def failed_video_lookups(payloads: DataFrame) -> DataFrame:
    """Videos whose latest stored lookup failed or gave no usable size."""
    videos = payloads.filter(F.col("source") == "video")
    latest = (videos.groupBy(F.col("request_key").alias("video_id"))
              .agg(F.max_by(F.struct("fetched_at", "http_status", "body"), "fetched_at").alias("r"),
                   F.count(F.lit(1)).alias("attempts"))
              .select("video_id", "r.fetched_at", "r.http_status", "r.body", "attempts"))
    size = _video_size("body")
    checked = latest.select("*", size["valid"].alias("valid"), size["items"].alias("items"), size["w"].alias("w"),
                            size["h"].alias("h"))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~F.col("valid"), F.lit("bad_body"))
              .when(F.size("items") == 0, F.lit("no_item"))
              .when(F.col("w").isNull() | F.col("h").isNull() | (F.col("h") <= 0),
                    F.lit("bad_size")))
    return (checked.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("video_id", "fetched_at", "http_status", "reason", "attempts"))
