"""Requests to outside services, and the log that keeps their replies.

A service is a function that takes a DataFrame of distinct ``request_key`` and
returns ``request_key, http_status, body`` for those that were answered. A run asks
in batches and appends each batch to the log when it has ended, so a run that was
stopped has lost one batch at most, and the next one asks for the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.session import checkpoint_root, new_run_id, warehouse_root
from campaignlens.sources import sinks
from campaignlens.sources.schemas import RAW_SCHEMAS

Service = Callable[[DataFrame], DataFrame]

LOG_SCHEMA = T.StructType([*RAW_SCHEMAS["fetched_payloads"].fields, T.StructField("run_id", T.StringType())])
BATCH_REQUESTS = 10_000


def client_service(fetch: Callable[[pd.Series], pd.DataFrame]) -> Service:
    """A service behind a client of yours.

    ``fetch`` gets a pandas Series of keys and returns a pandas DataFrame with
    ``request_key``, ``http_status`` and ``body``. It runs inside the tasks, so requests are
    spread over the executors; a client with a rate limit should pace itself per task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fetch(batch["request_key"])[["request_key", "http_status", "body"]]

    return lambda keys: keys.mapInPandas(run, "request_key string, http_status int, body string")


def recorded_service(replies: DataFrame, source: str) -> Service:
    """A service that answers from a table of recorded replies: for dry runs and replays."""
    own = replies.filter(F.col("source") == source).select("request_key", "http_status", "body")
    return lambda keys: own.join(keys, "request_key", "left_semi")


class RequestLog:
    """An append-only table of replies, shaped like ``fetched_payloads`` with the ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def beside(cls, spark: SparkSession, root: str) -> "RequestLog":
        """The log under the warehouse that belongs to the landed exports in ``root``."""
        source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{warehouse_root(spark)}/responses/{source}")

    def read(self) -> DataFrame:
        """Every reply stored so far."""
        fs, path, _ = sinks.filesystem(self.spark, self.path)
        if not fs.exists(path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)

    def with_landed(self, payloads: DataFrame) -> DataFrame:
        """The landed responses and the logged ones together."""
        return payloads.unionByName(self.read().select(*payloads.columns))

    def request(self, keys: DataFrame, source: str, service: Service, known: DataFrame,
                batch: int = BATCH_REQUESTS) -> str:
        """Ask ``service`` for each of the distinct ``keys`` once and store every reply,
        whatever its status, as newer than all of the ``known`` ones. Returns the run's id.

        A request without an answer leaves no row, and doesn't stop the others."""
        run = new_run_id()
        checkpoint_root(self.spark)
        asked = keys.select("request_key").checkpoint()
        batches = -(-asked.count() // batch)
        newest = known.agg(F.max("fetched_at")).first()[0]
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        fetched_at = max(now, newest + timedelta(milliseconds=1)) if newest else now
        tasks = self.spark.sparkContext.defaultParallelism
        for number in range(batches):
            part = asked.filter(F.pmod(F.xxhash64("request_key"), F.lit(batches)) == number)
            replies = service(part.repartition(min(tasks, batch), "request_key"))
            (replies.withColumns({"source": F.lit(source), "run_id": F.lit(run),
                                  "fetched_at": F.lit(str(fetched_at)).cast("timestamp_ntz")})
             .select(*LOG_SCHEMA.names).write.mode("append").parquet(self.path))
        return run
