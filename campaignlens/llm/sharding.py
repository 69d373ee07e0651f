"""Splitting a corpus into shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a hash of the key. A bucket
whose texts exceed the byte limit is split on one more bit, and only such a
bucket is, until every shard fits. Byte totals per hash prefix decide all the
splits. They come from hashes and sizes alone, so that texts move once, to their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.tables import settled, small

SHARD_BYTES = 32 << 20
HASH_BITS = 62


def _prefix(bits: int) -> Column:
    return F.shiftright("_hash", HASH_BITS - bits)


def _sized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the hash of the key and the size of the text."""
    return docs.withColumns({
        "_hash": F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS),
        "_bytes": F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")})


def _directories(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The shards by hash prefix: for each round its prefix length, and a table of
    ``cell`` (such a prefix) and the bucket ``found`` for it."""
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    low, high = 0, min(HASH_BITS, max(1, math.ceil(math.log2(total / limit + 1))) + 4)
    rounds = []
    while True:
        cells = rows.groupBy(_prefix(high).alias("cell")).agg(F.sum("_bytes").alias("bytes"))
        levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
                  .withColumn("bucket", F.expr(f"shiftright(cell, {high} - depth)")))
        buckets = levels.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"))
        fits = (F.col("shard_bytes") <= limit) if high < HASH_BITS else (
            (F.col("shard_bytes") <= limit) | (F.col("depth") == high))
        directory = settled(
            levels.join(buckets.filter(fits), ["depth", "bucket"])
            .groupBy("cell").agg(F.min(F.struct("depth", "bucket", "shard_bytes")).alias("found")))
        rounds.append((high, directory))
        rest = (rows.withColumn("cell", _prefix(high)).join(small(directory), "cell", "left_anti")
                .select("_hash", "_bytes"))
        if high == HASH_BITS or rest.isEmpty():
            return rounds
        rows, low, high = settled(rest), high + 1, min(HASH_BITS, high + 16)


def _placed(sized: DataFrame, rounds: list[tuple[int, DataFrame]]) -> DataFrame:
    """Add each row's bucket ``_found``. The rounds share no rows, so one has it."""
    for i, (bits, directory) in enumerate(rounds):
        sized = sized.withColumn(f"_cell{i}", _prefix(bits)).join(
            small(directory.toDF(f"_cell{i}", f"_found{i}")), f"_cell{i}", "left")
    return sized.withColumns({
        "_found": F.coalesce(*[F.col(f"_found{i}") for i in range(len(rounds))], F.lit(None)),
    }).drop(*[f"_{name}{i}" for i in range(len(rounds)) for name in ("cell", "found")])


def _label() -> Column:
    return F.when(F.col("_found.depth") == 0, "").otherwise(
        F.expr("lpad(bin(_found.bucket), _found.depth, '0')"))


def extendible_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """``key, n_bytes, shard, depth, shard_bytes`` for every row of ``docs``.

    ``shard`` is the bucket's hash prefix as a bit string (empty if everything
    fits one shard) and ``depth`` its length. Texts count in UTF-8 bytes, NULL
    and empty ones as 0. Rows of one key always share a shard: when they alone
    exceed the limit, like a single text beyond it, no split can help, and
    their shard shows it in ``shard_bytes``. NULL keys count as one key.
    """
    rows = settled(_sized(docs.select(key, "text"), key).drop("text"))
    return _placed(rows, _directories(rows, limit)).select(
        key, F.col("_bytes").alias("n_bytes"), _label().alias("shard"), "_found.depth",
        "_found.shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, key: str = "doc_id") -> None:
    """Write every row of ``docs`` as Parquet under ``path``, with a folder
    ``shard=b<bits>`` for each shard of ``extendible_shards``.

    A shard is one file, or several where it is larger than a task should write. If ``docs``
    has a column ``shard`` itself, the folders are named ``shard_`` instead, and so on."""
    rounds = _directories(settled(_sized(docs.select(key, "text"), key).select("_hash", "_bytes")), limit)
    name, taken = "shard", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"),
                        F.col(key).alias("_key"), "text")
    (_placed(_sized(whole, "_key"), rounds)
     .select("_document.*", F.concat(F.lit("b"), _label()).alias(name))
     .hint("rebalance", name).write.partitionBy(name).parquet(path))


def read_assignment(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The columns of ``extendible_shards`` as the shards written under ``path`` have
    them, and the ``file`` that holds each row."""
    written = spark.read.parquet(path)
    folder = F.col(f"`{written.columns[-1]}`")  # what folders are named after comes last
    rows = settled(written.select(
        key, F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        .alias("n_bytes"), F.substr(folder, F.lit(2)).alias("shard"),
        F.col("_metadata.file_path").alias("file")))
    sizes = settled(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")))
    return rows.join(small(sizes), "shard").select(
        key, "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes", "file")
