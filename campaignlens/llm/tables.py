"""Small helpers for tables that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlens.session import checkpoint_root, new_run_id

SMALL_ROWS = 50_000
#: Bytes of an Arrow batch, at most (or one row): a task and its Python worker hold several copies.
BATCH_BYTES = 1 << 22
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def held_out(key: str, parts: int, part: int) -> Column:
    """True for the fixed share of rows whose ``crc32(key as text) mod parts`` is ``part``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts == part


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``settled`` for wide rows: a compressed table in the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{new_run_id()}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """A broadcast hint for a computed table of at most ``limit`` rows; a larger
    one is returned as it is and joined through a shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def marked(df: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    """Add ``marked``: whether the row's ``number``, from 0 on, is in the only column of ``numbers``.

    Every executor gets the numbers as bitmaps, a bit for each, so the rows of ``df``
    stay where they are however wide and many they are. Numbers should lie close together."""
    bits = numbers.toDF("_number").groupBy(F.bitmap_bucket_number("_number").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, 1 + bitmap_bit_position(_number) div 8, 1)")), 16, 10)
    bit = F.getbit(byte.cast("int"), (F.bitmap_bit_position("_number") % 8).cast("int")) == 1
    return (df.withColumn("_number", number)
            .join(F.broadcast(bits), F.bitmap_bucket_number("_number") == F.col("_bucket"), "left")
            .select(*df.columns, F.coalesce(bit, F.lit(False)).alias("marked")))


def likely_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the only column of ``keys``, and about one in
    sixteen of the others: what a join is spared, without a shuffle of ``df``."""
    places = 16 * keys.count() + 1
    place = F.pmod(F.xxhash64(key), F.lit(places))
    found = keys.toDF(key).select(place)
    return marked(df, place, found).filter("marked").drop("marked")


def limit_batches(spark: SparkSession) -> None:
    """From now on, tables of this session go to Python in batches of ``BATCH_BYTES`` at most,
    so that workers stay small however long the texts are. A limit that the application was
    started with stays."""
    if not spark.sparkContext.getConf().contains(_BATCH_LIMIT):
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def per_batch(df: DataFrame, make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """Apply ``make`` to each Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from make(batch)

    return df.mapInArrow(run, schema)


def from_text(docs: DataFrame, key: str, compute: Callable[[pa.Array], list[pa.Array]],
              schema: str) -> DataFrame:
    """``key`` of every row and the columns of ``schema``, which ``compute`` makes
    from the texts. ``key`` may hold the whole row as a struct; only texts go to Python."""
    made = StructType.fromDDL(schema)

    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(compute(texts), names=made.names)

    # called non-deterministic, as a filter on its result would compute it once more
    from_texts = F.arrow_udf(run, made).asNondeterministic()
    return docs.select(key, from_texts(F.col("text").cast("string")).alias("_made")).select(
        key, "_made.*")


def labelled_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Rows of ``df`` in the order of a hash of ``key``, about ``rows`` of them at most.

    The choice depends on the keys alone, so a repeated or resumed run takes
    the same rows."""
    total = df.count()
    if total <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
                     < int((1 << 30) * rows / total))
