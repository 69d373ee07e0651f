"""Publishing report tables, appending to the insights log and writing CSV
extracts.

A published table is a folder of immutable versions named
``v-<UTC time>-<run id>``. A version is written in full by one Spark job,
whose commit writes the ``_SUCCESS`` marker last; readers take the newest
version that has the marker. So readers see either the old or the new
table, never a half-written one, a stop mid-write leaves the old version
current, and nothing is deleted or renamed in place. Expiring old versions
is a retention policy outside the daily job.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.session import new_run_id

MARKER = "_SUCCESS"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or an object
    store), with the path and the JVM handle for building further paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def new_version() -> str:
    """A sortable, unique version folder name."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{stamp}-{new_run_id()}"


def publish_table(df: DataFrame, root: str, name: str,
                  partition_by: list[str] | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> str:
    """Write ``df`` in full as a new version of table ``name``; the version
    becomes current when its write commits. Returns the version's path."""
    path = f"{root.rstrip('/')}/{name}/{new_version()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of ``name``, or None."""
    table_dir = f"{root.rstrip('/')}/{name}"
    fs, hpath, jvm = filesystem(spark, table_dir)
    if not fs.exists(hpath):
        return None
    versions = sorted((s.getPath().getName() for s in fs.listStatus(hpath)
                       if s.isDirectory() and s.getPath().getName().startswith("v-")),
                      reverse=True)
    for version in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{version}/{MARKER}")):
            return f"{table_dir}/{version}"
    return None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    path = current_version_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(path)


class InvalidBatch(ValueError):
    """An insight batch has a NULL or empty field."""


def _empty(c: str):
    return F.col(c).isNull() | (F.length(F.col(c)) == 0)


#: Characters that a dashboard card shows in full.
INSIGHT_CHARS = 400
HEADLINE_CHARS = 49


def append_insights(rows: DataFrame, path: str, as_of: date | None = None) -> DataFrame:
    """Validate the whole batch, then append it to the insights log.

    If any row has a NULL or empty ``table``, ``insights`` or ``headline``, or a
    text longer than a dashboard card shows in full, the batch is rejected and nothing is written. Rows are stamped with ``as_of``
    when it is given. A second run appends a second copy, as a log should.
    """
    batch = rows if as_of is None else rows.withColumn("date", F.lit(as_of))
    batch = batch.select("table", "insights", "headline", F.col("date").cast("date"))
    bad = batch.filter(_empty("table") | _empty("insights") | _empty("headline")
                       | (F.length("insights") > INSIGHT_CHARS)
                       | (F.length("headline") > HEADLINE_CHARS)).count()
    if bad:
        raise InvalidBatch(f"{bad} insight row(s) with an empty or too long field; nothing written")
    batch.write.mode("append").partitionBy("date").parquet(path)
    return batch


def append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows to the log at ``path`` whose ``key`` it doesn't hold yet."""
    fs, log, _ = filesystem(rows.sparkSession, path)
    if fs.exists(log):
        logged = rows.sparkSession.read.schema(rows.schema).parquet(path)
        rows = rows.join(logged.select(*key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def export_csv(df: DataFrame, root: str, name: str) -> str:
    """Write an analysis extract as CSV with a header row, as a new version
    under ``root/name``. Blanks, quotes and line breaks in values are kept;
    quotes are doubled. Returns the folder written."""
    return publish_table(df, root, name, fmt="csv", options={
        "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"})
