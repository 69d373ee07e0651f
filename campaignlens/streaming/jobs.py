"""Continuously maintained counts over append-only exports.

Both jobs read a landed table as a file stream, drop exact repeats with
streaming de-duplication (state keyed by the whole row, so a repeat that
arrives in a later batch or after a restart is still recognised), and keep
a grouped aggregate in state. There is no watermark: rows may arrive days
late and must still update their own day, so the de-duplication state is
kept whole; the RocksDB state store keeps it on local disk and checkpoints
it incrementally.

Each micro-batch publishes the complete result as a new folder named by
its batch id; readers take the newest committed one. A batch that is
replayed after a restart finds its folder already committed and skips the
write, so the output is exactly-once and
independent of batch sizes, arrival order and restarts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.columns import micros_to_units
from campaignlens.operators.extract import CHANNEL, ENABLED
from campaignlens.session import checkpoint_root, new_run_id
from campaignlens.sources import sinks
from campaignlens.sources.landing import table_path
from campaignlens.sources.schemas import RAW_SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, root: str, name: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed table ``name`` under ``root``: a folder
    ``<name>.parquet`` of arriving part files, or a single file of that name
    (picked out of ``root`` with a file-name filter)."""
    path = table_path(root, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, hpath, _ = sinks.filesystem(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _single_file_version(spark: SparkSession, root: str, name: str) -> str:
    """Modification time and length of a table that is a single file; empty for a
    folder of arriving part files.

    A file stream remembers files by path, so a file that was rewritten under its
    name counts as read. State and results of each version therefore stay apart."""
    fs, hpath, _ = sinks.filesystem(spark, table_path(root, name))
    if not fs.exists(hpath) or (status := fs.getFileStatus(hpath)).isDirectory():
        return ""
    return f"/file-{status.getModificationTime()}-{status.getLen()}"


def change_counts_stream(changes: DataFrame) -> DataFrame:
    """Distinct channel update edits counted per account, campaign and day."""
    rows = changes.filter((F.col("resource_change_operation") == "UPDATE")
                          & (F.col("advertising_channel_type") == CHANNEL)
                          & (F.col("campaign_status") == ENABLED))
    return (rows.dropDuplicates()
            .groupBy("account_id", "campaign_id", F.to_date("date").alias("change_date"))
            .agg(F.count(F.lit(1)).alias("change_count")))


def asset_totals_stream(asset_view: DataFrame) -> DataFrame:
    """Distinct channel asset rows summed per account and day."""
    rows = asset_view.filter(F.col("advertising_channel_type") == CHANNEL)
    return (rows.dropDuplicates()
            .groupBy("account_id", "date")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum("conversions").alias("conversions"), F.sum("cost").alias("_cost"),
                 F.count(F.lit(1)).alias("rows"))
            .select("account_id", "date", "impressions", "clicks", "conversions",
                    micros_to_units("_cost").alias("cost"), "rows"))


def _batch_writer(out_root: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        prefix = f"b-{batch_id:012d}"
        table_dir = f"{out_root.rstrip('/')}/{name}"
        if _committed(batch.sparkSession, table_dir, lambda n: n.startswith(prefix)):
            return
        batch.write.mode("errorifexists").parquet(f"{table_dir}/{prefix}-{new_run_id()}")
    return write


def _committed(spark: SparkSession, table_dir: str, accept) -> list[str]:
    """Committed batch folders under ``table_dir`` whose name passes ``accept``,
    newest first."""
    fs, hpath, jvm = sinks.filesystem(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath)
                    if s.getPath().getName().startswith("b-") and accept(s.getPath().getName())),
                   reverse=True)
    return [n for n in names
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{n}/{sinks.MARKER}"))]


def latest_batch(spark: SparkSession, out_root: str, name: str) -> str | None:
    """The newest committed result folder of a stream job, or None."""
    table_dir = f"{out_root.rstrip('/')}/{name}"
    done = _committed(spark, table_dir, lambda n: True)
    return f"{table_dir}/{done[0]}" if done else None


def run_to_completion(result: DataFrame, out_root: str, name: str, checkpoint: str) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (result.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer(out_root, name))
             .trigger(availableNow=True)
             .queryName(f"{name}_{new_run_id()}")
             .start())
    query.awaitTermination()


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, STATE_STORE)


def _run(spark: SparkSession, root: str, name: str, table: str, build,
         out_root: str | None, checkpoint: str | None,
         files_per_trigger: int | None) -> DataFrame:
    _use_rocksdb(spark)
    # results lie beside the state that they follow from, so neither outlives the other
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    home = f"{checkpoint_root(spark)}/streams/{source}/{name}"
    if (out_root is None) != (checkpoint is None):
        raise ValueError("pass both out_root and checkpoint, or neither")
    version = _single_file_version(spark, root, table)
    out_root = (out_root or f"{home}/results").rstrip("/") + version
    checkpoint = (checkpoint or f"{home}/state").rstrip("/") + version
    result = build(read_stream(spark, root, table, files_per_trigger))
    run_to_completion(result, out_root, name, checkpoint)
    path = latest_batch(spark, out_root, name)
    if path is None:
        return spark.createDataFrame([], result.schema)
    return spark.read.parquet(path)


def change_event_stream_counts(spark: SparkSession, root: str, out_root: str | None = None,
                               checkpoint: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Daily update-edit counts per campaign, maintained from the change log
    as a stream. A later call for the same folder of part files processes only new
    files; a table that is a single file is read whole again once it was rewritten.
    ``out_root`` and ``checkpoint`` place results and state elsewhere."""
    return _run(spark, root, "change_event_stream_counts", "change_event",
                change_counts_stream, out_root, checkpoint, files_per_trigger)


def asset_metrics_stream_totals(spark: SparkSession, root: str, out_root: str | None = None,
                                checkpoint: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Running daily delivery totals per account from ad-asset metric rows."""
    return _run(spark, root, "asset_metrics_stream_totals", "adgroupad_asset_view",
                asset_totals_stream, out_root, checkpoint, files_per_trigger)
