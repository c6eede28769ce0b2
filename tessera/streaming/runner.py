"""Running a Structured Streaming job to a restartable, idempotent table.

Streaming aggregations run in ``update`` mode: each micro-batch emits the current value of every
key it changed.  :func:`run_to_table` writes each micro-batch into its own folder
``<sink>/batch_id=<n>``, overwriting it, so a batch replayed after a restart rewrites the same
files instead of adding rows.  :func:`current_rows` reads the sink and keeps, per key, the row of
the highest batch — the table as of the last committed batch.  The streaming state and the
offsets live in the checkpoint folder, under the shared checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import storage
from tessera.sources.tables import SCHEMAS, table_path

BATCH_BYTES = 256 << 20


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a study table as a stream with its declared schema.

    A micro-batch takes as many files as given, or else ``BATCH_BYTES`` of them: every batch writes
    all state partitions and the keys that it changed, whatever the size of its files.

    A table stored as a folder of files streams file by file; a table stored as one file is
    picked out of its folder by name, since a stream source must be a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(data_dir, name)
    fs, jpath = storage.hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_table(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "update",
                 available_now: bool = True, timeout_s: float | None = None) -> str:
    """Run ``stream`` until the available input is consumed, writing each micro-batch to
    ``<sink>/batch_id=<n>`` (overwritten on replay).  Returns the sink path."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception():
        raise query.exception()
    if timeout_s and not finished:
        query.stop()
    return sink


def current_rows(spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest row per key over all written batches (empty with ``schema`` when nothing was written)."""
    if not storage.list_dirs(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(sink)
    # Keys null-safe: a null key (e.g. an unknown district) is a group of its own.
    w = Window.partitionBy(*[F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")) for k in keys]).orderBy(
        F.col("batch_id").desc())
    latest = rows.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return latest.select(*[f.name for f in schema.fields])


def job_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh (sink, checkpoint) folders for one run of a streaming job."""
    base = storage.new_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"
