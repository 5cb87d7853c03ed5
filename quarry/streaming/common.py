"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.versions import latest_per_key

BATCH_COLUMN = "batch_id"


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``data_dir/<table>.parquet``, one file or a folder of part files, read as
    a file stream.  Fails if there is none."""
    schema = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).schema
    # A stream's path may only name a single file through a pattern.
    return folder_stream(spark, os.path.join(data_dir, f"{table}.parque[t]"), schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` read as a file stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


COMPACT_EVERY = 20


def run_updates(updates: DataFrame, output: str, checkpoint: str, keys, available_now: bool = True,
                compact_every: int = COMPACT_EVERY, reduce=None, order=(BATCH_COLUMN,)):
    """Run an update-mode stream until the available input is processed.

    The row of a key with the greatest ``order`` columns is current, by default
    that of the latest micro-batch.  ``reduce`` is applied to each micro-batch
    before it is written.

    Each micro-batch's changed rows go to ``output/updates/batch_id=<n>``,
    replacing that folder, so a micro-batch replayed after a failure rewrites
    the same rows.  Every ``compact_every`` batches the newest snapshot and
    the updates since are reduced to the latest row per key and written as
    ``output/snapshots/upto=<n>``, so reading the table never has to go
    through the whole history.  The checkpoint records committed batches and
    operator state.
    """
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = reduce(batch) if reduce else batch
        batch.write.mode("overwrite").parquet(f"{output}/updates/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            spark = batch.sparkSession
            current = current_table(spark, output, keys, batch.columns, upto=batch_id, order=order)
            current.write.mode("overwrite").parquet(f"{output}/snapshots/upto={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return query


def _list_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Values of the ``prefix=<n>`` sub-folders of ``folder`` (none if absent)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return _list_ids_with_spark(spark, folder, prefix)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix + "="):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def _list_ids_with_spark(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The same listing through Spark's own partition discovery, for sessions
    without access to the JVM (such as Spark Connect)."""
    from pyspark.errors import AnalysisException
    try:
        return [r[0] for r in spark.read.parquet(folder).select(prefix).distinct().collect()]
    except AnalysisException:
        return []


def current_table(spark: SparkSession, output: str, keys, columns, upto: int | None = None,
                  order=(BATCH_COLUMN,)) -> DataFrame | None:
    """The row per key with the greatest ``order`` columns over the newest snapshot
    (at or before ``upto``) and the updates written after it; None when nothing
    has been written."""
    snapshots = [i for i in _list_ids(spark, f"{output}/snapshots", "upto") if upto is None or i < upto]
    batches = [i for i in _list_ids(spark, f"{output}/updates", BATCH_COLUMN) if upto is None or i <= upto]
    base = max(snapshots) if snapshots else -1
    batches = [i for i in batches if i > base]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{output}/snapshots/upto={base}")
                     .withColumn(BATCH_COLUMN, F.lit(base).cast("long")))
    if batches:
        written = spark.read.parquet(f"{output}/updates")
        parts.append(written.where(F.col(BATCH_COLUMN) > base))
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    others = [c for c in columns if c not in keys]
    best = latest_per_key(rows, keys, order, others)
    return best.select(*columns)


def latest_updates(spark: SparkSession, output: str, keys, columns, schema, order=(BATCH_COLUMN,)) -> DataFrame:
    """The final table: for every key, the row with the greatest ``order`` columns,
    by default that from the latest micro-batch that updated it."""
    table = current_table(spark, output, list(keys), list(columns), order=order)
    if table is None:
        return spark.createDataFrame([], schema).select(*columns)
    return table


def stream_paths(root: str) -> tuple[str, str]:
    """(checkpoint, output) folders under a job's run folder."""
    return f"{root}/checkpoint", f"{root}/output"

