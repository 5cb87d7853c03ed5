"""Streaming trip counts and fares per vendor in 15-minute pickup windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import EXACT, plain_number
from quarry.functions.stamps import utc_instant, utc_wall_clock
from quarry.plans.trips import PICKUP, vendor_of
from quarry.session import scratch_path
from quarry.streaming.common import stream_paths, table_stream

WINDOW = "15 minutes"
WATERMARK = "1 day"


def window_counts(trips: DataFrame, window: str = WINDOW, watermark: str = WATERMARK) -> DataFrame:
    """Trips and exact fare total per (tumbling pickup window, vendor), with a
    watermark on pickup time so closed windows leave the state store.  Pickup
    times are UTC wall clock; windows align to UTC whatever the session zone."""
    timed = (trips.where(F.col(PICKUP).isNotNull())
             .withColumn("_event", utc_instant(PICKUP)).withColumn("vendor", vendor_of())
             .withWatermark("_event", watermark))
    counts = timed.groupBy(F.window("_event", window).alias("window"), "vendor").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(plain_number("fare_amount", EXACT)).alias("fares"))
    return _result(counts, "window", "vendor", "trips", "fares")


def _result(rows: DataFrame, window: str, vendor: str, trips: str, fares: str) -> DataFrame:
    zero = F.lit(0).cast("decimal(18,2)")
    return rows.select(utc_wall_clock(F.col(f"{window}.start")).alias("window_start"), utc_wall_clock(F.col(f"{window}.end")).alias("window_end"),
                       F.col(vendor).alias("vendor"), F.col(trips).alias("trips"), F.coalesce(fares, zero).cast("decimal(18,2)").alias("fare_total"))


def emit_closed_windows(trips_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append each window to Parquet at ``path`` once the watermark has passed its end,
    exactly once (file sink log).  Windows still open when the input pauses are emitted
    by a later run, or taken from :func:`open_windows` if there is no more input."""
    query = (window_counts(trips_stream).writeStream.outputMode("append").format("parquet")
             .option("path", path).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start()
    started.awaitTermination()
    return started


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a stopped run still held open, read from its state store."""
    return _result(spark.read.format("statestore").load(checkpoint), "key.window", "key.vendor", "value.count", "value.sum")


def run_trip_windows(spark: SparkSession, trips_stream: DataFrame, root: str, ended: bool = True) -> DataFrame:
    """Count the trips that have arrived; returns every window emitted so far.

    Each window is emitted once: when the watermark passes its end or, with ``ended``,
    when the stream has been read to its end.  Trips may arrive up to the watermark's
    delay out of order.  A run that starts again resumes from the checkpoint; if more
    trips came after an end, it replaces what that end emitted.
    """
    checkpoint, output = stream_paths(root)
    emit_closed_windows(trips_stream, f"{output}/closed", checkpoint)
    closed = spark.read.schema(window_counts(trips_stream).schema).parquet(f"{output}/closed")
    if not ended:
        return closed
    open_windows(spark, checkpoint).write.mode("overwrite").parquet(f"{output}/open")
    return closed.union(spark.read.parquet(f"{output}/open"))


def stream_trip_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming counts and fares per vendor in 15-minute pickup windows.  The stored
    table arrives as one batch, so the order of its rows doesn't matter."""
    root = root or scratch_path(spark, "stream_trip_windows")
    return run_trip_windows(spark, table_stream(spark, data_dir, "trip_records"), root)


STREAM_TRIP_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) + INTERVAL 15 MINUTE AS window_end,
       CASE WHEN regexp_matches(trim(VendorID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(VendorID) AS BIGINT) END AS vendor,
       count(*) AS trips,
       CAST(coalesce(sum(CASE WHEN regexp_matches(fare_amount, '^ *[+-]?[0-9]+(\\.[0-9]+)? *$')
                              THEN TRY_CAST(trim(fare_amount) AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS fare_total
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""
