"""Streaming summaries of device readings arriving in ingestion order, with
resent readings dropped and state bounded by a six-day watermark; and silences
of devices, which stay open to readings of any age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stamps import seconds_between, utc_instant, utc_wall_clock
from quarry.session import scratch_path
from quarry.streaming.common import latest_updates, run_updates, stream_paths, table_stream

WATERMARK = "6 days"
LATE_AFTER_SECONDS = 3600


def state_counts(readings: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Distinct readings per (device, state).  Resent copies are dropped
    within the watermark on arrival time."""
    unique = (readings.withColumn("_arrived", utc_instant("ingested_at"))
              .withWatermark("_arrived", watermark)
              .dropDuplicatesWithinWatermark(["device_id", "seq"]))
    return unique.groupBy("device_id", "state").agg(F.count(F.lit(1)).alias("readings"))


def stream_state_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming readings per device and state, resent readings dropped."""
    root = root or scratch_path(spark, "stream_state_counts")
    return run_state_counts(spark, table_stream(spark, data_dir, "device_states"), root)


def run_state_counts(spark: SparkSession, stream: DataFrame, root: str, compact_every: int = 20) -> DataFrame:
    checkpoint, output = stream_paths(root)
    counts = state_counts(stream)
    run_updates(counts, output, checkpoint, ["device_id", "state"], compact_every=compact_every)
    return latest_updates(spark, output, ["device_id", "state"], ["device_id", "state", "readings"], counts.schema)


STREAM_STATE_COUNTS_SQL = """
SELECT device_id, state, count(DISTINCT seq) AS readings FROM device_states GROUP BY device_id, state
"""


def delay_seconds() -> F.Column:
    return seconds_between("read_at", "ingested_at")


def late_readings(readings: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Per device and reading day: readings that arrived more than an hour
    after they were taken, and the largest delay.  The watermark on reading
    time bounds both the duplicate state and the daily windows.  Only late
    readings are held to find copies."""
    timed = (readings.where(F.col("read_at").isNotNull()).withColumn("delay", delay_seconds())
             .where(F.col("delay") > LATE_AFTER_SECONDS)
             .withColumn("_event", utc_instant("read_at"))
             .withWatermark("_event", watermark))
    late = timed.dropDuplicates(["device_id", "seq", "_event"])
    agg = (late.groupBy("device_id", F.window("_event", "1 day").alias("d"))
           .agg(F.count(F.lit(1)).alias("late_readings"), F.max("delay").alias("max_delay_seconds")))
    return agg.select("device_id", F.to_date(utc_wall_clock(F.col("d.start"))).alias("read_date"), "late_readings",
                      "max_delay_seconds")


def run_late_readings(spark: SparkSession, stream: DataFrame, root: str, compact_every: int = 20) -> DataFrame:
    checkpoint, output = stream_paths(root)
    late = late_readings(stream)
    run_updates(late, output, checkpoint, ["device_id", "read_date"], compact_every=compact_every)
    return latest_updates(spark, output, ["device_id", "read_date"],
                          ["device_id", "read_date", "late_readings", "max_delay_seconds"], late.schema)


def stream_device_late_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming count of readings that arrived over an hour late, per device and day."""
    root = root or scratch_path(spark, "stream_device_late_readings")
    return run_late_readings(spark, table_stream(spark, data_dir, "device_states"), root)


STREAM_DEVICE_LATE_READINGS_SQL = """
WITH d AS (SELECT DISTINCT device_id, seq, read_at, ingested_at FROM device_states WHERE read_at IS NOT NULL),
l AS (SELECT *, (epoch_us(ingested_at) - epoch_us(read_at)) / 1e6 AS delay FROM d)
SELECT device_id, CAST(read_at AS DATE) AS read_date, count(DISTINCT seq) AS late_readings, max(delay) AS max_delay_seconds
FROM l WHERE delay > 3600 GROUP BY ALL
"""


PAUSE_SECONDS = 14 * 24 * 3600
STRETCH = ["device_id", "stretch"]


def reading_stretches(readings: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """(device_id, stretch, first_at, last_at): first and last reading of each device in
    each stretch of time as long as the pause.

    Readings within a stretch never lie more than a pause apart, so nothing else is needed
    to find silences.  The state is one row per device and stretch, however many readings
    arrive, and is kept for good, as a reading of any age may end a silence.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("read_at"))
    start = micros - F.pmod(micros, F.lit(pause_seconds * 1_000_000))
    return (readings.where(F.col("read_at").isNotNull()).groupBy("device_id", start.alias("stretch"))
            .agg(F.min("read_at").alias("first_at"), F.max("read_at").alias("last_at")))


def silences(stretches: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """(device_id, silent_from, silent_until): gaps longer than the pause between a device's
    readings, or since its last one (``silent_until`` is NULL) until the latest of all devices."""
    after = F.lead("first_at").over(Window.partitionBy("device_id").orderBy("stretch"))
    present = stretches.select(F.max("last_at")).scalar()
    gaps = stretches.select("device_id", F.col("last_at").alias("silent_from"), after.alias("silent_until"))
    lasted = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.coalesce("silent_until", present))
    return gaps.where(lasted > pause_seconds * 1_000_000)


def silences_so_far(spark: SparkSession, root: str, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Silences as known from all readings that the stream under ``root`` has taken in, also
    while it runs: those that still last are included, and late readings have corrected them."""
    _, output = stream_paths(root)
    schema = "device_id bigint, stretch bigint, first_at timestamp_ntz, last_at timestamp_ntz"
    return silences(latest_updates(spark, output, STRETCH, [*STRETCH, "first_at", "last_at"], schema), pause_seconds)


def run_silences(spark: SparkSession, stream: DataFrame, root: str, pause_seconds: int = PAUSE_SECONDS, compact_every: int = 20) -> DataFrame:
    """Take in the readings available now, from where the last run stopped, and return the silences."""
    checkpoint, output = stream_paths(root)
    run_updates(reading_stretches(stream, pause_seconds), output, checkpoint, STRETCH, compact_every=compact_every)
    return silences_so_far(spark, root, pause_seconds)


def stream_device_silences(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming alerts for devices that sent nothing for over two weeks."""
    root = root or scratch_path(spark, "stream_device_silences")
    return run_silences(spark, table_stream(spark, data_dir, "device_states"), root)


STREAM_DEVICE_SILENCES_SQL = """
WITH g AS (SELECT device_id, read_at AS silent_from, lead(read_at) OVER (PARTITION BY device_id ORDER BY read_at) AS silent_until
           FROM (SELECT DISTINCT device_id, read_at FROM device_states WHERE read_at IS NOT NULL))
SELECT * FROM g WHERE coalesce(silent_until, (SELECT max(read_at) FROM device_states)) - silent_from > INTERVAL 14 DAY
"""
