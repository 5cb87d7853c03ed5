"""Device state readings: ordered symbols per device (OFF, IDLE, RUN, ...)
arriving out of order and sometimes twice.  Jobs collapse each device's
readings into runs of equal states and summarise them.

Readings equal in (device_id, seq) are one reading; seq orders a device's
readings.  States compare exactly ('run' and 'RUN ' differ from 'RUN') and
NULL states form runs of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stamps import seconds_between
from quarry.operators.periods import seconds_by_month, with_next_time
from quarry.operators.runs import collapse_runs, run_signature, top_per_group
from quarry.session import read_table

RUN_COLUMNS = ["device_id", "run_no", "state", "start_seq", "end_seq", "length"]


def device_runs(readings: DataFrame, with_times: bool = False) -> DataFrame:
    """Maximal runs of equal states per device in seq order."""
    runs = collapse_runs(readings, ["device_id"], "seq", "state", track=["read_at"] if with_times else ())
    return runs.select(*RUN_COLUMNS, *(["first_read_at", "last_read_at"] if with_times else []))


def collapse_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, maximal runs of consecutive equal states with their lengths."""
    return device_runs(read_table(spark, data_dir, "device_states"))


SQL_RUNS = """
WITH d AS (SELECT device_id, seq, any_value(state) AS state, any_value(read_at) AS read_at
           FROM device_states GROUP BY device_id, seq),
f AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(state) OVER w IS NOT DISTINCT FROM state) THEN 0 ELSE 1 END AS flag
      FROM d WINDOW w AS (PARTITION BY device_id ORDER BY seq)),
n AS (SELECT *, sum(flag) OVER (PARTITION BY device_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_no FROM f)
SELECT device_id, CAST(run_no AS BIGINT) AS run_no, any_value(state) AS state, min(seq) AS start_seq,
       max(seq) AS end_seq, count(*) AS length,
       arg_min(read_at, seq) FILTER (WHERE read_at IS NOT NULL) AS first_read_at,
       arg_max(read_at, seq) FILTER (WHERE read_at IS NOT NULL) AS last_read_at
FROM n GROUP BY device_id, run_no
"""

COLLAPSE_STATE_RUNS_SQL = f"SELECT device_id, run_no, state, start_seq, end_seq, length FROM ({SQL_RUNS})"


def state_run_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length code of each device's state sequence (count then symbol)."""
    return run_signature(collapse_state_runs(spark, data_dir), ["device_id"], "state")


STATE_RUN_SIGNATURES_SQL = f"""
SELECT device_id, count(*) AS runs,
       string_agg(CAST(length AS VARCHAR) || coalesce(state, '?'), '' ORDER BY run_no) AS signature
FROM ({SQL_RUNS}) GROUP BY device_id
"""


def run_durations(runs: DataFrame) -> DataFrame:
    """Per device and state: runs, readings and seconds spent within runs
    (last minus first known reading time of each run)."""
    seconds = seconds_between("first_read_at", "last_read_at")
    return (runs.groupBy("device_id", "state")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("length").cast("bigint").alias("readings"),
                 F.coalesce(F.sum(seconds), F.lit(0.0)).alias("run_seconds")))


def state_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and state: runs, readings and total time within runs."""
    return run_durations(device_runs(read_table(spark, data_dir, "device_states"), with_times=True))


STATE_RUN_DURATIONS_SQL = f"""
SELECT device_id, state, count(*) AS runs, CAST(sum(length) AS BIGINT) AS readings,
       coalesce(sum(epoch_us(last_read_at) - epoch_us(first_read_at)) / 1e6, 0.0) AS run_seconds
FROM ({SQL_RUNS}) GROUP BY device_id, state
"""


def longest_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """For each state, the ``k`` longest runs across devices (ties to the
    lower device id, then the earlier start)."""
    order = [F.col("length").desc(), F.col("device_id").asc(), F.col("start_seq").asc()]
    top = top_per_group(runs.where(F.col("state").isNotNull()), "state", order, k,
                        spread=["device_id", "start_seq"])
    return top.select("state", F.col("rank").cast("int").alias("rank"), "device_id", "start_seq", "length")


def longest_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, the ten longest runs across all devices."""
    return longest_runs(collapse_state_runs(spark, data_dir))


LONGEST_STATE_RUNS_SQL = f"""
SELECT state, CAST(rank AS INTEGER) AS rank, device_id, start_seq, length FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY length DESC, device_id, start_seq) AS rank
  FROM ({SQL_RUNS}) WHERE state IS NOT NULL) WHERE rank <= 10
"""


def top_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most readings (every row counted).  Counts
    come from a partially aggregated group-by, exact and skew-safe; only the
    per-device counts reach the final top-k."""
    counts = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("approx_readings"))
    return counts.orderBy(F.col("approx_readings").desc(), F.col("device_id").asc()).limit(k)


def approx_top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the ten devices with the most readings."""
    return top_devices(read_table(spark, data_dir, "device_states"))


APPROX_TOP_DEVICES_SQL = """
SELECT device_id, count(*) AS approx_readings FROM device_states
GROUP BY device_id ORDER BY approx_readings DESC, device_id LIMIT 10
"""


def transitions(runs: DataFrame) -> DataFrame:
    """Counts of state changes: for every pair of consecutive runs of a
    device, the state left and the state entered.  Consecutive runs are
    paired by an equi-join on (device_id, run_no), so a busy device is spread
    over many tasks."""
    left = runs.select("device_id", "run_no", F.col("state").alias("from_state"))
    right = runs.select("device_id", (F.col("run_no") - 1).alias("run_no"), F.col("state").alias("to_state"))
    pairs = left.join(right, ["device_id", "run_no"])
    return (pairs.groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("device_id").alias("devices")))


def device_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each state is followed by each other state, across devices."""
    return transitions(collapse_state_runs(spark, data_dir))


DEVICE_STATE_TRANSITIONS_SQL = f"""
WITH r AS ({COLLAPSE_STATE_RUNS_SQL})
SELECT a.state AS from_state, b.state AS to_state, count(*) AS transitions, count(DISTINCT a.device_id) AS devices
FROM r a JOIN r b ON a.device_id = b.device_id AND b.run_no = a.run_no + 1
GROUP BY ALL
"""


def monthly_state_time(readings: DataFrame) -> DataFrame:
    """Per device, calendar month and state, how long the device was in that state.

    A state holds from its reading until the next one, by reading time and then number,
    and is split where months begin.  Copies of a reading follow each other at once, so
    they add no time.  Readings without a time are ignored; NULL is a state of its own.
    """
    held = with_next_time(readings.select("device_id", "seq", "read_at", "state"), ["device_id"], "read_at", ["seq"])
    return seconds_by_month(held, ["device_id", "state"], "read_at", "until").select("device_id", "month", "state", "seconds")


def device_monthly_state_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each device spent in each state per calendar month."""
    return monthly_state_time(read_table(spark, data_dir, "device_states"))


DEVICE_MONTHLY_STATE_TIME_SQL = """
WITH d AS (SELECT DISTINCT device_id, seq, read_at, state FROM device_states WHERE read_at IS NOT NULL),
s AS (SELECT *, lead(read_at) OVER (PARTITION BY device_id ORDER BY read_at, seq) AS until FROM d),
m AS (SELECT *, unnest(generate_series(date_trunc('month', read_at), date_trunc('month', until), INTERVAL 1 MONTH)) AS month
      FROM s WHERE until > read_at)
SELECT device_id, CAST(month AS DATE) AS month, state,
       sum(epoch_us(least(until, month + INTERVAL 1 MONTH)) - epoch_us(greatest(read_at, month))) / 1e6 AS seconds
FROM m GROUP BY ALL HAVING seconds > 0
"""
