"""Time between consecutive rows of a key, without a whole key on one task.

A key may hold a third of all rows, so rows are put in order within (key, day) only.
The last row of a day is followed by the first one of the key's next day that has any.
These times, one for each key and day, are linked on their own and then put at the end of
the day before, so the rows themselves are shuffled once and not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import quote


def with_next_time(df: DataFrame, keys, time: str, ties=(), name: str = "until") -> DataFrame:
    """Add ``name``: the ``time`` of the key's next row in order of ``time``, then
    ``ties``; NULL for its last row.  Rows without a time are dropped."""
    keys, at = [quote(k) for k in keys], quote(time)
    dated = df.where(F.col(at).isNotNull()).withColumn("_day", F.to_date(at))
    firsts = dated.groupBy(*keys, "_day").agg(F.min(at).alias(time))
    ends = firsts.withColumn(time, F.lead(at).over(Window.partitionBy(*keys).orderBy("_day"))).where(F.col(at).isNotNull())
    in_day = Window.partitionBy(*keys, "_day").orderBy(at, *map(quote, ties))
    linked = dated.unionByName(ends, allowMissingColumns=True).withColumn(name, F.lead(at).over(in_day))
    return linked.where(F.to_date(at) == F.col("_day")).drop("_day")


def seconds_by_month(df: DataFrame, keys, start: str, end: str, month: str = "month", seconds: str = "seconds") -> DataFrame:
    """Per ``keys`` and calendar month, the seconds between ``start`` and ``end`` that fall
    into the month; those without any give no row."""
    begins = F.trunc(F.to_date(quote(start)), "month")
    months = F.explode(F.sequence(begins, F.trunc(F.to_date(quote(end)), "month"), F.expr("interval 1 month")))
    split = df.where(F.col(quote(end)) > F.col(quote(start))).withColumn(month, months)
    since = F.greatest(F.col(quote(start)), F.col(month).cast("timestamp_ntz"))
    upto = F.least(F.col(quote(end)), F.add_months(month, 1).cast("timestamp_ntz"))
    micros = F.sum(F.timestamp_diff("MICROSECOND", since, upto))
    return split.groupBy(*map(quote, keys), month).agg((micros / F.lit(1e6)).alias(seconds)).where(F.col(seconds) > 0)
