"""Run compaction over ordered rows: maximal stretches of consecutive equal
values per key, as in run-length coding.

Keys can be very unequal in size (one device may hold a third of all
readings), so no step puts a whole key on one task:

1. Rows are cut into buckets of at most ``span`` consecutive order values and
   one window pass per (key, bucket) flags value changes and drops resent
   copies of a reading (equal key and order value).  The rows then collapse
   into bucket-local segments, each a maximal stretch inside one bucket, and
   every segment learns its bucket's segment count, first and last value.
   Every window partition holds at most ``span`` readings.
2. The segments are written once as a Parquet table under the shared
   checkpoint folder, which cuts the lineage: the rows are scanned, shuffled
   and sorted exactly once.
3. One row per bucket links each bucket to the previous non-empty one: if
   its first segment continues the previous bucket's last run, they share a
   run number.  Running sums over these rows give each bucket's run-number
   offset.
4. A segment that neither continues nor is continued across a bucket edge is
   already a whole run.  Only edge segments (at most two per bucket) are
   merged by (key, run number), so the final shuffle is tiny.

Values compare exactly and NULL equals NULL, so NULLs form runs of their own;
a value that returns starts a new run.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

DEFAULT_SPAN = 1 << 16


def run_segments(df: DataFrame, keys, order: str, value: str, span: int = DEFAULT_SPAN,
                 track=()) -> DataFrame:
    """Bucket-local segments: keys, ``_bucket``, ``_seg`` (0-based within the
    bucket), the value, first and last order value, readings, for every
    ``track`` column its first and last non-NULL value in order, and the
    bucket's ``_nseg``, ``_head`` and ``_tail`` (segment count, first and
    last value)."""
    keys = list(keys)
    bucket = F.floor(F.col(order) / F.lit(span)).cast("bigint")
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_order = F.lag(order).over(in_bucket)
    prev_value = F.lag(value).over(in_bucket)
    flagged = (df.withColumn("_bucket", bucket)
               .repartition(*keys, "_bucket")
               .withColumn("_copy", F.coalesce(prev_order == F.col(order), F.lit(False)))
               .withColumn("_change", F.when(prev_order.isNotNull() & ~prev_value.eqNullSafe(F.col(value)), 1)
                           .otherwise(0)))
    flagged = flagged.withColumn("_seg", F.sum("_change").over(running)).where(~F.col("_copy"))
    aggs = [F.first(value).alias(value), F.min(order).alias("_start"), F.max(order).alias("_end"),
            F.count(F.lit(1)).alias("_length")]
    for c in track:
        seen = F.when(F.col(c).isNotNull(), F.col(order))
        aggs += [F.min_by(c, seen).alias(f"_first_{c}"), F.max_by(c, seen).alias(f"_last_{c}"),
                 F.min(seen).alias(f"_first_at_{c}"), F.max(seen).alias(f"_last_at_{c}")]
    segments = flagged.groupBy(*keys, "_bucket", "_seg").agg(*aggs)
    whole_bucket = (Window.partitionBy(*keys, "_bucket").orderBy("_seg")
                    .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (segments.withColumn("_nseg", F.count(F.lit(1)).over(whole_bucket))
            .withColumn("_head", F.first(value).over(whole_bucket))
            .withColumn("_tail", F.last(value).over(whole_bucket)))


def collapse_runs(df: DataFrame, keys, order: str, value: str, span: int = DEFAULT_SPAN,
                  track=()) -> DataFrame:
    """One row per run: keys, run_no (1-based in order), the value, start and
    end order value (``start_<order>``, ``end_<order>``), ``length``, and for
    every ``track`` column ``first_<c>`` and ``last_<c>``, its first and last
    non-NULL value within the run."""
    keys = list(keys)
    segments = materialize(run_segments(df, keys, order, value, span, track), "run_segments")

    buckets = segments.where(F.col("_seg") == 0).select(*keys, "_bucket", "_nseg", "_head", "_tail")
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    continues = F.when(F.lag("_bucket").over(by_bucket).isNotNull()
                       & F.lag("_tail").over(by_bucket).eqNullSafe(F.col("_head")), 1).otherwise(0)
    buckets = buckets.withColumn("_continues", continues)
    buckets = (buckets
               .withColumn("_offset", F.coalesce(F.sum(F.col("_nseg") - F.col("_continues")).over(earlier), F.lit(0)))
               .withColumn("_continued", F.coalesce(F.lead("_continues").over(by_bucket), F.lit(0))))

    names = {k: f"_key_{i}" for i, k in enumerate(keys + ["_bucket"])}
    buckets = buckets.select(*[F.col(k).alias(name) for k, name in names.items()], "_continues", "_continued", "_offset")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()])
    numbered = segments.join(buckets, same).drop(*names.values())
    numbered = numbered.withColumn(
        "run_no", (F.col("_offset") + F.col("_seg") + 1 - F.col("_continues")).cast("bigint"))
    edge = (((F.col("_seg") == 0) & (F.col("_continues") == 1))
            | ((F.col("_seg") == F.col("_nseg") - 1) & (F.col("_continued") == 1)))

    whole = [F.col(value), F.col("_start").alias("start_" + order), F.col("_end").alias("end_" + order),
             F.col("_length").cast("bigint").alias("length")]
    merged = [F.first(value).alias(value), F.min("_start").alias("start_" + order),
              F.max("_end").alias("end_" + order), F.sum("_length").cast("bigint").alias("length")]
    for c in track:
        whole += [F.col(f"_first_{c}").alias(f"first_{c}"), F.col(f"_last_{c}").alias(f"last_{c}")]
        merged += [F.min_by(f"_first_{c}", f"_first_at_{c}").alias(f"first_{c}"),
                   F.max_by(f"_last_{c}", f"_last_at_{c}").alias(f"last_{c}")]
    interior = numbered.where(~edge).select(*keys, "run_no", *whole)
    edges = numbered.where(edge).groupBy(*keys, "run_no").agg(*merged)
    return interior.unionByName(edges)


def run_signature(runs: DataFrame, keys, value: str, null_symbol: str = "?",
                  chunk: int = 1024, sep: str = "") -> DataFrame:
    """Per key: the number of runs and the run-length code, count then symbol
    for every run in run order, pieces joined by ``sep`` (nothing by default).

    Pieces are concatenated in chunks of ``chunk`` consecutive runs first and
    the chunks then joined per key, so no single aggregation buffer holds
    more than ``chunk`` pieces until the final string.
    """
    keys = list(keys)
    piece = F.concat(F.col("length").cast("string"), F.coalesce(F.col(value), F.lit(null_symbol)))
    pieces = runs.select(*keys, "run_no", piece.alias("_piece"),
                         F.floor((F.col("run_no") - 1) / F.lit(chunk)).alias("_chunk"))

    def ordered_join(pos: str, text: str) -> Column:
        items = F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(text).alias("t"))))
        return F.array_join(F.transform(items, lambda x: x["t"]), sep)

    chunks = pieces.groupBy(*keys, "_chunk").agg(
        ordered_join("run_no", "_piece").alias("_text"), F.count(F.lit(1)).alias("_runs"))
    return chunks.groupBy(*keys).agg(
        F.sum("_runs").cast("bigint").alias("runs"), ordered_join("_chunk", "_text").alias("signature"))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                  spread: list[str], fanout: int = 1024, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, with ranks.

    A first pass keeps the top ``k`` within (group, hash of ``spread`` mod
    ``fanout``), so no window partition holds a whole large group; the second
    pass ranks at most ``k * fanout`` survivors per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(fanout))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    return (first.withColumn(rank_name, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
            .where(F.col(rank_name) <= k))
