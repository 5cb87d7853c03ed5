"""Consecutive 1-based positions under a total order, without a global
single-partition window.

Rows are numbered inside groups (``group_cols``, each bounded in size, such as
one sheet of one workbook) and each group is shifted by the number of rows in
the groups before it.  The groups' sizes are dealt over ranges of groups and
summed up inside each; only the totals of the ranges, as many as there are
shuffle partitions, are ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def with_ordinal(df: DataFrame, group_cols, order_cols, name: str = "ordinal") -> DataFrame:
    """Add ``name``: the row's 1-based position ordered by ``group_cols`` then
    ``order_cols`` (which together must order rows totally)."""
    group_cols, order_cols = list(group_cols), list(order_cols)
    local = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    numbered = df.withColumn("_local", local)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(*group_cols)
    sizes = materialize(sizes.withColumn("_range", F.spark_partition_id()), "ordinals")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("_range").agg(F.sum("_n").alias("_n"))
    ranges = ranges.select("_range", F.coalesce(F.sum("_n").over(before.orderBy("_range")), F.lit(0)).alias("_first"))
    inside = F.coalesce(F.sum("_n").over(before.partitionBy("_range").orderBy(*group_cols)), F.lit(0))
    offsets = (sizes.withColumn("_inside", inside).join(F.broadcast(ranges), "_range")
               .select(*group_cols, (F.col("_first") + F.col("_inside")).alias("_offset")))
    cond = [numbered[c].eqNullSafe(offsets[c]) for c in group_cols]
    joined = numbered.join(offsets, cond).drop(*[offsets[c] for c in group_cols])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_local", "_offset")
