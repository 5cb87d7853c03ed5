"""Pick one row per key by an ordering, as an aggregation.

``max(struct(rank..., payload...))`` per key is a hash-partitioned aggregate
with a map-side partial step, so a key holding a large share of the rows is
reduced on every input partition before the shuffle instead of landing whole
on one task (as a ``row_number()`` window would).  Struct comparison puts NULL
lowest, field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import quote


def latest_per_key(df: DataFrame, keys, order_cols, payload_cols=()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_cols`` (compared
    in order, NULL lowest), then the greatest ``payload_cols``.  Returns the
    keys followed by ``order_cols`` and ``payload_cols``."""
    fields = list(order_cols) + [c for c in payload_cols if c not in order_cols]
    best = F.max(F.struct(*[F.col(quote(c)) for c in fields])).alias("_best")
    return (df.groupBy(*[F.col(quote(k)) for k in keys]).agg(best)
            .select(*[F.col(quote(k)) for k in keys],
                    *[F.col("_best").getField(c).alias(c) for c in fields]))
