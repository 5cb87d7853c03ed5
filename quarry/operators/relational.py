"""General relational steps the jobs are built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import EXACT, integer_text
from quarry.functions.text import quote


def sum_by(df: DataFrame, keys, measure: str, drop_null_keys: bool = True,
           dtype: str = "decimal(18,2)", name: str | None = None) -> DataFrame:
    """Exact sum of ``measure`` per key, rounded to ``dtype`` once; missing values are skipped and a
    group with none sums to 0.  Rows with a missing key are dropped unless
    ``drop_null_keys`` is false (then NULL is a group of its own)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if drop_null_keys:
        df = df.dropna(subset=keys)
    total = F.coalesce(F.sum(F.col(quote(measure)).cast(EXACT)), F.lit(0).cast(dtype)).cast(dtype)
    return df.groupBy(*[F.col(quote(k)) for k in keys]).agg(total.alias(name or measure))


def filter_integer_equals(df: DataFrame, column: str, value: int) -> DataFrame:
    """Rows whose text ``column`` is integer text (surrounding spaces allowed)
    equal to ``value``; anything else never matches and nothing raises."""
    return df.where(integer_text(F.col(quote(column))) == F.lit(value))


def conform_columns(df: DataFrame, mapping) -> DataFrame:
    """Rename, order and type columns for a target.  ``mapping`` is a list of
    (source column, target name, target type); values that do not convert
    become NULL instead of failing."""
    return df.select([F.col(quote(src)).try_cast(dtype).alias(dst) for src, dst, dtype in mapping])


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None, position: str | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` (a total order) the same rows on
    every run, planned as a top-n rather than a full sort.  ``position`` adds
    1-based positions in that order."""
    if not order_by:
        return df.limit(n)
    first = df.orderBy(*order_by).limit(n)
    if position:
        return first.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(position), "*")
    return first
