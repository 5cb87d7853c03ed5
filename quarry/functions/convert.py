"""Typed values as text, the way exports and request payloads carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from quarry.functions.stamps import LOAD_TIME_FORMAT
from quarry.functions.text import quote


def to_text(c: Column, dtype) -> Column:
    """Strings unchanged, integers as plain digits (leading minus when
    negative), timestamps as yyyy-MM-dd HH:mm:ss, dates as yyyy-MM-dd;
    NULL stays NULL."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, LOAD_TIME_FORMAT)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def stringify(df: DataFrame, fill: str | None = None) -> DataFrame:
    """Every column as text, names and order kept; with ``fill`` every
    missing cell becomes that text."""
    out = []
    for f in df.schema.fields:
        text = to_text(F.col(quote(f.name)), f.dataType)
        if fill is not None:
            text = F.coalesce(text, F.lit(fill))
        out.append(text.alias(f.name))
    return df.select(out)
