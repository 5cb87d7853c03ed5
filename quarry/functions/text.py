"""Text cleaning: sentinels, empty strings, literal removal, tokens and lists."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that count as white space when stripping list items and
# recognising blank cells: space, tab, newline, carriage return.
WHITE_SPACE = " \t\n\r"
BLANK_PATTERN = r"^[ \t\n\r]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL; nothing is trimmed, so ' ' stays a value."""
    return F.nullif(col_of(c), F.lit(""))


def sentinel_to_null(c: Column | str, tokens=("None",)) -> Column:
    """Whole-cell, case-sensitive sentinel text (by default 'None') becomes NULL."""
    c = col_of(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def null_sentinels(df: DataFrame, tokens=("None",), cols=None) -> DataFrame:
    """Apply :func:`sentinel_to_null` to every string column (or to ``cols``)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select([
        sentinel_to_null(F.col(quote(f.name)), tokens).alias(f.name) if f.name in targets
        else F.col(quote(f.name)) for f in df.schema.fields])


def strip_literal(c: Column | str, text: str) -> Column:
    """Remove every occurrence of ``text`` (a literal, not a pattern)."""
    return F.replace(col_of(c), F.lit(text), F.lit(""))


def strip_literal_all(df: DataFrame, text: str) -> DataFrame:
    """Remove ``text`` from every string cell; other types are left alone."""
    return df.select([
        strip_literal(F.col(quote(f.name)), text).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(quote(f.name))
        for f in df.schema.fields])


def token_at(c: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) token after splitting on the literal ``sep``;
    NULL when there are not enough tokens."""
    return F.get(F.split(col_of(c), re.escape(sep)), index)


def parse_bool(c: Column | str, true: str = "True", false: str = "False") -> Column:
    """Exactly ``true`` gives true, exactly ``false`` gives false, anything else NULL."""
    c = col_of(c)
    return F.when(c == true, F.lit(True)).when(c == false, F.lit(False))


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, newlines and carriage returns."""
    return F.regexp_replace(col_of(c), r"^[ \t\n\r]+|[ \t\n\r]+$", "")


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Split on ``sep``, strip white space from each item and drop empty items,
    keeping order and repeats."""
    parts = F.split(col_of(c), re.escape(sep))
    return F.filter(F.transform(parts, strip_white), lambda x: x != F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of white space."""
    return col_of(c).rlike(BLANK_PATTERN)


def quote(name: str) -> str:
    """Quote a column name for ``F.col`` so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
