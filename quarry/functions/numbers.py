"""Number parsing from text.  Parsing never raises: text that does not have the
expected shape becomes NULL, including values out of the target type's range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_of

# An optional sign followed only by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional spaces, optional sign, digits with an optional point and digits,
# optional spaces.
PLAIN_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *$"


# Holds amounts with all their decimals, so that sums are rounded once, at the end.
EXACT = "decimal(28,10)"


def integer_text(c: Column | str, dtype: str = "bigint") -> Column:
    """Integer value of text that, with surrounding spaces removed, is an
    optional sign and ASCII digits ('01' and ' 1 ' give 1; '1.0' gives NULL)."""
    trimmed = F.trim(col_of(c))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(dtype))


def plain_number(c: Column | str, dtype: str = "double") -> Column:
    """Value of text matching :data:`PLAIN_NUMBER`, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast(dtype))


def to_int_truncating(c: Column | str) -> Column:
    """Read text as a number and truncate toward zero ('1960.5' gives 1960);
    anything that is not a number gives NULL."""
    return plain_number(c, "double").try_cast("int")


def century(year: Column | str) -> Column:
    """Year divided by 100, rounded up: 1900 -> 19, 2000 -> 20, 2001 -> 21."""
    return F.ceil(col_of(year) / F.lit(100)).cast("bigint")
