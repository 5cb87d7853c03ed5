"""Nested JSON columns flattened into dotted column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(dtype: StructType, path: list[str], parent: Column):
    for f in dtype.fields:
        c = parent.getField(f.name)
        if isinstance(f.dataType, StructType):
            yield from _leaves(f.dataType, path + [f.name], c)
        else:
            yield path + [f.name], c


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf of every struct, named by joining the path with
    ``sep`` (``meta.source``); arrays are left whole.  One ``select``."""
    out = []
    for f in df.schema.fields:
        top = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StructType):
            out += [c.alias(sep.join(p)) for p, c in _leaves(f.dataType, [f.name], top)]
        else:
            out.append(top.alias(f.name))
    return df.select(out)


def is_json(text: Column | str) -> Column:
    """Whether the text is one whole JSON value; false for NULL.

    Spark's parser stops after the first value.  So the text is parsed once, as the first
    of two elements.  The second is the text's own hash, which the text can't hold itself.
    """
    text = F.col(text) if isinstance(text, str) else text
    own = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), own.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == own) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.coalesce(alone, F.lit(False))


def parse_json(text: Column | str) -> Column:
    """The text as a VARIANT, or NULL if it is not one whole JSON value."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(is_json(text), F.try_parse_json(text))
