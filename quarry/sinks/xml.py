"""XML documents built from rows with Spark string expressions.

Each row becomes ``<row><tag>text</tag>...</row>`` and each batch one
``<root>...</root>`` document with rows in a given order.  Tags come from
column names with characters not allowed in XML names replaced by '_'; two
columns that end up with the same tag are an error.  Text is escaped (&, <, >
and carriage return) so the document parses back to the exact cell text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import quote

NAME_CHAR = re.compile(r"[^A-Za-z0-9_.\-]")
NAME_START = re.compile(r"^[A-Za-z_]")
# Replacements applied in order; '&' first so later entities stay intact.
FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"
ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")]


def xml_tag(name: str) -> str:
    """A valid XML element name for a column name."""
    tag = NAME_CHAR.sub("_", name)
    if not NAME_START.match(tag):
        tag = "_" + tag
    return tag


def xml_tags(names) -> list[str]:
    """Tags for ``names``; fails when two names give the same tag."""
    tags = [xml_tag(n) for n in names]
    seen = {}
    for name, tag in zip(names, tags):
        if tag in seen:
            raise ValueError(f"columns {seen[tag]!r} and {name!r} both become the XML tag {tag!r}")
        seen[tag] = name
    return tags


def escape_text(c: Column) -> Column:
    """Text with the characters that mean something in XML as entities."""
    for raw, entity in ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def row_element(columns, row_tag: str = "row") -> Column:
    """One row as an element with a child per column (text columns expected;
    a NULL cell gives an empty element).  Characters that XML 1.0 doesn't allow are left out."""
    tags = xml_tags(columns)
    parts = [F.lit(f"<{row_tag}>")]
    for name, tag in zip(columns, tags):
        parts += [F.lit(f"<{tag}>"), F.coalesce(escape_text(F.col(quote(name))), F.lit("")), F.lit(f"</{tag}>")]
    parts.append(F.lit(f"</{row_tag}>"))
    return F.regexp_replace(F.concat(*parts), FORBIDDEN, "")


def xml_batches(df: DataFrame, batch_by, order_by: str, columns, root: str = "data",
                row_tag: str = "row") -> DataFrame:
    """One document per batch: ``batch_by`` columns, ``rows`` and ``xml``.

    A batch must be bounded (one workbook, one file); its rows are gathered
    into one array to be ordered and joined.
    """
    batch_by = [batch_by] if isinstance(batch_by, str) else list(batch_by)
    rows = df.select(*batch_by, F.col(order_by).alias("_order"), row_element(columns, row_tag).alias("_xml"))
    ordered = F.array_sort(F.collect_list(F.struct("_order", "_xml")))
    return (rows.groupBy(*batch_by)
            .agg(F.count(F.lit(1)).alias("rows"), ordered.alias("_items"))
            .select(*batch_by, "rows",
                    F.concat(F.lit(f"<{root}>"), F.array_join(F.transform("_items", lambda x: x["_xml"]), ""),
                             F.lit(f"</{root}>")).alias("xml")))


def write_xml(df: DataFrame, path: str, root: str = "data", row_tag: str = "row",
              encoding: str = "UTF-16", mode: str = "overwrite") -> None:
    """Write ``df`` as XML files (one ``root`` element of ``row_tag`` rows per
    file) with Spark's XML writer, in the given encoding.  Column names
    become tags after the same sanitising, and colliding names fail."""
    tags = xml_tags(df.columns)
    renamed = df.select([F.col(quote(c)).alias(t) for c, t in zip(df.columns, tags)])
    (renamed.write.mode(mode).option("rootTag", root).option("rowTag", row_tag)
     .option("encoding", encoding).xml(path))
