"""Workbook (.xlsx) files read in parallel into one table.

A workbook is a zip of XML parts; this reader takes the cell values from the
worksheets: shared and inline strings, numbers, booleans and cached formula
results, with date serials turned into timestamps where the schema asks for
them.  Files are parsed inside ``mapInPandas`` tasks, at least one task per
file, so nothing passes through the driver; each output row carries its file
name, sheet name and worksheet row number.  Row 1 is the header; columns are
bound to the schema by header name.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

# Functions of this module run inside Python workers; ship them with the
# task by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column index of a column reference ('A' -> 0, 'AA' -> 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of <t> elements of ``node`` and its rich text runs; phonetic
    guides are not part of the text."""
    runs = [node, *node.iter(_q("r"))]
    return "".join(t.text or "" for run in runs for t in run.findall(_q("t")))


def sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) for every worksheet, in workbook order."""
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    out = []
    for s in book.iter(_q("sheet")):
        target = targets[s.get(f"{{{REL_NS}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_q("si"))]


def sheet_rows(zf: zipfile.ZipFile, part: str, strings: list[str]):
    """Yield (row number, {column index: raw value}) for every row element.
    Raw values are str for text (and ISO date cells), float for numbers, bool
    for booleans; a number cell that does not parse keeps its text."""
    for _, row in ET.iterparse(io.BytesIO(zf.read(part))):
        if row.tag != _q("row"):
            continue
        number = int(row.get("r"))
        cells = {}
        for pos, c in enumerate(row.iter(_q("c"))):
            ref = c.get("r")
            col = column_index(CELL_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t", "n")
            v = c.find(_q("v"))
            if kind == "inlineStr":
                is_ = c.find(_q("is"))
                cells[col] = _text_of(is_) if is_ is not None else ""
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                cells[col] = strings[int(v.text)]
            elif kind in ("str", "e", "d"):
                cells[col] = v.text
            elif kind == "b":
                cells[col] = v.text == "1"
            else:
                try:
                    cells[col] = float(v.text)
                except ValueError:
                    cells[col] = v.text
        row.clear()
        yield number, cells


def _convert(value, dtype):
    """A raw cell value as the schema type; values that do not fit are None."""
    if value is None:
        return None
    try:
        if isinstance(dtype, StringType):
            if isinstance(value, float):
                return str(int(value)) if value.is_integer() else repr(value)
            return str(value).lower() if isinstance(value, bool) else value
        if isinstance(dtype, (LongType, IntegerType)):
            if isinstance(value, float):
                return int(value) if value.is_integer() else None
            return int(str(value).strip())
        if isinstance(dtype, DoubleType):
            return float(value)
        if isinstance(dtype, BooleanType):
            return value if isinstance(value, bool) else None
        if isinstance(dtype, (TimestampNTZType, TimestampType, DateType)):
            if isinstance(value, float):
                stamp = EXCEL_EPOCH + dt.timedelta(days=value)
            else:
                stamp = dt.datetime.fromisoformat(str(value).strip())
            return stamp.date() if isinstance(dtype, DateType) else stamp
    except (ValueError, TypeError, OverflowError):
        return None
    return None


def parse_workbook(name: str, content: bytes, schema: StructType, sheet=None, header_row: int = 1):
    """Rows of one workbook: (file, sheet, row number, *schema values).
    ``sheet`` is a sheet name, a 0-based sheet position, or None for all;
    rows above ``header_row`` are skipped."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = shared_strings(zf)
        for pos, (sheet_name, part) in enumerate(sheet_parts(zf)):
            if sheet is not None and sheet not in (sheet_name, pos):
                continue
            header = None
            for number, cells in sheet_rows(zf, part, strings):
                if number < header_row:
                    continue
                if header is None:
                    header = {str(v): i for i, v in cells.items()}
                    continue
                yield (name, sheet_name, number,
                       *[_convert(cells.get(header.get(f.name, -1)), f.dataType) for f in schema.fields])


def read_workbooks(spark: SparkSession, path: str, schema: StructType, sheet=None,
                   pattern: str = "*.xlsx", header_row: int = 1) -> DataFrame:
    """Read every workbook under ``path`` (a folder or glob) into one table:
    source_file, sheet_name, row_num, then the ``schema`` columns.  ``sheet``
    picks one sheet of each workbook by name or 0-based position (all sheets
    when None); ``header_row`` is the 1-based row holding the headers."""
    out_schema = StructType([StructField("source_file", StringType()), StructField("sheet_name", StringType()),
                             StructField("row_num", LongType()), *schema.fields])
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    count = files.select("path").count()
    spread = files.select("path", "content").repartitionByRange(max(count, 1), "path")

    def parse(batches):
        import pandas as pd
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                rows.extend(parse_workbook(posixpath.basename(p), bytes(content), schema, sheet, header_row))
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return spread.mapInPandas(parse, out_schema)
