"""Headed CSV files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, paths, schema: StructType, check_header: bool = True,
             timestamp_format: str | None = None, null_text: str | None = None) -> DataFrame:
    """Read headed CSV files with a declared, ordered schema.

    With ``check_header`` every file's header must list the schema's names in
    order, or the read fails (a file with an extra or missing column would
    otherwise shift values silently).  Unparsable typed values become NULL.
    With ``null_text`` only that text is NULL; without it, empty fields are.
    """
    reader = (spark.read.schema(schema)
              .option("header", True)
              .option("enforceSchema", not check_header)
              .option("mode", "PERMISSIVE"))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if null_text is not None:
        reader = reader.option("nullValue", null_text)
    return reader.csv(paths)


def read_csv_text(spark: SparkSession, paths) -> DataFrame:
    """Read headed CSV files keeping every column as text, names from the header."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", False).csv(paths))


def union_by_name(frames) -> DataFrame:
    """Stack frames by column name, keeping duplicates; a column absent from a
    frame is NULL there.  Column order is that of first appearance."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def header_layouts(spark: SparkSession, path) -> dict[str, list[str]]:
    """Map each distinct header line to the files that use it.  The header is
    the first line of the split that starts at offset 0 of each file; only
    one row per file and one entry per layout reach the driver."""
    from pyspark.sql import functions as F
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("_order"))
    headers = (lines.where(F.col("start") == 0).groupBy("file")
               .agg(F.min_by("value", "_order").alias("header")))
    layouts = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return {r["header"]: list(r["files"]) for r in layouts}


def read_csv_files(spark: SparkSession, path) -> DataFrame:
    """Every headed CSV file under ``path``, whatever its header layout: files
    are grouped by header, each group is read with its own header (all
    columns as text), and the groups are stacked by column name, so a column
    missing from some files is NULL there rather than shifting the others."""
    layouts = header_layouts(spark, path)
    if not layouts:
        raise ValueError(f"no CSV files under {path}")
    return union_by_name(read_csv_text(spark, files) for _, files in sorted(layouts.items()))
