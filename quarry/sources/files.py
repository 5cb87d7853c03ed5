"""Plain file readers: Parquet with a declared schema, and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType


def read_parquet(spark: SparkSession, path, schema: StructType | None = None) -> DataFrame:
    """Parquet bound by name to a declared, ordered schema: a column absent from
    the files is NULL, and only the declared columns are read."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path) if isinstance(path, str) else reader.parquet(*path)


def read_json_records(spark: SparkSession, paths, key: str, element: StructType) -> DataFrame:
    """One row per element of the array under ``key`` in every whole-file JSON
    document, with the file name and the element's 0-based position.  Files
    whose document lacks the array give no rows."""
    schema = StructType([StructField(key, ArrayType(element))])
    docs = (spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
            .json(paths).select(F.col("_metadata.file_name").alias("file_name"), key))
    rows = docs.select("file_name", F.posexplode(key).alias("pos", "_r"))
    return rows.select("file_name", F.col("pos").cast("int").alias("pos"),
                       *[F.col("_r").getField(f.name).alias(f.name) for f in element.fields])


def read_json_objects(spark: SparkSession, prefix: str, schema: StructType | None = None) -> DataFrame:
    """Every JSON document under ``prefix`` (any Hadoop URI, searched
    recursively), one row per top-level object or array element, with the
    file name.  A declared schema avoids the inference pass."""
    reader = spark.read.option("multiLine", True).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(prefix)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{c}`") for c in df.columns])
