"""Incremental ingestion of bucket objects as they arrive: every object file
is processed exactly once across stops and restarts (the checkpoint's file
log), processed files are moved to an archive folder, and each object gets
one row saying what it holds and how many records load from it."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.json_objects import as_array, classify, people_array


#: Start of the names of files that only end a run; they are never ingested.
END_MARKER = "quarry-end-of-run-"


def key_below(folder: str) -> Column:
    """The path of the file that a row was read from, relative to ``folder``."""
    # url_decode would turn a plus sign into a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", folder).strip("/") + "/"
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def object_summary(objects: DataFrame) -> DataFrame:
    """Per object: kind by prefix, whether it loads, and records loaded."""
    c = classify(objects)
    records = (F.when(F.col("kind") == "indicators", F.size(as_array(F.col("parsed"))))
               .when(F.col("kind") == "people", F.size(people_array(F.col("parsed")))))
    valid = F.col("reason").isNull()
    return c.select("object_key", "kind", valid.alias("valid"),
                    F.when(valid, records).otherwise(0).cast("bigint").alias("records"))


def ingest_objects(spark: SparkSession, landing: str, archive: str, checkpoint: str, output: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process object files that arrived in ``landing`` since the last run.

    Files are read whole, from all sub-folders; an object's key is its file's path
    below ``landing``.  The summary rows go to a Parquet file sink, whose commit log
    makes the output exactly-once.

    Spark moves a micro-batch's files to ``archive`` when the next one begins.  So that
    the last ones are moved too, the run ends with a marker file of its own, which it
    puts into ``landing`` and removes again.
    """
    run = (spark, landing, archive, checkpoint, output, max_files_per_trigger)
    _ingest_available(*run)
    marker = f"{landing.rstrip('/')}/{END_MARKER}{uuid.uuid4().hex}"
    spark.range(1).select(F.lit("end").alias("value")).write.text(marker)
    try:
        _ingest_available(*run)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(marker)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _ingest_available(spark: SparkSession, landing: str, archive: str, checkpoint: str, output: str,
                      max_files_per_trigger: int | None) -> None:
    reader = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing).select(key_below(landing).alias("object_key"), F.col("value").alias("body"))
    stream = stream.where(~F.startswith("object_key", F.lit(END_MARKER)))
    query = (object_summary(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    query.awaitTermination()


INGEST_NEW_OBJECTS_SQL = """
WITH o AS (
  SELECT object_key, body,
    CASE split_part(object_key, '/', 1) WHEN 'indicators' THEN 'indicators' WHEN 'people' THEN 'people' ELSE 'other' END AS kind,
    CASE WHEN NOT json_valid(body) THEN false
         WHEN split_part(object_key, '/', 1) = 'indicators' THEN json_type(body) = 'ARRAY'
         WHEN split_part(object_key, '/', 1) = 'people' THEN
              CASE WHEN json_type(body) = 'OBJECT' THEN coalesce(json_type(body, '$.people'), '') = 'ARRAY' ELSE false END
         ELSE false END AS valid
  FROM bucket_objects)
SELECT object_key, kind, valid,
  CAST(CASE WHEN NOT valid THEN 0
            WHEN kind = 'indicators' THEN json_array_length(body)
            ELSE json_array_length(body, '$.people') END AS BIGINT) AS records
FROM o
"""
