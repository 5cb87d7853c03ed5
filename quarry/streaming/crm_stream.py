"""Streaming upsert of extracted CRM records into a current table by Id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.stamps import version_time
from quarry.operators.versions import latest_per_key
from quarry.plans.crm import SQL_RECORDS, sql_stamp
from quarry.session import scratch_path
from quarry.sources.api_pages import RECORD_FIELDS, records_to_table
from quarry.streaming.common import latest_updates, run_updates, stream_paths, table_stream

COLUMNS = RECORD_FIELDS + ["version_at"]
#: What makes a version of a record win, most telling first.
VERSION_ORDER = ["version_at", "extract_id", "page_id", "record_pos"]


def best_versions(pages: DataFrame) -> DataFrame:
    """The best record per Id of some pages: latest version time (missing
    loses), ties to the greater extract_id, page_id, record_pos."""
    records = records_to_table(pages).withColumn("version_at", version_time("LastModifiedDate", "CreatedDate"))
    return latest_per_key(records, ["Id"], VERSION_ORDER, RECORD_FIELDS[1:])


def run_upsert(spark: SparkSession, pages_stream: DataFrame, root: str, compact_every: int = 20) -> DataFrame:
    """Reduce every micro-batch on its own, and all batches when the table is read.

    The reduction is a max, so the result does not depend on arrival order or batch
    boundaries, a page applied twice changes nothing, and no state is held between
    batches."""
    checkpoint, output = stream_paths(root)
    run_updates(pages_stream, output, checkpoint, ["Id"], compact_every=compact_every,
                reduce=best_versions, order=VERSION_ORDER)
    return latest_updates(spark, output, ["Id"], COLUMNS, best_versions(pages_stream).schema, order=VERSION_ORDER)


def stream_delta_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Extract pages as a stream; every record upserts the current table by Id."""
    root = root or scratch_path(spark, "stream_delta_upsert")
    return run_upsert(spark, table_stream(spark, data_dir, "crm_pages"), root)


STREAM_DELTA_UPSERT_SQL = f"""
SELECT {', '.join(RECORD_FIELDS)}, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY version_at DESC NULLS LAST, extract_id DESC, page_id DESC,
                                 record_pos DESC) AS rn
  FROM (SELECT *, coalesce({sql_stamp('LastModifiedDate')}, {sql_stamp('CreatedDate')}) AS version_at FROM ({SQL_RECORDS})))
WHERE rn = 1
"""
