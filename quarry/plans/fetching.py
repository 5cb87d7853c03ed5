"""Fetch records from a paged API and tabulate them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.crm import SQL_RECORDS, STAMP_FIELDS, changed_since
from quarry.session import materialize, read_table
from quarry.sources.api import fetch_pages
from quarry.sources.api_pages import RECORD_FIELDS, parse_payload, records_to_table

log = logging.getLogger(__name__)
PAGE = ["page_id", "extract_id"]


def fetch_records(requests: DataFrame, fetch: Callable[[dict], str], fields=RECORD_FIELDS, since: str | None = None) -> DataFrame:
    """(extract_id, record_no, fields): every record of every page, all text.

    ``requests`` has one row for each page (page_id, extract_id and whatever ``fetch``
    needs).  record_no counts an extract's records through its pages, from 0 and before
    any filter.  With ``since`` (UTC) only records created or changed after it are
    returned.  Pages are fetched once and kept; the number of records, and extracts that
    declare another number than they hold, are logged.
    """
    pages = materialize(fetch_pages(requests, fetch, PAGE), "fetched_pages")
    page = parse_payload("payload")
    sizes = materialize(pages.select(*PAGE, page["totalSize"].alias("declared"), F.coalesce(F.array_size(page["records"]), F.lit(0)).alias("n")), "fetched_pages")
    report(sizes)
    before = Window.partitionBy("extract_id").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("page_id", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    records = records_to_table(pages, list(dict.fromkeys([*fields, *STAMP_FIELDS]))).join(first, "page_id")
    records = records.withColumn("record_no", F.col("first") + F.col("record_pos"))
    return (records if since is None else changed_since(records, since)).select("extract_id", "record_no", *fields)


def report(sizes: DataFrame, shown: int = 20) -> None:
    """Log how many records the pages hold, and extracts that declare another number."""
    extracts = sizes.groupBy("extract_id").agg(F.sum("n").alias("n"), F.max("declared").alias("declared"))
    wrong = extracts.where(~F.col("declared").eqNullSafe(F.col("n")))
    totals = extracts.agg(F.sum("n"), F.count_if(~F.col("declared").eqNullSafe(F.col("n")))).first()
    log.info("fetched %d records", totals[0] or 0)
    if totals[1]:
        log.warning("%d extracts hold another number of records than they declare, among them %s", totals[1],
                    ", ".join(f"{r.extract_id} ({r.n}, not {r.declared})" for r in wrong.orderBy("extract_id").limit(shown).collect()))


def fetch_crm_records(spark: SparkSession, data_dir: str, fetch: Callable[[dict], str] | None = None, fields=RECORD_FIELDS, since: str | None = None) -> DataFrame:
    """All CRM records, page by page.  Without ``fetch`` the stored pages answer."""
    requests = read_table(spark, data_dir, "crm_pages")
    if fetch is None:
        return fetch_records(requests.select(*PAGE, "payload"), lambda request: request["payload"], fields, since)
    return fetch_records(requests.select(*PAGE), fetch, fields, since)


FETCH_CRM_RECORDS_SQL = f"""
SELECT extract_id, row_number() OVER (PARTITION BY extract_id ORDER BY page_id, record_pos) - 1 AS record_no, {', '.join(RECORD_FIELDS)}
FROM ({SQL_RECORDS})
"""
