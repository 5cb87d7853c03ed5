"""Raw CRM API response pages.

A page's payload is JSON text ``{"totalSize": N, "done": bool, "records": [...]}``
where each record carries an ``attributes`` object (dropped) and the record's
fields.  Tabulating keeps every field as text: a JSON string keeps its exact
characters, a JSON boolean becomes 'true' or 'false', JSON null or an absent
field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quarry.functions.json import is_json

# Fields extracted from every CRM record, in landing order.
RECORD_FIELDS = ["Id", "OwnerId", "IsDeleted", "Name", "CreatedDate",
                 "CreatedById", "LastModifiedDate", "LastModifiedById"]


def page_schema() -> StructType:
    """A page with each record still as JSON text."""
    return StructType([StructField("totalSize", LongType()),
                       StructField("records", ArrayType(StringType()))])


def parse_payload(payload: Column | str) -> Column:
    """The payload as a struct; a payload that is not valid JSON gives NULL fields."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.when(is_json(payload), F.from_json(payload, page_schema()))


def records_to_table(pages: DataFrame, fields=RECORD_FIELDS,
                     keep=("page_id", "extract_id")) -> DataFrame:
    """One all-text row per record of every page, with the page's ``keep``
    columns and ``record_pos``, the record's 0-based position in its page.

    Pages with an empty or unparsable records array give no rows; a record that is
    not an object gives a row of NULLs.  The explode
    runs inside the scan's stage, so no shuffle is needed.  Records are read before it, so that
    later filters don't read them again, and it is an outer one, as Spark would parse each
    page again to leave out empty arrays before any other.
    """
    record = StructType([StructField(f, StringType()) for f in fields])
    read = F.transform(parse_payload("payload").getField("records"), lambda text: F.from_json(text, record))
    rows = pages.select(*keep, F.posexplode_outer(read).alias("record_pos", "r")).where("record_pos is not null")
    return rows.select(*keep, F.col("record_pos").cast("int").alias("record_pos"),
                       *[F.col("r").getField(f).alias(f) for f in fields])


def records_per_page(pages: DataFrame) -> DataFrame:
    """Declared totalSize and parsed record count per page (0 when unparsable)."""
    parsed = parse_payload("payload")
    return pages.select(
        "page_id", "extract_id", "load_mode", "fetched_at",
        parsed.getField("totalSize").alias("total_size"),
        F.when(parsed.getField("records").isNotNull(), F.size(parsed.getField("records")))
        .otherwise(0).cast("bigint").alias("records"))
