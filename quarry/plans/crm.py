"""CRM extraction: API pages, the warehouse archive of landed records, full and
delta loads with a high-water mark, masking, landing, and current-version
tables built from the archive and the extracts.

Stamps are CRM text like 2025-03-04T10:15:30.000+0000 (UTC); anything else,
including '', counts as missing.  A record's version time is its modified
stamp, else its created stamp.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from quarry.functions.masking import mask_columns
from quarry.functions.stamps import (as_text, batch_label as label_of, latest_stamp,
                                     parse_crm_stamp, utc_instant, utc_wall_clock, version_time)
from quarry.functions.text import split_list
from quarry.operators.versions import latest_per_key
from quarry.session import read_table, scratch_path
from quarry.sinks.landing import land_parquet, landing_path, overwrite_parquet
from quarry.sources.api_pages import RECORD_FIELDS, records_per_page, records_to_table

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = RECORD_FIELDS + ["SystemModstamp", "source_loaded_at"]
LANDED_COLUMNS = RECORD_FIELDS + ["source_loaded_at"]
LOAD_MODES = ("FULL", "DELTA")
# Jobs that only need a record's stamps parse just these fields of each record.
STAMP_FIELDS = ["CreatedDate", "LastModifiedDate"]

# Defaults used when the jobs run unattended.
DEFAULT_ENV = "DEV"
DEFAULT_SALT = "quarry"
DEFAULT_LOAD_TIME = "2026-07-01 00:00:00"
DEFAULT_SOURCE = "crm"
DEFAULT_TABLE = "risk"
DEFAULT_CHANGE_MARK = "2025-06-01 00:00:00"
DEFAULT_FIELD_LIST = " Id, OwnerId,,\tName ,"


# DuckDB spelling of the stamp parser, shared by the SQL checks below.
def sql_stamp(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}\\+0000$') "
            f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g%z') END)")


SQL_RECORDS = """
WITH recs AS (
  SELECT page_id, extract_id, load_mode,
         unnest(json_extract(payload, '$.records[*]')) AS r,
         unnest(generate_series(0, CAST(json_array_length(payload, '$.records') AS BIGINT) - 1)) AS pos
  FROM crm_pages WHERE json_valid(payload))
SELECT page_id, extract_id, load_mode, CAST(pos AS INTEGER) AS record_pos,
  json_extract_string(r, '$.Id') AS Id, json_extract_string(r, '$.OwnerId') AS OwnerId,
  json_extract_string(r, '$.IsDeleted') AS IsDeleted, json_extract_string(r, '$.Name') AS Name,
  json_extract_string(r, '$.CreatedDate') AS CreatedDate, json_extract_string(r, '$.CreatedById') AS CreatedById,
  json_extract_string(r, '$.LastModifiedDate') AS LastModifiedDate,
  json_extract_string(r, '$.LastModifiedById') AS LastModifiedById
FROM recs
"""

SQL_MARK = f"""SELECT greatest(max({sql_stamp('CreatedDate')}), max({sql_stamp('LastModifiedDate')})) AS mark FROM crm_archive"""


# ---------------------------------------------------------------- pages

def parse_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One all-text row per record of every API page, attributes dropped."""
    return records_to_table(read_table(spark, data_dir, "crm_pages"))


PARSE_API_PAGES_SQL = f"""
SELECT page_id, extract_id, record_pos, Id, OwnerId, IsDeleted, Name, CreatedDate, CreatedById,
       LastModifiedDate, LastModifiedById FROM ({SQL_RECORDS})
"""


def extract_summary(pages: DataFrame) -> DataFrame:
    """Per extract: load mode, pages, declared size, parsed records and flags."""
    per_page = records_per_page(pages)
    return (per_page.groupBy("extract_id")
            .agg(F.max(F.upper("load_mode")).alias("load_mode"),
                 F.count(F.lit(1)).alias("pages"),
                 F.max("total_size").alias("total_size"),
                 F.sum("records").cast("bigint").alias("records"))
            .withColumn("is_empty", F.col("records") == 0)
            .withColumn("size_matches", F.coalesce(F.col("total_size") == F.col("records"), F.lit(False))))


def extract_load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: pages, declared size and parsed records, flagging disagreement."""
    return extract_summary(read_table(spark, data_dir, "crm_pages"))


EXTRACT_LOAD_COUNT_SQL = """
WITH p AS (
  SELECT extract_id, upper(load_mode) AS load_mode,
         CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.totalSize') AS BIGINT) END AS total_size,
         CASE WHEN json_valid(payload) THEN coalesce(json_array_length(payload, '$.records'), 0) ELSE 0 END AS records
  FROM crm_pages)
SELECT extract_id, max(load_mode) AS load_mode, count(*) AS pages, max(total_size) AS total_size,
       CAST(sum(records) AS BIGINT) AS records, sum(records) = 0 AS is_empty,
       coalesce(max(total_size) = sum(records), false) AS size_matches
FROM p GROUP BY extract_id
"""


def extract_labels(pages: DataFrame) -> DataFrame:
    """Per extract: earliest fetch time, that time as a 14-digit run label, and
    whether the extract id starts with the label."""
    return (pages.groupBy("extract_id").agg(F.min("fetched_at").alias("first_fetched_at"))
            .withColumn("batch_label", label_of("first_fetched_at"))
            .withColumn("label_matches", F.startswith(F.col("extract_id"), F.col("batch_label"))))


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each extract with its first fetch time as yyyyMMddHHmmss."""
    return extract_labels(read_table(spark, data_dir, "crm_pages"))


BATCH_LABEL_SQL = """
SELECT extract_id, min(fetched_at) AS first_fetched_at, strftime(min(fetched_at), '%Y%m%d%H%M%S') AS batch_label,
       starts_with(extract_id, strftime(min(fetched_at), '%Y%m%d%H%M%S')) AS label_matches
FROM crm_pages GROUP BY extract_id
"""


# ---------------------------------------------------------------- high-water mark

def mark_of(archive: DataFrame) -> DataFrame:
    """One row: the greatest created or modified instant of the archive.  The
    row fails to evaluate when the archive holds no stamp at all."""
    mark = F.greatest(F.max(parse_crm_stamp("CreatedDate")), F.max(parse_crm_stamp("LastModifiedDate")))
    return (archive.agg(mark.alias("mark"))
            .select(F.when(F.col("mark").isNotNull(), F.col("mark"))
                    .otherwise(F.raise_error(F.lit("the archive holds no created or modified stamp")))
                    .cast("timestamp").alias("mark")))


def mark_value(archive: DataFrame) -> dt.datetime:
    """The high-water mark as a driver-side value (one row is collected)."""
    return mark_of(archive).first()["mark"]


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later of the archive's greatest created and greatest modified stamps."""
    return mark_of(read_table(spark, data_dir, "crm_archive"))


HIGH_WATER_MARK_SQL = SQL_MARK


def changed_since(df: DataFrame, mark, created: str = "CreatedDate",
                  modified: str = "LastModifiedDate") -> DataFrame:
    """Rows modified or created strictly after ``mark``; a row at the mark, or
    with neither stamp, is not kept."""
    if hasattr(mark, "_jc"):
        mark_col = mark
    elif isinstance(mark, str):
        mark_col = utc_instant(F.lit(mark))
    else:
        mark_col = F.lit(mark).cast("timestamp")
    return df.where((parse_crm_stamp(modified) > mark_col) | (parse_crm_stamp(created) > mark_col))


def changed_since_mark(spark: SparkSession, data_dir: str, mark: str = DEFAULT_CHANGE_MARK) -> DataFrame:
    """Archive rows created or modified strictly after ``mark`` (UTC)."""
    return changed_since(read_table(spark, data_dir, "crm_archive"), mark)


CHANGED_SINCE_MARK_SQL = f"""
SELECT * FROM crm_archive
WHERE {sql_stamp('LastModifiedDate')} > TIMESTAMPTZ '{DEFAULT_CHANGE_MARK}+00'
   OR {sql_stamp('CreatedDate')} > TIMESTAMPTZ '{DEFAULT_CHANGE_MARK}+00'
"""


# ---------------------------------------------------------------- masking and landing

def mask_sensitive_columns(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV,
                           salt: str = DEFAULT_SALT, policy: dict | None = None) -> DataFrame:
    """Archive rows with personal columns masked unless ``env`` is PROD."""
    return mask_columns(read_table(spark, data_dir, "crm_archive"), env, salt, policy)


def _sql_masked(cols, salt=DEFAULT_SALT, extra=""):
    out = []
    for c in cols:
        if c in ("OwnerId", "CreatedById", "LastModifiedById"):
            out.append(f"sha256('{salt}' || {c}) AS {c}")
        elif c == "Name":
            out.append("CASE WHEN Name IS NOT NULL THEN '***' END AS Name")
        else:
            out.append(c)
    return ", ".join(out) + extra


MASK_SENSITIVE_COLUMNS_SQL = f"SELECT {_sql_masked(ARCHIVE_COLUMNS)} FROM crm_archive"


def prepare_landing(records: DataFrame, env: str, salt: str, load_time: str,
                    policy: dict | None = None) -> DataFrame:
    """Record fields as text plus the load time as text, masked outside PROD."""
    stamped = records.select(*[F.col(c).cast("string").alias(c) for c in RECORD_FIELDS],
                             as_text(F.lit(load_time).cast("timestamp")).alias("source_loaded_at"))
    return mask_columns(stamped, env, salt, policy)


def run_full_load(pages: DataFrame, root: str, env: str = DEFAULT_ENV, salt: str = DEFAULT_SALT,
                  load_time: str = DEFAULT_LOAD_TIME, source: str = DEFAULT_SOURCE,
                  table: str = DEFAULT_TABLE) -> tuple[str, int]:
    """Land every record of the full extract(s); returns (path, rows landed).
    With no records nothing is written and 0 is returned."""
    full_pages = pages.where(F.upper("load_mode") == "FULL")
    landed = prepare_landing(records_to_table(full_pages), env, salt, load_time)
    return land_parquet(landed, root, env, source, table, skip_empty=True)


def run_delta_load(pages: DataFrame, archive: DataFrame, root: str, env: str = DEFAULT_ENV,
                   salt: str = DEFAULT_SALT, load_time: str = DEFAULT_LOAD_TIME,
                   source: str = DEFAULT_SOURCE, table: str = DEFAULT_TABLE):
    """Land records created or modified after the archive's mark; returns
    (path, rows landed, mark).  Fails when the archive has no stamp (never
    falls back to a full load); writes nothing when no record qualifies."""
    mark = mark_value(archive)
    changed = changed_since(records_to_table(pages), mark)
    landed = prepare_landing(changed, env, salt, load_time)
    path, rows = land_parquet(landed, root, env, source, table, skip_empty=True)
    return path, rows, mark


def full_extract_load(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV,
                      salt: str = DEFAULT_SALT, load_time: str = DEFAULT_LOAD_TIME,
                      root: str | None = None) -> DataFrame:
    """Full load landed as Parquet; returns what the landing folder holds."""
    root = root or scratch_path(spark, "landing")
    path, rows = run_full_load(read_table(spark, data_dir, "crm_pages"), root, env, salt, load_time)
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # nothing has ever been landed
        return spark.createDataFrame([], _landed_schema())


def delta_extract_load(spark: SparkSession, data_dir: str, env: str = DEFAULT_ENV,
                       salt: str = DEFAULT_SALT, load_time: str = DEFAULT_LOAD_TIME,
                       root: str | None = None) -> DataFrame:
    """Delta load past the archive's mark; returns what was landed."""
    root = root or scratch_path(spark, "landing")
    path, rows, _ = run_delta_load(read_table(spark, data_dir, "crm_pages"),
                                   read_table(spark, data_dir, "crm_archive"), root, env, salt, load_time)
    if rows == 0:
        return spark.createDataFrame([], _landed_schema())
    return spark.read.parquet(path)


def _landed_schema() -> StructType:
    return StructType([StructField(c, StringType()) for c in LANDED_COLUMNS])


FULL_EXTRACT_LOAD_SQL = f"""
SELECT {_sql_masked(RECORD_FIELDS)}, '{DEFAULT_LOAD_TIME}' AS source_loaded_at
FROM ({SQL_RECORDS}) WHERE upper(load_mode) = 'FULL'
"""

DELTA_EXTRACT_LOAD_SQL = f"""
SELECT {_sql_masked(RECORD_FIELDS)}, '{DEFAULT_LOAD_TIME}' AS source_loaded_at
FROM ({SQL_RECORDS}) r
WHERE {sql_stamp('LastModifiedDate')} > ({SQL_MARK}) OR {sql_stamp('CreatedDate')} > ({SQL_MARK})
"""


def run_extract(spark: SparkSession, pages: DataFrame, archive: DataFrame, mode: str, root: str,
                env: str = DEFAULT_ENV, salt: str = DEFAULT_SALT,
                load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Run a full or delta load by ``mode`` (ignoring case and surrounding
    spaces) and report one row: load_mode, rows_landed, mark.  An unknown
    mode fails before anything is written."""
    chosen = (mode or "").strip().upper()
    if chosen not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    if chosen == "FULL":
        _, rows = run_full_load(pages, root, env, salt, load_time)
        mark = None
    else:
        _, rows, mark = run_delta_load(pages, archive, root, env, salt, load_time)
    log.info("%s load landed %d rows", chosen, rows)
    schema = StructType([StructField("load_mode", StringType()), StructField("rows_landed", LongType()),
                         StructField("mark", TimestampType())])
    return spark.createDataFrame([(chosen, rows, mark)], schema)


def run_extract_job(spark: SparkSession, data_dir: str, mode: str = "DELTA",
                    root: str | None = None) -> DataFrame:
    """Entry point: run a full or delta extract by mode and report what landed."""
    return run_extract(spark, read_table(spark, data_dir, "crm_pages"),
                       read_table(spark, data_dir, "crm_archive"), mode,
                       root or scratch_path(spark, "landing"))


RUN_EXTRACT_JOB_SQL = f"""
SELECT 'DELTA' AS load_mode, (SELECT count(*) FROM ({DELTA_EXTRACT_LOAD_SQL})) AS rows_landed, ({SQL_MARK}) AS mark
"""


def land_by_source(spark: SparkSession, data_dir: str, root: str | None = None,
                   env: str = DEFAULT_ENV, source: str = DEFAULT_SOURCE,
                   table: str = "archive") -> DataFrame:
    """Land the archive at root/env/source/table, replacing what was there,
    and return the rows read back.  The path is kept on the result as
    ``landed_path``."""
    root = root or scratch_path(spark, "landing")
    path = landing_path(root, env, source, table)
    overwrite_parquet(read_table(spark, data_dir, "crm_archive"), path)
    out = spark.read.parquet(path)
    out.landed_path = path
    return out


LAND_BY_SOURCE_SQL = "SELECT * FROM crm_archive"


# ---------------------------------------------------------------- current versions

def current_versions(archive: DataFrame) -> DataFrame:
    """Latest archived version per Id: latest version time first (missing
    times last), ties to the greatest remaining columns, NULL lowest."""
    with_time = archive.withColumn("version_at", version_time("LastModifiedDate", "CreatedDate"))
    best = latest_per_key(with_time, ["Id"], ["version_at"], ARCHIVE_COLUMNS[1:])
    return best.select(*ARCHIVE_COLUMNS, "version_at")


def current_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest archived version of each CRM record."""
    return current_versions(read_table(spark, data_dir, "crm_archive"))


_ORDER_REST = ", ".join(f"{c} DESC NULLS LAST" for c in ARCHIVE_COLUMNS[1:])
SQL_CURRENT = f"""
SELECT {', '.join(ARCHIVE_COLUMNS)}, version_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY version_at DESC NULLS LAST, {_ORDER_REST}) AS rn
  FROM (SELECT *, coalesce({sql_stamp('LastModifiedDate')}, {sql_stamp('CreatedDate')}) AS version_at FROM crm_archive))
WHERE rn = 1
"""
CURRENT_RECORD_VERSIONS_SQL = SQL_CURRENT


def deleted_by_owner(current: DataFrame) -> DataFrame:
    """Per owner: current records, how many are flagged deleted, and the share."""
    flagged = F.lower(F.trim("IsDeleted")) == "true"
    return (current.groupBy("OwnerId")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce(flagged, F.lit(False))).alias("deleted"))
            .withColumn("deleted_share", F.col("deleted") / F.col("records")))


def deleted_records_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, current records and how many are flagged deleted."""
    return deleted_by_owner(current_record_versions(spark, data_dir))


DELETED_RECORDS_BY_OWNER_SQL = f"""
SELECT OwnerId, count(*) AS records, count(*) FILTER (WHERE lower(trim(IsDeleted)) = 'true') AS deleted,
       CAST(count(*) FILTER (WHERE lower(trim(IsDeleted)) = 'true') AS DOUBLE) / count(*) AS deleted_share
FROM ({SQL_CURRENT}) GROUP BY OwnerId
"""


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert extracted records into the current table, one row per Id.

    The latest version time wins (missing loses); on equal time an extracted
    record beats the archive row, and among extracted records the greater
    extract_id, page_id, then record_pos wins.  Reducing with a max makes the
    merge order-free and idempotent.
    """
    archive_side = current.select(
        *RECORD_FIELDS, "version_at", F.lit(0).alias("_origin"),
        F.lit(None).cast("string").alias("extract_id"), F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("record_pos"))
    change_side = changes.select(
        *RECORD_FIELDS, version_time("LastModifiedDate", "CreatedDate").alias("version_at"),
        F.lit(1).alias("_origin"), "extract_id", "page_id", "record_pos")
    both = archive_side.unionByName(change_side)
    best = latest_per_key(both, ["Id"], ["version_at", "_origin", "extract_id", "page_id", "record_pos"],
                          RECORD_FIELDS[1:])
    return best.select(*RECORD_FIELDS, "version_at",
                       F.when(F.col("_origin") == 1, "extract").otherwise("archive").alias("origin"))


def merge_into_archive(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """The merge of :func:`merge_changes` computed straight from the archive
    in one aggregation: archive versions and extracted records are ordered in
    one struct (version time, origin, extract position, then the archive's
    own tie-break columns), so picking the current archive row and applying
    the changes share a single shuffle by Id."""
    tail = ARCHIVE_COLUMNS[1:]
    archive_side = archive.select(
        "Id", version_time("LastModifiedDate", "CreatedDate").alias("version_at"), F.lit(0).alias("_origin"),
        F.lit(None).cast("string").alias("extract_id"), F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("int").alias("record_pos"), *tail)
    change_side = changes.select(
        "Id", version_time("LastModifiedDate", "CreatedDate").alias("version_at"), F.lit(1).alias("_origin"),
        "extract_id", "page_id", "record_pos", *RECORD_FIELDS[1:],
        *[F.lit(None).cast("string").alias(c) for c in tail if c not in RECORD_FIELDS])
    both = archive_side.unionByName(change_side)
    best = latest_per_key(both, ["Id"], ["version_at", "_origin", "extract_id", "page_id", "record_pos"], tail)
    return best.select(*RECORD_FIELDS, "version_at",
                       F.when(F.col("_origin") == 1, "extract").otherwise("archive").alias("origin"))


def merge_delta_into_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert every extracted record into the current table built from the
    archive, write the table (replacing any previous one) and return it."""
    merged = merge_into_archive(read_table(spark, data_dir, "crm_archive"), parse_api_pages(spark, data_dir))
    target = target or scratch_path(spark, "current")
    overwrite_parquet(merged.repartition("Id"), target)
    return spark.read.parquet(target)


MERGE_DELTA_INTO_CURRENT_SQL = f"""
WITH cand AS (
  SELECT {', '.join(RECORD_FIELDS)}, version_at, 0 AS origin, NULL AS extract_id, NULL AS page_id, NULL AS record_pos
  FROM ({SQL_CURRENT})
  UNION ALL
  SELECT {', '.join(RECORD_FIELDS)}, coalesce({sql_stamp('LastModifiedDate')}, {sql_stamp('CreatedDate')}), 1,
         extract_id, page_id, record_pos FROM ({SQL_RECORDS}))
SELECT {', '.join(RECORD_FIELDS)}, version_at, CASE WHEN origin = 1 THEN 'extract' ELSE 'archive' END AS origin FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY version_at DESC NULLS LAST, origin DESC,
     extract_id DESC NULLS LAST, page_id DESC NULLS LAST, record_pos DESC NULLS LAST,
     {', '.join(f'{c} DESC NULLS LAST' for c in RECORD_FIELDS[1:])}) AS rn FROM cand)
WHERE rn = 1
"""


# ---------------------------------------------------------------- replay and audits

def replay_deltas(pages: DataFrame, archive: DataFrame) -> DataFrame:
    """Replay delta extracts in extract_id order, each against the mark of the
    archive grown by the rows the earlier ones landed.

    Landing only ever adds rows stamped after the current mark, so the mark
    after an extract is the greater of the previous mark and that extract's
    greatest stamp.  The mark before each extract is therefore a running
    maximum over the earlier extracts, computed on one row per extract, and
    every extract's landed count is an ordinary filtered aggregate: no loop,
    no driver round trip per extract.
    """
    start = F.lit(mark_value(archive)).cast("timestamp")
    delta_pages = pages.where(F.upper("load_mode") == "DELTA")
    records = records_to_table(delta_pages, fields=STAMP_FIELDS).withColumn(
        "stamp", latest_stamp("CreatedDate", "LastModifiedDate"))
    per_extract = (delta_pages.select("extract_id").distinct()
                   .join(records.groupBy("extract_id").agg(F.count(F.lit(1)).alias("records"),
                                                            F.max("stamp").alias("top")),
                         "extract_id", "left"))
    # One row per extract: the running maximum is cheap even on one task.
    earlier = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_extract.withColumn("mark", F.greatest(start, F.max("top").over(earlier)))
    landed = (records.join(marks.select("extract_id", "mark"), "extract_id")
              .where(F.col("stamp") > F.col("mark"))
              .groupBy("extract_id").agg(F.count(F.lit(1)).alias("rows_landed")))
    return (marks.join(landed, "extract_id", "left")
            .select("extract_id", "mark", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed")))


def replay_delta_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every delta extract in time order against the growing archive."""
    return replay_deltas(read_table(spark, data_dir, "crm_pages"), read_table(spark, data_dir, "crm_archive"))


def late_changes(records: DataFrame, archive: DataFrame, mark) -> DataFrame:
    """Extracted (Id, CreatedDate, LastModifiedDate) versions stamped at or
    before the mark and absent from the archive: a strict-after-mark delta
    would never land them."""
    key = ["Id", "CreatedDate", "LastModifiedDate"]
    stamp = latest_stamp("CreatedDate", "LastModifiedDate")
    candidates = records.where(stamp.isNotNull() & (stamp <= F.lit(mark).cast("timestamp")))
    known = archive.select(*key).distinct()
    cond = [candidates[k].eqNullSafe(known[k]) for k in key]
    missing = candidates.join(known, cond, "left_anti")
    return missing.groupBy(*key).agg(F.min("extract_id").alias("first_extract_id"),
                                     F.count(F.lit(1)).alias("copies"))


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted versions that a strict-after-mark delta would never land."""
    archive = read_table(spark, data_dir, "crm_archive")
    records = records_to_table(read_table(spark, data_dir, "crm_pages"), fields=["Id"] + STAMP_FIELDS)
    return late_changes(records, archive, mark_value(archive))


LATE_CHANGE_AUDIT_SQL = f"""
WITH r AS (SELECT * FROM ({SQL_RECORDS})
           WHERE greatest({sql_stamp('CreatedDate')}, {sql_stamp('LastModifiedDate')}) IS NOT NULL
             AND greatest({sql_stamp('CreatedDate')}, {sql_stamp('LastModifiedDate')}) <= ({SQL_MARK}))
SELECT Id, CreatedDate, LastModifiedDate, min(extract_id) AS first_extract_id, count(*) AS copies
FROM r WHERE NOT EXISTS (SELECT 1 FROM crm_archive a WHERE a.Id IS NOT DISTINCT FROM r.Id
   AND a.CreatedDate IS NOT DISTINCT FROM r.CreatedDate AND a.LastModifiedDate IS NOT DISTINCT FROM r.LastModifiedDate)
GROUP BY Id, CreatedDate, LastModifiedDate
"""


def duplicate_copies(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with their number of copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_record_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows stored more than once, with their number of copies."""
    return duplicate_copies(read_table(spark, data_dir, "crm_archive"))


DUPLICATE_RECORD_COPIES_SQL = f"""
SELECT {', '.join(ARCHIVE_COLUMNS)}, count(*) AS copies FROM crm_archive
GROUP BY ALL HAVING count(*) > 1
"""


def monthly_changes(records: DataFrame) -> DataFrame:
    """Per owner and UTC calendar month of the change time: distinct records
    and changes.  The distinct count is planned on (owner, month, Id), so a
    busy owner is spread over many tasks."""
    changed = records.withColumn("change_at", version_time("LastModifiedDate", "CreatedDate"))
    return (changed.where(F.col("change_at").isNotNull())
            .groupBy("OwnerId", F.trunc(F.to_date(utc_wall_clock("change_at")), "month").alias("month"))
            .agg(F.count_distinct("Id").alias("changed_records"), F.count(F.lit(1)).alias("changes")))


def owner_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and calendar month, distinct records changed in the extracts."""
    pages = read_table(spark, data_dir, "crm_pages")
    return monthly_changes(records_to_table(pages, fields=["Id", "OwnerId"] + STAMP_FIELDS))


OWNER_MONTHLY_CHANGES_SQL = f"""
SELECT OwnerId, CAST(date_trunc('month', ch AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT Id) AS changed_records, count(*) AS changes
FROM (SELECT *, coalesce({sql_stamp('LastModifiedDate')}, {sql_stamp('CreatedDate')}) AS ch FROM ({SQL_RECORDS}))
WHERE ch IS NOT NULL GROUP BY ALL
"""


def approx_distinct_per_owner(archive: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per owner: an HLL estimate of distinct Ids and the exact row count.
    Sketches merge map-side, so a busy owner costs one small sketch per task."""
    return (archive.groupBy("OwnerId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("Id", lg_config_k)).alias("approx_records"),
                 F.count(F.lit(1)).alias("rows")))


def approx_distinct_records_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct record ids per owner over the archive."""
    return approx_distinct_per_owner(read_table(spark, data_dir, "crm_archive"))


def field_list(spark: SparkSession, fields: str, available) -> DataFrame:
    """Split a comma-separated field list into clean items (order and repeats
    kept) and flag those naming an available column (case-sensitive)."""
    items = spark.range(1).select(F.posexplode(split_list(F.lit(fields))).alias("p", "item"))
    return items.select((F.col("p") + 1).cast("int").alias("pos"), "item",
                        F.col("item").isin(*list(available)).alias("present"))


def split_comma_list(spark: SparkSession, data_dir: str, fields: str = DEFAULT_FIELD_LIST) -> DataFrame:
    """Split a field list parameter and check each item against the archive's columns."""
    return field_list(spark, fields, read_table(spark, data_dir, "crm_archive").columns)


# Step-by-step replay: each extract's mark is the previous mark raised by the
# greatest stamp among the rows that extract actually landed.
REPLAY_DELTA_LOADS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT extract_id, greatest({sql_stamp('CreatedDate')}, {sql_stamp('LastModifiedDate')}) AS stamp
  FROM ({SQL_RECORDS}) WHERE upper(load_mode) = 'DELTA'),
ex AS (SELECT extract_id, row_number() OVER (ORDER BY extract_id) AS k
       FROM (SELECT DISTINCT extract_id FROM crm_pages WHERE upper(load_mode) = 'DELTA')),
steps(k, extract_id, mark) AS (
  SELECT k, extract_id, ({SQL_MARK}) FROM ex WHERE k = 1
  UNION ALL
  SELECT e.k, e.extract_id,
         greatest(s.mark, (SELECT max(stamp) FROM r WHERE r.extract_id = s.extract_id AND r.stamp > s.mark))
  FROM steps s JOIN ex e ON e.k = s.k + 1)
SELECT extract_id, mark,
       (SELECT count(*) FROM r WHERE r.extract_id = steps.extract_id) AS records,
       (SELECT count(*) FROM r WHERE r.extract_id = steps.extract_id AND r.stamp > steps.mark) AS rows_landed
FROM steps
"""


def extract_freshness(pages: DataFrame) -> DataFrame:
    """Per extract: when it was first fetched, its newest record stamp, and
    the lag between them in hours (how stale the extract was when taken)."""
    records = records_to_table(pages.select("page_id", "extract_id", "payload"), fields=STAMP_FIELDS)
    newest = records.groupBy("extract_id").agg(
        F.max(latest_stamp("CreatedDate", "LastModifiedDate")).alias("newest_stamp"),
        F.count(F.lit(1)).alias("records"))
    fetched = pages.groupBy("extract_id").agg(F.min("fetched_at").alias("first_fetched_at"))
    joined = fetched.join(newest, "extract_id", "left")
    lag = F.unix_micros(utc_instant("first_fetched_at")) - F.unix_micros(F.col("newest_stamp"))
    return joined.select("extract_id", "first_fetched_at", "newest_stamp",
                         F.coalesce(F.col("records"), F.lit(0)).alias("records"),
                         (lag / F.lit(3.6e9)).alias("lag_hours"))


def extract_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, how far its newest record lies behind its fetch time."""
    return extract_freshness(read_table(spark, data_dir, "crm_pages"))


EXTRACT_FRESHNESS_REPORT_SQL = f"""
WITH f AS (SELECT extract_id, min(fetched_at) AS first_fetched_at FROM crm_pages GROUP BY extract_id),
n AS (SELECT extract_id, max(greatest({sql_stamp('CreatedDate')}, {sql_stamp('LastModifiedDate')})) AS newest_stamp,
             count(*) AS records FROM ({SQL_RECORDS}) GROUP BY extract_id)
SELECT f.extract_id, f.first_fetched_at, n.newest_stamp, coalesce(n.records, 0) AS records,
       (epoch_us(f.first_fetched_at) - epoch_us(n.newest_stamp)) / 3.6e9 AS lag_hours
FROM f LEFT JOIN n USING (extract_id)
"""
