"""The change history of CRM records: which values held from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.stamps import utc_wall_clock, version_time
from quarry.operators.runs import collapse_runs
from quarry.operators.versions import latest_per_key
from quarry.plans.crm import ARCHIVE_COLUMNS, SQL_RECORDS, parse_api_pages, sql_stamp
from quarry.session import read_table, scratch_path
from quarry.sinks.landing import overwrite_parquet

STATE = ["OwnerId", "IsDeleted", "Name"]
#: Versions of one record that are put in order together, by the time they span.
TOGETHER_MICROS = 30 * 24 * 3600 * 1_000_000


def record_versions(archive: DataFrame, records: DataFrame) -> DataFrame:
    """(Id, version_at, OwnerId, IsDeleted, Name): one row per record and version time.

    On equal times an extracted record beats an archive row, then the greater extract,
    page and position, then the greater columns.  Rows without an id or a time are left out.
    """
    tail, place = ARCHIVE_COLUMNS[1:], {"extract_id": "string", "page_id": "bigint", "record_pos": "int"}
    at = version_time("LastModifiedDate", "CreatedDate").alias("version_at")
    stored = archive.select("Id", at, F.lit(0).alias("origin"), *[F.lit(None).cast(t).alias(c) for c, t in place.items()], *tail)
    fetched = records.select("Id", at, F.lit(1).alias("origin"), *place, *[F.col(c) if c in records.columns else F.lit(None).cast("string").alias(c) for c in tail])
    both = stored.unionByName(fetched).where("Id is not null and version_at is not null")
    return latest_per_key(both, ["Id", "version_at"], ["origin", *place], tail).select("Id", "version_at", *STATE)


def valid_periods(versions: DataFrame) -> DataFrame:
    """(Id, OwnerId, IsDeleted, Name, valid_from, valid_to, versions): successive versions
    with equal values are one period, which ends where the next one begins.

    A record with very many versions is put in order in stretches of time, and each period
    finds the next one by its number, so no task holds a whole record.
    """
    timed = versions.select("Id", F.unix_micros("version_at").alias("at"), F.struct(*STATE).alias("state"))
    runs = collapse_runs(timed, ["Id"], "at", "state", span=TOGETHER_MICROS)
    after = runs.select("Id", (F.col("run_no") - 1).alias("run_no"), F.timestamp_micros("start_at").alias("valid_to"))
    return runs.join(after, ["Id", "run_no"], "left").select("Id", "state.*", F.timestamp_micros("start_at").alias("valid_from"), "valid_to", F.col("length").alias("versions"))


def record_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build every record's history from archive and extracts, write it to ``target``
    (replacing any previous one) and return it."""
    target = target or scratch_path(spark, "record_history")
    versions = record_versions(read_table(spark, data_dir, "crm_archive"), parse_api_pages(spark, data_dir))
    overwrite_parquet(valid_periods(versions), target)
    return spark.read.parquet(target)


_TAIL = ARCHIVE_COLUMNS[1:]
RECORD_HISTORY_SQL = f"""
WITH c AS (
  SELECT {', '.join(ARCHIVE_COLUMNS)}, 0 AS origin, NULL AS extract_id, NULL AS page_id, NULL AS record_pos FROM crm_archive
  UNION ALL
  SELECT {', '.join(ARCHIVE_COLUMNS[:-2])}, NULL, NULL, 1, extract_id, page_id, record_pos FROM ({SQL_RECORDS})),
t AS (SELECT *, coalesce({sql_stamp('LastModifiedDate')}, {sql_stamp('CreatedDate')}) AS version_at FROM c),
v AS (SELECT * FROM t WHERE Id IS NOT NULL AND version_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY Id, version_at ORDER BY origin DESC, extract_id DESC NULLS LAST, page_id DESC NULLS LAST,
                                 record_pos DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in _TAIL)}) = 1),
f AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(OwnerId) OVER w IS NOT DISTINCT FROM OwnerId AND lag(IsDeleted) OVER w IS NOT DISTINCT FROM IsDeleted
                      AND lag(Name) OVER w IS NOT DISTINCT FROM Name THEN 0 ELSE 1 END AS new
      FROM v WINDOW w AS (PARTITION BY Id ORDER BY version_at)),
n AS (SELECT *, sum(new) OVER (PARTITION BY Id ORDER BY version_at) AS period FROM f),
p AS (SELECT Id, any_value(OwnerId) AS OwnerId, any_value(IsDeleted) AS IsDeleted, any_value(Name) AS Name, min(version_at) AS valid_from, count(*) AS versions
      FROM n GROUP BY Id, period)
SELECT Id, OwnerId, IsDeleted, Name, valid_from, lead(valid_from) OVER (PARTITION BY Id ORDER BY valid_from) AS valid_to, versions FROM p
"""


def month_end_owners(periods: DataFrame) -> DataFrame:
    """(month, OwnerId, records, gained, lost): the undeleted records each owner held when
    the month (UTC) ended, and the change since the end of the month before.

    A period counts if it was valid at the end of some month.  It then begins in its first
    such month and stops after its last one; a stop and a start of the same record, month
    and owner cancel out.  Only these changes are summed, never a row per record and month.
    """
    begins = {c: F.trunc(F.to_date(utc_wall_clock(c)), "month") for c in ("valid_from", "valid_to")}
    deleted = F.coalesce(F.lower(F.trim("IsDeleted")) == "true", F.lit(False))
    months = periods.select("Id", "OwnerId", deleted.alias("deleted"), *[month.alias(c) for c, month in begins.items()])
    held = months.where(~F.col("deleted") & (F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))))
    change = F.inline(F.array(F.struct(F.col("valid_from").alias("month"), F.lit(1).alias("change")), F.struct(F.col("valid_to").alias("month"), F.lit(-1).alias("change"))))
    moves = held.select("Id", "OwnerId", change).where("month is not null").groupBy("Id", "OwnerId", "month").agg(F.sum("change").alias("change"))
    totals = moves.where("change <> 0").groupBy("OwnerId", "month").agg(F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost"))

    by_month = Window.partitionBy("OwnerId").orderBy("month")
    last = months.select(F.max("valid_from")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last)
    steps = totals.select("*", F.sum(F.col("gained") - F.col("lost")).over(by_month).alias("records"), until.alias("until"))
    filled = steps.select("*", F.posexplode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("after", "at"))
    changed = F.col("after") == 0
    return (filled.where(changed | (F.col("records") > 0))
            .select(F.col("at").alias("month"), "OwnerId", "records", *[F.when(changed, F.col(c)).otherwise(F.lit(0).cast("bigint")).alias(c) for c in ("gained", "lost")]))


def owner_month_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each owner held at every month end, and how many came and went."""
    return month_end_owners(record_history(spark, data_dir))


OWNER_MONTH_END_RECORDS_SQL = f"""
WITH h AS MATERIALIZED (SELECT Id, OwnerId, IsDeleted, CAST(valid_from AS TIMESTAMP) AS valid_from, CAST(valid_to AS TIMESTAMP) AS valid_to FROM ({RECORD_HISTORY_SQL})),
m AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS month FROM h),
held AS MATERIALIZED (SELECT month, Id, OwnerId FROM m JOIN h ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
         WHERE lower(trim(IsDeleted)) IS DISTINCT FROM 'true'),
c AS (SELECT month, OwnerId, 1 AS now, 0 AS before, Id FROM held
      UNION ALL SELECT month + INTERVAL 1 MONTH, OwnerId, 0, 1, Id FROM held WHERE month < (SELECT max(month) FROM m)),
r AS (SELECT month, OwnerId, Id, sum(now) AS now, sum(before) AS before FROM c GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, OwnerId, CAST(sum(now) AS BIGINT) AS records, count(*) FILTER (WHERE before = 0) AS gained, count(*) FILTER (WHERE now = 0) AS lost
FROM r GROUP BY ALL
"""
