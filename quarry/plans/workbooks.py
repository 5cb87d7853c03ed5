"""Intake workbooks and import requests.  Workbook rows (file, sheet, row
number, then typed cells) become text, XML documents per workbook, and one
import request per (request config, workbook) delivered at least once with a
stable request id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.convert import stringify
from quarry.functions.stamps import as_text
from quarry.session import materialize, read_table
from quarry.sinks.delivery import accept_all, request_id, run_delivery
from quarry.sinks.xml import xml_batches as render_batches

WORKBOOK_COLUMNS = ["source_file", "sheet_name", "row_num", "row_key", "title", "status",
                    "owner", "due_date", "qty", "notes"]
EXPORT_SHEET = "Sheet2"
EXCLUDED = ["row_key"]
MISSING_CELL = " "
PLACEHOLDER = "{xml_body}"
CONFIG_OPTIONS = ["target_table", "folder_id", "csv_separator", "format_options", "import_type",
                  "match_type", "import_options", "format_type"]
DEFAULT_LOAD_TIME = "2026-07-01 00:00:00"


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_rows")


def fill_missing(df: DataFrame) -> DataFrame:
    """Every cell as text and one space in every missing cell ('' stays '')."""
    return stringify(df, fill=MISSING_CELL)


def fill_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook cells as text with one space in every missing cell."""
    return fill_missing(workbook_rows(spark, data_dir))


def _sql_text(c: str) -> str:
    if c in ("row_num", "qty"):
        return f"CAST({c} AS VARCHAR)"
    if c == "due_date":
        return "strftime(due_date, '%Y-%m-%d %H:%M:%S')"
    return c


FILL_MISSING_CELLS_SQL = "SELECT " + ", ".join(
    f"coalesce({_sql_text(c)}, ' ') AS {c}" for c in WORKBOOK_COLUMNS) + " FROM workbook_rows"


def stringify_with_load(df: DataFrame, load_time: str) -> DataFrame:
    """Every column as text (NULL kept) plus the load time as text."""
    return stringify(df).withColumn("source_loaded_at", as_text(F.lit(load_time).cast("timestamp")))


def stringify_with_load_time(spark: SparkSession, data_dir: str, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Workbook rows cast to text with the load time as a last text column."""
    return stringify_with_load(workbook_rows(spark, data_dir), load_time)


STRINGIFY_WITH_LOAD_TIME_SQL = "SELECT " + ", ".join(
    f"{_sql_text(c)} AS {c}" for c in WORKBOOK_COLUMNS) + f", '{DEFAULT_LOAD_TIME}' AS source_loaded_at FROM workbook_rows"


def export_batches(rows: DataFrame, sheet: str = EXPORT_SHEET, exclude=EXCLUDED) -> DataFrame:
    """One XML document per workbook of the export sheet's rows: cells filled,
    excluded columns dropped, rows in row_num order."""
    chosen = fill_missing(rows.where(F.col("sheet_name") == sheet))
    cells = [c for c in chosen.columns if c not in ("source_file", "sheet_name", "row_num") and c not in exclude]
    ordered = chosen.withColumn("_order", F.col("row_num").cast("bigint"))
    return render_batches(ordered, "source_file", "_order", cells)


def xml_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's Sheet2 rows as one XML document of row elements."""
    return export_batches(workbook_rows(spark, data_dir))


_CELLS = ["title", "status", "owner", "due_date", "qty", "notes"]


def _sql_xml_escape(c: str) -> str:
    return f"replace(replace(replace(replace({c}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#13;')"


SQL_BATCHES = f"""
SELECT source_file, count(*) AS rows,
  '<data>' || string_agg('<row>' || {' || '.join(f"'<{c}>' || {_sql_xml_escape(f'coalesce({_sql_text(c)}, chr(32))')} || '</{c}>'" for c in _CELLS)} || '</row>', '' ORDER BY row_num) || '</data>' AS xml
FROM workbook_rows WHERE sheet_name = '{EXPORT_SHEET}' GROUP BY source_file
"""
XML_BATCHES_SQL = SQL_BATCHES


def requests_for(batches: DataFrame, configs: DataFrame) -> DataFrame:
    """One request per (config, batch): the config's options passed through and
    its data template with the placeholder replaced by the batch document.

    The configs are settings that a person writes.  A scalar subquery gathers them into
    one array, which every batch explodes, so the batches are never shuffled.
    """
    options = [F.col(o).cast("string").alias(o) for o in CONFIG_OPTIONS]
    listed = configs.select(F.collect_list(F.struct("config_id", "data_template", *options))).scalar()
    exploded = batches.select("source_file", "rows", "xml", F.explode(listed).alias("cfg"))
    return exploded.select(
        "cfg.config_id", "source_file", *[F.col("cfg." + o).alias(o) for o in CONFIG_OPTIONS],
        F.replace(F.col("cfg.data_template"), F.lit(PLACEHOLDER), F.col("xml")).alias("payload"), "rows")


def requests_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every XML batch combined with every request config."""
    reqs = requests_for(xml_batches(spark, data_dir), read_table(spark, data_dir, "request_configs"))
    return reqs.drop("rows")


SQL_REQUESTS = f"""
SELECT c.config_id, b.source_file, {', '.join('c.' + o for o in CONFIG_OPTIONS)},
       replace(c.data_template, '{PLACEHOLDER}', b.xml) AS payload, b.rows
FROM ({SQL_BATCHES}) b, request_configs c
"""
REQUESTS_PER_CONFIG_SQL = f"SELECT config_id, source_file, {', '.join(CONFIG_OPTIONS)}, payload FROM ({SQL_REQUESTS})"


def with_request_ids(requests: DataFrame) -> DataFrame:
    """A request id that depends only on config, workbook and payload."""
    return requests.withColumn("request_id", request_id(F.col("config_id"), F.col("source_file"), F.col("payload")))


def deliver_requests(spark: SparkSession, data_dir: str, send=accept_all) -> DataFrame:
    """Deliver every import request at least once; report id and payload size."""
    reqs = materialize(with_request_ids(requests_per_config(spark, data_dir)), "import_requests")
    run_delivery(reqs, send)
    return reqs.select("config_id", "source_file", "request_id",
                       F.length("payload").cast("bigint").alias("payload_chars"))


def _sql_request_id() -> str:
    parts = []
    for c in ("config_id", "source_file", "payload"):
        parts.append(f"CAST(octet_length(encode(coalesce({c}, ''))) AS VARCHAR) || ':' || "
                     f"CASE WHEN {c} IS NULL THEN '~' ELSE '=' END || coalesce({c}, '')")
    return "sha256(" + " || ".join(parts) + ")"


DELIVER_REQUESTS_SQL = f"""
SELECT config_id, source_file, {_sql_request_id()} AS request_id, CAST(length(payload) AS BIGINT) AS payload_chars
FROM ({SQL_REQUESTS})
"""


def export_requests(rows: DataFrame, configs: DataFrame, send=accept_all) -> DataFrame:
    """Export sheet rows as XML import requests per config and deliver them.  The requests
    are written once, so those returned are those sent."""
    reqs = materialize(with_request_ids(requests_for(export_batches(rows), configs)), "import_requests")
    run_delivery(reqs, send)
    return reqs.select("config_id", "source_file", "rows", "target_table", "payload", "request_id")


def export_import_requests(spark: SparkSession, data_dir: str, send=accept_all) -> DataFrame:
    """Each workbook's Sheet2 as an XML import request per configured target, delivered."""
    return export_requests(workbook_rows(spark, data_dir), read_table(spark, data_dir, "request_configs"), send)


EXPORT_IMPORT_REQUESTS_SQL = f"""
SELECT config_id, source_file, rows, target_table, payload, {_sql_request_id()} AS request_id FROM ({SQL_REQUESTS})
"""


def import_sheets(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Write each (source_file, sheet_name) as a new table under ``root``
    (``root/source_file=<f>/sheet_name=<s>``) and report rows written and the
    row range per sheet.  Fails, before writing anything, if any target table
    already exists; existing tables are never overwritten.  Only sheets of
    this call are reported."""
    sheet = ["source_file", "sheet_name"]
    wanted = materialize(rows.select(*sheet).distinct(), "imported_sheets")
    table = spark.read.schema(rows.schema)
    try:
        taken = table.parquet(root).select(*sheet).distinct().join(wanted, sheet, "left_semi").first()
    except AnalysisException:  # no table yet
        taken = None
    if taken:
        raise FileExistsError(f"table for {taken['source_file']}/{taken['sheet_name']} already exists")
    rows.write.mode("append").partitionBy(*sheet).parquet(root)
    return (table.parquet(root).join(wanted, sheet, "left_semi").groupBy(*sheet)
            .agg(F.count(F.lit(1)).alias("rows"), F.min("row_num").alias("first_row"),
                 F.max("row_num").alias("last_row")))


def import_workbooks(spark: SparkSession, path: str, schema, root: str, sheet=None) -> DataFrame:
    """Read workbooks under ``path`` and import each sheet as a new table
    under ``root``; refuses to replace an existing table."""
    from quarry.sources.workbooks import read_workbooks
    return import_sheets(spark, read_workbooks(spark, path, schema, sheet), root)
