"""Hosted-sheet sync: a snapshot of the sheet (rows holding arrays of cells
keyed by column id, plus the column list) and intake workbook rows keyed by
``row_key``.  A sheet row's key is the value of its first cell.

Jobs flatten the snapshot into a table, match each workbook row to the first
sheet row with its key, build the cell updates and row updates the sheet
service takes, apply them to a table copy of the sheet, and report what sync
cannot apply.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.convert import to_text
from quarry.functions.text import quote
from quarry.operators.ordinal import with_ordinal
from quarry.operators.versions import latest_per_key
from quarry.session import materialize, read_table
from quarry.sinks.delivery import request_id, run_delivery, accept_all

log = logging.getLogger(__name__)

SOURCE_ID = ["source_file", "sheet_name", "row_num"]
DEFAULT_BATCH_SIZE = 500
#: Rows of one group get their updates in order; groups are sent side by side.  Fixed, so
#: that a repeated run forms the same requests.
SEND_GROUPS = 64


def sheet_key(cells: str = "cells") -> Column:
    """A sheet row's key: the value of its first cell."""
    return F.get(F.col(cells), 0).getField("value")


def sheet_column_list(columns: DataFrame) -> list[tuple[int, str]]:
    """(column_id, title) in position order.  Each becomes a column of the
    result, so the list is read to the driver like any schema."""
    return [(r["column_id"], r["title"]) for r in columns.orderBy("pos").select("column_id", "title").collect()]


def cell_value(column_id: int) -> Column:
    """Value of the row's first cell with this column id (NULL if none)."""
    return F.get(F.filter("cells", lambda c: c["column_id"] == F.lit(column_id)), 0).getField("value")


def snapshot_to_table(rows: DataFrame, column_list) -> DataFrame:
    """One text column per sheet column title, cells matched by column id."""
    return rows.select("row_id", "row_pos", *[cell_value(cid).alias(title) for cid, title in column_list])


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "workbook_rows"), read_table(spark, data_dir, "sheet_rows"),
            sheet_column_list(read_table(spark, data_dir, "sheet_columns")))


def sheet_snapshot_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's cell arrays as one text column per sheet column title."""
    _, rows, cols = _tables(spark, data_dir)
    return snapshot_to_table(rows, cols)


_TITLES = ["row_key", "title", "status", "owner", "due_date", "qty", "notes"]
SQL_SNAPSHOT = f"""
WITH c AS (SELECT row_id, unnest(cells) AS cell, unnest(generate_series(1, len(cells))) AS cp FROM sheet_rows),
j AS (SELECT c.row_id, c.cp, c.cell.value AS value, sc.title FROM c JOIN sheet_columns sc ON sc.column_id = c.cell.column_id),
p AS (SELECT row_id, {', '.join(f"first(value ORDER BY cp) FILTER (WHERE title = '{t}') AS {t}" for t in _TITLES)}
      FROM j GROUP BY row_id)
SELECT r.row_id, r.row_pos, {', '.join(f'p.{t}' for t in _TITLES)} FROM sheet_rows r LEFT JOIN p USING (row_id)
"""
SHEET_SNAPSHOT_TO_TABLE_SQL = SQL_SNAPSHOT


def first_row_per_key(rows: DataFrame) -> DataFrame:
    """(key, row_id) of the sheet row with the least row_pos for every
    non-NULL key, as a partially aggregated group-by."""
    keyed = rows.select(sheet_key().alias("key"), "row_id", "row_pos").where(F.col("key").isNotNull())
    return keyed.groupBy("key").agg(F.min_by("row_id", "row_pos").alias("row_id"))


def match_rows(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Source rows with a non-NULL key joined to the first sheet row holding
    that key; all source columns plus ``row_id``.  Repeated source keys each
    match; a hot key is split by adaptive skew-join handling."""
    first = first_row_per_key(rows)
    keyed = source.where(F.col("row_key").isNotNull())
    return keyed.join(first, keyed["row_key"] == first["key"]).drop("key")


def match_first_sheet_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each workbook row to the first sheet row whose key equals its row_key."""
    source, rows, _ = _tables(spark, data_dir)
    return match_rows(source, rows).select(*SOURCE_ID, "row_key", "row_id")


SQL_FIRST = """SELECT cells[1].value AS key, arg_min(row_id, row_pos) AS row_id FROM sheet_rows
               WHERE cells[1].value IS NOT NULL GROUP BY 1"""
SQL_MATCHED = f"SELECT w.*, t.row_id FROM workbook_rows w JOIN ({SQL_FIRST}) t ON w.row_key = t.key"
MATCH_FIRST_SHEET_ROW_SQL = f"SELECT source_file, sheet_name, row_num, row_key, row_id FROM ({SQL_MATCHED})"


def cells_array(matched: DataFrame, column_list) -> Column:
    """The row's (column_id, value) updates for every sheet column in position
    order, each value the source column of the same title as text."""
    types = {f.name: f.dataType for f in matched.schema.fields}
    items = []
    for cid, title in column_list:
        if title not in types:
            raise ValueError(f"sheet column {title!r} has no source column")
        items.append(F.struct(F.lit(cid).cast("bigint").alias("column_id"),
                              to_text(F.col(quote(title)), types[title]).alias("value")))
    return F.array(*items)


def cell_updates(matched: DataFrame, column_list) -> DataFrame:
    """One row per (match, sheet column): the source value as text."""
    cells = matched.select(*SOURCE_ID, "row_id", F.explode(cells_array(matched, column_list)).alias("c"))
    return cells.select(*SOURCE_ID, "row_id", "c.column_id", "c.value")


def cell_update_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every matched workbook row, one cell update per sheet column."""
    source, rows, cols = _tables(spark, data_dir)
    return cell_updates(match_rows(source, rows), cols)


def _sql_value(t: str) -> str:
    if t == "qty":
        return "CAST(m.qty AS VARCHAR)"
    if t == "due_date":
        return "strftime(m.due_date, '%Y-%m-%d %H:%M:%S')"
    return f"m.{t}"


_SQL_CASE = "CASE sc.title " + " ".join(f"WHEN '{t}' THEN {_sql_value(t)}" for t in _TITLES) + " END"
SQL_CELLS = f"""SELECT m.source_file, m.sheet_name, m.row_num, m.row_id, sc.column_id, {_SQL_CASE} AS value, sc.pos
               FROM ({SQL_MATCHED}) m, sheet_columns sc"""
CELL_UPDATE_LIST_SQL = f"SELECT source_file, sheet_name, row_num, row_id, column_id, value FROM ({SQL_CELLS})"


def row_updates(matched: DataFrame, column_list) -> DataFrame:
    """One update per matched source row: ``source_pos`` (1-based rank in
    source order), ``row_id`` and ``cells`` in sheet column order."""
    with_pos = with_ordinal(matched, ["source_file", "sheet_name"], ["row_num"], "source_pos")
    return with_pos.select("source_pos", "row_id", cells_array(matched, column_list).alias("cells"))


def nested_row_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched row's cell updates gathered into one row update record."""
    source, rows, cols = _tables(spark, data_dir)
    return row_updates(match_rows(source, rows), cols)


SQL_NESTED = f"""
SELECT row_number() OVER (ORDER BY source_file, sheet_name, row_num) AS source_pos, row_id, cells FROM (
  SELECT source_file, sheet_name, row_num, any_value(row_id) AS row_id,
         list({{'column_id': column_id, 'value': value}} ORDER BY pos) AS cells
  FROM ({SQL_CELLS}) GROUP BY source_file, sheet_name, row_num)
"""
NESTED_ROW_UPDATES_SQL = SQL_NESTED


def sync_updates(updates: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE, send=accept_all) -> DataFrame:
    """Deliver row updates in batches of ``batch_size`` (by source order) and
    return the updates with their ``batch``.  A batch is sent as one request with
    a repeatable id per group of sheet rows, and a group's batches one after the
    other, so a row never gets an older update after a newer one.  The sheet service only
    overwrites rows: nothing is inserted or deleted."""
    batched = updates.withColumn("batch", F.floor((F.col("source_pos") - 1) / F.lit(batch_size)).cast("bigint"))
    batched = materialize(batched, "sheet_updates")
    payload = F.to_json(F.array_sort(F.collect_list(F.struct("source_pos", "row_id", "cells"))))
    group = F.pmod(F.xxhash64("row_id"), F.lit(SEND_GROUPS)).alias("group")
    requests = (batched.groupBy(group, "batch").agg(payload.alias("payload"), F.count(F.lit(1)).alias("updates"))
                .withColumn("request_id", request_id(F.col("group"), F.col("batch"), F.col("payload")))
                .repartition("group").sortWithinPartitions("group", "batch"))
    report = run_delivery(requests, send, items_col="updates")
    log.info("sheet sync: %d rows updated in %d requests", report["items"], report["delivered"])
    return batched


def sync_sheet_by_key(spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE,
                      send=accept_all) -> DataFrame:
    """Send a row update for every workbook row whose key matches a sheet row."""
    return sync_updates(nested_row_updates(spark, data_dir), batch_size, send)


SYNC_SHEET_BY_KEY_SQL = f"SELECT *, CAST((source_pos - 1) // {DEFAULT_BATCH_SIZE} AS BIGINT) AS batch FROM ({SQL_NESTED})"


def apply_updates(target: DataFrame, matched: DataFrame, column_list) -> DataFrame:
    """Overwrite matched sheet rows with their source values as text (NULL
    overwrites); the greatest (source_file, sheet_name, row_num) wins when
    several source rows match one sheet row.  Unmatched rows are unchanged,
    so the row count is the target's and applying twice changes nothing."""
    titles = [t for _, t in column_list]
    types = {f.name: f.dataType for f in matched.schema.fields}
    texts = matched.select("row_id", *SOURCE_ID,
                           *[to_text(F.col(quote(t)), types[t]).alias("_new_" + t) for t in titles])
    winners = latest_per_key(texts, ["row_id"], SOURCE_ID, ["_new_" + t for t in titles])
    joined = target.join(winners.withColumn("_hit", F.lit(True)).drop(*SOURCE_ID), "row_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select("row_id", "row_pos",
                         *[F.when(hit, F.col("_new_" + t)).otherwise(F.col(quote(t))).alias(t) for t in titles],
                         hit.alias("updated"))


def apply_sheet_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply matched workbook rows to a table copy of the sheet."""
    source, rows, cols = _tables(spark, data_dir)
    return apply_updates(snapshot_to_table(rows, cols), match_rows(source, rows), cols)


APPLY_SHEET_UPDATES_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY source_file DESC, sheet_name DESC, row_num DESC) AS rn
           FROM ({SQL_MATCHED})) WHERE rn = 1)
SELECT s.row_id, s.row_pos,
  {', '.join(f"CASE WHEN w.row_id IS NOT NULL THEN {_sql_value(t).replace('m.', 'w.')} ELSE s.{t} END AS {t}" for t in _TITLES)},
  w.row_id IS NOT NULL AS updated
FROM ({SQL_SNAPSHOT}) s LEFT JOIN w ON s.row_id = w.row_id
"""


def unmatched(source: DataFrame, rows: DataFrame) -> DataFrame:
    """Source rows sync cannot apply: 'null_key' or 'no_match'."""
    keys = first_row_per_key(rows).select("key")
    nulls = source.where(F.col("row_key").isNull()).withColumn("reason", F.lit("null_key"))
    keyed = source.where(F.col("row_key").isNotNull())
    missing = keyed.join(keys, keyed["row_key"] == keys["key"], "left_anti").withColumn("reason", F.lit("no_match"))
    return nulls.unionByName(missing).select(*SOURCE_ID, "row_key", "reason")


def unmatched_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows that sync cannot apply, with the reason."""
    source, rows, _ = _tables(spark, data_dir)
    return unmatched(source, rows)


UNMATCHED_WORKBOOK_ROWS_SQL = f"""
SELECT source_file, sheet_name, row_num, row_key,
       CASE WHEN row_key IS NULL THEN 'null_key' ELSE 'no_match' END AS reason
FROM workbook_rows w WHERE row_key IS NULL OR NOT EXISTS (SELECT 1 FROM ({SQL_FIRST}) t WHERE t.key = w.row_key)
"""


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keys held by more than one sheet row: count, the row sync would update
    (least row_pos) and all row ids in row_pos order."""
    keyed = rows.select(sheet_key().alias("key"), "row_id", "row_pos").where(F.col("key").isNotNull())
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("row_pos", "row_id"))), lambda x: x["row_id"])
    return (keyed.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"), F.min_by("row_id", "row_pos").alias("first_row_id"),
                 ordered.alias("row_ids"))
            .where(F.col("rows") > 1))


def duplicate_sheet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet keys held by more than one sheet row."""
    return duplicate_keys(read_table(spark, data_dir, "sheet_rows"))


DUPLICATE_SHEET_KEYS_SQL = """
SELECT cells[1].value AS key, count(*) AS rows, arg_min(row_id, row_pos) AS first_row_id,
       list(row_id ORDER BY row_pos) AS row_ids
FROM sheet_rows WHERE cells[1].value IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def changed_cells(before: DataFrame, after: DataFrame, titles) -> DataFrame:
    """One row per sheet row and title whose text differs between two states of a sheet."""
    new = after.select(F.col("row_id"), F.struct(*[F.col(quote(t)) for t in titles]).alias("after"))
    cells = [F.struct(F.lit(t).alias("column_title"), F.col(quote(t)).alias("old_value"), F.col("after").getField(t).alias("new_value")) for t in titles]
    cell = F.explode(F.filter(F.array(*cells), lambda x: ~x["old_value"].eqNullSafe(x["new_value"])))
    return before.join(new, "row_id").select("row_id", "row_pos", cell.alias("cell")).select("row_id", "row_pos", "cell.*")


def sheet_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells that a sync would really change, with old and new value; nothing is sent."""
    source, rows, cols = _tables(spark, data_dir)
    before = snapshot_to_table(rows, cols)
    return changed_cells(before, apply_updates(before, match_rows(source, rows), cols), [title for _, title in cols])


SHEET_SYNC_PREVIEW_SQL = " UNION ALL ".join(
    f"SELECT b.row_id, b.row_pos, '{t}' AS column_title, b.{t} AS old_value, a.{t} AS new_value "
    f"FROM ({SQL_SNAPSHOT}) b JOIN ({APPLY_SHEET_UPDATES_SQL}) a USING (row_id) WHERE b.{t} IS DISTINCT FROM a.{t}" for t in _TITLES)
