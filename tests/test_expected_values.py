"""Jobs on small made-up rows with results written out by hand."""

import xml.etree.ElementTree as ET
from datetime import date, datetime
from decimal import Decimal

import pytest

from quarry.operators.runs import collapse_runs
from quarry.plans import activity, crm, sheets, staging, workbooks
from quarry.sinks.landing import reads_from
from quarry.sinks.xml import xml_batches
from quarry.sources import workbooks as xlsx
from quarry.sources.api_pages import records_to_table
from quarry.streaming import crm_stream, device_stream, trip_stream


def test_typed_months_survive_absurd_text(spark):
    names = ["source_file", "line_no", "time_period", "activities", "total_distance", "average_distance", "max_distance", "total_activity_time",
             "activity_calories", "total_ascent", "average_speed", "average_pace", "average_heart_rate", "average_run_cadence"]
    lines = [("a", 2, "Mar 2025", "4", "1,012.40 km", "--", "", "26:05:00 h:m:s", "1,200", "1,050 m", "8.0 kph", "7:30 /km", "120 bpm", "165 spm"),
             ("a", 3, "Feb 2025", None, "x km", None, None, "9999999999999999999:00:00 h:m:s", None, None, None, "3000000000:00 /km", "--", "--"),
             ("a", 4, "Summary", "4", "1,012.40 km", *[""] * 9)]
    rows = activity.typed_months(spark.createDataFrame(lines, ", ".join(f"{n} {'long' if n == 'line_no' else 'string'}" for n in names))).orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [("a", 2, date(2025, 3, 1), 4, Decimal("1012.40"), None, None, 93900, 1200, 1050, 8.0, 450, 120, 165),
                                        ("a", 3, date(2025, 2, 1), *[None] * 11)]


def test_pages_keep_their_good_records(spark):
    good = '{"totalSize": 3, "records": [{"Id": "1", "IsDeleted": true, "Name": "a \\"b\\""}, 5, {"Id": "2", "Name": null}]}'
    pages = spark.createDataFrame([(1, "x", good), (2, "x", good + " stray"), (3, "x", '{"records": []}'), (4, "x", None)], "page_id long, extract_id string, payload string")
    rows = records_to_table(pages, ["Id", "IsDeleted", "Name"]).orderBy("record_pos").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 0, "1", "true", 'a "b"'), (1, "x", 1, None, None, None), (1, "x", 2, "2", None, None)]


def test_documents_parse_whatever_the_cells_hold(spark):
    df = spark.createDataFrame([("f", 1, "a\x0bb\x00 <&>\ttab")], "file string, pos int, cell string")
    assert ET.fromstring(xml_batches(df, "file", "pos", ["cell"]).first()["xml"]).findtext("row/cell") == "ab <&>\ttab"


def test_phonetic_guides_are_not_cell_text():
    cell = ET.fromstring(f'<si xmlns="{xlsx.MAIN_NS}"><r><t>A</t></r><r><t>B</t></r><rPh sb="0" eb="1"><t>phonetic</t></rPh></si>')
    assert xlsx._text_of(cell) == "AB" and xlsx._text_of(ET.fromstring(f'<si xmlns="{xlsx.MAIN_NS}"><t>plain</t></si>')) == "plain"


def test_runs_of_a_missing_key(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "a"), (7, 1, "b")], "device long, seq long, state string")
    rows = {(r.device, r.state, r.length) for r in collapse_runs(df, ["device"], "seq", "state").collect()}
    assert rows == {(None, "a", 2), (7, "b", 1)}


def test_only_this_imports_sheets_are_reported(spark, tmp_path):
    schema, root = "source_file string, sheet_name string, row_num long, v string", str(tmp_path / "tables")
    first = workbooks.import_sheets(spark, spark.createDataFrame([("f", "01", 2, "a"), ("f", "1", 2, "b"), ("f", "1", 3, "c")], schema), root)
    assert {tuple(r) for r in first.collect()} == {("f", "01", 1, 2, 2), ("f", "1", 2, 2, 3)}
    second = workbooks.import_sheets(spark, spark.createDataFrame([("g", "1", 2, "a")], schema), root)
    assert [tuple(r) for r in second.collect()] == [("g", "1", 1, 2, 2)]
    with pytest.raises(FileExistsError):
        workbooks.import_sheets(spark, spark.createDataFrame([("f", "01", 9, "a")], schema), root)


def test_an_empty_full_load_leaves_and_returns_the_last_one(spark, tmp_path):
    schema = "page_id long, extract_id string, load_mode string, fetched_at timestamp, payload string"
    for name, records in (("full", '[{"Id": "1"}]'), ("empty", "[]")):
        pages = spark.createDataFrame([(1, "x", "FULL", datetime(2025, 1, 1), f'{{"totalSize": 1, "records": {records}}}')], schema)
        pages.write.parquet(str(tmp_path / name / "crm_pages.parquet"))
    loads = [crm.full_extract_load(spark, str(tmp_path / name), root=str(tmp_path / "landing")).count() for name in ("empty", "full", "empty")]
    assert loads == [0, 1, 1]


def test_overwriting_an_input_is_seen_with_and_without_a_scheme(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert reads_from(spark.read.parquet(path), path) and reads_from(spark.read.parquet(path), f"hdfs://host:8020{path}")


def test_copies_of_a_record_stay_on_one_side_of_the_split(spark):
    rows = spark.createDataFrame([(str(i % 40), "ab"[i % 2], f"text {i % 2}") for i in range(400)], "risk_id string, category string, text string")
    _, train, test = staging.train_category_model(rows)
    ids = [{r.risk_id for r in part.collect()} for part in (train, test)]
    assert not ids[0] & ids[1] and len(ids[0] | ids[1]) == 40 and ids[1]


def test_sheet_rows_get_their_updates_in_order(spark, tmp_path):
    updates = spark.createDataFrame([(i, i % 7, [(1, str(i))]) for i in range(1, 201)], "source_pos long, row_id long, cells array<struct<column_id long, value string>>")
    folder = str(tmp_path)

    def record(request_id, payload):
        import json
        with open(f"{folder}/{sorted({r['row_id'] for r in json.loads(payload)})[0]}", "a") as out:
            out.write("".join(f"{r['row_id']} {r['source_pos']}\n" for r in json.loads(payload)))

    assert sheets.sync_updates(updates, 10, record).count() == 200
    sent = {}
    for path in tmp_path.iterdir():
        for row, pos in (map(int, line.split()) for line in path.read_text().splitlines()):
            sent.setdefault(row, []).append(pos)
    assert sum(map(len, sent.values())) == 200 and all(x == sorted(x) for x in sent.values())


@pytest.mark.parametrize("job, table", [(trip_stream.stream_trip_windows, "trip_records"), (device_stream.stream_device_late_readings, "device_states"),
                                        (device_stream.stream_state_counts, "device_states"), (crm_stream.stream_delta_upsert, "crm_pages")])
def test_streams_read_folders_of_part_files(spark, data_root, tmp_path, job, table):
    source = f"{data_root}/sf0.001"
    for name in {table, "crm_archive"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (source, str(tmp_path)))
    assert one == many and one


def test_staging_rows_are_cleansed_and_their_ids_hashed(spark):
    columns = ["Id", "IsDeleted"] + [source for source, _ in staging.ATTRIBUTES]
    rows = [("abc", "True", *["text"] * 9), ("", "true", *[""] * 9), ("None", "False", *["None"] * 9)]
    got = staging.cleanse(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))).collect()
    assert [tuple(r) for r in got] == [("abc", True, "900150983cd24fb0d6963f7d28e17f72", *["text"] * 9),
                                       (None, None, "d41d8cd98f00b204e9800998ecf8427e", *[None] * 9),
                                       (None, False, None, *[None] * 9)]


def test_exported_documents_leave_out_the_key(spark):
    rows = [("b.xlsx", "Sheet2", 2, "k2", "late", None), ("b.xlsx", "Sheet2", 1, "k1", "a<b", 5), ("b.xlsx", "Sheet1", 1, "k3", "other sheet", 1)]
    df = spark.createDataFrame(rows, "source_file string, sheet_name string, row_num int, row_key string, title string, qty int")
    assert [tuple(r) for r in workbooks.export_batches(df).collect()] == [
        ("b.xlsx", 2, "<data><row><title>a&lt;b</title><qty>5</qty></row><row><title>late</title><qty> </qty></row></data>")]
