"""Histories, durations, peaks and inventories on small made-up rows, with results
written out by hand."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from quarry.operators.periods import with_next_time
from quarry.plans import activity, devices, fetching, history, people, sheets
from quarry.plans.crm import ARCHIVE_COLUMNS


def day(text):
    return datetime.fromisoformat(text)


def test_time_is_carried_over_days_and_split_by_month(spark):
    rows = [(1, 1, "2025-01-30 12:00:00", "RUN"), (1, 2, "2025-03-02 00:00:00", "IDLE"), (1, 2, "2025-03-02 00:00:00", "IDLE"), (1, 3, "2025-03-02 00:00:01.5", None),
            (1, 4, "2025-03-02 00:00:03", "run"), (1, 5, None, "RUN"), (2, 1, "2025-01-01 00:00:00", "RUN"), (None, 1, "2025-01-31 23:00:00", "A"), (None, 2, "2025-02-01 00:00:00", "B")]
    df = spark.createDataFrame([(d, s, t and day(t), x) for d, s, t, x in rows], "device_id long, seq long, read_at timestamp_ntz, state string")
    got = {(r.device_id, str(r.month), r.state): r.seconds for r in devices.monthly_state_time(df).collect()}
    assert got == {(1, "2025-01-01", "RUN"): 1.5 * 86400, (1, "2025-02-01", "RUN"): 28 * 86400.0, (1, "2025-03-01", "RUN"): 86400.0,
                   (1, "2025-03-01", "IDLE"): 1.5, (1, "2025-03-01", None): 1.5, (None, "2025-01-01", "A"): 3600.0}


def test_next_time_over_days_without_rows(spark):
    rows = [("a", None, "2025-01-01 00:00:00", "first"), ("a", None, "2025-01-01 23:59:59.999999", "late"), ("a", None, "2025-01-02 00:00:00", "midnight"),
            ("a", None, "2025-03-05 07:00:00", "same time"), ("a", None, "2025-03-05 07:00:00", "same time"), ("a", "b", "2025-01-01 12:00:00", "only one"),
            (None, None, "2025-01-01 10:00:00", None), (None, None, "2025-01-09 10:00:00", None), ("a", None, None, "no time")]
    df = spark.createDataFrame([(k, o, t and day(t), x) for k, o, t, x in rows], "`key.1` string, other string, `at.1` timestamp_ntz, note string")
    found = with_next_time(df, ["key.1", "other"], "at.1", ["note"])
    assert found.columns == ["key.1", "other", "at.1", "note", "until"]
    got = Counter((k, o, str(t), x, until and str(until)) for k, o, t, x, until in found.collect())
    assert got == Counter([("a", None, "2025-01-01 00:00:00", "first", "2025-01-01 23:59:59.999999"), ("a", None, "2025-01-01 23:59:59.999999", "late", "2025-01-02 00:00:00"),
                           ("a", None, "2025-01-02 00:00:00", "midnight", "2025-03-05 07:00:00"), ("a", None, "2025-03-05 07:00:00", "same time", "2025-03-05 07:00:00"),
                           ("a", None, "2025-03-05 07:00:00", "same time", None), ("a", "b", "2025-01-01 12:00:00", "only one", None),
                           (None, None, "2025-01-01 10:00:00", None, "2025-01-09 10:00:00"), (None, None, "2025-01-09 10:00:00", None, None)])
    assert with_next_time(df.where("note = 'no time'"), ["key.1"], "at.1").collect() == []


def test_history_merges_equal_neighbours(spark):
    def stamp(month):
        return f"2025-{month:02d}-01T00:00:00.000+0000"

    def stored(record, month, name):
        values = dict.fromkeys(ARCHIVE_COLUMNS) | {"Id": record, "Name": name, "LastModifiedDate": stamp(month) if month else "", "CreatedDate": None}
        return tuple(values[c] for c in ARCHIVE_COLUMNS)

    archive = spark.createDataFrame([stored("a", 1, "x"), stored("a", 2, "x"), stored("a", 2, "x"), stored("a", 4, "y"), stored("a", 6, "x"), stored("b", 0, "z"),
                                     stored(None, 3, "z"), stored("c", 1, None), stored("c", 5, None)], ", ".join(f"{c} string" for c in ARCHIVE_COLUMNS))
    fields = ["Id", "OwnerId", "IsDeleted", "Name", "CreatedDate", "CreatedById", "LastModifiedDate", "LastModifiedById"]
    fetched = [(1, "e1", 0, "a", None, None, "late", None, None, stamp(4), None), (1, "e1", 1, "a", None, None, "new", None, None, stamp(4), None)]
    records = spark.createDataFrame(fetched, "page_id long, extract_id string, record_pos int, " + ", ".join(f"{c} string" for c in fields))
    rows = history.valid_periods(history.record_versions(archive, records)).collect()
    got = {(r.Id, r.Name, r.valid_from.month, r.valid_to and r.valid_to.month, r.versions) for r in rows}
    assert got == {("a", "x", 1, 4, 2), ("a", "new", 4, 6, 1), ("a", "x", 6, None, 1), ("c", None, 1, None, 2)}


def counted(objects):
    """{(prefix, path, type): (objects, values)} by a plain walk."""
    found = defaultdict(lambda: defaultdict(int))

    def walk(key, path, value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        found[key.split("/")[0], path, kind][key] += 1
        for name, inner in value.items() if kind == "object" else enumerate(value) if kind == "array" else ():
            walk(key, f"{path}.{name}" if kind == "object" else f"{path}[]", inner)

    for key, body in objects:
        try:
            value = json.loads(body)
        except ValueError:
            continue
        walk(key, "$", value)
    return {place: (len(n), sum(n.values())) for place, n in found.items()}


def inventory(rows):
    return {(r.prefix, r.path, r.type): (r.objects, r["values"]) for r in rows.collect()}


def test_records_are_numbered_through_pages_before_the_filter(spark, caplog):
    answers = {3: '{"totalSize": 4, "records": [{"Id": "d", "attributes": {}, "CreatedDate": "2025-05-01T00:00:00.000+0000"}]}', 2: "broken",
               1: '{"totalSize": 4, "records": [{"Id": "a"}, {"Id": "b", "Extra": 7, "LastModifiedDate": "2025-05-02T00:00:00.000+0000"}]}', 9: '{"totalSize": 0, "records": []}'}
    requests = spark.createDataFrame([(page, "none" if page == 9 else "x") for page in answers], "page_id long, extract_id string")
    with caplog.at_level("INFO"):
        rows = fetching.fetch_records(requests, lambda request: answers[request["page_id"]], ["Id", "Extra"]).collect()
    assert sorted(map(tuple, rows)) == [("x", 0, "a", None), ("x", 1, "b", "7"), ("x", 2, "d", None)]
    assert "fetched 3 records" in caplog.text and "x (3, not 4)" in caplog.text and "none" not in caplog.text
    late = fetching.fetch_records(requests, lambda request: answers[request["page_id"]], ["Id"], since="2025-05-01 00:00:00").collect()
    assert [tuple(r) for r in late] == [("x", 1, "b")]


def test_trailing_year_counts_months_without_lines(spark):
    rows = [("a", date(2024, 1, 1), "10.50"), ("a", date(2024, 1, 1), "1.00"), ("a", date(2024, 3, 1), None), ("a", date(2025, 1, 1), "2.00"), ("b", date(2024, 5, 1), None)]
    months = spark.createDataFrame([(f, m, k and Decimal(k)) for f, m, k in rows], "source_file string, month date, total_km decimal(12,2)")
    got = {(r.source_file, str(r.month)[:7]): (str(r.total_km), str(r.trailing_km), r.active_months) for r in activity.trailing_year(months).collect()}
    assert len(got) == 14 and got["b", "2024-05"] == ("0.00", "0.00", 1) and got["a", "2024-01"] == ("11.50", "11.50", 1)
    assert got["a", "2024-03"] == ("0.00", "11.50", 2) and got["a", "2024-12"] == ("0.00", "11.50", 2) and got["a", "2025-01"] == ("2.00", "2.00", 2)


def test_only_cells_that_change_are_listed(spark):
    schema = "row_id long, row_pos long, a string, `b c` string"
    before = spark.createDataFrame([(1, 10, "x", None), (2, 20, "y", ""), (3, 30, None, "Z")], schema)
    after = spark.createDataFrame([(1, 10, "x", None), (2, 20, "y ", None), (3, 30, None, "z")], schema)
    got = {tuple(r) for r in sheets.changed_cells(before, after, ["a", "b c"]).collect()}
    assert got == {(2, 20, "a", "y", "y "), (2, 20, "b c", "", None), (3, 30, "b c", "Z", "z")}


def test_each_place_of_a_person(spark):
    one = spark.createDataFrame([("r1", "ann", "bob"), ("r1", "ann", None), (None, "ann", "None"), ("r2", "Ann", "")], "Id string, owner string, author string")
    got = {tuple(r) for r in people.value_inventory({"one": one, "two": one.limit(0)}, ["owner", "author"]).collect()}
    assert got == {("ann", "one", "owner", 3, 1), ("Ann", "one", "owner", 1, 1), ("bob", "one", "author", 1, 1)}
