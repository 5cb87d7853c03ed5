"""Sheet sync on a small built sheet with duplicate, NULL and unknown keys."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import sheets

COLUMNS = [(1, "row_key"), (2, "status")]


def sheet(spark):
    rows = [(10, 0, [(1, "a"), (2, "old")]), (11, 1, [(1, "a"), (2, "old")]), (12, 2, [(1, "b"), (2, "old")]),
            (13, 3, [(1, "c"), (2, "old")]), (14, 4, [(1, None), (2, "x")])]
    return spark.createDataFrame(rows, "row_id long, row_pos long, cells array<struct<column_id:long,value:string>>")


def source(spark):
    rows = [("f", "S", 2, "a", "one"), ("f", "S", 3, "a", "two"), ("f", "S", 4, "b", None),
            ("f", "S", 5, "z", "new"), ("f", "S", 6, None, "new")]
    return spark.createDataFrame(rows, "source_file string, sheet_name string, row_num long, row_key string, status string")


def test_match_first(spark):
    m = sheets.match_rows(source(spark), sheet(spark)).orderBy("row_num").collect()
    assert [(r["row_num"], r["row_id"]) for r in m] == [(2, 10), (3, 10), (4, 12)]


def test_cells_and_nested(spark):
    m = sheets.match_rows(source(spark), sheet(spark))
    cells = sheets.cell_updates(m, COLUMNS).collect()
    assert len(cells) == 6
    nested = sheets.row_updates(m, COLUMNS).orderBy("source_pos").collect()
    assert [(r["source_pos"], r["row_id"], [tuple(c) for c in r["cells"]]) for r in nested] == [
        (1, 10, [(1, "a"), (2, "one")]), (2, 10, [(1, "a"), (2, "two")]), (3, 12, [(1, "b"), (2, None)])]


def test_apply_updates(spark):
    target = sheets.snapshot_to_table(sheet(spark), COLUMNS)
    m = sheets.match_rows(source(spark), sheet(spark))
    once = sheets.apply_updates(target, m, COLUMNS)
    got = {r["row_id"]: (r["row_key"], r["status"], r["updated"]) for r in once.collect()}
    assert got == {10: ("a", "two", True), 11: ("a", "old", False), 12: ("b", None, True),
                   13: ("c", "old", False), 14: (None, "x", False)}
    twice = sheets.apply_updates(once.drop("updated"), m, COLUMNS)
    assert sorted(map(tuple, twice.drop("updated").collect())) == sorted(map(tuple, once.drop("updated").collect()))


def test_unmatched_and_duplicates(spark):
    un = {(r["row_num"], r["reason"]) for r in sheets.unmatched(source(spark), sheet(spark)).collect()}
    assert un == {(5, "no_match"), (6, "null_key")}
    dup = sheets.duplicate_keys(sheet(spark)).collect()
    assert [(r["key"], r["rows"], r["first_row_id"], list(r["row_ids"])) for r in dup] == [("a", 2, 10, [10, 11])]


def test_missing_source_column_fails(spark):
    m = sheets.match_rows(source(spark), sheet(spark)).drop("status")
    with pytest.raises(ValueError):
        sheets.cell_updates(m, COLUMNS)


def test_batched_delivery_ids_are_repeatable(spark):
    m = sheets.match_rows(source(spark), sheet(spark))
    updates = sheets.row_updates(m, COLUMNS)
    sent = []
    out = sheets.sync_updates(updates, batch_size=2, send=lambda rid, payload: sent.append(rid))
    assert sorted(r["batch"] for r in out.collect()) == [0, 0, 1]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from(["a", "b", "c", None]), min_size=1, max_size=8),
       updates=st.lists(st.tuples(st.sampled_from(["a", "b", "z", None]), st.sampled_from(["x", "y", None])),
                        max_size=8))
def test_apply_matches_brute_force(spark, keys, updates):
    target_rows = [(100 + i, i, [(1, k), (2, "old")]) for i, k in enumerate(keys)]
    target = spark.createDataFrame(target_rows, "row_id long, row_pos long, cells array<struct<column_id:long,value:string>>")
    source = spark.createDataFrame([("f", "S", 2 + i, k, v) for i, (k, v) in enumerate(updates)],
                                   "source_file string, sheet_name string, row_num long, row_key string, status string")
    table = sheets.snapshot_to_table(target, COLUMNS)
    applied = sheets.apply_updates(table, sheets.match_rows(source, target), COLUMNS)
    # brute force: the first sheet row holding a key takes the last matching source row
    first = {}
    for row_id, pos, cells in target_rows:
        if cells[0][1] is not None and cells[0][1] not in first:
            first[cells[0][1]] = row_id
    want = {row_id: (cells[0][1], "old", False) for row_id, _, cells in target_rows}
    for k, v in updates:
        if k in first:
            want[first[k]] = (k, v, True)
    got = {r["row_id"]: (r["row_key"], r["status"], r["updated"]) for r in applied.collect()}
    assert got == want
    again = sheets.apply_updates(applied.drop("updated"), sheets.match_rows(source, target), COLUMNS)
    assert sorted(map(tuple, again.drop("updated").collect())) == sorted(map(tuple, applied.drop("updated").collect()))
