"""Incremental loads on small built pages and archives (made-up records)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import crm
from quarry.sources.api_pages import records_to_table

STAMP = "2024-01-{:02d}T00:00:00.000+0000"


def page(page_id, extract_id, mode, records):
    payload = json.dumps({"totalSize": len(records), "done": True,
                          "records": [dict({"attributes": {"type": "Risk__c"}}, **r) for r in records]})
    return (page_id, extract_id, mode, dt.datetime(2024, 2, 1), payload)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, extract_id string, load_mode string, fetched_at timestamp_ntz, payload string")


def archive_df(spark, rows):
    cols = crm.ARCHIVE_COLUMNS
    full = [tuple([f"a{i}", "o", "false", "n", c, "u", m, "u", m, "x"]) for i, (c, m) in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def rec(i, created, modified, **extra):
    return dict({"Id": f"r{i}", "OwnerId": "o", "IsDeleted": False, "Name": "n", "CreatedDate": created,
                 "CreatedById": "u", "LastModifiedDate": modified, "LastModifiedById": "u"}, **extra)


def test_parse_pages(spark):
    rows = [page(1, "e1", "FULL", [rec(1, STAMP.format(1), None), {"Id": "r2", "IsDeleted": True, "Extra": 1}]),
            page(2, "e1", "FULL", []), (3, "e1", "FULL", dt.datetime(2024, 2, 1), '{"records": [{"Id": "x"')]
    out = records_to_table(pages_df(spark, rows)).orderBy("page_id", "record_pos").collect()
    assert [(r["page_id"], r["record_pos"], r["Id"], r["IsDeleted"], r["LastModifiedDate"]) for r in out] == \
        [(1, 0, "r1", "false", None), (1, 1, "r2", "true", None)]


def test_mark_and_delta(spark, tmp_path):
    archive = archive_df(spark, [(STAMP.format(1), STAMP.format(5)), (STAMP.format(3), "")])
    assert crm.mark_value(archive) == dt.datetime(2024, 1, 5)
    recs = [rec(1, STAMP.format(1), STAMP.format(5)), rec(2, STAMP.format(1), STAMP.format(6)),
            rec(3, STAMP.format(6), ""), rec(4, "", "")]
    pages = pages_df(spark, [page(1, "e1", "DELTA", recs)])
    path, rows, mark = crm.run_delta_load(pages, archive, str(tmp_path), "PROD", "s")
    assert rows == 2 and mark == dt.datetime(2024, 1, 5)
    assert sorted(r["Id"] for r in spark.read.parquet(path).collect()) == ["r2", "r3"]


def test_mark_from_one_column(spark):
    only_modified = archive_df(spark, [("", STAMP.format(4)), (None, STAMP.format(2))])
    assert crm.mark_value(only_modified) == dt.datetime(2024, 1, 4)


def test_no_stamp_fails(spark, tmp_path):
    archive = archive_df(spark, [("", ""), (None, "garbage")])
    pages = pages_df(spark, [page(1, "e1", "DELTA", [rec(1, STAMP.format(9), None)])])
    with pytest.raises(Exception):
        crm.run_delta_load(pages, archive, str(tmp_path))
    assert not os.listdir(tmp_path)


def test_empty_delta_leaves_folder(spark, tmp_path):
    archive = archive_df(spark, [(STAMP.format(9), STAMP.format(9))])
    pages = pages_df(spark, [page(1, "e1", "DELTA", [rec(1, STAMP.format(1), STAMP.format(2))])])
    first = pages_df(spark, [page(1, "e0", "FULL", [rec(7, STAMP.format(1), None)])])
    path, rows = crm.run_full_load(first, str(tmp_path))
    assert rows == 1
    path2, rows2, _ = crm.run_delta_load(pages, archive, str(tmp_path))
    assert rows2 == 0 and path2 == path
    assert [r["Id"] for r in spark.read.parquet(path).collect()] == ["r7"]


def test_full_load_without_records(spark, tmp_path):
    pages = pages_df(spark, [page(1, "e1", "DELTA", [rec(1, STAMP.format(1), None)])])
    assert crm.run_full_load(pages, str(tmp_path))[1] == 0
    assert not os.listdir(tmp_path)


def test_unknown_mode_rejected_before_writing(spark, tmp_path):
    pages = pages_df(spark, [page(1, "e1", "FULL", [rec(1, STAMP.format(1), None)])])
    with pytest.raises(ValueError):
        crm.run_extract(spark, pages, pages, "sideways", str(tmp_path))
    assert not os.listdir(tmp_path)
    out = crm.run_extract(spark, pages, pages, " full ", str(tmp_path)).first()
    assert out["load_mode"] == "FULL" and out["rows_landed"] == 1 and out["mark"] is None


def test_masking_outside_prod(spark, tmp_path):
    pages = pages_df(spark, [page(1, "e1", "full", [rec(1, STAMP.format(1), None)])])
    path, _ = crm.run_full_load(pages, str(tmp_path), env="DEV", salt="s", load_time="2024-03-01 12:00:00")
    row = spark.read.parquet(path).first()
    assert row["Name"] == "***" and row["OwnerId"] != "o" and row["source_loaded_at"] == "2024-03-01 12:00:00"
    path, _ = crm.run_full_load(pages, str(tmp_path), env="PROD")
    assert spark.read.parquet(path).first()["Name"] == "n"


def test_landing_refuses_own_input(spark, tmp_path):
    from quarry.sinks.landing import overwrite_parquet
    src = str(tmp_path / "t")
    spark.range(3).write.parquet(src)
    with pytest.raises(ValueError):
        overwrite_parquet(spark.read.parquet(src), src)


def test_merge_is_idempotent_and_order_free(spark):
    archive = crm.current_versions(archive_df(spark, [(STAMP.format(1), STAMP.format(2))]))
    changes = records_to_table(pages_df(spark, [
        page(1, "e1", "DELTA", [rec(9, STAMP.format(1), STAMP.format(3)), rec(9, STAMP.format(1), STAMP.format(3), Name="later")]),
        page(2, "e2", "DELTA", [dict(rec(0, STAMP.format(1), STAMP.format(2)), Id="a0", Name="tie")])]))
    once = crm.merge_changes(archive, changes)
    twice = crm.merge_changes(once.drop("origin"), changes)
    got = {r["Id"]: (r["Name"], r["origin"]) for r in once.collect()}
    assert got == {"a0": ("tie", "extract"), "r9": ("later", "extract")}
    assert sorted(map(tuple, once.drop("origin").collect())) == sorted(map(tuple, twice.drop("origin").collect()))


def test_replay_against_step_by_step(spark):
    archive = archive_df(spark, [(STAMP.format(5), STAMP.format(5))])
    pages = pages_df(spark, [
        page(1, "e1", "DELTA", [rec(1, STAMP.format(4), STAMP.format(7)), rec(2, STAMP.format(6), None)]),
        page(2, "e2", "DELTA", []),
        page(3, "e3", "delta", [rec(3, STAMP.format(6), STAMP.format(7)), rec(4, STAMP.format(8), "")]),
        page(4, "e4", "FULL", [rec(5, STAMP.format(20), None)])])
    got = [(r["extract_id"], r["mark"], r["records"], r["rows_landed"])
           for r in crm.replay_deltas(pages, archive).orderBy("extract_id").collect()]
    d = lambda n: dt.datetime(2024, 1, n)
    assert got == [("e1", d(5), 2, 2), ("e2", d(7), 0, 0), ("e3", d(7), 2, 1)]


def test_field_list(spark):
    out = crm.field_list(spark, " Id, OwnerId,,\tName ,id", ["Id", "OwnerId", "Name"]).orderBy("pos").collect()
    assert [(r["pos"], r["item"], r["present"]) for r in out] == \
        [(1, "Id", True), (2, "OwnerId", True), (3, "Name", True), (4, "id", False)]


def test_one_pass_merge_equals_two_step(spark, odd_dir):
    archive = spark.read.parquet(f"{odd_dir}/crm_archive.parquet")
    changes = crm.parse_api_pages(spark, odd_dir)
    two_step = crm.merge_changes(crm.current_versions(archive), changes)
    one_pass = crm.merge_into_archive(archive, changes)
    assert sorted(map(repr, one_pass.collect())) == sorted(map(repr, two_step.collect()))
