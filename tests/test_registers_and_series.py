"""Registers, month ends, series, join keys, the trip star schema and silences on small
made-up rows, with results written out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import history, join_keys, series, staging, trip_facts
from quarry.streaming import device_stream
from quarry.streaming.common import folder_stream
from tests.oracle import assert_same


def day(text):
    return text and datetime.fromisoformat(text)


def test_register_keeps_one_row_per_risk_and_sets_aside_the_rest(spark, tmp_path):
    columns = ["Id", "OwnerId", "IsDeleted", "CreatedDate", "LastModifiedDate", "LastActivityDate", "Major_Category__c", "Risk_Category__c", "Risk_Title__c"]
    early, late = "2025-01-01T00:00:00.000+0000", "2025-02-01T00:00:00.000+0000"
    rows = [("a", "o", "True", late, early, "2025-01-01", " \tFinancial\n", "X", "old"), ("a", "o", "no", early, late, "x", "financial", " ", "new"), ("a", "o", "no", early, late, "x", "financial", " ", "new"),
            ("b", "p", None, early, None, None, "None", "", "None"), ("b", "o", "true", early, "", None, None, None, "t"),
            ("None", "q", None, None, None, None, None, None, "lost"), ("", "q", None, None, None, None, None, None, "lost"), (None, "q", None, None, None, None, None, None, "lost")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    register, quarantine = staging.publish_register(df, str(tmp_path))
    got = {(r.risk_id, r.owner_id, r.is_deleted, r.major_category, r.risk_category, r.risk_title) for r in spark.read.parquet(register).collect()}
    assert got == {("a", "o", None, "financial", None, "new"), ("b", "p", None, None, None, None)}
    aside = spark.read.parquet(quarantine)
    assert aside.columns == columns and aside.count() == 3


def test_owners_at_month_ends(spark):
    periods = [("a", "x", "false", "2025-01-10", "2025-01-20"), ("a", "y", "false", "2025-01-20", "2025-02-10"), ("a", "x", None, "2025-02-10", "2025-02-11"),
               ("a", "y", "false", "2025-02-11", "2025-04-01"), ("a", "y", " TRUE ", "2025-04-01", None), ("b", "y", "false", "2025-03-05", None), ("c", None, "false", "2025-05-01", None)]
    df = spark.createDataFrame([(i, o, d, day(a), day(b)) for i, o, d, a, b in periods], "Id string, OwnerId string, IsDeleted string, valid_from timestamp, valid_to timestamp")
    got = {(str(r.month)[:7], r.OwnerId): (r.records, r.gained, r.lost) for r in history.month_end_owners(df).collect()}
    assert got == {("2025-01", "y"): (1, 1, 0), ("2025-02", "y"): (1, 0, 0), ("2025-03", "y"): (2, 1, 0), ("2025-04", "y"): (1, 0, 1), ("2025-05", "y"): (1, 0, 0), ("2025-05", None): (1, 1, 0)}


def test_missing_years_lie_on_a_line(spark):
    rows = [("indicators/gdp/1.json", 1, "A", 2000, " 1e1 "), ("indicators/gdp/2.json", 2, "A", 2000, "20"), ("indicators/gdp/3.json", 3, "A", 2000, "n/a"), ("indicators/gdp/1.json", 1, "A", 2004, "-20"),
            ("indicators/gdp/1.json", 1, "A", 2005, "1e999"), ("indicators/gdp/1.json", 1, "A", 0, "1"), ("indicators/gdp/1.json", 1, None, 2001, "1"), ("indicators/gdp", 1, "A", 2001, "7")]
    df = spark.createDataFrame([(k, day(f"2025-01-0{m}"), 0, c, y, v) for k, m, c, y, v in rows], "object_key string, last_modified timestamp_ntz, pos int, country_code string, year int, value string")
    got = sorted(tuple(r) for r in series.fill_years(series.known_values(df.where("object_key <> 'indicators/gdp'"))).collect())
    assert got == [("gdp", "A", 2000, 20.0, False), ("gdp", "A", 2001, 10.0, True), ("gdp", "A", 2002, 0.0, True), ("gdp", "A", 2003, -10.0, True), ("gdp", "A", 2004, -20.0, False)]
    assert [tuple(r) for r in series.known_values(df.where("object_key = 'indicators/gdp'")).collect()] == [("gdp", "A", 2001, 7.0)]


def test_columns_that_share_values(spark):
    long = "long text " * 10
    one = spark.createDataFrame([("1", long), ("2", "None"), ("3", None)], "id string, `a b` string")
    two = spark.createDataFrame([("1", ""), ("1", long), ("2", long), ("9", long + "x")], "ref string, note string")
    got = {tuple(r) for r in join_keys.shared_values({"one": one, "two": two}).collect()}
    assert got == {("one", "id", "two", "ref", 3, 2, 2), ("two", "ref", "one", "id", 3, 2, 1), ("one", "a b", "two", "note", 1, 1, 2), ("two", "note", "one", "a b", 2, 1, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_star_schema_holds_every_valid_trip(spark, data_root, which):
    joined = trip_facts.trip_star_schema(spark, f"{data_root}/{which}")
    assert joined.columns[2] == "kind_key" and joined.where("kind_key is null").isEmpty()
    assert_same(joined.drop("kind_key"), trip_facts.TRIPS_WITHOUT_KEYS_SQL, f"{data_root}/{which}")


def test_silences_are_reported_and_corrected(spark, tmp_path):
    def arrive(name, rows):
        spark.createDataFrame([(d, day(t)) for d, t in rows], "device_id long, read_at timestamp_ntz").coalesce(1).write.parquet(str(tmp_path / "in" / name))
        stream = folder_stream(spark, str(tmp_path / "in" / "*"), "device_id long, read_at timestamp_ntz", max_files_per_trigger=1)
        rows = device_stream.run_silences(spark, stream, str(tmp_path / "job"), compact_every=2).collect()
        return {(r.device_id, str(r.silent_from)[:10], r.silent_until and str(r.silent_until)[:10]) for r in rows}

    assert arrive("1", [(1, "2025-01-01"), (2, "2025-01-01"), (2, "2025-01-15"), (2, None)]) == set()  # fourteen days are no silence yet
    assert arrive("2", [(2, "2025-03-01")]) == {(1, "2025-01-01", None), (2, "2025-01-15", "2025-03-01")}
    assert arrive("3", [(1, "2025-02-20"), (2, "2025-01-20"), (2, "2025-01-20")]) == {(1, "2025-01-01", "2025-02-20"), (2, "2025-01-20", "2025-03-01")}
    assert arrive("4", [(2, "2025-02-03"), (2, "2025-02-16"), (1, "2024-12-31")]) == {(1, "2025-01-01", "2025-02-20")}


def test_silences_of_stored_readings_in_any_order(spark, sf_tiny, tmp_path):
    readings = spark.read.parquet(f"{sf_tiny}/device_states.parquet")
    readings.repartition(3, F.xxhash64("seq")).write.parquet(str(tmp_path / "in"))
    result = device_stream.run_silences(spark, folder_stream(spark, str(tmp_path / "in"), readings.schema, max_files_per_trigger=1), str(tmp_path / "job"))
    assert_same(result, device_stream.STREAM_DEVICE_SILENCES_SQL, sf_tiny)
