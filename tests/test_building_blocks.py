"""Readers and helpers not tied to one job: declared-schema Parquet, JSON
files, the paged API source, SQL over views, JSON flattening."""

import json

from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from quarry.functions.json import flatten
from quarry.operators.sql import run_sql
from quarry.sources.api import extract_records, fetch_pages
from quarry.sources.files import read_json_objects, read_json_records, read_parquet


def test_read_parquet_declared_schema(spark, tmp_path):
    spark.createDataFrame([("a", "b")], "Id string, Other string").write.parquet(str(tmp_path / "p"))
    schema = StructType([StructField("Id", StringType()), StructField("Missing", StringType())])
    assert [tuple(r) for r in read_parquet(spark, str(tmp_path / "p"), schema).collect()] == [("a", None)]


def test_read_json_records_every_file(spark, tmp_path):
    # made-up people documents in two files, one with an empty array
    (tmp_path / "a.json").write_text(json.dumps({"people": [{"name": "x", "age": 3, "tags": ["t"]},
                                                            {"name": "y", "age": None, "tags": []}]}, indent=2))
    (tmp_path / "b.json").write_text(json.dumps({"people": []}))
    (tmp_path / "c.json").write_text(json.dumps({"people": [{"name": "z"}]}))
    element = StructType([StructField("name", StringType()), StructField("age", LongType()),
                          StructField("tags", ArrayType(StringType()))])
    rows = read_json_records(spark, str(tmp_path), "people", element).orderBy("file_name", "pos").collect()
    assert [(r["file_name"], r["pos"], r["name"], r["age"]) for r in rows] == \
        [("a.json", 0, "x", 3), ("a.json", 1, "y", None), ("c.json", 0, "z", None)]


def test_read_json_objects_recursive(spark, tmp_path):
    (tmp_path / "d1").mkdir()
    (tmp_path / "d1" / "x.json").write_text('[{"Year": "2001", "meta": {"source": "s"}}, {"Year": "1999"}]')
    (tmp_path / "y.json").write_text('{"Year": "1900"}')
    df = read_json_objects(spark, str(tmp_path), StructType([StructField("Year", StringType()),
                                                             StructField("meta", StructType([StructField("source", StringType())]))]))
    flat = flatten(df)
    assert flat.columns == ["file_name", "Year", "meta.source"]
    assert sorted((r["Year"], r["meta.source"]) for r in flat.collect()) == [("1900", None), ("1999", None), ("2001", "s")]


def test_extract_records_runs_slices_on_executors(spark):
    # a made-up remote API: two slices of records, booleans and missing fields
    data = {"2024-01": [{"Id": "a", "IsDeleted": False}, {"Id": "b", "Name": None}],
            "2024-02": [{"Id": "c", "IsDeleted": True, "Extra": 1}]}

    def fetch(slice_name, fields, since):
        return [r for r in data[slice_name] if since is None or r["Id"] > since]

    df = extract_records(spark, fetch, ["Id", "IsDeleted", "Name"], ["2024-01", "2024-02"])
    assert df.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in df.collect()) == [("a", "false", None, "2024-01"), ("b", None, None, "2024-01"),
                                                      ("c", "true", None, "2024-02")]
    since = extract_records(spark, fetch, ["Id"], ["2024-01", "2024-02"], since="a")
    assert sorted(r["Id"] for r in since.collect()) == ["b", "c"]


def test_large_pages_are_fetched_a_few_at_a_time(spark):
    def megabytes(request):
        with open("/proc/self/statm") as file:
            return str(int(file.read().split()[1]) * 4096 >> 20)

    def most(size):
        requests = spark.range(0, 400, 1, 1).select("id", F.repeat(F.lit("page"), size).alias("body"))
        rows = fetch_pages(requests, megabytes, ["id"]).collect()
        assert sorted(r["id"] for r in rows) == list(range(400))
        return max(int(r["payload"]) for r in rows)

    few = most(1)
    assert most(250_000) - few < 64


def test_run_sql(spark):
    trips = spark.createDataFrame([("1", 2.0), ("2", 3.0), ("1", 4.0)], "VendorID string, fare double")
    out = run_sql(spark, "SELECT VendorID, sum(fare) AS s FROM t GROUP BY VendorID ORDER BY VendorID", t=trips)
    assert [tuple(r) for r in out.collect()] == [("1", 6.0), ("2", 3.0)]


def test_relational_helpers(spark):
    from quarry.operators.relational import conform_columns, filter_integer_equals, preview, sum_by
    df = spark.createDataFrame([("2031", "10.5"), ("2031", None), ("2030", "x"), (None, "4")], "y string, v string")
    got = sorted(tuple(r) for r in sum_by(df.withColumn("v", F.col("v").try_cast("double")), "y", "v").collect())
    assert [(y, str(v)) for y, v in got] == [("2030", "0.00"), ("2031", "10.50")]
    kept = sum_by(df.withColumn("v", F.col("v").try_cast("double")), "y", "v", drop_null_keys=False).count()
    assert kept == 3
    vend = spark.createDataFrame([("1",), ("01",), (" 1 ",), ("1.0",), ("x",), (None,)], "VendorID string")
    assert filter_integer_equals(vend, "VendorID", 1).count() == 3
    typed = conform_columns(spark.createDataFrame([("7", "x")], "a string, b string"),
                            [("b", "name", "string"), ("a", "n", "int"), ("b", "bad", "int")]).first()
    assert tuple(typed) == ("x", 7, None)
    nums = spark.range(50).withColumn("k", 49 - F.col("id"))
    assert [r["k"] for r in preview(nums, 3, [F.col("k")], position="p").collect()] == [0, 1, 2]
    assert preview(nums, 5).count() == 5


def test_workbook_sheet_by_position_and_header_row(spark, tmp_path):
    from tests.test_sources import tiny_workbook
    from quarry.sources.workbooks import read_workbooks
    (tmp_path / "w.xlsx").write_bytes(tiny_workbook())
    schema = StructType([StructField("title", StringType())])
    by_pos = read_workbooks(spark, str(tmp_path), schema, sheet=1).collect()
    assert {r["sheet_name"] for r in by_pos} == {"Sheet2"} and len(by_pos) == 3
    shifted = read_workbooks(spark, str(tmp_path), schema, sheet=0, header_row=2).collect()
    assert shifted == []
