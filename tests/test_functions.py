"""Column functions on small built rows, odd values included."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.functions.json import is_json
from quarry.functions.masking import mask_columns
from quarry.functions.numbers import century, integer_text, plain_number, to_int_truncating
from quarry.functions.stamps import batch_label, parse_crm_stamp, version_time
from quarry.functions.text import (empty_to_null, null_sentinels, parse_bool, split_list, strip_literal_all,
                                   token_at)
from quarry.sinks.xml import xml_tag, xml_tags


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_integer_text(spark):
    vals = ["1", "01", " 1 ", "+1", "-2", "1.0", "x", "", None, "2 ", "99999999999999999999"]
    got = [r[0] for r in one_col(spark, vals).select(integer_text("v")).collect()]
    assert got == [1, 1, 1, 1, -2, None, None, None, None, 2, None]


def test_plain_number(spark):
    vals = ["10.50", " 3 ", "-1.25", "1,012.40", "--", "", "n/a", ".5", "5.", None]
    got = [r[0] for r in one_col(spark, vals).select(plain_number("v", "double")).collect()]
    assert got == [10.5, 3.0, -1.25, None, None, None, None, None, None, None]


def test_year_and_century(spark):
    df = one_col(spark, ["1900", "2000", "2001", "1960.5", "x", "", None])
    got = [tuple(r) for r in df.select(to_int_truncating("v").alias("y")).select("y", century("y")).collect()]
    assert got == [(1900, 19), (2000, 20), (2001, 21), (1960, 20), (None, None), (None, None), (None, None)]


def test_crm_stamps(spark):
    vals = ["2025-03-04T10:15:30.000+0000", "2025-03-04T10:15:30+0000", "2025-13-04T10:15:30.000+0000",
            "", None, "2025-03-04 10:15:30.000"]
    got = [r[0] for r in one_col(spark, vals).select(parse_crm_stamp("v")).collect()]
    assert got == [dt.datetime(2025, 3, 4, 10, 15, 30), None, None, None, None, None]


def test_version_time_prefers_modified(spark):
    df = spark.createDataFrame([("2025-01-01T00:00:00.000+0000", "2025-02-01T00:00:00.000+0000"),
                                ("2025-01-01T00:00:00.000+0000", ""), ("", None)], "c string, m string")
    got = [r[0] for r in df.select(version_time("m", "c")).collect()]
    assert got == [dt.datetime(2025, 2, 1), dt.datetime(2025, 1, 1), None]


def test_batch_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 678000),)], "t timestamp_ntz")
    assert df.select(batch_label("t")).first()[0] == "20240102030405"


def test_sentinels_empty_and_bool(spark):
    df = spark.createDataFrame([("None", "True"), ("", "False"), ("none", "true"), (None, "None")],
                               "a string, b string")
    cleaned = null_sentinels(df)
    got = [tuple(r) for r in cleaned.select(empty_to_null("a"), parse_bool("b")).collect()]
    assert got == [(None, True), (None, False), ("none", None), (None, None)]


def test_strip_literal_only_touches_text(spark):
    df = spark.createDataFrame([("10.50 km", "7:30 /km", 3)], "a string, b string, n int")
    assert tuple(strip_literal_all(df, " km").first()) == ("10.50", "7:30 /km", 3)


def test_token_at(spark):
    got = [r[0] for r in one_col(spark, ["Mar 2025", "Summary", "a b c", None]).select(token_at("v", " ", 1)).collect()]
    assert got == ["2025", None, "b", None]


def test_split_list(spark):
    df = one_col(spark, [" Id, OwnerId,,\tName ,", "", None, "a,a"])
    got = [r[0] for r in df.select(split_list("v")).collect()]
    assert got == [["Id", "OwnerId", "Name"], [], None, ["a", "a"]]


def test_masking(spark):
    df = spark.createDataFrame([("a", "o1", "n", "x"), ("b", None, "", None)],
                               "Id string, OwnerId string, Name string, Other string")
    salt = "s"
    masked = mask_columns(df, "DEV", salt).collect()
    assert masked[0]["OwnerId"] == hashlib.sha256(b"so1").hexdigest()
    assert masked[0]["Name"] == "***" and masked[1]["Name"] == "***"
    assert masked[1]["OwnerId"] is None and masked[0]["Other"] == "x"
    assert mask_columns(df, "PROD", salt).collect() == df.collect()
    assert mask_columns(df, "prod", salt).first()["Name"] == "***"
    nulled = mask_columns(df, "DEV", salt, {"Other": "null"}).collect()
    assert [r["Other"] for r in nulled] == [None, None]
    with pytest.raises(ValueError):
        mask_columns(df, "DEV", salt, {"Other": "scramble"})


def test_xml_tags():
    assert xml_tag("Row ID") == "Row_ID"
    assert xml_tag("1st") == "_1st"
    with pytest.raises(ValueError):
        xml_tags(["a b", "a_b"])


def test_is_json_takes_one_whole_value(spark):
    whole = ["1", ' {"a": [1]} ', "null", '"x"', "[]"]
    broken = ["", "1,2", "1],[2", "1,0]", '{"a":1} x', '{"a":1}{"b":2}', "[1", "1}", "1,\"y\":2", None]
    rows = spark.createDataFrame([(text,) for text in whole + broken], "text string")
    assert [r[0] for r in rows.select(is_json("text")).collect()] == [True] * len(whole) + [False] * len(broken)
