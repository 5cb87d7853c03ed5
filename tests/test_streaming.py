"""Streaming jobs fed several files, one per micro-batch, with a stop and a
restart in between: the final tables equal the batch answers."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from quarry.streaming import crm_stream, device_stream, object_stream, trip_stream
from quarry.streaming.common import folder_stream
from tests.oracle import assert_same


def split_into_files(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``order`` (one folder per part)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/in/part{p:03d}")


def staged_stream(spark, folder, schema):
    return folder_stream(spark, f"{folder}/in/*", schema, max_files_per_trigger=1)


def test_trip_windows_over_batches_and_restart(spark, sf_tiny, tmp_path):
    trips = spark.read.parquet(f"{sf_tiny}/trip_records.parquet")
    split_into_files(trips, str(tmp_path), 4, ["tpep_pickup_datetime"])
    root = str(tmp_path / "job")
    # first run sees two files, the restart sees all four
    files = sorted(os.listdir(tmp_path / "in"))
    hidden = tmp_path / "held"
    hidden.mkdir()
    for f in files[2:]:
        os.rename(tmp_path / "in" / f, hidden / f)
    first = trip_stream.run_trip_windows(spark, staged_stream(spark, str(tmp_path), trips.schema), root, ended=False)
    early = {tuple(r) for r in first.collect()}
    for f in files[2:]:
        os.rename(hidden / f, tmp_path / "in" / f)
    result = trip_stream.run_trip_windows(spark, staged_stream(spark, str(tmp_path), trips.schema), root)
    assert_same(result, trip_stream.STREAM_TRIP_WINDOWS_SQL, sf_tiny)
    # What the first run emitted was final, and only the last day was left for the end.
    assert early and early < {tuple(r) for r in result.collect()}
    last = trips.agg(F.max("tpep_pickup_datetime")).first()[0]
    assert all(r.window_end > last - timedelta(days=1) for r in spark.read.parquet(f"{root}/output/open").collect())
    again = trip_stream.run_trip_windows(spark, staged_stream(spark, str(tmp_path), trips.schema), root)
    assert_same(again, trip_stream.STREAM_TRIP_WINDOWS_SQL, sf_tiny)


def test_state_counts_and_late_readings_over_batches(spark, sf_tiny, tmp_path):
    readings = spark.read.parquet(f"{sf_tiny}/device_states.parquet")
    split_into_files(readings, str(tmp_path), 5, ["ingested_at", "device_id", "seq"])
    counts = device_stream.run_state_counts(spark, staged_stream(spark, str(tmp_path), readings.schema),
                                            str(tmp_path / "a"), compact_every=2)
    assert_same(counts, device_stream.STREAM_STATE_COUNTS_SQL, sf_tiny)
    late = device_stream.run_late_readings(spark, staged_stream(spark, str(tmp_path), readings.schema),
                                           str(tmp_path / "b"))
    assert_same(late, device_stream.STREAM_DEVICE_LATE_READINGS_SQL, sf_tiny)


def test_upsert_independent_of_arrival_order(spark, sf_tiny, tmp_path):
    pages = spark.read.parquet(f"{sf_tiny}/crm_pages.parquet")
    split_into_files(pages, str(tmp_path), pages.count(), [F.col("page_id").desc()])
    current = crm_stream.run_upsert(spark, staged_stream(spark, str(tmp_path), pages.schema), str(tmp_path / "j"),
                                    compact_every=2)
    assert_same(current, crm_stream.STREAM_DELTA_UPSERT_SQL, sf_tiny)
    again = crm_stream.run_upsert(spark, staged_stream(spark, str(tmp_path), pages.schema), str(tmp_path / "j"))
    assert_same(again, crm_stream.STREAM_DELTA_UPSERT_SQL, sf_tiny)


def test_object_ingestion_exactly_once(spark, tmp_path):
    # made-up objects for the test, one truncated and one of unknown kind
    first = {"indicators/2024/a b+c%41é.json": '[{"Country Code": "X", "Year": "2001", "Value": 1.5}, {"Year": null}]',
             "people/p.json": '{"people": [{"name": "n", "tags": []}]}'}
    second = {"people/bad.json": '{"people": [{"name": ', "misc/m.json": "{}"}
    landing, archive = tmp_path / "landing", tmp_path / "archive"

    def ingest(objects):
        for key, body in objects.items():
            (landing / key).parent.mkdir(parents=True, exist_ok=True)
            (landing / key).write_text(body)
        object_stream.ingest_objects(spark, str(landing), str(archive), str(tmp_path / "ck"), str(tmp_path / "out"))

    for objects in (first, second, {}):
        ingest(objects)
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [("indicators/2024/a b+c%41é.json", "indicators", True, 2), ("misc/m.json", "other", False, 0),
                   ("people/bad.json", "people", False, 0), ("people/p.json", "people", True, 1)]
    archived = {path.name for path in archive.rglob("*.json")}
    assert archived == {"a b+c%41é.json", "p.json", "bad.json", "m.json"}
    assert not [path for path in landing.rglob("*") if path.is_file()]
