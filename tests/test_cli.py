"""The command-line runner."""

import pytest

from quarry.__main__ import main, resolve


def test_runs_a_job_and_writes(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "totals")
    main(["plans.activity.yearly_distance_totals", sf_tiny, "--out", out])
    assert [r["year"] for r in spark.read.parquet(out).orderBy("year").collect()] == ["2024", "2025", "2026"]


def test_passes_parameters(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "changed")
    main(["plans.crm.changed_since_mark", sf_tiny, "--out", out, "--param", "mark=2030-01-01 00:00:00"])
    assert spark.read.parquet(out).count() == 0


def test_rejects_paths_outside_jobs():
    with pytest.raises(SystemExit):
        resolve("session.build_session")


def test_resolves_streaming_jobs():
    from quarry.streaming.trip_stream import stream_trip_windows
    assert resolve("streaming.trip_stream.stream_trip_windows") is stream_trip_windows


def test_numeric_parameters(spark, sf_tiny, tmp_path):
    from quarry.__main__ import parameter
    assert parameter("5") == 5 and parameter("0.01") == 0.01 and parameter("2025-06-01 00:00:00") == "2025-06-01 00:00:00"
    out = str(tmp_path / "preview")
    main(["plans.trips.ordered_preview", sf_tiny, "--out", out, "--param", "n=5"])
    assert spark.read.parquet(out).count() == 5
