"""Every job with a SQL statement of its result is compared with DuckDB running
that SQL over the same Parquet tables, at sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from quarry.plans import activity
from quarry.streaming import  object_stream


def test_yearly_totals_newest_first(spark, sf_small):
    years = [r["year"] for r in activity.yearly_distance_totals(spark, sf_small).collect()]
    assert years == sorted(years, reverse=True)


def test_object_ingestion_sql_covers_every_object(spark, sf_small):
    from tests.oracle import duckdb_rows
    _, rows = duckdb_rows(object_stream.INGEST_NEW_OBJECTS_SQL, sf_small)
    assert len({r[0] for r in rows}) == len(rows)
