"""Approximate and sampling jobs checked against exact answers."""

import math

import duckdb
from pyspark.sql import functions as F

from quarry.plans import crm, devices


def exact(sql, data_dir, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con.execute(sql).fetchall()


def test_distinct_ids_per_owner(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        want = {o: (n, rows) for o, n, rows in exact(
            "SELECT OwnerId, count(DISTINCT Id), count(*) FROM crm_archive GROUP BY 1", d, "crm_archive")}
        got = {r["OwnerId"]: (r["approx_records"], r["rows"]) for r in crm.approx_distinct_records_per_owner(spark, d).collect()}
        assert got.keys() == want.keys()
        for owner, (n, rows) in want.items():
            est, got_rows = got[owner]
            assert got_rows == rows
            if n <= 100:
                assert est == n
            else:
                assert abs(est - n) <= max(0.05 * n, 5)


def test_top_devices(spark, sf_small):
    counts = exact("SELECT device_id, count(*) c FROM device_states GROUP BY 1 ORDER BY c DESC", sf_small, "device_states")
    got = devices.approx_top_devices(spark, sf_small).collect()
    exact_counts = dict(counts)
    assert got[0]["device_id"] == counts[0][0]
    for r in got:
        assert abs(r["approx_readings"] - exact_counts[r["device_id"]]) <= 0.01 * exact_counts[r["device_id"]]
    eleventh = counts[10][1] if len(counts) > 10 else 0
    listed = {r["device_id"] for r in got}
    assert all(d in listed for d, c in counts if c > eleventh * 1.02)
