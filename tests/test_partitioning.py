"""Results do not depend on how the input or the shuffles are partitioned."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.runs import collapse_runs
from quarry.plans import crm
from tests.oracle import spark_rows, sort_key


def canonical(df):
    return sorted(spark_rows(df), key=sort_key)


@pytest.mark.parametrize("shuffle_partitions", ["1", "13"])
def test_jobs_stable_under_partitioning(spark, odd_dir, shuffle_partitions):
    readings = spark.read.parquet(f"{odd_dir}/device_states.parquet")
    archive = spark.read.parquet(f"{odd_dir}/crm_archive.parquet")
    baseline = (canonical(collapse_runs(readings, ["device_id"], "seq", "state", span=50)),
                canonical(crm.current_versions(archive)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    try:
        shuffled = (canonical(collapse_runs(readings.repartition(7, F.rand(1)), ["device_id"], "seq", "state", span=50)),
                    canonical(crm.current_versions(archive.repartition(5, F.rand(2)))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert shuffled == baseline
