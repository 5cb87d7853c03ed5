"""Plan shape: pruned scans, no Python in column expressions, no nested-loop
or cartesian joins, and keyed windows that are not single-partition."""

from quarry.plans import crm, devices, sheets, staging


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_reads_only_needed_columns(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        p = plan(staging.cleanse_risk_staging(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    fields = read_schema.split("ReadSchema: struct<")[1].rstrip(">").split(",")
    assert len(fields) == 11
    assert "Python" not in p


def test_sync_joins_are_equi_joins(spark, sf_small):
    for df in (sheets.match_first_sheet_row(spark, sf_small), sheets.apply_sheet_updates(spark, sf_small),
               crm.late_change_audit(spark, sf_small)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_runs_windows_are_keyed(spark, sf_small):
    df = devices.collapse_state_runs(spark, sf_small)
    df._jdf.queryExecution().executedPlan()
    p = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in p
    for line in p.splitlines():
        if "Window [" in line and "device_id" not in line:
            raise AssertionError("window without the device key: " + line)


def test_readings_are_shuffled_once_and_not_joined(spark, sf_tiny):
    p = plan(devices.device_monthly_state_time(spark, sf_tiny))
    # First times by day, those by device, the readings with them, and the sums.
    assert p.count("Exchange hashpartitioning") == 4 and "Join" not in p


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
# Jobs that run Python on purpose: request delivery happens before the result is returned.
DELIVERING = {"deliver_requests", "export_import_requests", "sync_sheet_by_key"}
