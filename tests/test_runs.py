"""Run compaction against a brute-force run-length coder, with bucket spans
small enough that runs cross bucket edges."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.runs import collapse_runs, run_signature, top_per_group
from pyspark.sql import functions as F


def brute_runs(seq):
    runs = []
    for s in seq:
        if runs and runs[-1][0] == s:
            runs[-1][1] += 1
        else:
            runs.append([s, 1])
    return [(s, n) for s, n in runs]


def build(spark, devices):
    rows = []
    for dev, states in devices.items():
        for i, s in enumerate(states):
            rows.append((dev, i * 3 + 1, s))
            if i % 4 == 0:
                rows.append((dev, i * 3 + 1, s))  # a resent copy of the same reading
    return spark.createDataFrame(rows, "device_id long, seq long, state string")


symbols = st.sampled_from(["A", "B", "run", "RUN ", None])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(devices=st.dictionaries(st.integers(1, 4), st.lists(symbols, min_size=1, max_size=30), min_size=1, max_size=3),
       span=st.sampled_from([1, 2, 3, 7, 1000]))
def test_runs_match_brute_force(spark, devices, span):
    df = build(spark, devices)
    runs = collapse_runs(df, ["device_id"], "seq", "state", span=span)
    got = {}
    for r in runs.orderBy("device_id", "run_no").collect():
        got.setdefault(r["device_id"], []).append((r["state"], r["length"]))
    assert got == {d: brute_runs(s) for d, s in devices.items()}
    # run numbers are 1..n and lengths sum to the readings
    for d, states in devices.items():
        nos = [r["run_no"] for r in runs.where(F.col("device_id") == d).orderBy("run_no").collect()]
        assert nos == list(range(1, len(nos) + 1))
        assert sum(n for _, n in got[d]) == len(states)


def test_signature(spark):
    df = build(spark, {1: ["x", "x", "x", "y", "x"], 2: ["q"], 3: ["1", "1", "2"], 4: [None, None, "x"]})
    runs = collapse_runs(df, ["device_id"], "seq", "state", span=2)
    sig = {r["device_id"]: (r["runs"], r["signature"]) for r in run_signature(runs, ["device_id"], "state", chunk=2).collect()}
    assert sig == {1: (3, "3x1y1x"), 2: (1, "1q"), 3: (2, "2112"), 4: (2, "2?1x")}


def test_no_rows_no_runs(spark):
    df = spark.createDataFrame([], "device_id long, seq long, state string")
    assert collapse_runs(df, ["device_id"], "seq", "state").count() == 0


def test_top_per_group_matches_sort(spark):
    rows = [("s", i % 7, i, (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "state string, device_id long, start_seq long, length long")
    order = [F.col("length").desc(), F.col("device_id"), F.col("start_seq")]
    top = top_per_group(df, "state", order, 10, ["device_id", "start_seq"], fanout=8)
    got = [(r["length"], r["device_id"], r["start_seq"]) for r in top.orderBy("rank").collect()]
    want = sorted([(r[3], r[1], r[2]) for r in rows], key=lambda x: (-x[0], x[1], x[2]))[:10]
    assert got == want


def test_signature_separator(spark):
    df = build(spark, {1: ["x", "x", "y", "x", "x", "x"]})
    runs = collapse_runs(df, ["device_id"], "seq", "state", span=2)
    sig = run_signature(runs, ["device_id"], "state", chunk=1, sep="|").first()["signature"]
    assert sig == "2x|1y|3x"
