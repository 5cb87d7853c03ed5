"""Consecutive ordinals against Python's own sort."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.ordinal import with_ordinal


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["S1", "S2"]),
                               st.integers(1, 10_000)), min_size=0, max_size=60, unique=True))
def test_ordinals_follow_the_total_order(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, sheet_name string, row_num long")
    got = sorted((r["ordinal"], r["source_file"], r["sheet_name"], r["row_num"])
                 for r in with_ordinal(df, ["source_file", "sheet_name"], ["row_num"]).collect())
    assert got == [(i + 1, *r) for i, r in enumerate(sorted(rows))]
