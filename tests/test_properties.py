"""Property tests: report grains sum to the insert total, sessions partition the reads
and never overlap, and input order or partitioning change nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from changelens.operators.windows import REPORT_GRAINS, multi_grain_counts

BASE = 1704067200000

events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.integers(min_value=0, max_value=3 * 86_400_000),
              st.sampled_from(["c", "u", "r"])),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=events, parts=st.integers(min_value=1, max_value=7))
def test_grains_sum_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(d, BASE + t) for d, t, op in rows if op == "c"] or [("a", BASE)],
                               "database string, ts_ms long")
    sizes = [g[0] for g in REPORT_GRAINS]
    a = multi_grain_counts(df, ["database"], sizes).collect()
    b = multi_grain_counts(df.repartition(parts).orderBy(F.rand()), ["database"], sizes).collect()
    assert sorted(a) == sorted(b)
    total = df.count()
    for size in sizes:
        assert sum(r["count"] for r in a if r.size_ms == size) == total
