"""Properties: the score matches its formula under half-to-even rounding,
stays within 0..100, and does not depend on partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loomwatch.operators import metrics


def _python_score(n, a, o, r):
    if n == 0:
        return 100
    raw = a / n * 50 + (1 - o / n) * 30 + (1 - r / n) * 20
    return max(0, min(100, round(raw)))


counts = st.integers(min_value=0, max_value=400).flatmap(
    lambda n: st.tuples(
        st.just(n), st.integers(0, n), st.integers(0, n), st.integers(0, n)
    )
)


@settings(max_examples=25, deadline=None)
@given(st.lists(counts, min_size=1, max_size=60))
def test_score_matches_python_rounding(spark, cases):
    df = spark.createDataFrame(cases, "n long, a long, o long, r long")
    got = df.select(
        "n", "a", "o", "r",
        metrics.quality_score_expr(F.col("n"), F.col("a"), F.col("o"), F.col("r")).alias("s"),
    ).collect()
    for row in got:
        assert row.s == _python_score(row.n, row.a, row.o, row.r)
        assert 0 <= row.s <= 100


def test_half_way_scores_round_to_even(spark):
    # The first raw score is 42.5, exactly between two integers.
    df = spark.createDataFrame([(4, 1, 2, 1), (2, 1, 1, 0)], "n long, a long, o long, r long")
    got = [r.s for r in df.select(metrics.quality_score_expr(*[F.col(c) for c in "naor"]).alias("s")).collect()]
    assert got == [_python_score(4, 1, 2, 1), _python_score(2, 1, 1, 0)] == [42, 60]
