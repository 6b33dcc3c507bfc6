"""Distributed ranking: positions equal a plain sort's ranks, whatever the data and partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vocalis.operators.ranking import positions

ROWS = st.lists(
    st.tuples(st.sampled_from(["train", "val", "test"]), st.integers(-5, 5), st.text("ab", max_size=3)),
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(1, 6))
def test_positions_equal_sorted_ranks(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, k int, s string").repartition(partitions)
    got = {(r.g, r.k, r.s): r.position for r in positions(df, "g", ["k", "s"], partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))):
            want[r] = i
    assert got == want
