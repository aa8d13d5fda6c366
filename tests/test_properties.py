"""Property tests: global positions and zips against plain Python sorting."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tableflow.operators.ordering import global_index, zip_by_position

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_global_index_is_a_permutation_in_order(spark, rows, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k string, v int")
    got = global_index(df, ["k", "v", "id"], "pos", partitions=parts).collect()
    by_pos = [r.id for r in sorted(got, key=lambda r: r.pos)]
    # Spark sorts nulls first in ascending order.
    key = lambda t: (t[1] is not None, t[1] or "", t[2] is not None, t[2] or 0, t[0])
    assert by_pos == [t[0] for t in sorted(data, key=key)]
    assert sorted(r.pos for r in got) == list(range(1, len(data) + 1))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-100, 100), min_size=1, max_size=40, unique=True))
def test_zip_pairs_ith_smallest_with_ith_largest(spark, values):
    left = spark.createDataFrame([(v,) for v in values], "a int")
    right = spark.createDataFrame([(v,) for v in values], "b int")
    from pyspark.sql import functions as F

    z = zip_by_position(left, right, ["a"], [F.col("b").desc()], ["a"], ["b"]).collect()
    pairs = sorted((r.position, r.a, r.b) for r in z)
    asc, desc = sorted(values), sorted(values, reverse=True)
    assert pairs == [(i + 1, asc[i], desc[i]) for i in range(len(values))]
