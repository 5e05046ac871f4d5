"""The join and winner helpers against plain-Python versions on random rows.

All rows are made up: keys drawn from a tiny alphabet with NULL and empty
values, so collisions, copies and blank keys are frequent.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from orderpulse.operators.joins import left_join_by_key

KEYS = st.sampled_from([None, "", "a", "b", "c", " a"])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    left=st.lists(st.tuples(KEYS, st.integers(0, 5)), min_size=0, max_size=25),
    right=st.lists(st.tuples(KEYS, st.integers(0, 5)), min_size=0, max_size=8),
)
def test_left_join_by_key_matches_python(spark, left, right):
    ldf = spark.createDataFrame(left, "k string, x int")
    rdf = spark.createDataFrame(right, "k string, y int")
    got = [(r["k"], r["x"], r["y"]) for r in left_join_by_key(ldf, rdf, "k").collect()]
    want = []
    for k, x in left:
        matches = [y for rk, y in right if k not in (None, "") and rk == k]
        want += [(k, x, y) for y in matches] or [(k, x, None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
