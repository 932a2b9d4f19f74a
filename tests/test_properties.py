"""Property tests on generated attribute objects and scores."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratecast.functions import columns as C

LEAVES = st.one_of(
    st.sampled_from(["True", "False", "None", "true", "TRUE", " True", "quiet", "loud",
                     "very_loud", "casual", "formal", "dressy", "{'a': True}", '{"a":"True"}']),
    st.booleans(), st.none(), st.integers(-5, 5), st.floats(allow_nan=False, allow_infinity=False),
)
KEYS = st.sampled_from(["NoiseLevel", "RestaurantsAttire", "RestaurantsPriceRange2", "HasTV",
                        "Parking", "Ambience", "a", "b", "c"])
VALUES = st.recursive(
    LEAVES,
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(KEYS, inner, max_size=4)),
    max_leaves=12,
)
OBJECTS = st.dictionaries(KEYS, VALUES, max_size=6)


def true_count(value) -> int:
    """Plain recursive count of string "True" values through nested objects."""
    if not isinstance(value, dict):
        return 0
    return sum(1 if v == "True" and isinstance(v, str) else true_count(v)
               for v in value.values())


SLOW = settings(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(OBJECTS, min_size=1, max_size=20))
def test_true_count_matches_recursion(spark, objects):
    rows = [(k, json.dumps(o)) for k, o in enumerate(objects)]
    df = spark.createDataFrame(rows, "k int, t string")
    a = C.parse_attributes("t")
    got = dict(df.select("k", C.true_attribute_count(a).alias("n"),
                         C.attribute_count(a).alias("m")).rdd.map(lambda r: (r[0], (r[1], r[2]))).collect())
    for k, o in enumerate(objects):
        assert got[k] == (true_count(o), len(o)), o


@SLOW
@given(st.lists(OBJECTS, min_size=1, max_size=20))
def test_one_hot_groups_sum_to_at_most_one(spark, objects):
    df = spark.createDataFrame([(json.dumps(o),) for o in objects], "t string")
    a = C.parse_attributes("t")
    for r in df.select(*C.one_hot(a, C.NOISE_KEY, C.NOISE_LEVELS),
                       *C.one_hot(a, C.ATTIRE_KEY, C.ATTIRE_LEVELS),
                       C.attire_ordinal(a).alias("o")).collect():
        assert r.is_quiet + r.is_average + r.is_loud + r.is_very_loud <= 1
        assert r.is_casual + r.is_dressy + r.is_formal <= 1
        assert r.o == r.is_casual + 2 * r.is_dressy + 3 * r.is_formal
