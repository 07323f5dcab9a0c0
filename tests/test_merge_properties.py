"""Upsert against a dictionary model on random rows, NULL keys included."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierflow.operators.merge import duplicate_matches, merge_rows

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
values = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, values), max_size=8)


def model(target, updates):
    """Every update row, plus target rows whose key no update row has (NULL never matches)."""
    update_keys = {k for k, _ in updates if k is not None}
    return Counter(updates) + Counter(r for r in target if r[0] is None or r[0] not in update_keys)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=rows, updates=rows)
def test_merge_matches_model(spark, target, updates):
    schema = "id bigint, v string"
    t = spark.createDataFrame(target, schema)
    u = spark.createDataFrame(updates, schema)
    got = Counter(tuple(r) for r in merge_rows(t, u, ["id"]).collect())
    assert got == model(target, updates)
    update_counts = Counter(k for k, _ in updates if k is not None)
    expected_dups = {k for k, n in update_counts.items() if n > 1 and any(tk == k for tk, _ in target)}
    assert {r["id"] for r in duplicate_matches(t, u, ["id"]).collect()} == expected_dups
