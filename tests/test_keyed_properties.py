"""Keyed merges against a brute-force statement of the rule.

The rows are generated; they are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelake.operators import keyed as K

SCHEMA = "deal_id bigint, revision int, val string, note string"
ROW = st.tuples(st.integers(0, 5), st.none() | st.integers(0, 3), st.none() | st.sampled_from(["a", "b", "c"]),
                st.none() | st.sampled_from(["x", "y"]))


def rank(row, incoming):
    """Sort key: NULL revision above every number, then the revision, then an
    incoming row, then the remaining columns with NULL lowest."""
    _, rev, val, note = row
    nulls_low = tuple((v is not None, v or "") for v in (val, note))
    return (rev is None, rev if rev is not None else -1, incoming, nulls_low)


def brute_merge(target, incoming):
    best = {}
    for rows, inc in ((target, False), (incoming, True)):
        for r in rows:
            k = rank(r, inc)
            if r[0] not in best or k > best[r[0]][0]:
                best[r[0]] = (k, r, inc)
    return best


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=15), st.lists(ROW, max_size=15))
def test_merge_and_outcomes_match_brute_force(spark, target, incoming):
    t = spark.createDataFrame(target, SCHEMA)
    i = spark.createDataFrame(incoming, SCHEMA)
    best = brute_merge(target, incoming)
    got = Counter(tuple(r) for r in K.merge_newest(t, i, ["deal_id"], "revision").collect())
    assert got == Counter(r for _, r, _ in best.values())

    t_keys = Counter(r[0] for r in target)
    i_keys = {r[0] for r in incoming}
    expected = {
        "inserted": sum(1 for k in i_keys if k not in t_keys),
        "replaced": sum(1 for k in i_keys if k in t_keys and best[k][2]),
        "kept": sum(1 for k in i_keys if k in t_keys and not best[k][2]),
        "collapsed": sum(n - 1 for k, n in t_keys.items() if k not in i_keys),
    }
    outcomes = {r.outcome: r.n for r in K.upsert_outcomes(t, i, ["deal_id"], "revision").collect()}
    assert outcomes == expected
