"""Keyed merges: the golden case in both modes, edge cases and properties."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.operators import merge
from quayside.operators.checks import require_unique_keys
from quayside.warehouse import LoadRejected

SCHEMA = "k int, a int, b int, c int"
TARGET = [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1), (4, 1, 1, 1), (5, 1, None, 1), (6, 1, 1, 1)]
SOURCE = [(1, 1, 1, 1), (2, 1, 1, 9), (3, 9, 9, 9), (5, 1, None, 9), (6, None, 9, 1), (7, 7, 7, 7)]

EXPECTED = {
    ("mirror", "all"): {1: (1, 1, 1), 2: (1, 1, 9), 3: (9, 9, 9), 5: (1, None, 9), 6: (None, 9, 1), 7: (7, 7, 7)},
    ("mirror", "first_diff"): {1: (1, 1, 1), 2: (1, 1, 9), 3: (9, 1, 1), 5: (1, None, 9), 6: (None, 1, 1),
                               7: (7, 7, 7)},
    ("upsert", "all"): {1: (1, 1, 1), 2: (1, 1, 9), 3: (9, 9, 9), 4: (1, 1, 1), 5: (1, None, 9), 6: (None, 9, 1),
                        7: (7, 7, 7)},
    ("upsert", "first_diff"): {1: (1, 1, 1), 2: (1, 1, 9), 3: (9, 1, 1), 4: (1, 1, 1), 5: (1, None, 9),
                               6: (None, 1, 1), 7: (7, 7, 7)},
}


def as_dict(df, key="k"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


@pytest.mark.parametrize("operation,update", sorted(EXPECTED))
def test_golden_case(spark, operation, update):
    target, source = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    if operation == "mirror":
        out = merge.mirror(target, source, ["k"], update=update)
    else:
        out = merge.upsert(target, source, ["k"], update=update)
    assert as_dict(out) == EXPECTED[(operation, update)]


def test_classify_outcomes(spark):
    target, source = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(SOURCE, SCHEMA)
    got = {r["k"]: (r["outcome"], r["first_changed"], r["changed_columns"])
           for r in merge.classify(target, source, ["k"]).collect()}
    assert got == {1: ("unchanged", None, 0), 2: ("update", "c", 1), 3: ("update", "a", 3),
                   4: ("delete", None, 0), 5: ("update", "c", 1), 6: ("update", "a", 2), 7: ("insert", None, 0)}


def test_empty_source_empties_mirror_and_keeps_upsert(spark):
    target, empty = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame([], SCHEMA)
    for update in ("all", "first_diff"):
        assert merge.mirror(target, empty, ["k"], update=update).count() == 0
        assert as_dict(merge.upsert(target, empty, ["k"], update=update)) == as_dict(target)


def test_empty_target(spark):
    source, empty = spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame([], SCHEMA)
    for update in ("all", "first_diff"):
        assert as_dict(merge.mirror(empty, source, ["k"], update=update)) == as_dict(source)
        assert as_dict(merge.upsert(empty, source, ["k"], update=update)) == as_dict(source)


def test_composite_key(spark):
    schema = "k1 int, k2 string, v int"
    target = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 3)], schema)
    source = spark.createDataFrame([(1, "a", 9), (2, "b", 4)], schema)
    rows = {(r.k1, r.k2): r.v for r in merge.upsert(target, source, ["k1", "k2"], update="first_diff").collect()}
    assert rows == {(1, "a"): 9, (1, "b"): 2, (2, "a"): 3, (2, "b"): 4}


def test_repeated_or_null_source_keys_are_rejected(spark):
    repeated = spark.createDataFrame([(1, 1, 1, 1), (1, 2, 2, 2)], SCHEMA)
    with pytest.raises(LoadRejected):
        require_unique_keys(repeated, ["k"], "t")
    null_key = spark.createDataFrame([(None, 1, 1, 1)], SCHEMA)
    with pytest.raises(LoadRejected):
        require_unique_keys(null_key, ["k"], "t")


def first_diff_passes(spark, target, source):
    """Brute force: repeat the first-difference upsert until nothing changes."""
    passes = 0
    current = target
    while True:
        nxt = spark.createDataFrame(merge.upsert(current, source, ["k"], update="first_diff").collect(), SCHEMA)
        if as_dict(nxt) == as_dict(current):
            return current, passes
        current, passes = nxt, passes + 1


values = st.one_of(st.none(), st.integers(0, 2))
rows = st.lists(st.tuples(st.integers(0, 6), values, values, values), max_size=8,
                unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target_rows=rows, source_rows=rows)
def test_merge_properties(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, SCHEMA)
    source = spark.createDataFrame(source_rows, SCHEMA)
    # a converged mirror is the source
    assert as_dict(merge.mirror(target, source, ["k"], update="all")) == as_dict(source)
    # upsert keys are the union of both sides, and "all" is idempotent
    once = merge.upsert(target, source, ["k"], update="all")
    assert set(as_dict(once)) == {r[0] for r in target_rows} | {r[0] for r in source_rows}
    twice = merge.upsert(spark.createDataFrame(once.collect(), SCHEMA), source, ["k"], update="all")
    assert as_dict(twice) == as_dict(once)
    # repeated first-difference passes reach "all" within one pass per non-key column,
    # and the closed form counts exactly the passes each row needed
    fixpoint, passes = first_diff_passes(spark, target, source)
    assert as_dict(fixpoint) == as_dict(once)
    assert passes <= 3
    counted = merge.upsert_with_passes(target, source, ["k"])
    assert max([r["passes"] for r in counted.collect()] + [0]) == passes
