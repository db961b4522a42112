"""SCD merges: the golden three-load case, and the one-pass merge against
merging batch by batch."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.operators import scd

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
ROWS = "id bigint, name string, seg string"
LOADS = [
    [(1, "a", "X"), (2, "b", "X"), (3, "c", None), (4, "d", "X"), (5, "e", "X"), (6, "f", None)],
    [(1, "a", "X"), (2, "b", "Y"), (3, "c", "X"), (4, "D", "X"), (6, "f", None), (7, "g", "X"), (None, "n", "X")],
    [(2, "b", "X"), (3, "c", None), (None, "n", "X")],
]
SCD1_EXPECTED = sorted(
    [(1, "a", "X"), (2, "b", "X"), (3, "c", None), (4, "D", "X"), (5, "e", "X"), (6, "f", None), (7, "g", "X"), (None, "n", "X"), (None, "n", "X")],
    key=repr,
)
SCD2_EXPECTED = sorted(
    [
        (1, "a", "X", T1, None, True),
        (2, "b", "X", T1, T2, False),
        (2, "b", "Y", T2, T3, False),
        (2, "b", "X", T3, None, True),
        (3, "c", None, T1, T2, False),
        (3, "c", "X", T2, T3, False),
        (3, "c", None, T3, None, True),
        (4, "d", "X", T1, None, True),
        (5, "e", "X", T1, None, True),
        (6, "f", None, T1, None, True),
        (7, "g", "X", T2, None, True),
        (None, "n", "X", T2, None, True),
        (None, "n", "X", T3, None, True),
    ],
    key=repr,
)
TARGET2 = ROWS + ", effective_date timestamp, end_date timestamp, is_current boolean"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_scd1_batch_by_batch(spark):
    target = spark.createDataFrame([], ROWS)
    for load in LOADS:
        target = scd.scd1_merge(target, spark.createDataFrame(load, ROWS), ["id"])
    assert _rows(target) == SCD1_EXPECTED


def test_scd1_one_pass(spark):
    batches = [(*r, i, 0) for i, load in enumerate(LOADS) for r in load]
    rows = spark.createDataFrame(batches, ROWS + ", _order long, _pos long")
    out = scd.scd1_apply_batches(spark.createDataFrame([], ROWS), rows, ["id"], ["_order", "_pos"])
    assert _rows(out) == SCD1_EXPECTED


def test_scd1_key_held_twice_gives_two_replaced_rows(spark):
    target = spark.createDataFrame([(1, "a", "X"), (1, "b", "X"), (None, "z", "X")], ROWS)
    out = scd.scd1_merge(target, spark.createDataFrame([(1, "new", "Y"), (None, "n", "Y")], ROWS), ["id"])
    assert _rows(out) == sorted([(1, "new", "Y"), (1, "new", "Y"), (None, "z", "X"), (None, "n", "Y")], key=repr)


def test_scd2_batch_by_batch(spark):
    target = spark.createDataFrame([], TARGET2)
    for load, ts in zip(LOADS, [T1, T2, T3]):
        target = scd.scd2_merge(target, spark.createDataFrame(load, ROWS), ["id"], ["seg"], ts)
    assert _rows(target) == SCD2_EXPECTED


def test_scd2_one_pass(spark):
    batches = [(*r, ts) for load, ts in zip(LOADS, [T1, T2, T3]) for r in load]
    rows = spark.createDataFrame(batches, ROWS + ", _stamp timestamp")
    out = scd.merge_batches(spark.createDataFrame([], TARGET2), rows, ["id"], ["seg"], "_stamp")
    assert _rows(out) == SCD2_EXPECTED


def test_expire_then_insert_equals_merge(spark):
    target = spark.createDataFrame([], TARGET2)
    target = scd.scd2_merge(target, spark.createDataFrame(LOADS[0], ROWS), ["id"], ["seg"], T1)
    batch = spark.createDataFrame(LOADS[1], ROWS)
    expired = scd.scd2_expire(target, batch, ["id"], ["seg"], T2)
    assert expired.count() == target.count()
    closed = expired.where(~F.col("is_current")).select("id").collect()
    assert sorted(r.id for r in closed) == [2, 3]
    two_step = scd.scd2_insert(expired, batch, ["id"], T2)
    one_step = scd.scd2_merge(target, batch, ["id"], ["seg"], T2)
    assert _rows(two_step) == _rows(one_step)


def test_detect_changes_ignores_untracked(spark):
    target = scd.scd2_merge(spark.createDataFrame([], TARGET2), spark.createDataFrame(LOADS[0], ROWS), ["id"], ["seg"], T1)
    changed = scd.detect_changes(target, spark.createDataFrame(LOADS[1], ROWS), ["id"], ["seg"])
    assert sorted(r.id for r in changed.collect()) == [2, 3]


def test_as_of_and_current(spark):
    target = spark.createDataFrame(SCD2_EXPECTED, TARGET2)
    at = scd.as_of(target, datetime(2024, 2, 15))
    assert sorted((r.id, r.seg) for r in at.collect() if r.id == 2) == [(2, "Y")]
    assert scd.current_rows(target).count() == 9


# Dirty starting histories included: a key with two current rows.
row = st.tuples(st.sampled_from([1, 2, 3, None]), st.sampled_from(["a", "b"]), st.sampled_from(["X", "Y", None]))


def _unique_keys(batch):
    seen, out = set(), []
    for r in batch:
        if r[0] is not None and r[0] in seen:
            continue
        if r[0] is not None:
            seen.add(r[0])
        out.append(r)
    return out


@settings(max_examples=12, deadline=None)
@given(
    start=st.lists(row, max_size=4),
    loads=st.lists(st.lists(row, max_size=5), min_size=1, max_size=3),
)
def test_one_pass_equals_sequential(spark, start, loads):
    t0 = datetime(2023, 1, 1)
    initial = spark.createDataFrame([(*r, t0, None, True) for r in start], TARGET2)
    stamps = [datetime(2024, 1, i + 1) for i in range(len(loads))]
    loads = [_unique_keys(b) for b in loads]
    seq = initial
    for load, ts in zip(loads, stamps):
        seq = scd.scd2_merge(seq, spark.createDataFrame(load, ROWS), ["id"], ["seg"], ts)
    rows = spark.createDataFrame([(*r, ts) for load, ts in zip(loads, stamps) for r in load], ROWS + ", _stamp timestamp")
    one = scd.merge_batches(initial, rows, ["id"], ["seg"], "_stamp")
    assert _rows(one) == _rows(seq)


@settings(max_examples=10, deadline=None)
@given(
    start=st.lists(row, max_size=4),
    loads=st.lists(st.lists(row, max_size=5), min_size=1, max_size=3),
)
def test_type1_one_pass_equals_sequential(spark, start, loads):
    loads = [_unique_keys(b) for b in loads]
    seq = spark.createDataFrame(start, ROWS)
    for load in loads:
        seq = scd.scd1_merge(seq, spark.createDataFrame(load, ROWS), ["id"])
    rows = spark.createDataFrame(
        [(*r, i, j) for i, load in enumerate(loads) for j, r in enumerate(load)], ROWS + ", _order long, _pos long"
    )
    one = scd.scd1_apply_batches(spark.createDataFrame(start, ROWS), rows, ["id"], ["_order", "_pos"])
    assert _rows(one) == _rows(seq)


def _classify(state, load):
    """Brute-force change classes of one file against the target before it."""
    out = []
    for r in load:
        cur = [c for c in state if c[0] == r[0] and c[5]]
        if r[0] is None:
            out.append("null")
        elif not cur:
            out.append("new")
        elif any(c[2] != r[2] for c in cur):
            out.append("changed")
        else:
            out.append("unchanged")
    return out


@settings(max_examples=10, deadline=None)
@given(
    start=st.lists(row, max_size=4),
    loads=st.lists(st.lists(row, max_size=5), min_size=1, max_size=3),
)
def test_change_counts_equal_file_by_file(spark, start, loads):
    from lakeload.plans.tables import change_counts

    t0 = datetime(2023, 1, 1)
    loads = [_unique_keys(b) for b in loads]
    stamps = [datetime(2024, 1, i + 1) for i in range(len(loads))]
    state_df = spark.createDataFrame([(*r, t0, None, True) for r in start], TARGET2)
    want = {}
    for i, (load, ts) in enumerate(zip(loads, stamps)):
        state = [tuple(x) for x in state_df.collect()]
        kinds = _classify(state, load)
        want[f"f{i}"] = tuple(kinds.count(k) for k in ("new", "changed", "unchanged", "null"))
        state_df = scd.scd2_merge(state_df, spark.createDataFrame(load, ROWS), ["id"], ["seg"], ts)
    rows = spark.createDataFrame(
        [(f"f{i}", *r, ts) for i, (load, ts) in enumerate(zip(loads, stamps)) for r in load],
        "path string, " + ROWS + ", _stamp timestamp",
    )
    initial = spark.createDataFrame([(*r, t0, None, True) for r in start], TARGET2)
    files = spark.createDataFrame([(p,) for p in want], "path string")
    got = {r.path: (r.new_keys, r.changed, r.unchanged, r.null_keys) for r in change_counts(initial, rows, ["id"], ["seg"], files).collect()}
    assert got == want
