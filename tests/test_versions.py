"""Change feeds and time lookups against plain Python over random tables."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.operators import versions
from lakeload.operators.versions import table_changes, version_at

ROW = st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "a", "b"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=12))
def test_changes_turn_one_table_into_the_other(spark, before, after):
    make = lambda rows: spark.createDataFrame(rows, "k int, v string")
    changes = [tuple(r) for r in table_changes(make(before), make(after)).collect()]
    removed, added = (Counter(r[1:] for r in changes if r[0] == op) for op in ("delete", "insert"))
    assert Counter(before) - removed + added == Counter(after)
    assert removed == Counter(before) - Counter(after) and added == Counter(after) - Counter(before)


def test_many_repeats(spark, monkeypatch):
    monkeypatch.setattr(versions, "REPEATS", 7)
    before, after = spark.range(1).selectExpr("1 AS k"), spark.range(22).selectExpr("1 AS k")
    assert table_changes(before, after).groupBy("op", "k").count().collect() == [("insert", 1, 21)]


@pytest.mark.parametrize("hot_share", [1.0, 0.05])
def test_lookup_equals_brute_force(spark, hot_share):
    # Made-up versions with gaps, overlaps, ties and repeats; key "a" is hot.
    r = random.Random(8)
    day = lambda n: datetime(2026, 1, 1) + timedelta(hours=n)
    history = []
    for _ in range(60):
        start = r.randint(0, 90)
        end = r.choice([None, start, start + r.randint(1, 40)])
        history.append((r.choice("aaab"), None if r.random() < 0.05 else day(start), None if end is None else day(end), r.choice([None, "x", "y"]), r.choice([None, "p", "q"])))
    history += history[:5]
    rows = [(n % 150, r.choice(["a"] * 5 + ["b", "c", None]), None if r.random() < 0.1 else day(r.randint(-5, 140))) for n in range(200)]

    def best(key, at):
        fit = [(s, *rest) for k, s, e, *rest in history if key == k and at and s and s <= at and (e is None or at < e)]
        return max(fit, key=lambda v: (v[0], *((x is not None, x or "") for x in v[1:])), default=None)

    frame = spark.createDataFrame(rows, "id int, film string, at timestamp")
    known = spark.createDataFrame(history, "film string, effective_date timestamp, end_date timestamp, status string, lang string")
    got = version_at(frame, "at", known, "film", ["status", "lang"], hot_share=hot_share, slices=9).collect()
    found = Counter((g.id, g.film, g.at, tuple(g.version) if g.version else None) for g in got)
    assert found == Counter((i, k, at, best(k, at)) for i, k, at in rows)
