"""The history of made-up records reads back every load, and holds one row for each unbroken run."""

import random

import pytest

from kgloom.operators.history import add_load, merge_load, records_at

STATE = ["name", "kind"]
SCHEMA = "id string, name string, kind string"


def plain_history(loads):
    rows, last = [], {}
    for n, load in enumerate(loads, 1):
        for i in sorted(last.keys() | load.keys()):
            if i in last and last[i][0] != load.get(i, "gone"):
                state, start = last.pop(i)
                rows.append((i, *state, start, n))
            if i in load and i not in last:
                last[i] = (load[i], n)
    return rows + [(i, *state, start, None) for i, (state, start) in last.items()]


def test_every_load_can_be_read_back(spark, scratch):
    rng = random.Random(3)
    loads = [{f"d{i}": (rng.choice(["a", None]), rng.choice(["x", None])) for i in range(12) if rng.random() < 0.7} for _ in range(4)]
    loads.insert(2, {})
    for n, load in enumerate(loads, 1):
        records = spark.createDataFrame([(i, *s) for i, s in load.items()], SCHEMA)
        history = add_load(spark, f"{scratch}/history", records, "id", STATE, n)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(plain_history(loads), key=repr)
    for n, load in enumerate(loads, 1):
        assert {r["id"]: (r["name"], r["kind"]) for r in records_at(history, n).collect()} == load
    with pytest.raises(ValueError, match="not newer"):
        merge_load(history, records, "id", STATE, 5)
