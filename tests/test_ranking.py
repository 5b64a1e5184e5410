"""Bucketed exact ranks equal a brute-force competition rank."""

import random

import pytest

from barforge.operators.ranking import rank_by


def brute_rank(values, descending):
    present = [v for v in values if v is not None]
    out = []
    for v in values:
        if v is None:
            out.append(None)
        else:
            better = sum(1 for w in present if (w > v if descending else w < v))
            out.append(better + 1)
    return out


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("buckets", [2, 4, 256])
def test_rank_equals_brute_force(spark, descending, buckets):
    rng = random.Random(11)
    values = [float(rng.randint(-20, 20)) for _ in range(500)]   # many ties
    values += [rng.uniform(-1e6, 1e6) for _ in range(300)] + [None] * 7 + [0.0] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_by(df, "v", "r", descending=descending, buckets=buckets).collect()}
    assert [got[i] for i in range(len(values))] == brute_rank(values, descending)


def test_all_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert [r["r"] for r in rank_by(df, "v", "r").collect()] == [None, None]
    empty = spark.createDataFrame([], "id long, v double")
    assert rank_by(empty, "v", "r").count() == 0
