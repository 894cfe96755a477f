"""Hard negatives against a brute-force search over small vectors with many ties."""

import random

import pytest

from trendlake.llm import hard_negatives

SCHEMA = "id long, label int, vector array<double>, score string"


def mined(rows, is_anchor, positives, negatives, percent):
    usable = [(i, l, v) for i, l, v, _ in rows if i is not None and l is not None and v and all(x is not None and abs(x) < 1e300 for x in v)]
    found = set()
    for a, label, vector in usable:
        if not is_anchor(a):
            continue
        others = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in usable if i != a)
        for p, positive, _ in [o for o in others if o[2] == label][:positives]:
            near = [o for o in others if o[2] != label and percent * -p <= 100 * -o[0] <= 100 * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    made = [(i, draw.randrange(4), [float(draw.randrange(-3, 6)) for _ in range(5)], "x") for i in range(600)]
    made += [(i, 1, [2.0] * 5, "x") for i in range(600, 900)]  # one vector that a third of all rows hold
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [nan] * 5, [inf] * 5, [0.0] * 5]
    return made + [(1000 + 20 * i, 2, v, "x") for i, v in enumerate(odd)] + [(None, 1, [1.0] * 5, "x"), (2000, None, [1.0] * 5, "x")]


@pytest.mark.parametrize("slice_rows, positives, negatives, percent", [(50_000, 5, 5, 80), (10, 3, 2, 50)])
def test_every_window(spark, rows, slice_rows, positives, negatives, percent):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(vectors, vectors.where("id % 20 = 0"), positives, negatives, percent, slice_rows)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == mined(rows, lambda i: i % 20 == 0, positives, negatives, percent)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 2.0], "x")], SCHEMA)
    assert hard_negatives.hard_negatives(alone, alone).count() == 0
    assert hard_negatives.hard_negatives(alone, empty).count() == 0
