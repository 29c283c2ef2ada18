"""Late rows counted in blocks, against a comparison of all pairs (times made up here)."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from touchline.operators.overtaking import count_overtakers, overtakers


def test_weights_and_ties():
    x, y, n = np.array([1, 1, 2, 3, 3]), np.array([5, 4, 5, 1, 4]), np.array([1, 2, 4, 8, 16])
    assert overtakers(x, y, n).tolist() == [24, 8, 24, 0, 0]
    assert overtakers(x[:0], y[:0], n[:0]).tolist() == []


@pytest.mark.parametrize("block", [7, 1000])
def test_counts_equal_all_pairs(spark, block):
    rng, start = random.Random(5), datetime(2024, 3, 30)
    # Few distinct times, so that many rows tie by either column or both.
    rows = [
        (i, "hot" if i < 80 else "cold", start + timedelta(hours=rng.randrange(25)), start + timedelta(hours=rng.randrange(25)))
        for i in range(95)
    ]
    frame = spark.createDataFrame(rows, "id_ bigint, feed string, fetched timestamp_ntz, landed timestamp_ntz")
    found = count_overtakers(frame, ["feed"], "id_", "fetched", "landed", "newer", block)
    expected = {i: sum(g == feed and f2 > f and l2 < l for _, g, f2, l2 in rows) for i, feed, f, l in rows}
    assert {r.id_: r.newer for r in found.collect()} == {i: n for i, n in expected.items() if n}
