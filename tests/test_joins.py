"""The skew-aware join returns exactly the plain join's rows."""

from collections import Counter

import pytest

from parley.operators.joins import heavy_keys, skew_join


@pytest.fixture(scope="module")
def sides(spark):
    # One key holds most rows of the large side; NULL keys and keys missing
    # from the small side are included.
    big_rows = [(1, i) for i in range(300)] + [(k, k * 10) for k in range(2, 40)] + [(None, 7), (99, 1)]
    small_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "n"), (50, "e")] + [(k, "z") for k in range(4, 30)]
    big = spark.createDataFrame(big_rows, "k long, v long")
    small = spark.createDataFrame(small_rows, "k long, s string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [1000, 10])
def test_same_rows_as_plain_join(sides, how, broadcast_rows):
    big, small = sides
    got = skew_join(big, small, "k", how, max_broadcast_rows=broadcast_rows)
    want = big.join(small, "k", how)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_heavy_keys(sides):
    big, _ = sides
    assert [r["k"] for r in heavy_keys(big, "k", 50).collect()] == [1]
