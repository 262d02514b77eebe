import pytest
from pyspark.sql import functions as F

from parley.llm.mixing import NONE, REST, mix_sources, tempered_weights, timetable


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 2}, {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1, "e": 0}, {str(i): i + 1 for i in range(30)}])
def test_no_source_is_a_block_away_from_its_share(weights):
    slots = timetable(weights)
    length = sum(map(len, slots.values()))
    assert sorted(t for at in slots.values() for t in at) == list(range(length))
    for source, at in slots.items():
        assert len(at) / length == pytest.approx(weights[source] / sum(weights.values()), abs=0.002)
        placed = 0
        for t in range(length):
            placed += t in at
            assert abs(placed - (t + 1) * len(at) / length) < 1


def test_shares_stay_exact_over_a_long_run():
    weights = {"large": 1 / 3, "rare": 0.0003, **{str(i): (2 / 3 - 0.0003) / 19 for i in range(19)}}
    slots = timetable(weights, {s: round(40_000 * w) for s, w in weights.items()})
    assert sorted(t for at in slots.values() for t in at) == list(range(sum(map(len, slots.values()))))
    for source, at in slots.items():
        for placed, slot in enumerate(at):
            if slot < 39_000:  # before any source ends
                assert abs(placed - slot * weights[source]) < 1 and abs(placed + 1 - (slot + 1) * weights[source]) < 1


def test_sources_that_end_leave_their_slots_to_the_others():
    slots = timetable({"a": 2, "b": 1, "c": 1}, {"a": 10, "b": 500, "c": 300})
    assert sorted(t for at in slots.values() for t in at) == list(range(810))
    assert max(slots["a"]) <= 20
    assert all(abs(sum(t < end for t in slots["b"]) - (end - 10) / 2) < 1 for end in range(20, 610))


def test_rows_stay_whole_and_follow_the_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 3 else "small") for i in range(6000)] + [(None, None, None), (7, "again", "big"), (7, "again", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("mix_slot", F.lit("old"))
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5, REST: 0.001}, block_bytes=2000).collect()
    assert len(mixed) == len(rows) and [r.mix_slot for r in mixed] == sorted(r.mix_slot for r in mixed)
    first = [r.source for r in mixed[:3000]]
    assert abs(first.count("small") - 1500) < 60
    assert mix_sources(docs.limit(0), {"a": 1}).count() == 0
    with pytest.raises(ValueError):
        timetable({"a": 0})


def test_null_and_unlisted_sources_keep_their_own_shares(spark):
    sizes = {"big": 6400, None: 3600, "mid": 1600, "low": 400, **{f"site{i}": 4 for i in range(300)}}
    rows = [(s, "x" * 99) for s, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    weights = tempered_weights(docs, most=1)
    root = lambda n: (99 * n) ** 0.5
    assert weights == pytest.approx({"big": root(6400), NONE: root(3600), REST: root(1600) + root(400) + 300 * root(4)})
    first = [r.source for r in mix_sources(docs, weights, block_bytes=2000).limit(1480).collect()]
    total = sum(n ** 0.5 for n in sizes.values())
    for source in ("big", None, "mid", "low"):
        assert abs(first.count(source) - 1480 * sizes[source] ** 0.5 / total) < 25


def test_rows_without_a_key_are_spread_by_source(spark):
    rows = [(None, s, f"text {i} " + "x" * 90) for s in ("a", "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, {"a": 1, "b": 1}, block_bytes=2000).collect()
    assert len(mixed) == 2000 and len({r.mix_slot for r in mixed}) > 80
    assert abs([r.source for r in mixed[:500]].count("a") - 250) < 45
