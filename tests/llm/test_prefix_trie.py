import hashlib
import random
from collections import defaultdict

import pytest

from parley.llm.prefix_trie import build_trie, digest_numbers


def plain_trie(conversations):
    """The nodes, from lists of turns: (smallest member, depth) -> the other figures."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = {}
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in under if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        above = members[node[:-1]][0] if node else None
        found[convs[0], len(node)] = (above, len(convs), len(children), len(leaves), saved)
    return found


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_a_plain_one(spark, block):
    # Conversations made up for the test, many with common beginnings.
    pick = random.Random(block)
    conversations = {}
    for conv_id in pick.sample(range(1000), 60):
        start = conversations[pick.choice(list(conversations))] if conversations and pick.random() < 0.8 else []
        more = [(pick.choice(["user", "assistant"]), pick.choice(["a", "bc", "", "déf"])) for _ in range(pick.randrange(8))]
        conversations[conv_id] = start[: pick.randrange(10)] + more
    rows = [(c, i, *turn, 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = build_trie(turns, everyone, block)
    found = {(r.conv_id, r.depth): tuple(r)[4:] for r in trie.nodes.collect()}
    assert found == plain_trie(conversations)
    ends = {r.conv_id: r.node for r in trie.ends.collect()}
    assert len(ends) == len(conversations)
    assert len(set(ends.values())) == len(set(map(tuple, conversations.values())))


def test_nulls_empty_and_turnless(spark):
    columns = "conv_id long, turn long, role string, text string"
    # Turns made up for the test.
    rows = [(1, None, None, None), (1, 1, "user", "Hi"), (2, 0, "", ""), (None, 0, "user", "lost")]
    trie = build_trie(spark.createDataFrame(rows, columns))
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in trie.nodes.collect()) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1)]
    nothing = spark.createDataFrame([], columns)
    assert build_trie(nothing).nodes.count() == 0
    only_ids = build_trie(nothing, spark.createDataFrame([(7,), (5,), (5,)], "conv_id long"))
    assert [tuple(r)[2:] for r in only_ids.nodes.collect()] == [(5, 0, None, 2, 0, 1, 0)]
    assert only_ids.ends.count() == 2


def test_numbers_of_large_keys_are_digested_in_order(spark):
    rows = spark.range(3000).selectExpr("cast(cast(if(id % 3 = 0, id, 1) as string) as binary) AS node", "id * 7 % 3001 AS conv_id")
    found = {bytes(r.node): r.digest for r in digest_numbers(rows, "node", "conv_id", "digest", chunk=50).collect()}
    want = defaultdict(list)
    for r in rows.collect():
        want[bytes(r.node)].append(r.conv_id)
    assert found == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in want.items()}
