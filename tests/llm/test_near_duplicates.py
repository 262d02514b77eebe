import os
import random
import re
from collections import defaultdict

import pytest

from parley.llm.near_duplicates import COMMON, OMITTED, group_near_duplicates, post
from tests.llm.conftest import ODD_TEXTS


def plain_groups(rows, percent, width=3):
    """Set sizes and components from comparing all texts that share a shingle."""
    sets, at = {}, defaultdict(list)
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
        for s in sets[key]:
            at[s].append(key)
    group = {key: key for key in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sorted(sets):
        for b in {b for s in sets[a] for b in at[s] if b > a}:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {key: (len(sets[key]), root(key)) for key in sets}


def check(spark, rows, percent=85, words=3):
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, n string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, percent, words=words).collect()}
    assert found == plain_groups(rows, percent, words)
    return found


def test_a_large_group_of_edited_copies_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    shared, first = [word() for _ in range(80)], [word() for _ in range(200)]
    texts = list(ODD_TEXTS)
    for _ in range(300):  # each copy changes up to six words, so not all pairs are similar
        copy = list(first)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(200)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(shared + [word() for _ in range(rng.randrange(5, 90))]) for _ in range(200)]
    rng.shuffle(texts)
    found = check(spark, list(enumerate(texts)))
    assert len({c for _, c in found.values()}) > 50


def test_tables_and_empty_input(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])
    check(spark, [tuple(r) for r in docs.collect()], percent=80, words=5)
    assert group_near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_near_duplicates(docs, percent=50)


def test_rows_without_a_key_join_their_group(spark):
    copy = "one two three four five"
    rows = [(None, copy), (7, copy), (5, copy), (None, "other words stand here alone"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in group_near_duplicates(docs).collect())
    assert found == [(0, 0, True), (0, 5, False), (5, 5, True), (7, 5, False), (9, 9, True)]


def test_common_pairs_are_counted_over_all_texts(spark):
    # pair p is shared by the first COMMON + p texts, pair 100 + i / 2 by two of them
    many = COMMON + 6
    rows = [(i, 9, [p for p in range(1, 7) if i < COMMON + p] + [100 + i // 2, 1000 + i]) for i in range(many)]
    posted = {}
    for r in post(spark.createDataFrame(rows, "id long, n long, postings array<long>")).collect():
        posted.setdefault(r.id, set()).add(r.pair)
    for i, _, pairs in rows:
        common = sorted(p for p in pairs if p < 100)
        assert posted[i] == {*common[: max(0, len(common) - OMITTED)], 100 + i // 2}
