"""Long transcripts cut at line ends."""

import random

from parley.operators.parts import part_prompts, transcript_parts


def plain_parts(text, limit):
    parts = []
    while len(text) > limit:
        cut = text.rfind("\n", 0, limit) + 1 or limit
        parts.append(text[:cut])
        text = text[cut:]
    return [*parts, text] if text or not parts else parts


def test_parts_equal_a_plain_cut(spark):
    pick = random.Random(2)
    texts = ["", "\n", "abcde\n", "abcdefg", "é😀ñ" * 9, "\n" * 20, "ab\n" * 7, "a" * 7 + "\n", "a" * 14, "a" * 13 + "\nb"]
    texts += ["".join(pick.choice("aé😀\n") if pick.random() < 0.9 else "x" * 9 for _ in range(pick.randrange(60))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "dialog_id long, full_dialog_text string")
    parts = transcript_parts(df, limit=7)
    found = {}
    for r in parts.orderBy("dialog_id", "part").collect():
        found.setdefault(r.dialog_id, []).append(r.part_text)
        assert r.part == len(found[r.dialog_id]) and r.n_chars == len(r.part_text)
        assert r.n_parts == len(plain_parts(texts[r.dialog_id], 7))
    assert found == {i: plain_parts(t, 7) for i, t in enumerate(texts)}
    prompts = part_prompts(parts.where("dialog_id = 6")).orderBy("part").collect()
    assert [r.part for r in prompts] == [1, 2, 3, 4] and "ab\nab\n" in prompts[0].prompt
