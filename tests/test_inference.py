import pandas as pd

from parley.operators.inference import ANSWERED_AT_ONCE, _few_rows, infer, infer_tolerant


def test_every_prompt_of_a_batch_gets_its_reply(spark):
    count = 3 * ANSWERED_AT_ONCE + 7
    prompts = spark.range(count).selectExpr("id AS dialog_id", "concat('prompt ', id) AS prompt").coalesce(1)
    client = lambda: str.upper
    for ask in (infer, infer_tolerant):
        answered = ask(prompts, client)
        assert {r.dialog_id: r.reply for r in answered.collect()} == {i: f"PROMPT {i}" for i in range(count)}


def test_batches_are_cut_without_losing_rows():
    whole = pd.DataFrame({"prompt": [str(i) for i in range(2 * ANSWERED_AT_ONCE + 1)]})
    parts = list(_few_rows(iter([whole, whole.head(0), whole.head(1)])))
    assert [len(p) for p in parts] == [ANSWERED_AT_ONCE, ANSWERED_AT_ONCE, 1, 1]
    assert [x for p in parts for x in p["prompt"]] == [*whole["prompt"], "0"]
