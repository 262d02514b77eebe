"""Reply shapes a chat model produces, and the outcome each must get.

All replies here are made up for the test.
"""

import pytest

from parley.operators.replies import classify_outcome, explode_records

R = '{"dialog_id":1,"transfer_country":"Сербия","transfer_commission":1.5,"competitor_bank":"Банк А"}'
N = "Данные не найдены"


def fence(x, tag="json", nl="\n"):
    return f"```{tag}{nl}{x}{nl}```"


CASES = [
    (1, fence(f"[{R}]"), "ok", 1, 1),
    (2, f"Here:\n{fence(f'[{chr(10)}{R},{chr(10)}{R}{chr(10)}]')}\nDone", "ok", 1, 2),
    (3, f"[{R}]", "ok", 2, 1),
    (4, f"Result: [\n{R}\n] thanks", "ok", 2, 1),
    (5, N, "no_data", None, 0),
    (6, f"[{R}] {N}", "no_data", None, 0),
    (7, fence(f"[{R}]", tag="JSON"), "ok", 2, 1),
    (8, fence(f"[{R}]", nl="\r\n"), "ok", 2, 1),
    (9, fence(f"[{R}] note"), "ok", 2, 1),
    (10, fence(f'{{"o":[{R}]}}'), "not_array", 1, 0),
    (11, f'{{"o":[{R}]}}', "ok", 2, 1),
    (12, fence("[]"), "empty_array", 1, 0),
    (13, fence("null") + f"\n[{R}]", "ok", 2, 1),
    (14, f"[{R}]\nsee [1]", "ok", 2, 1),
    (15, f"[{R}] see [1]", "unparseable", None, 0),
    (16, '[\n{"k":"a [b]"}\n]', "unparseable", None, 0),
    (17, f"[{R},]", "unparseable", None, 0),
    (18, "[{'k':1}]", "unparseable", None, 0),
    (19, f"[{R}", "unparseable", None, 0),
    (20, "", "unparseable", None, 0),
    (21, fence(f"[{R}]") + "\n" + fence(f"[{R},{R}]"), "ok", 1, 1),
    (22, f"[{R},7]", "ok", 2, 2),
    (23, f"x]\n[{R}]", "unparseable", None, 0),
    (24, '[{"k":1,"k":2}]', "ok", 2, 1),
    (25, None, "call_error", None, 0),
    (26, "[NaN]", "unparseable", None, 0),
    (27, "[1], \"k\": true, \"z\": [2]", "unparseable", None, 0),
    (28, fence("false"), "not_array", 1, 0),
    (29, "[01]", "unparseable", None, 0),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in CASES], "dialog_id long, reply string")
    return {r["dialog_id"]: r for r in classify_outcome(df).collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_outcome(outcomes, case):
    dialog_id, _, status, method, n = case
    row = outcomes[dialog_id]
    assert row["status"] == status
    assert row["method"] == method
    if status == "ok":
        assert row["n_items"] == n


def test_elements_keep_order_and_kind(spark):
    df = spark.createDataFrame([(1, '[{"a":1,"a":2,"b":3}, 7, "s", null, [1], true, {"a":1}]')],
                               "dialog_id long, reply string")
    rows = explode_records(classify_outcome(df)).orderBy("pos").collect()
    assert [r["kind"] for r in rows] == ["object", "number", "string", "null", "array", "boolean", "object"]
    assert [r["n_keys"] for r in rows] == [2, None, None, None, None, None, 1]
    first = rows[0]["element"]
    assert first is not None


def test_repeated_key_keeps_last_value(spark):
    df = spark.createDataFrame([(1, '[{"transfer_commission":1,"transfer_commission":"2-3%"}]')],
                               "dialog_id long, reply string")
    rec = explode_records(classify_outcome(df))
    from parley.operators.offers import parse_commission
    assert parse_commission(rec).collect()[0]["transfer_commission"] == 2.5


@pytest.mark.parametrize("tokens,expected", [("3922", 3922), ("3922.0", None), ('"3922"', None), ("null", None),
                                             ("1e3", None), ("-5", -5)])
def test_integer_at_path(spark, tokens, expected):
    from parley.functions.json import json_long_at
    body = '{"usage": {"total_tokens": %s}}' % tokens
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(json_long_at("body", "$.usage.total_tokens").alias("n")).collect()[0]["n"] == expected
