"""Dialogs ranked by their likelihood of holding offers."""

from parley.plans import queries as Q
from parley.plans.ranking import learn_ranking, rank_transcripts
from tests import brute_force


def test_dialogs_with_offers_come_first(spark, sf001):
    ranked = Q.rank_dialogs_for_calls(spark, sf001)
    assert dict(ranked.dtypes) == {"dialog_id": "bigint", "score": "double", "call_rank": "bigint"}
    rows = ranked.orderBy("call_rank").collect()
    assert [r.call_rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.score, r.dialog_id)) and all(0 <= r.score <= 1 for r in rows)
    new = Q.tr.select_dialogs(Q._t(spark, sf001, "dialogs"), Q.RUN.split, Q.RUN.as_of, 2)
    assert {r.dialog_id for r in rows} == {r.object_id for r in new.collect()}

    # Held-out accuracy: the replies to these dialogs were not learned from.
    answered, offers = set(), set()
    names = brute_force.lookup(sf001)
    for (_, dialog_id), reply in brute_force.final_replies(sf001, by_run=True).items():
        status, _, items = brute_force.classify(reply["reply"])
        if status in ("ok", "no_data", "empty_array"):
            answered.add(dialog_id)
        if status == "ok" and any(brute_force.conform(dialog_id, i, e, names)["accepted"] for i, e in enumerate(items)):
            offers.add(dialog_id)
    good = [r.score for r in rows if r.dialog_id in offers]
    poor = [r.score for r in rows if r.dialog_id in answered - offers]
    right = sum((a > b) + (a == b) / 2 for a in good for b in poor)
    assert len(good) >= 25 and len(poor) >= 25 and right / len(good) / len(poor) >= 0.9


def test_without_replies_to_learn_from(spark):
    texts = spark.createDataFrame([(2, "CLIENT: 1%"), (1, ""), (3, "CLIENT: no")], "dialog_id long, full_dialog_text string")
    one_kind = spark.createDataFrame([(2, 1.0)], "dialog_id long, label double")
    assert learn_ranking(texts, one_kind) is None
    assert [tuple(r) for r in rank_transcripts(texts, None).orderBy("call_rank").collect()] == [(1, 0.5, 1), (2, 0.5, 2), (3, 0.5, 3)]
    both = spark.createDataFrame([(2, 1.0), (3, 0.0)], "dialog_id long, label double")
    assert rank_transcripts(texts, learn_ranking(texts, both)).count() == 3
