import hashlib
import heapq
import random

import pyarrow as pa
import pytest

from parley.llm import turn_repair
from parley.llm.runs import RowSpool
from parley.llm.turn_repair import EditSearch, repair_turns, summarize_repairs

FAULTS = (None, None, "blank", "duplicate", "truncated")


def shortest_edits(turns):
    """The same edits found by a search over all ways, cheapest first."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue = [(0, "", 0, "")]
    while True:
        cost, letters, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, letters
        new = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, letters + "I", i, new))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 3, letters + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + late, letters + "R", i + 1, new))
                if role[:1] and role[:1] in follow[last]:
                    heapq.heappush(queue, (cost + late, letters + "K", i + 1, role[0]))


def test_edits_equal_a_full_search():
    pick, search = random.Random(1), EditSearch()
    for size in [*range(9)] * 40:
        roles = ["user", "assistant", "system", "tool", ""]
        turns = [(pick.choice(roles), pick.choice(FAULTS)) for _ in range(size)]
        assert "".join(search.edits(iter(turns))) == shortest_edits(turns)[1], turns


def test_long_conversations_go_through_files(spark, monkeypatch):
    spool = RowSpool(limit=1000)
    parts = [pa.RecordBatch.from_pydict({"text": [str(i) * 100] * 3}) for i in range(20)]
    for part in parts:
        spool.add(part)
    assert spool.file and list(spool) == parts
    turns = [(("user", "assistant", "system")[i * i % 3], FAULTS[i * 7 % 5]) for i in range(500)]
    whole = list(EditSearch().edits(iter(turns)))
    small = turn_repair._Origins
    monkeypatch.setattr(turn_repair, "_Origins", lambda: small(limit=64))
    assert list(EditSearch().edits(iter(turns))) == whole


def test_repair_on_made_up_conversations(spark):
    # All turns here are made up for the test.
    rows = [
        (1, None, "system", "Be brief."), (1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"),
        (2, 0, "assistant", "Well?"), (2, 0, "assistant", "Well?"), (3, 5, "system", " \t"), (4, 0, None, "No role."),
        (4, 1, "assistant", None), (None, 0, "user", "Whose?"), (None, 1, "assistant", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    edits = repair_turns(turns.repartition(3))
    found = {r.conv_id: r for r in summarize_repairs(edits).collect()}
    told = lambda c: (*found[c][1:7], found[c].audit)
    assert told(1) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert told(2) == (0, 0, 1, 0, 1, 5, "IKD")
    assert told(3) == (0, 1, 0, 0, 0, 3, "D")
    assert told(4) == (0, 1, 0, 0, 1, 6, "DD")
    assert told(None) == (0, 0, 0, 0, 0, 0, "KK")
    text = "system:Be brief.\nuser:Hi.\nassistant:Hello"
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = edits.where("conv_id = 2 AND edit != 'D'").orderBy("step").collect()
    assert [(r.turn, r.old_role, r.role, r.text) for r in kept] == [(None, None, "user", ""), (0, "assistant", "assistant", "Well?")]
    assert summarize_repairs(repair_turns(turns.limit(0))).count() == 0


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_costs_of_a_single_turn(role):
    assert "".join(EditSearch().edits(iter([(role, None)]))) == {"user": "KI", "assistant": "IK"}[role]
