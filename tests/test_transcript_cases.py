"""Transcript assembly on hand-built rows with the awkward cases: tied and
NULL phrase times, empty and NULL text, NULL speakers, a phrase with no
dialog, a dialog delivered twice, NULL and future starts and starts exactly
on each cut-off. The dialog contents are made up for the test."""

from datetime import datetime

import pytest

from parley.operators import transcripts as tr
from parley.schemas import DIALOGS, PHRASES

SPLIT = "line-a"
AS_OF = datetime(2026, 1, 11, 15, 30)
T = datetime(2026, 1, 8, 10, 0)

DIALOG_ROWS = [
    # object_id, split, startedat
    (1, SPLIT, T),
    (2, SPLIT, T),
    (2, SPLIT, T),                              # delivered twice
    (3, SPLIT, datetime(2026, 1, 4, 0, 0)),     # on the calendar cut-off
    (4, SPLIT, datetime(2026, 1, 4, 15, 30)),   # on the rolling cut-off
    (5, SPLIT, datetime(2026, 1, 3, 23, 59)),   # too old
    (6, SPLIT, None),                           # no start
    (7, SPLIT, datetime(2027, 1, 1)),           # clock error: future start
    (8, "LINE-A", T),                           # other case: another line
    (9, SPLIT, T),                              # no phrases at all
    (10, SPLIT, T),                             # only NULL text
    (11, SPLIT, T),                             # text present, speakers NULL
]
PHRASE_ROWS = [
    # object_id, dialog, startedat, speaker, text
    (100, 1, datetime(2026, 1, 8, 10, 2), "CLIENT", "второй"),
    (101, 1, datetime(2026, 1, 8, 10, 1), "OPERATOR", "первый\nв две строки"),
    (102, 1, None, "BOT", "без времени"),
    (103, 1, datetime(2026, 1, 8, 10, 2), "CLIENT", "а тоже второй"),
    (104, 1, datetime(2026, 1, 8, 10, 2), "BOT", "бот во второй"),
    (105, 1, datetime(2026, 1, 8, 10, 3), "client", ""),
    (106, 1, datetime(2026, 1, 8, 10, 4), None, "без говорящего"),
    (107, 1, datetime(2026, 1, 8, 10, 5), "CLIENT", None),
    (105, 1, datetime(2026, 1, 8, 10, 3), "client", ""),          # repeated delivery
    (200, 2, datetime(2026, 1, 8, 10, 1), "CLIENT", "x 100% {y}"),
    (300, 3, datetime(2026, 1, 4, 0, 1), "CLIENT", "на границе"),
    (400, 4, datetime(2026, 1, 4, 15, 31), "CLIENT", "скользящая граница"),
    (500, 5, datetime(2026, 1, 3, 23, 59), "CLIENT", "старый"),
    (600, 6, T, "CLIENT", "без старта"),
    (700, 7, T, "CLIENT", "будущее"),
    (800, 8, T, "CLIENT", "другая линия"),
    (1000, 10, T, "CLIENT", None),
    (1100, 11, T, None, "молчун"),
    (9900, 99, T, "CLIENT", "сирота"),
]


def _direct(dialog_rows, phrase_rows, cutoff, keep_empty):
    """The transcript rule read literally, one dialog at a time."""
    out = {}
    for d, split, start in dialog_rows:
        if split != SPLIT or start is None or start < cutoff:
            continue
        out.setdefault(d, 0)
        out[d] += 1
    res = {}
    for d, k in out.items():
        ps = [p for p in phrase_rows if p[1] == d and p[4] is not None]
        if not keep_empty and not ps:
            continue
        ps.sort(key=lambda p: (p[2] is not None, p[2] or datetime.min, p[3] or "", p[4]))
        lines = [f"{p[3]}: {p[4]}" for p in ps if p[3] is not None]
        res[d] = "\n".join(line for line in lines for _ in range(k))
    return res


@pytest.fixture(scope="module")
def tables(spark):
    dialogs = spark.createDataFrame(
        [(d, s, t, None, "chat", None, 1, datetime(2026, 1, 11)) for d, s, t in DIALOG_ROWS], DIALOGS)
    phrases = spark.createDataFrame(
        [(o, d, t, s, x, None, datetime(2026, 1, 11)) for o, d, t, s, x in PHRASE_ROWS], PHRASES)
    return dialogs, phrases


@pytest.mark.parametrize("lookback,keep_empty,cutoff", [
    ("calendar", True, datetime(2026, 1, 4)),
    ("rolling", False, datetime(2026, 1, 4, 15, 30)),
    ("calendar", False, datetime(2026, 1, 4)),
    ("rolling", True, datetime(2026, 1, 4, 15, 30)),
])
def test_transcripts_follow_the_rule(spark, tables, lookback, keep_empty, cutoff):
    dialogs, phrases = tables
    got = {r["dialog_id"]: r["full_dialog_text"] for r in
           tr.recent_transcripts(dialogs, phrases, SPLIT, AS_OF, 7, lookback, keep_empty).collect()}
    assert got == _direct(DIALOG_ROWS, PHRASE_ROWS, cutoff, keep_empty)


def test_known_shape_of_one_transcript(spark, tables):
    dialogs, phrases = tables
    got = {r["dialog_id"]: r["full_dialog_text"] for r in
           tr.recent_transcripts(dialogs, phrases, SPLIT, AS_OF).collect()}
    assert got[1] == "\n".join([
        "BOT: без времени",
        "OPERATOR: первый\nв две строки",
        "BOT: бот во второй",
        "CLIENT: а тоже второй",
        "CLIENT: второй",
        "client: ",
        "client: ",
    ])
    assert got[2] == "CLIENT: x 100% {y}\nCLIENT: x 100% {y}"
    assert got[9] == "" and got[10] == "" and got[11] == ""
    assert 5 not in got and 6 not in got and 8 not in got and 7 in got and 3 in got


def test_collect_ordered_gives_empty_array(spark, tables):
    dialogs, phrases = tables
    sel = tr.select_dialogs(dialogs, SPLIT, AS_OF)
    got = {r["dialog_id"]: r["lines"] for r in tr.collect_ordered(sel, phrases).collect()}
    assert got[9] == [] and got[2] == ["CLIENT: x 100% {y}"] * 2


def test_number_phrases_pads_empty_dialog_with_one(spark, tables):
    dialogs, phrases = tables
    sel = tr.select_dialogs(dialogs, SPLIT, AS_OF)
    rows = tr.number_phrases(tr.join_keep_empty(sel, phrases)).where("dialog_id = 9").collect()
    assert [(r["phrase_id"], r["phrase_order"]) for r in rows] == [(None, 1)]
    one = tr.number_phrases(tr.join_keep_empty(sel, phrases)).where("dialog_id = 1").orderBy("phrase_order").collect()
    assert [r["phrase_id"] for r in one] == [102, 101, 104, 103, 100, 105, 105, 106]


def test_assemble_ignores_dates_and_header_repeats(spark, tables):
    dialogs, phrases = tables
    got = {r["dialog_id"]: r["full_dialog_text"] for r in tr.assemble_transcripts(dialogs, phrases, SPLIT).collect()}
    assert got[2] == "CLIENT: x 100% {y}"
    assert got[5] == "CLIENT: старый" and got[6] == "CLIENT: без старта" and got[10] == ""
    assert 9 not in got and 99 not in got and 8 not in got
