"""Offer conforming on hand-written replies; names and values are made up.

All replies are conformed in one Spark job; each case is its own dialog
whose id is the case number, and ``ID`` in an item stands for that id.
"""

import json

import pytest

from parley.operators.offers import conform_records
from parley.operators.replies import classify_outcome, explode_records

ALIASES = [
    (1, "bank", "Банк А", "Банк А", "2025-01-01 00:00:00"),
    (2, "bank", "банк  а", "Банк А", "2025-01-01 00:00:00"),
    (3, "bank", "Родной Банк", "Банк Гранитный Мост", "2025-01-01 00:00:00"),
    (4, "country", "Сербия", "Республика Сербия", "2025-01-01 00:00:00"),
    (5, "country", "РФ", "Российская Федерация", "2025-01-01 00:00:00"),
    (6, "currency", "евро", "Евро", "2025-01-01 00:00:00"),
    (7, "country", "Гавань", "Старое", "2024-01-01 00:00:00"),
    (8, "country", "Гавань", "Новое", "2025-06-01 00:00:00"),
]
ID = "ID"


def offer(**kw):
    base = {"dialog_id": ID, "transfer_country": "Сербия", "transfer_commission": 2.5, "competitor_bank": "Банк А"}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


CASES = {
    "required_only": [offer()],
    "two_offers": [offer(fx_control_cost=450, transfer_currency=" евро ", exchange_rate=" курс банка "),
                   offer(competitor_bank="Банк Б", transfer_commission=1.4)],
    "core_order": [offer(competitor_bank=" NONE "), offer(transfer_country="  "), offer(competitor_bank=...)],
    "home": [offer(competitor_bank="родной  банк"), offer(transfer_country="рф")],
    "unknown_name": [offer(competitor_bank="  Неизвестный Банк ")],
    "latest_alias": [offer(transfer_country="гавань")],
    "not_object": [offer(), 7, offer()],
    "extra_key": [offer(note="x")],
}
COMMISSIONS = [(2, 2.0), ("от 2% до 3%", 2.5), ("2-3%", 2.5), ("2,5%", 2.5), ("1.1-2.2", 1.65), (" 3 % ", 3.0)]
NO_FIGURE = ["дешевле", "NONE", "1, 2 и 3", True, [1], {"v": 1}, None, ...]
ECHOES = [(ID, False), ("ID_TEXT", True), ("ID_PLUS_ONE", True), ("ID_FLOAT", True), (..., True)]
for i, (v, _) in enumerate(COMMISSIONS):
    CASES[f"commission_{i}"] = [offer(transfer_commission=v)]
for i, v in enumerate(NO_FIGURE):
    CASES[f"no_figure_{i}"] = [offer(transfer_commission=v)]
for i, (v, _) in enumerate(ECHOES):
    CASES[f"echo_{i}"] = [offer(dialog_id=v)]

NUMBER = {name: 100 + i for i, name in enumerate(CASES)}


def _bind(value, n):
    return {ID: n, "ID_TEXT": str(n), "ID_PLUS_ONE": n + 1, "ID_FLOAT": float(n)}.get(value, value) \
        if isinstance(value, str) else value


def _reply(name):
    n = NUMBER[name]
    items = [{k: _bind(v, n) for k, v in i.items()} if isinstance(i, dict) else i for i in CASES[name]]
    return "```json\n" + json.dumps(items, ensure_ascii=False) + "\n```"


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame([(NUMBER[n], _reply(n)) for n in CASES], "dialog_id long, reply string")
    aliases = spark.createDataFrame(
        ALIASES, "alias_id long, kind string, alias string, canonical string, updated_at string"
    ).selectExpr("alias_id", "kind", "alias", "canonical", "cast(updated_at as timestamp_ntz) as updated_at")
    out = {}
    for r in conform_records(explode_records(classify_outcome(df)), aliases).orderBy("dialog_id", "pos").collect():
        out.setdefault(r["dialog_id"], []).append(r)
    return {name: out[NUMBER[name]] for name in CASES}


def test_required_only_gets_none_markers(rows):
    r = rows["required_only"][0]
    assert r["accepted"] and r["transfer_country"] == "Республика Сербия" and r["competitor_bank"] == "Банк А"
    assert (r["fx_control_cost"], r["transfer_currency"], r["exchange_rate"]) == ("NONE", "NONE", "NONE")
    assert r["id_mismatch"] is False


def test_two_offers_keep_one_dialog_and_fee_as_text(rows):
    a, b = rows["two_offers"]
    assert a["dialog_id"] == b["dialog_id"]
    assert (a["fx_control_cost"], a["transfer_currency"], a["exchange_rate"]) == ("450", "Евро", "курс банка")
    assert b["competitor_bank"] == "Банк Б" and b["accepted"]


@pytest.mark.parametrize("i", range(len(COMMISSIONS)))
def test_commission_forms(rows, i):
    assert rows[f"commission_{i}"][0]["transfer_commission"] == COMMISSIONS[i][1]


@pytest.mark.parametrize("i", range(len(NO_FIGURE)))
def test_commission_without_figure_is_refused(rows, i):
    r = rows[f"no_figure_{i}"][0]
    assert r["reject_reason"] == "missing_commission" and r["accepted"] is False


def test_core_fields_order(rows):
    assert [r["reject_reason"] for r in rows["core_order"]] == ["missing_bank", "missing_country", "missing_bank"]


def test_home_bank_and_domestic_after_canonical_names(rows):
    assert [r["reject_reason"] for r in rows["home"]] == ["home_bank", "domestic"]


def test_unknown_name_passes_through_unchanged(rows):
    r = rows["unknown_name"][0]
    assert r["competitor_bank"] == "  Неизвестный Банк " and r["accepted"]


def test_latest_alias_entry_wins(rows):
    assert rows["latest_alias"][0]["transfer_country"] == "Новое"


@pytest.mark.parametrize("i", range(len(ECHOES)))
def test_echoed_id(rows, i):
    r = rows[f"echo_{i}"][0]
    assert r["dialog_id"] == NUMBER[f"echo_{i}"] and r["id_mismatch"] is ECHOES[i][1]


def test_not_object_and_repeats(rows):
    rs = rows["not_object"]
    assert [r["reject_reason"] for r in rs] == [None, "not_object", None]
    assert rs[1]["transfer_country"] is None and rs[1]["id_mismatch"] is None


def test_extra_key_ignored(rows):
    assert rows["extra_key"][0]["accepted"]
