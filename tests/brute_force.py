"""A plain-Python statement of reply recovery and offer conforming.

It reads the tables with DuckDB into Python objects and applies the rules one
record at a time with the standard json module. The Spark jobs must agree
with it on every row.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import duckdb

SPLIT = "5b7f0c3e-2d4a-4e91-b8c6-1f0a9e3d7c52"
RUN_DATE = dt.date(2026, 1, 11)
CUTOFF = dt.datetime(2026, 1, 4)
SENTINEL = "Данные не найдены"
HOME_BANK = "Банк Гранитный Мост"
HOME_COUNTRY = "Российская Федерация"
FENCE = re.compile(r"```json\n(.*?)\n```", re.S)
FIGURE = re.compile(r"[0-9]+(?:[.,][0-9]+)?")
MISSING = object()


def rows(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in ("dialogs", "phrases", "model_calls", "aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


class Written(float):
    """A number that remembers its text."""

    def __new__(cls, text):
        self = super().__new__(cls, text)
        self.text = text
        return self

    def __str__(self):
        return self.text


def strict_loads(text):
    """(ok, value) for one strict JSON value; repeated keys keep the last."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant, parse_float=Written)
    except (ValueError, RecursionError):
        return False, None


def chat_reply(body):
    ok, v = strict_loads(body)
    if not ok:
        return None
    try:
        content = v["choices"][0]["message"]["content"]
    except (KeyError, IndexError, TypeError):
        return None
    return content if isinstance(content, str) else None


def final_replies(tables_dir: str, by_run: bool = False) -> dict:
    where = "" if by_run else f"WHERE run_date = DATE '{RUN_DATE}'"
    calls = rows(tables_dir, f"SELECT DISTINCT * FROM model_calls {where}")
    out: dict = {}
    for c in calls:
        d = out.setdefault((c["run_date"], c["dialog_id"]) if by_run else c["dialog_id"], {"calls": []})
        d["calls"].append(c)
    for dialog_id, d in out.items():
        good = [c for c in d["calls"] if c["status"] is not None and 200 <= c["status"] <= 299
                and c["attempt"] is not None and 1 <= c["attempt"] <= 3]
        good.sort(key=lambda c: (c["attempt"], c["requested_at"], c["call_id"]))
        d["n_attempts"] = len(d["calls"])
        d["success_attempt"] = good[0]["attempt"] if good else None
        d["reply"] = chat_reply(good[0]["body"]) if good else None
    return out


def fenced(reply):
    m = FENCE.search(reply)
    return m.group(1) if m else None


def bracket(reply):
    s = reply.find("[")
    if s < 0 or "]" not in reply:
        return None
    offset = 0
    for line in reply.split("\n"):
        if "]" in line:
            e = offset + line.rfind("]")
            break
        offset += len(line) + 1
    if e < s:
        return ""
    return reply[s:e + 1]


def json_type(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def parse(reply):
    """(method, value) or (None, None)."""
    f = fenced(reply)
    ok, v = strict_loads(f)
    if ok and v is not None:
        return 1, v
    ok, v = strict_loads(bracket(reply))
    if ok and v is not None:
        return 2, v
    return None, None


def classify(reply):
    if reply is None:
        return "call_error", None, None
    if SENTINEL in reply:
        return "no_data", None, None
    method, v = parse(reply)
    if method is None:
        return "unparseable", None, None
    if not isinstance(v, list):
        return "not_array", method, v
    if not v:
        return "empty_array", method, v
    return "ok", method, v


def key(s: str) -> str:
    return " ".join(s.split()).lower()


def as_text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def lookup(tables_dir: str) -> dict[tuple[str, str], str]:
    best: dict[tuple[str, str], tuple] = {}
    for a in rows(tables_dir, "SELECT * FROM aliases"):
        k = (a["kind"], key(a["alias"]))
        cand = (a["updated_at"], a["canonical"])
        cur = best.get(k)
        if cur is None or cand[0] > cur[0] or (cand[0] == cur[0] and cand[1] < cur[1]):
            best[k] = cand
    return {k: v[1] for k, v in best.items()}


def canonical(names, kind, text):
    if text is None:
        return None
    return names.get((kind, key(text)), text)


def commission(v):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        found = FIGURE.findall(v)
        nums = [Decimal(x.replace(",", ".")) for x in found]
        if len(nums) == 1:
            return float(nums[0])
        if len(nums) == 2:
            return float((nums[0] + nums[1]) / 2)
    return None


def blank(s):
    return s is None or s.strip() == ""


def conform(dialog_id, pos, element, names):
    if not isinstance(element, dict):
        return dict(dialog_id=dialog_id, pos=pos, accepted=False, reject_reason="not_object",
                    transfer_country=None, transfer_commission=None, competitor_bank=None,
                    fx_control_cost=None, transfer_currency=None, exchange_rate=None, id_mismatch=None)
    def get(k):
        return element.get(k, MISSING)

    bank_t, country_t, cur_t = as_text(get("competitor_bank")), as_text(get("transfer_country")), as_text(get("transfer_currency"))
    com = commission(get("transfer_commission"))
    fx = get("fx_control_cost")
    fx_t = fx.strip() if isinstance(fx, str) else as_text(fx)
    fx_t = None if blank(fx_t) else fx_t
    rate_t = as_text(get("exchange_rate"))
    rate_t = rate_t.strip() if rate_t is not None else None
    bank_c, country_c = canonical(names, "bank", bank_t), canonical(names, "country", country_t)
    cur_c = canonical(names, "currency", cur_t)
    echo = get("dialog_id")
    mismatch = not (isinstance(echo, int) and not isinstance(echo, bool) and echo == dialog_id)

    def missing(t):
        return t is None or t.strip() == "" or t.strip() == "NONE"

    reason = None
    if missing(bank_t):
        reason = "missing_bank"
    elif missing(country_t):
        reason = "missing_country"
    elif com is None:
        reason = "missing_commission"
    elif bank_c == HOME_BANK:
        reason = "home_bank"
    elif country_c == HOME_COUNTRY:
        reason = "domestic"
    return dict(
        dialog_id=dialog_id, pos=pos, accepted=reason is None, reject_reason=reason,
        transfer_country=country_c, transfer_commission=com, competitor_bank=bank_c,
        fx_control_cost=fx_t if fx_t is not None else "NONE",
        transfer_currency="NONE" if blank(cur_c) else cur_c,
        exchange_rate="NONE" if blank(rate_t) else rate_t,
        id_mismatch=mismatch,
        echoed=as_text(echo) if echo is not MISSING else None,
        fx_norm=fx_t, raw=(country_t, bank_t, cur_t), canon=(country_c, bank_c, cur_c),
        core=("missing_bank" if missing(bank_t) else "missing_country" if missing(country_t)
              else "missing_commission" if com is None else None),
    )


def selected_ids(tables_dir: str) -> set[int]:
    return {r["object_id"] for r in rows(
        tables_dir,
        f"SELECT DISTINCT object_id FROM dialogs WHERE split_entityid = '{SPLIT}' "
        f"AND startedat >= TIMESTAMP '{CUTOFF}'")}


def run(tables_dir: str) -> dict:
    """Every intermediate result of the flagship run, keyed by query name."""
    names = lookup(tables_dir)
    finals = final_replies(tables_dir)
    out = {k: [] for k in ("select_final_reply", "flag_no_data", "extract_fenced_json", "extract_bracket_json",
                           "parse_reply", "classify_outcome", "explode_records", "conform_records")}
    status_of, items_of = {}, {}
    for dialog_id, d in finals.items():
        reply = d["reply"]
        out["select_final_reply"].append((dialog_id, d["n_attempts"], d["success_attempt"], reply))
        if reply is not None:
            out["flag_no_data"].append((dialog_id, SENTINEL in reply))
            out["extract_fenced_json"].append((dialog_id, fenced(reply)))
            out["extract_bracket_json"].append((dialog_id, bracket(reply)))
            method, v = parse(reply)
            jt = json_type(v) if method else None
            out["parse_reply"].append((dialog_id, method, jt, len(v) if jt == "array" else None))
        status, method, v = classify(reply)
        out["classify_outcome"].append((dialog_id, status, method))
        status_of[dialog_id] = status
        items_of[dialog_id] = v if status == "ok" else None
        if status == "ok":
            for pos, e in enumerate(v):
                kind = json_type(e)
                out["explode_records"].append((dialog_id, pos, kind, len(e) if kind == "object" else None))
                out["conform_records"].append(conform(dialog_id, pos, e, names))
    sel = selected_ids(tables_dir)
    mart = [c for c in out["conform_records"] if c["accepted"] and c["dialog_id"] in sel]
    out["pricing_mart_from_replies"] = [
        (c["dialog_id"], c["transfer_country"], c["transfer_commission"], c["competitor_bank"],
         c["fx_control_cost"], c["transfer_currency"], c["exchange_rate"], c["id_mismatch"]) for c in mart]
    out["mart_rejects"] = [(c["dialog_id"], c["pos"], c["reject_reason"]) for c in out["conform_records"]
                           if not c["accepted"] and c["dialog_id"] in sel]
    outcomes = []
    for dialog_id in sel:
        status = status_of.get(dialog_id, "not_called")
        n_items = len(items_of[dialog_id]) if status == "ok" else 0
        n_acc = sum(1 for c in mart if c["dialog_id"] == dialog_id)
        outcomes.append((dialog_id, status, n_items, n_acc, n_items - n_acc))
    out["dialog_outcomes"] = outcomes
    objs = [c for c in out["conform_records"] if c["reject_reason"] != "not_object"]
    out["attach_dialog_id"] = [(c["dialog_id"], c["pos"], c["echoed"], c["id_mismatch"]) for c in objs]
    out["parse_commission"] = [(c["dialog_id"], c["pos"], c["transfer_commission"]) for c in objs]
    out["canonicalize_names"] = [(c["dialog_id"], c["pos"], *c["canon"]) for c in objs]
    out["normalize_fx_cost"] = [(c["dialog_id"], c["pos"], c["fx_norm"]) for c in objs]
    out["default_optionals"] = [(c["dialog_id"], c["pos"], c["fx_control_cost"], c["transfer_currency"],
                                 c["exchange_rate"]) for c in objs]
    out["require_core_fields"] = [(c["dialog_id"], c["pos"], c["core"] is None, c["core"]) for c in objs]
    out["exclude_offers"] = [(c["dialog_id"], c["pos"], c["reject_reason"] is not None, c["reject_reason"])
                             for c in objs if c["core"] is None]
    unknown = {}
    for c in objs:
        for kind, text in zip(("country", "bank", "currency"), c["raw"]):
            if text is None or text.strip() in ("", "NONE"):
                continue
            k = (kind, key(text))
            if k not in names:
                unknown[k] = unknown.get(k, 0) + 1
    out["unknown_names"] = [(kind, k, n) for (kind, k), n in unknown.items()]
    per_dialog = {}
    for r in out["pricing_mart_from_replies"]:
        per_dialog[r[0]] = per_dialog.get(r[0], 0) + 1
    out["count_offers"] = list(per_dialog.items()) + [(None, len(out["pricing_mart_from_replies"]))]
    by_status = {}
    for r in outcomes:
        by_status[r[1]] = by_status.get(r[1], 0) + 1
    out["outcome_counts"] = list(by_status.items())
    by_reason = {}
    for d, _, reason in out["mart_rejects"]:
        n, ds = by_reason.get(reason, (0, set()))
        ds.add(d)
        by_reason[reason] = (n + 1, ds)
    out["rejects_by_reason"] = [(reason, n, len(ds)) for reason, (n, ds) in by_reason.items()]
    out["conform_records"] = [
        tuple(c[k] for k in ("dialog_id", "pos", "accepted", "reject_reason", "transfer_country",
                             "transfer_commission", "competitor_bank", "fx_control_cost", "transfer_currency",
                             "exchange_rate", "id_mismatch"))
        for c in out["conform_records"]
    ] if out["conform_records"] and isinstance(out["conform_records"][0], dict) else out["conform_records"]
    return out


def outcomes_by_run(tables_dir: str) -> list[tuple]:
    counts: dict = {}
    for (run_date, _), d in final_replies(tables_dir, by_run=True).items():
        status, method, _ = classify(d["reply"])
        counts[(run_date, status, method)] = counts.get((run_date, status, method), 0) + 1
    return [(*k, n) for k, n in counts.items()]
