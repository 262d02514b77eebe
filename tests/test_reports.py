"""Reports whose results are approximate or composite, checked by their rules."""

import os
from collections import Counter

import duckdb
import pytest

from parley.plans import queries as Q
from tests import brute_force


def _con(d):
    con = duckdb.connect()
    for t in ("dialogs", "price_mart"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, sf001, scale):
    d = sf001.replace("sf0.01", scale)
    values = {}
    for country, c in _con(d).execute("SELECT transfer_country, transfer_commission FROM price_mart").fetchall():
        values.setdefault(country, []).append(c)
    got = {r["transfer_country"]: r for r in Q.approx_commission_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for country, vs in values.items():
        r = got[country]
        assert r["n_rows"] == len(vs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert min(vs) <= v <= max(vs)
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, sf001, scale):
    d = sf001.replace("sf0.01", scale)
    exact = _con(d).execute("""
        WITH ld AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
            PARTITION BY object_id ORDER BY loaded_at DESC) rn FROM dialogs) WHERE rn = 1)
        SELECT m.competitor_bank, count(*), count(DISTINCT ld.client_id)
        FROM price_mart m JOIN ld ON ld.object_id = m.dialog_id GROUP BY 1""").fetchall()
    got = {r["competitor_bank"]: r for r in Q.approx_distinct_clients_per_bank(spark, d).collect()}
    assert set(got) == {e[0] for e in exact}
    for bank, n, distinct in exact:
        assert got[bank]["exact_offers"] == n
        assert abs(got[bank]["approx_clients"] - distinct) <= round(0.05 * distinct)


def test_stage_counts(spark, sf001):
    got = {r["stage"]: r for r in Q.stage_check(spark, sf001).collect()}
    assert list(got) == ["dialogs_selected", "phrases_present", "transcripts", "replies", "mart"]
    assert got["transcripts"]["n_rows"] == Q.recent_transcripts_calendar(spark, sf001).count()
    assert got["mart"]["n_rows"] == len(brute_force.run(sf001)["pricing_mart_from_replies"])
    assert [got[s]["n_cols"] for s in got] == [8, 7, 2, 4, 8]
    assert all(r["is_empty"] == (r["n_rows"] == 0) for r in got.values())


def test_missing_stage_is_an_error():
    from parley.operators.quality import MissingStage, stage_check
    with pytest.raises(MissingStage):
        stage_check({"replies": None})


def test_run_change_report(spark, sf001):
    new = brute_force.run(sf001)["pricing_mart_from_replies"]
    sel = brute_force.selected_ids(sf001)
    old = _con(sf001).execute("SELECT dialog_id, transfer_country, transfer_commission, competitor_bank, "
                              "fx_control_cost, transfer_currency, exchange_rate FROM price_mart").fetchall()
    want = Counter()
    for d in sel:
        o = [r[1:] for r in old if r[0] == d]
        n = [r[1:7] for r in new if r[0] == d]
        if o or n:
            want[(d, len(o), len(n), set(o) == set(n))] += 1
    got = Counter((r["dialog_id"], r["n_old"], r["n_new"], r["same"]) for r in Q.run_change_report(spark, sf001).collect())
    assert got == want


def test_prompts_hold_id_transcript_and_keys(spark, sf001):
    transcripts = {r["dialog_id"]: r["full_dialog_text"] for r in Q.recent_transcripts_calendar(spark, sf001).collect()}
    prompts = Q.render_prompt(spark, sf001).collect()
    assert len(prompts) == len(transcripts)
    for r in prompts:
        p = r["prompt"]
        assert str(r["dialog_id"]) in p and transcripts[r["dialog_id"]] in p and "Данные не найдены" in p
        for k in ("dialog_id", "transfer_country", "transfer_commission", "competitor_bank", "fx_control_cost",
                  "transfer_currency", "exchange_rate"):
            assert k in p


def test_chat_requests(spark, sf001):
    prompts = {r["dialog_id"]: r["prompt"] for r in Q.render_prompt(spark, sf001).collect()}
    for r in Q.build_chat_request(spark, sf001).collect():
        assert (r["model"], r["n"], r["temperature"], r["n_messages"], r["role"]) == ("chat-large-2", 1, 0.01, 1, "user")
        assert r["content"] == prompts[r["dialog_id"]]


def test_request_body_is_json_of_the_fields(spark):
    import json
    from parley.operators.inference import build_chat_request
    # A made-up prompt with characters that must survive encoding.
    df = spark.createDataFrame([(1, 'проценты 100% {x} "q" `b`')], "dialog_id long, prompt string")
    body = json.loads(build_chat_request(df, "m").collect()[0]["body"])
    assert body == {"model": "m", "messages": [{"role": "user", "content": 'проценты 100% {x} "q" `b`'}],
                    "n": 1, "temperature": 0.01}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_by_run(spark, sf001, scale):
    d = sf001.replace("sf0.01", scale)
    want = Counter(brute_force.outcomes_by_run(d))
    got = Counter(tuple(r) for r in Q.outcomes_by_run(spark, d).collect())
    assert got == want


def test_call_latency_profile(spark, sf001):
    con = duckdb.connect()
    calls = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{os.path.join(sf001, 'model_calls.parquet')}')").fetchall()
    groups = {}
    for c in calls:
        groups.setdefault((c[2], c[5]), []).append(c[7])
    got = {(r["run_date"], r["status"]): r for r in Q.call_latency_profile(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        r = got[k]
        assert r["n_calls"] == len(vs)
        assert abs(r["avg_latency_ms"] - sum(vs) / len(vs)) < 1e-6
        for q, v in ((0.5, r["p50_latency_ms"]), (0.95, r["p95_latency_ms"])):
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)


def test_store_run_writes_only_with_offers(spark, sf001, tmp_path, caplog):
    import logging
    from datetime import datetime
    from dataclasses import replace

    from parley.plans import pricing

    result = Q.pricing_run(spark, sf001)
    target = str(tmp_path / "mart")
    assert pricing.store_run(result, target, datetime(2026, 1, 11, 15, 30)) is True
    stored = spark.read.parquet(target)
    assert stored.count() == result.mart.count()
    assert "id_mismatch" not in stored.columns and "loaded_at" in stored.columns
    empty = replace(result, mart=result.mart.where("false"))
    with caplog.at_level(logging.WARNING, logger="parley"):
        assert pricing.store_run(empty, str(tmp_path / "other"), datetime(2026, 1, 11)) is False
    assert "mart is empty" in caplog.text and not (tmp_path / "other").exists()


def test_run_with_nothing_selected(spark, sf001, tmp_path):
    from datetime import date, datetime
    from parley.plans import pricing
    from parley.settings import PricingRun
    from parley.sources.tables import load

    run = PricingRun(as_of=datetime(2031, 1, 1), run_date=date(2031, 1, 1))
    result = pricing.run_from_log(load(spark, sf001, "dialogs"), load(spark, sf001, "phrases"),
                                  load(spark, sf001, "model_calls"), load(spark, sf001, "aliases"), run)
    assert result.transcripts.count() == 0 and result.mart.count() == 0
    assert result.outcomes.count() == 0 and result.rejects.count() == 0
    assert pricing.store_run(result, str(tmp_path / "mart"), run.as_of) is False
    assert not (tmp_path / "mart").exists()
    assert pricing.backfill_transcripts(load(spark, sf001, "dialogs"), load(spark, sf001, "phrases"), run,
                                        run_dates=[date(2031, 1, 1)]).count() == 0


def test_total_of_no_offers(spark):
    from parley.operators.quality import count_offers
    assert [tuple(r) for r in count_offers(spark.createDataFrame([], "dialog_id long")).collect()] == [(None, 0)]


def test_damaged_stream_sink_is_an_error(spark, tmp_path):
    from parley.streaming.outcomes import current_outcomes
    assert current_outcomes(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception):
        current_outcomes(spark, str(tmp_path)).count()
