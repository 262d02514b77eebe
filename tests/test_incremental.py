"""Runs that reuse the replies of earlier ones."""

from datetime import date, datetime

from pyspark.sql import functions as F

from parley.operators.replies import select_final_reply
from parley.plans import queries as Q
from parley.plans.incremental import plan_incremental_run, run_incremental
from parley.schemas import DECLARED
from parley.settings import RECORDED_RUN_DATES, PricingRun
from tests import brute_force

DAYS = [date(2026, 1, 9), date(2026, 1, 10), date(2026, 1, 11)]
RUN = PricingRun(as_of=datetime(2026, 1, 11, 3), run_date=DAYS[2])
ANSWER = '{"choices": [{"message": {"content": "[]"}}]}'


def made_up(spark, name, rows):
    """Rows made up for the test, given as dicts; missing columns are null."""
    schema = DECLARED[name]
    text = ", ".join(f"{f.name} {'string' if 'timestamp' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema)
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], text)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def sources(spark):
    dialog = lambda i, loaded="2026-01-08 10:00:00": {
        "object_id": i, "split_entityid": RUN.split, "startedat": "2026-01-08 09:00:00", "channel": "chat", "client_id": 1, "loaded_at": loaded}
    phrase = lambda i, dialog_id, text, loaded="2026-01-08 10:00:00": {
        "object_id": i, "dialog_entityid": dialog_id, "startedat": "2026-01-08 09:01:00", "speakertype": "CLIENT", "text": text, "loaded_at": loaded}
    call = lambda i, dialog_id, day, status=200: {
        "call_id": i, "dialog_id": dialog_id, "run_date": day, "attempt": 1, "requested_at": "2026-01-09 03:00:00",
        "status": status, "body": ANSWER, "latency_ms": 5}
    dialogs = made_up(spark, "dialogs", [dialog(i) for i in range(1, 6)] + [dialog(6, "2026-01-10 10:00:00")])
    phrases = made_up(spark, "phrases", [phrase(i, i, "same") for i in range(1, 7)] + [
        phrase(20, 2, "late", "2026-01-10 10:00:00"), phrase(30, 3, "late", "2026-01-09 10:00:00")])
    calls = made_up(spark, "model_calls", [
        call(1, 1, DAYS[0]), call(2, 2, DAYS[1]), call(3, 3, DAYS[0]), call(4, 3, DAYS[1]), call(5, 4, DAYS[1], 500),
        call(6, 5, DAYS[2]), call(7, 6, DAYS[1])])
    return dialogs, phrases, calls


def test_states_of_made_up_dialogs(spark):
    found = plan_incremental_run(*sources(spark), RUN, DAYS)
    assert {tuple(r) for r in found.collect()} == {
        (1, DAYS[0], "unchanged"),
        (2, DAYS[1], "changed"),     # a phrase came after the last answer
        (3, DAYS[1], "unchanged"),   # it came before the last answer
        (4, None, "unanswered"), (5, None, "unanswered"),
        (6, DAYS[1], "changed"),     # that run did not have the dialog yet
    }


def test_only_changed_dialogs_are_sent(spark, tmp_path):
    dialogs, phrases, calls = sources(spark)
    log = str(tmp_path / "calls")
    calls.where(F.col("run_date") < DAYS[2]).write.parquet(log)
    sent = spark.sparkContext.accumulator(0)

    def factory():
        def ask(prompt):
            sent.add(1)
            return "[1]"
        return ask

    aliases = made_up(spark, "aliases", [])
    for _ in range(2):  # the second start finds everything in the log
        result = run_incremental(dialogs, phrases, aliases, factory, RUN, log, DAYS, slices=2)
        assert {r.dialog_id: r.status for r in result.outcomes.collect()} == {
            1: "empty_array", 2: "ok", 3: "empty_array", 4: "ok", 5: "ok", 6: "ok"}
        assert sent.value == 4
    own = spark.read.parquet(log).where(F.col("run_date") == DAYS[2])
    assert own.count() == 6 and select_final_reply(own, DAYS[2]).count() == 6


def test_query_agrees_with_transcripts_and_replies(spark, sf001):
    for scale in ("sf0.01", "odd"):
        d = sf001.replace("sf0.01", scale)
        texts = {(r.run_date, r.dialog_id): r.full_dialog_text for r in Q.backfill_transcripts(spark, d).collect()}
        answered = {k for k, v in brute_force.final_replies(d, by_run=True).items()
                    if brute_force.classify(v["reply"])[0] in ("ok", "no_data", "empty_array")}
        want = set()
        for (day, dialog_id), text in texts.items():
            if day == DAYS[2]:
                last = max((r for r in RECORDED_RUN_DATES if r < day and (r, dialog_id) in answered), default=None)
                state = "unanswered" if last is None else "unchanged" if texts.get((last, dialog_id)) == text else "changed"
                want.add((dialog_id, last, state))
        found = Q.plan_incremental_run(spark, d)
        assert dict(found.dtypes) == {"dialog_id": "bigint", "last_answered": "date", "state": "string"}
        rows = [tuple(r) for r in found.collect()]
        assert set(rows) == want and len(rows) == len(want)
        assert {"sf0.01": {"unchanged", "changed", "unanswered"}}.get(scale, set()) <= {r[2] for r in rows}
