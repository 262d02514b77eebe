"""A live run that stops goes on from its call log."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from parley.operators.replies import select_final_reply
from parley.plans.pricing import call_pending
from parley.settings import PricingRun


def test_no_answered_dialog_is_called_again(spark, tmp_path):
    run = PricingRun(as_of=datetime(2026, 1, 11), run_date=date(2026, 1, 11))
    # Invented dialogs; dialog 3 never gets an answer.
    transcripts = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "dialog_id long, full_dialog_text string")
    calls, log = spark.sparkContext.accumulator(0), str(tmp_path / "calls")

    def factory():
        def ask(prompt):
            calls.add(1)
            if "text 3\n" in prompt:
                raise TimeoutError("no answer")
            return 'quoted " reply\n'

        return ask

    def stopping():
        raise RuntimeError("the model is gone")

    part = F.pmod(F.xxhash64("dialog_id"), F.lit(4))
    first = transcripts.where(part < 2)
    call_pending(first, factory, run, log, slices=4)  # what a run had kept when it stopped
    with pytest.raises(Exception, match="the model is gone"):
        call_pending(transcripts, stopping, run, log, slices=4)
    logged = call_pending(transcripts, factory, run, log, slices=4)
    assert calls.value == 39 + run.max_attempts == logged.count()
    replies = {r.dialog_id: r.reply for r in select_final_reply(logged, run.run_date).collect()}
    assert replies == {i: None if i == 3 else 'quoted " reply\n' for i in range(40)}
    call_pending(transcripts, factory, run, log, slices=4)
    assert calls.value == 39 + run.max_attempts


def test_prompts_carry_masked_numbers(spark, tmp_path):
    run = PricingRun(as_of=datetime(2026, 1, 11), run_date=date(2026, 1, 11))
    # A made-up card number with a valid checksum, and a made-up contract number.
    texts = [(1, "CLIENT: card 4111 1111 1111 1111, contract 12345678, 1.5%")]
    transcripts = spark.createDataFrame(texts, "dialog_id long, full_dialog_text string")
    logged = call_pending(transcripts, lambda: lambda prompt: prompt, run, str(tmp_path / "calls"), slices=1)
    reply = select_final_reply(logged, run.run_date).first().reply
    assert "card **** **** **** ****, contract ********, 1.5%" in reply
