"""Physical plans: filters reach the scans, scans read only what they use,
and reply decoding runs without Python."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from parley.operators import offers as of
from parley.operators import replies as rp
from parley.operators.inference import infer
from parley.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_lookback_and_line_reach_the_dialog_scan(spark, sf001):
    p = plan(Q.recent_transcripts_calendar(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", p)
    assert any("GreaterThanOrEqual(startedat,2026-01-04T00:00)" in f and "EqualTo(split_entityid," in f
               for f in pushed), pushed


def test_phrase_scan_reads_only_transcript_columns(spark, sf001):
    p = plan(Q.recent_transcripts_calendar(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", p)
    phrase = [s for s in schemas if "dialog_entityid" in s]
    assert phrase and all("confidence" not in s and "loaded_at" not in s and "object_id" not in s for s in phrase)


def test_reply_decoding_has_no_python(spark, sf001):
    calls = Q._calls(spark, sf001)
    classified = rp.classify_outcome(rp.select_final_reply(calls, Q.RUN.run_date))
    conformed = of.conform_records(rp.explode_records(classified), Q._aliases(spark, sf001))
    for df in (classified, conformed.where(F.col("accepted"))):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), p[:2000]


def test_model_call_is_the_python_step(spark):
    prompts = spark.createDataFrame([(1, "p")], "dialog_id long, prompt string")
    assert "MapInPandas" in plan(infer(prompts, lambda: (lambda s: s)))
