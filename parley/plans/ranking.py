"""Which dialogs to send to the model first, when not all can be sent.

A logistic regression over the words of past transcripts learns which dialogs
turned out to hold offers. Numbers are replaced by one sign, since it matters
that a price was named, not which. Training and scoring are Spark ML, so both
are spread over the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.ordering import global_rank
from parley.operators.transcripts import recent_transcripts, select_dialogs
from parley.plans.backfill import classified_by_run, records_by_run
from parley.plans.incremental import ANSWERED
from parley.runtime import materialize
from parley.settings import PricingRun


def _words(transcripts: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.lower("full_dialog_text"), "[0-9]+", "0")
    return transcripts.withColumn("_words", F.regexp_extract_all(text, F.lit(r"[\p{L}0%]+"), 0))


def offer_labels(calls: DataFrame, aliases: DataFrame, run: PricingRun) -> DataFrame:
    """``dialog_id, label`` of every dialog that a run of the log answered: 1
    when a reply of any run gave an accepted offer, else 0."""
    classified = classified_by_run(calls, run.max_attempts)
    found = records_by_run(classified, aliases, run).where("accepted").select("dialog_id", F.lit(1.0).alias("label"))
    answered = classified.where(F.col("status").isin(*ANSWERED)).select("dialog_id", F.lit(0.0).alias("label"))
    return found.unionByName(answered).groupBy("dialog_id").agg(F.max("label").alias("label"))


def learn_ranking(transcripts: DataFrame, labels: DataFrame, features: int = 1 << 16) -> PipelineModel | None:
    """A model of which transcripts hold offers; None unless there are labelled
    transcripts of both kinds to learn from."""
    rows = materialize(_words(transcripts.join(labels, "dialog_id")).select("_words", "label"))
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=features, binary=True),
        IDF(inputCol="_counts", outputCol="_weighted", minDocFreq=2),
        Normalizer(inputCol="_weighted", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_chance", regParam=0.001, maxIter=50),
    ]).fit(rows)


def rank_transcripts(transcripts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``dialog_id``, ``score`` (0 to 1, higher: likelier to hold offers) and
    ``call_rank`` from 1, equal scores by dialog id. Without a model all score 0.5."""
    if model is None:
        scored = transcripts.select("dialog_id", F.lit(0.5).alias("score"))
    else:
        scored = model.transform(_words(transcripts)).select("dialog_id", vector_to_array("_chance")[1].alias("score"))
    scored = materialize(scored.withColumn("_order", F.struct(-F.col("score"), "dialog_id")))
    return global_rank(scored, "_order", "call_rank").select("dialog_id", "score", "call_rank")


def rank_dialogs_for_calls(dialogs: DataFrame, phrases: DataFrame, calls: DataFrame, aliases: DataFrame,
                           run: PricingRun, new_days: int = 2, past_days: int = 9) -> DataFrame:
    """Rank the dialogs of the last ``new_days`` by what the replies to those of
    the days before, back to ``past_days``, have taught."""
    texts = materialize(recent_transcripts(dialogs, phrases, run.split, run.as_of, past_days))
    new = select_dialogs(dialogs, run.split, run.as_of, new_days).select(F.col("object_id").alias("dialog_id")).distinct()
    model = learn_ranking(texts.join(new, "dialog_id", "left_anti"), offer_labels(calls, aliases, run))
    return rank_transcripts(texts.join(new, "dialog_id", "left_semi"), model)
