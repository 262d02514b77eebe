"""Numbering within groups and global ranks, against plain windows."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from parley.operators.ordering import global_rank, in_ranked_order, number_within
from parley.operators.transcripts import join_keep_empty, number_phrases, select_dialogs
from parley.plans import queries as Q
from parley.sources.tables import load


def test_busy_group_numbered_across_tasks(spark):
    # One group holds most rows; ties in the order column are broken by v.
    rows = [(1, i % 7, i) for i in range(500)] + [(g, g % 3, g) for g in range(2, 60)] + [(None, 1, 1), (None, 0, 2)]
    df = spark.createDataFrame(rows, "g long, t long, v long")
    order = [F.col("t").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = number_within(df, "g", order, "n", hot_rows=100, partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))


def test_number_phrases_same_with_forced_split(spark, sf001):
    sel = select_dialogs(load(spark, sf001, "dialogs"), Q.RUN.split, Q.RUN.as_of)
    joined = join_keep_empty(sel, load(spark, sf001, "phrases"))
    plain = Counter(map(tuple, number_phrases(joined).collect()))
    split = number_phrases(joined, hot_rows=20)
    assert Counter(map(tuple, split.select(*joined.columns, "phrase_order").collect())) == plain


def test_global_rank(spark):
    df = spark.createDataFrame([(k, str(k)) for k in range(1000, 0, -3)], "k long, s string")
    got = {r["k"]: r["rank"] for r in global_rank(df, "k", partitions=5).collect()}
    keys = sorted(got)
    assert [got[k] for k in keys] == list(range(1, len(keys) + 1))


def test_rows_in_ranked_order(spark):
    for size, partitions in ((1000, 7), (3, 7), (1, 1), (0, 4), (50, 1)):
        df = spark.range(size).selectExpr("id * id * 37 % 1000003 AS k", "id").repartition(3)
        rows = in_ranked_order(df, "k", partitions=partitions).collect()
        assert [(r.k, r.rank) for r in rows] == [(k, i) for i, k in enumerate(sorted(r.k for r in df.collect()), 1)]


def test_transcripts_move_once_for_their_order(spark, sf001):
    plan = Q.sort_dialogs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") + plan.count("rangepartitioning") <= 1 and "Sort [dialog_id" in plan


def test_busy_dialog_lines_sorted_across_tasks(spark, sf001):
    from parley.operators.transcripts import dialog_lines
    phrases = load(spark, sf001, "phrases")
    plain = {r["dialog_id"]: (r["n_text"], r["lines"]) for r in dialog_lines(phrases).collect()}
    split = {r["dialog_id"]: (r["n_text"], r["lines"]) for r in dialog_lines(phrases, hot_rows=30).collect()}
    assert split == plain
    assert max(n for n, _ in plain.values()) > 30


def test_backfill_same_with_busy_groups_split(spark, sf001):
    from parley.plans.pricing import backfill_transcripts
    d, p = load(spark, sf001, "dialogs"), load(spark, sf001, "phrases")
    plain = Counter(map(tuple, backfill_transcripts(d, p, Q.RUN).collect()))
    split = Counter(map(tuple, backfill_transcripts(d, p, Q.RUN, hot_rows=10).collect()))
    assert split == plain
