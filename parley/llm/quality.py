"""Quality rules whose cut-offs carry a guarantee.

A rule rejects a text whose measure exceeds a cut-off. Labelled texts decide
the cut-offs: for each stratum and rule, cut-offs are tested from the most
lenient to stricter ones, and one is certified while an exact binomial test
shows that it rejects at most the allowed share of good texts. Testing in a
fixed order needs no correction between cut-offs; between strata and rules the
error is divided (Bonferroni). Of the certified cut-offs the one that best
parts bad from good texts is used. Without enough labels nothing is certified
and nothing rejected.

Everything here is DataFrame functions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.runtime import materialize

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_PLAIN = "[^#*$%&|<>A-Z!]+"  # what no character count is about
WINDOW = 5

#: Measures that rules put a cut-off on, from columns of ``measure``.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}
CUTOFFS = [0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01]


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once for all uses in lambdas."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, others: str) -> Column:
    """How many characters are left without ``others`` (a regular expression)."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds at least twice."""

    def windows(hashes: Column) -> Column:
        one = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])
        return F.when(F.size(hashes) > WINDOW, F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), one))

    def repeated(found: Column) -> Column:
        """Starts of the windows whose hash occurs again, in order."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])), lambda x: x["i"]
        )))

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        add = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"))
        return F.aggregate(starts, start, add, lambda acc: acc["n"])

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # most texts repeat no window, and need no sorting to know it
    count = lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(repeated(found)))
    return F.coalesce(_let(hashes, lambda h: _let(windows(h), count)), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text (null: no words).

    Words part at spaces and control white space. ``word_chars`` counts their
    code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    lines with a word that equal an earlier one, ``n_repeat_words`` the words
    in five-word windows found at least twice. ``base_failed`` marks texts
    under 10 words or with over a fifth of their words in such windows.
    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(body, F.lit(_SPACES))
    words = F.when(inner != "", F.split(inner, _SPACE)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    out = docs.withColumns({
        "_parts": F.struct(
            _let(words, lambda w: F.struct(
                F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated")
            )).alias("words"),
            _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        ),
        "_marks": F.regexp_replace(body, _PLAIN, ""),
    })
    parts = F.col("_parts")
    out = out.withColumns({
        "n_words": parts["words"]["n"].cast("long"),
        "word_chars": parts["words"]["chars"].cast("long"),
        "n_symbols": _count(F.col("_marks"), "[A-Z!]+"),
        "n_capitals": _count(F.col("_marks"), "[^A-Z]+"),
        "n_exclamations": _count(F.col("_marks"), "[^!]+"),
        "n_repeat_words": parts["words"]["repeated"].cast("long"),
        "n_lines": parts["lines"]["n"].cast("long"),
        "n_dup_lines": (parts["lines"]["n"] - parts["lines"]["distinct"]).cast("long"),
    }).drop("_parts", "_marks")
    return out.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k up to n p; above it 1.

    The largest term is built from logarithms and the smaller ones follow by
    their ratios, so that no term underflows.
    """
    steps = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    top = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.log((n - i + 1) / i)) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * i * (1 - p) / ((n - i + 1) * p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    total = F.aggregate(F.reverse(steps), first, add, lambda acc: acc["sum"])
    return F.when(k > n * p, 1.0).otherwise(F.exp(top) * total)


def certify_cutoffs(measured: DataFrame, stratum: str = "stratum", good: str = "good",
                    allowed: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cut-offs (stratum, rule, cutoff) certified by measured, labelled texts.

    With probability 1 - ``error`` no rule rejects more than its equal part of
    ``allowed`` of the good texts of any stratum.
    """
    part = allowed / len(RULES)
    texts = measured.where(~F.col("base_failed") & F.col(good).isNotNull())
    values = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(rule).alias("value")) for name, rule in RULES.items()])
    over = [F.count_if(F.col(label) & (F.col("r.value") > c)).alias(f"{label}{i}") for i, c in enumerate(CUTOFFS) for label in ("_good", "_bad")]
    counts = (
        texts.select(F.col(stratum).alias("stratum"), F.col(good).alias("_good"), (~F.col(good)).alias("_bad"), F.explode(values).alias("r"))
        .groupBy("stratum", F.col("r.rule").alias("rule"))
        .agg(F.count_if("_good").alias("goods"), F.count_if("_bad").alias("bads"), *over)
    )
    number = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))  # one row per stratum and rule
    cut = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"_good{i}").alias("lost"), F.col(f"_bad{i}").alias("caught")) for i, c in enumerate(CUTOFFS)
    ])).alias("c")
    tests = counts.withColumn("tests", number).select("stratum", "rule", "goods", "bads", "tests", cut)
    passed = tests.where((F.col("c.caught") > 0) & (binomial_tail(F.col("c.lost"), F.col("goods"), part) <= error / F.col("tests")))
    gain = F.col("c.caught") / F.col("bads") - F.col("c.lost") / (part * F.col("goods"))
    return passed.groupBy("stratum", "rule").agg(F.max_by("c.cutoff", F.struct(gain, F.col("c.cutoff"))).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "stratum") -> DataFrame:
    """Add ``kept``: false if a text fails the base limits or a certified cut-off."""
    names = {rule: f"_{rule}" for rule in RULES}
    row = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(c) for r, c in names.items()])
    failed = F.col("base_failed")
    for rule, column in names.items():
        failed = failed | (F.expr(RULES[rule]) > F.coalesce(F.col(column), F.lit(float("inf"))))
    joined = measured.join(F.broadcast(row), F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("kept", ~failed).drop("_stratum", *names.values())


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", text: str = "text",
                        allowed: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text and a stratum column) and
    tell which the rules keep.

    Cut-offs come from all texts labelled in ``labels`` (doc_id, quality).
    Strata are few values, such as languages; null is one. Each text is
    measured once, and the measures are kept as a table. The text column is
    left out; other columns stay, but for those the new ones replace.
    """
    labels = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("_label"))
    measured = materialize(measure(docs.withColumnRenamed(stratum, "_of"), text).drop(text))
    cutoffs = certify_cutoffs(measured.join(labels, "doc_id"), "_of", "_label", allowed, error)
    return judge(measured, cutoffs, "_of").withColumnRenamed("_of", stratum)
