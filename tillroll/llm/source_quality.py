"""Quality rules judged per document and per source.

Some rules reject a document outright.  Others only raise suspicion: many
symbols, repeated lines or odd word lengths can be normal for a page, but on
a source where they are far more common than elsewhere they mark junk.  So
failures are counted per source, each source's rate is shrunk towards all
sources by a beta prior fitted to their rates, and a suspicious document is
dropped only where its source is clearly worse than the others.  Everything
runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import let
from tillroll.llm.tables import stored

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A rule is enforced on sources that fail it this many times as often as usual,
#: even when so many standard deviations are taken off their rate.
TIMES_USUAL = 2.0
DEVIATIONS = 2.0

#: Suspicions, by name, over the measures of a document.
SUSPICIONS = {
    "symbols": "10 * n_symbols > n_words",
    "lines": "n_dup_lines > 5 and 10 * n_dup_lines > 3 * n_lines",
    "lengths": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}


def _count_chars(text: Column, chars: str) -> Column:
    """How many of the ASCII characters ``chars`` a text has."""
    return reduce(lambda a, b: a + b, (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in chars)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that a text has at least twice.

    Windows are sorted by hash, so equal ones become neighbours; each window
    then adds the words up to the next repeated one, three at most.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("start")))

    def repeated(ordered):
        return F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)))

    def covered(starts):
        return F.aggregate(F.transform(starts, lambda s, i: F.least(
            F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))), F.lit(0).cast("long"), lambda a, b: a + b)

    starts = let(F.sort_array(windows), lambda ordered: F.transform(repeated(ordered), lambda w: w["start"]))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(F.sort_array(starts), covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` columns in ``document`` beside the measures of each text.

    A missing text is measured as an empty one.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
                       F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", "[ \\t-\\r]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit("[^ \\t-\\r]")))
    by_word = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             _repeated_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda l: F.struct(F.size(l).cast("long").alias("n_lines"),
                                             (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines")))
    return rows.select(
        "document", by_word.alias("by_word"), by_line.alias("by_line"),
        (F.char_length("text") - _count_chars(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        _count_chars(F.col("text"), SYMBOLS).alias("n_symbols"),
    ).select("document", "by_word.n_words", "word_chars", "n_symbols", "by_line.n_dup_lines",
             "by_word.n_repeat_words", "by_line.n_lines")


def with_base_verdict(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed``: too few words, or mostly repeated ones."""
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def source_rates(measured: DataFrame) -> DataFrame:
    """Per source and suspicion: the shrunk failure rate and whether the rule is enforced there.

    The columns are ``rate_<name>`` and ``bad_<name>``.  The prior has the mean
    of the sources' own rates and the variance that is left once the noise of
    counting is taken off.  A source of few documents, or any source among
    others like it, is therefore judged by what is usual.
    """
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in SUSPICIONS.items()]
    sources = measured.groupBy("source").agg(F.count("*").alias("n"), *failed)
    moments = sources.agg(F.avg(1 / F.col("n")).alias("noise"), *(
        f(F.col(name) / F.col("n")).alias(f"{kind}_{name}") for name in SUSPICIONS
        for kind, f in (("mean", F.avg), ("var", F.var_pop)))).first()
    columns = []
    for name in SUSPICIONS:
        mean = moments[f"mean_{name}"] or 0.0
        spread = (moments[f"var_{name}"] or 0.0) - mean * (1 - mean) * (moments["noise"] or 0.0)
        # Sources that differ by chance alone all get the usual rate.
        weight = max(1.0, mean * (1 - mean) / spread - 1) if spread > 1e-12 else 1e12
        rate = (F.col(name) + mean * weight) / (F.col("n") + weight)
        deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
        limit = min(TIMES_USUAL * mean, (1 + mean) / 2)
        columns += [rate.alias(f"rate_{name}"), (rate - DEVIATIONS * deviation > limit).alias(f"bad_{name}")]
    return sources.select("source", *columns)


def bad_sources(measured: DataFrame) -> DataFrame:
    """The sources on which some rule is enforced, stored, so that Spark knows their size before it joins them."""
    bad = [f"bad_{name}" for name in SUSPICIONS]
    return stored(source_rates(measured).where(" or ".join(bad)).select(F.col("source").alias("bad_source"), *bad),
                  "bad-sources")


def judge(measured: DataFrame, bad: DataFrame) -> DataFrame:
    """Adds ``kept`` to measured rows that have a ``source``.

    Rows without a source form a source of their own.
    """
    joined = measured.join(bad, F.col("source").eqNullSafe(F.col("bad_source")), "left")
    enforced = reduce(lambda a, b: a | b, (
        F.expr(rule) & F.coalesce(F.col(f"bad_{name}"), F.lit(False)) for name, rule in SUSPICIONS.items()))
    return joined.withColumn("kept", ~F.col("base_failed") & ~enforced).drop(*bad.columns)


def _measured(docs: DataFrame) -> DataFrame:
    return with_base_verdict(measure(docs)).withColumn("source", F.col("document.source"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdicts of every document."""
    measured = _measured(docs.select("doc_id", "source", "text"))
    measured = stored(measured.withColumn("doc_id", F.col("document.doc_id")).drop("document"), "quality")
    return judge(measured, bad_sources(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, unchanged.

    Texts are measured twice, for the sources and for the verdicts: that is
    cheaper than storing or moving them.
    """
    return judge(_measured(docs), bad_sources(_measured(docs.select("source", "text")))).where("kept").select("document.*")
