"""Quality rules as a short-circuit cascade of column expressions.

Counts of words, symbols and repetitions are taken from every whole text. The rules that judge
them are ordered by measurement: on a small sample each rule's run time and share of rejected
documents is taken, and the rule that rejects most per second comes first. A document that
one rule rejects is not put to the rules behind it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.sources.tables import read_table, store

#: Documents on which cost and selectivity are estimated; they decide the order only.
SAMPLE_ROWS = 2000

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in an eight-word window which the text holds twice or more.

    Windows are compared by 64-bit hashes. Texts without a repeated window, nearly all, need
    no sorting; else equal hashes become neighbours, and the repeated windows' starts in text
    order give the covered words.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(at: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(at, i)["h"] == F.get(at, j)["h"], F.lit(False))
            twice = F.filter(F.transform(at, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["i"])), lambda i: i.isNotNull())
            return F.sort_array(twice)

        width = lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
        return _let(placed, lambda at: _let(starts(at), width))

    def windows(hashes: Column, span: int = 1) -> Column:
        """Hashes of eight words from hashes of ``span`` words, doubling the span each time."""
        if span == WINDOW:
            return F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        after = lambda h: F.slice(h, span + 1, F.size(h))
        return _let(F.zip_with(hashes, after(hashes), lambda x, y: F.xxhash64(x, y)), lambda h: windows(h, 2 * span))

    # The optimizer may put the expression behind ``words`` in its place, so it is bound first.
    counted = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: windows(h)), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text; NULL is an empty text. Keeps ``words`` and ``lines`` (those
    that hold a word) for the rules."""
    split = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return split.select(
        "doc_id", "words", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all("text", F.lit("[#*$%&|<>]"), F.lit(0))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short to judge, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


#: Rules by name; each holds for documents to reject.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.3 * F.col("n_words"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
    "duplicate_lines": lambda: F.col("n_dup_lines") > 0.5 * F.size("lines"),
    "no_letters": lambda: F.size(F.filter("words", lambda w: w.rlike(r"\p{L}"))) < 0.7 * F.col("n_words"),
    "stutter": lambda: _let(F.col("words"), lambda w: F.size(F.filter(
        F.transform(w, lambda x, i: F.coalesce(x == F.get(w, i - 1), F.lit(False))), lambda same: same))) > 0.3 * F.col("n_words"),
}


def order_rules(measured: DataFrame, rules: dict[str, Callable[[], Column]]) -> list[str]:
    """Names of ``rules`` by rejected documents per second on a sample, greatest first."""
    sample = store(measured.limit(SAMPLE_ROWS), "rule_sample").where(~base_failed())
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule())).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(gain, key=gain.get, reverse=True)


def judge(measured: DataFrame, rules: dict[str, Callable[[], Column]] | None = None) -> DataFrame:
    """``measured`` with ``base_failed``, ``rejected_by`` (the first rule in the measured order
    that rejects a document) and ``kept``. The order never changes ``kept``."""
    rules = RULES if rules is None else rules
    verdict = F.when(base_failed(), "base")
    for name in order_rules(measured, rules):
        verdict = verdict.when(rules[name](), name)
    judged = measured.withColumns({"base_failed": base_failed(), "rejected_by": verdict})
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return judge(measure(read_table(spark, root, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
