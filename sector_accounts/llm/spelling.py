"""Spelling variants: words that differ from a more frequent one by one letter.

The letters of two such words, as multisets, differ in at most two places. So when the alphabet
is dealt into parts, all differences lie in at most two of them: every choice of two parts is left
out in turn, and what remains of a word is one of its signatures. Near words share a signature,
so an equality join finds all pairs, and the edit distance confirms them. Signatures keep their
letters in the order of the word, so that anagrams seldom meet.

A vocabulary takes little room in its file and many times that in memory, and it has many signatures
a word. So the joins are merge joins: no table of words is ever sent to all tasks.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_accounts.sources.tables import store

#: Runs of letters: A to Z in either case and U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Stands in a signature for a letter that is left out but keeps its place.
GAP = "\0"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``word``) for every run of letters in whole texts, A to Z in lower case. NULL and
    empty texts have none."""
    run = F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(LETTERS), F.lit(0)))
    # Only A to Z are lower-cased; most words hold no other capital and take the faster way.
    lower = F.when(F.col("run").rlike("[À-Þ]"), F.translate("run", ascii_uppercase, ascii_lowercase)).otherwise(F.lower("run"))
    return docs.select(F.col(id_col).alias("doc_id"), run.alias("run")).select("doc_id", lower.alias("word"))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(``word``, ``n``): the words of some length that occur often enough."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _parts(words: DataFrame) -> list[str]:
    """The alphabet dealt into parts of like frequency, one part for each power of ten that the number of
    words reaches, but three at least. More parts make signatures longer, so that as a vocabulary grows the
    words that share one stay few."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    dealt = [r.letter for r in letters.orderBy(F.desc("count"), "letter").collect()]
    n = max(3, len(str(words.count())) - 1)
    # There and back again, so that no part gets the most frequent letter of every turn.
    turns = [*range(n), *reversed(range(n))]
    parts = [""] * n
    for i, letter in enumerate(dealt):
        parts[turns[i % len(turns)]] += letter
    return parts


def signatures(word: Column, parts: list[str]) -> Column:
    """The signatures of a word as an array of hashes.

    For a replaced letter two parts are left out, and gaps keep the other letters in their places;
    for one letter more or less a single part is, and the others close up.
    """
    replaced = [F.xxhash64(F.lit(f"{i} {j}"), F.translate(word, a + b, GAP * len(a + b))) for (i, a), (j, b) in combinations(enumerate(parts), 2)]
    return F.array(*replaced, *[F.xxhash64(F.lit(i), F.translate(word, a, "")) for i, a in enumerate(parts)])


def near_pairs(words: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``): all pairs of words, the smaller first, that differ by exactly one
    inserted, deleted or replaced code point."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"), _parts(words))).alias("signature"))
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return signed.join(other.hint("merge"), "signature").where(close).select("word", "n", "near", "near_n").distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``): the same pairs in both orders."""
    pairs = store(near_pairs(words), "near_words")
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for words with a ``form``: where following forms ends.

    Every round doubles the length of the step, and a form is at least twice as frequent as its word,
    so a few rounds do. Each ends in a stored table.
    """
    state = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = store(state.join(after.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        state = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return state


def group_variants(words: DataFrame) -> DataFrame:
    """Every word with the spelling that it is a variant of.

    ``words`` has distinct, non-NULL words (``word``) and how often they occur (``n``); other columns are
    ignored. A word's ``form`` is the most frequent of its near words (of equals, the first in code-point
    order) if that is at least twice as frequent, and ``form_n`` its frequency; ``root`` is where following forms
    ends, the word itself if it has none; ``n_near`` counts near words. An empty table gives an empty one.
    """
    words = store(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= 2 * F.col("n")
    found = store(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "word_forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
