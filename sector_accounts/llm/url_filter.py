"""URL filtering by rules and, where none fits, by the words in a URL.

Host names run words together. A unigram model over a tokenizer's whole words splits them by
the most probable way (Viterbi), and multinomial naive Bayes scores the words of host and path.
Its two classes are learned from all given URLs: those that hold an unwanted word stand for
blocked ones, so that the words which go with them count too.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sector_accounts.llm.tokens import tokenizer_file
from sector_accounts.sources.tables import read_table, store

TOKENIZER = "word_bpe_49k.json"

#: Host and path prefix with a verdict; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Words of sites that a text corpus does without: gambling, adult content, drug sales, spam and advert tracking.
UNWANTED = (
    "adult", "ads", "betting", "casino", "escort", "malware", "phishing", "pills", "poker", "porn", "sex", "spam", "track", "viagra", "warez", "xxx",
)

#: Unwanted words that harmless names are made of too ("trackandfield"). They tell of an unwanted site only
#: where they stand alone; cut from a longer name, each is a word of its own that the classifier learns.
DOUBTFUL = frozenset(("adult", "ads", "escort", "sex", "track"))

#: Occurrences that a word is taken to have had before, spread over both classes as all words are.
EXPECTED = 2.0

#: Words that the classifier knows at most, most frequent first.
VOCABULARY = 50_000

MAX_WORD = 24


def url_parts(url: Column) -> dict[str, Column]:
    """``host``, lower-cased, and ``path`` of a URL; both empty for NULL or without ``://``."""
    lower = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return {"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))}


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a parent domain of it and starts ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, path = rule.split("/", 1)
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, rule).otherwise(found)
    return found


def word_costs(spec: str) -> dict[str, float]:
    """Negative log probabilities of a BPE tokenizer's whole words. Such a file lists words by
    falling frequency, and their probability falls with their place (Zipf's law). Unwanted words
    that it lacks come last, as they would else be split into pieces and never be found."""
    words = (t.removesuffix("</w>") for t in json.loads(spec)["model"]["vocab"] if t.endswith("</w>"))
    words = list(dict.fromkeys([*(w for w in words if re.fullmatch("[a-z]{2,}", w)), *UNWANTED]))
    total = math.log(sum(1 / (i + 10) for i in range(len(words))))
    return {w: math.log(i + 10) + total for i, w in enumerate(words)}


def segment(name: str, costs: dict[str, float]) -> list[str]:
    """The most probable words of a name of letters; unknown stretches stay whole."""
    unknown = 12.0  # a letter outside any word costs more than a letter of a rare word
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        known = [(best[i][0] + costs[name[i:end]], i) for i in range(max(0, end - MAX_WORD), end) if name[i:end] in costs]
        best.append(min([*known, (best[end - 1][0] + unknown, end - 1)]))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        if name[start:end] not in costs:
            while start and best[start][1] == start - 1 and name[start - 1] not in costs:
                start -= 1
        words.append(name[start:end])
        end = start
    return words[::-1]


def url_words(urls: DataFrame, spec: str) -> DataFrame:
    """``urls`` (``page_id``, ``host``, ``path`` and more) with their ``words``."""
    shared = urls.sparkSession.sparkContext.broadcast(word_costs(spec))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[str]] = {}
            out = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True):
                words = []
                for name in re.findall("[a-z]+", f"{host} {path.lower()}"):
                    if name not in seen:
                        cut = segment(name, shared.value)
                        seen[name] = [f"{w}~" if w in DOUBTFUL else w for w in cut] if len(cut) > 1 else cut
                    words += seen[name]
                out.append(words)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.string()))], [*batch.schema.names, "words"])

    return urls.mapInArrow(run, T.StructType([*urls.schema.fields, T.StructField("words", T.ArrayType(T.StringType()))]))


def word_scores(urls: DataFrame) -> tuple[dict[str, float], float]:
    """Log odds of blocking for each word, and before any word, over all of ``urls``. Words are
    counted once per URL. The fewer URLs a word is in, the closer its odds are to those of all words,
    so that a rare one says little."""
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    each = urls.select(F.coalesce(unwanted, F.lit(False)).cast("long").alias("bad"), F.explode(F.array_distinct("words")).alias("word"))
    counts = each.groupBy("word").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n"))
    known = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    pages = urls.agg(F.count_if(unwanted).alias("bad"), F.count(F.lit(1)).alias("n")).first()
    usual = (sum(r.bad for r in known) + 1) / (sum(r.n for r in known) + 2)

    def odds(share: float) -> float:
        return math.log(share / (1 - share))

    scores = {r.word: odds((r.bad + EXPECTED * usual) / (r.n + EXPECTED)) - odds(usual) for r in known}
    return scores, math.log((pages.bad + 1) / (pages.n - pages.bad + 1))


def filter_urls(pages: DataFrame, spec: str, rules: dict[str, str] | None = None) -> DataFrame:
    """A verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule`` (NULL if none
    fits), ``verdict`` (``allow`` or ``block``) and ``score`` (log odds of blocking by words).

    NULL URLs and those without ``://`` have no host or path, fit no rule and are judged by the
    classes' frequency alone. Repeated rows are passed on; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns(url_parts(F.col("url"))).drop("url")
    urls = store(url_words(urls, spec), "url_words")
    scores, prior = word_scores(urls)
    shared = pages.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [prior + sum(shared.value.get(w, 0.0) for w in set(words)) for words in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"], pa.array(odds, pa.float64())], ["page_id", "host", "path", "score"])

    kind = urls.schema["page_id"].dataType.simpleString()
    scored = urls.mapInArrow(run, f"page_id {kind}, host string, path string, score double").withColumn("rule", matching_rule(rules))
    verdict = F.when(F.col("score") > 0, "block").otherwise("allow")
    for rule, action in rules.items():
        verdict = F.when(F.col("rule") == rule, action).otherwise(verdict)
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked."""
    return filter_urls(read_table(spark, root, "pages"), tokenizer_file(TOKENIZER))
