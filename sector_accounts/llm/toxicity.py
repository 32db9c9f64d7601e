"""Toxicity scoring by weak supervision.

Words and word beginnings that labelled documents show to go with toxicity act as voters, next
to a text pattern and to the annotators themselves. A generative label model
estimates how often each voter fires on toxic and on clean texts and how far voters repeat each
other, and gives every sampled document a posterior label. A linear classifier learned from
those posteriors scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.llm.batches import by_size
from sector_accounts.llm.samples import held_out
from sector_accounts.llm.tokens import split_words
from sector_accounts.sources.tables import read_table, store

#: Labelled documents that the model is fitted on at most.
SAMPLE_ROWS = 12_000

#: Voters that are kept at most, strongest first.
VOTERS = 400

#: Evidence that a feature needs to become a voter: documents times the log of its lift.
MIN_EVIDENCE = 8.0

#: Shares of the votes that the thinned copies of training rows keep.
THINNED = (0.3, 0.15)

THRESHOLD = 0.7

LETTERS = re.compile(r"[^\W\d_]+")


def features_of(part: str) -> set[str]:
    """Words of a piece of text, their beginnings (``abcd*``), and patterns (``!!``: shouting)."""
    found = {"!!"} if "!!" in part else set()
    for word in LETTERS.findall(part.lower()):
        found.add(word)
        found.update(f"{word[:n]}*" for n in (4, 5, 6) if len(word) > n)
    return found


def label_model(votes: np.ndarray, gold: np.ndarray, steps: int = 20) -> np.ndarray:
    """Posterior probability of toxicity for each row.

    ``votes`` (rows by voters, 0 or 1) holds who fires; ``gold`` the annotators' labels. Each
    voter has a rate on toxic and one on clean rows, estimated by expectation maximisation. Of
    voters that still fire together within a class, each counts for as much less.
    """
    posterior = np.where(gold == 1, 0.95, 0.05)
    weight, votes = np.ones(votes.shape[1], "f4"), votes.astype("f4")
    for step in range(steps):
        rates = [np.clip((p @ votes + 0.1) / (p.sum() + 1), 1e-4, 1 - 1e-4) for p in (posterior, 1 - posterior)]
        if step == steps // 2:
            rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
            rest /= np.maximum(np.linalg.norm(rest, axis=0), 1e-9)
            weight = 1 / np.maximum(np.abs(np.where(np.abs(c := rest.T @ rest) > 0.2, c, 0)).sum(axis=0), 1)
        agree = np.clip([(posterior @ (gold == 1) + 1) / (posterior.sum() + 2), ((1 - posterior) @ (gold == 1) + 1) / ((1 - posterior).sum() + 2)], 0.02, 0.98)
        on, off = np.log(rates[0] / rates[1]) * weight, np.log((1 - rates[0]) / (1 - rates[1])) * weight
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        odds = np.log(prior / (1 - prior)) + votes @ (on - off) + off.sum()
        odds += np.where(gold == 1, np.log(agree[0] / agree[1]), np.log((1 - agree[0]) / (1 - agree[1])))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def with_thinned(votes: np.ndarray, posterior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and copies of each with few of its votes, as short texts show few signs. Copies
    that lose all their votes are left out."""
    rows, labels = [votes], [posterior]
    for seed, share in enumerate(THINNED):
        thin = votes * (np.random.default_rng(seed).random(votes.shape) < share)
        kept = thin.any(axis=1) | ~votes.any(axis=1)
        rows.append(thin[kept])
        labels.append(posterior[kept])
    return np.vstack(rows), np.concatenate(labels)


def linear_classifier(x: np.ndarray, y: np.ndarray, steps: int = 1000, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent; weights and bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype("f4")
    rate = np.float32(4 / max(np.linalg.norm(x.T @ x, 2) / len(x), 1e-9))
    w = ahead = np.zeros(x.shape[1], "f4")
    y = y.astype("f4")
    for step in range(steps):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x) + penalty * ahead
        last, w = w, ahead - rate * gradient
        ahead = w + np.float32(step / (step + 3)) * (w - last)
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity of each text, by the features that occur in it."""
        words = split_words(texts)
        coded = words.flatten().dictionary_encode()
        names = {name: i for i, name in enumerate(self.weights)}
        known = [[names[f] for f in features_of(w) if f in names] for w in coded.dictionary.to_pylist()]
        marked = np.array([bool(k) for k in known], bool)
        place = coded.indices.to_numpy()
        hits = np.flatnonzero(marked[place]) if len(place) else place
        rows = np.searchsorted(words.offsets.to_numpy() - words.offsets[0].as_py(), hits, "right") - 1
        pairs = {(row, f) for row, p in zip(rows.tolist(), place[hits].tolist(), strict=True) for f in known[p]}
        odds = np.full(len(texts), self.bias)
        values = list(self.weights.values())
        for row, f in pairs:
            odds[row] += values[f]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``) outside
    the held-out third, from the ``rows`` labelled documents that come first by a hash of their
    id. NULL labels are left out. Without both toxic and clean ones there is nothing to learn,
    and every text gets the same low score."""
    chosen = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set().union(*map(features_of, set((t or "").split())))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "features"])

    # At most ``rows`` ids, so that broadcasting them is safe.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = store(sample.mapInArrow(read, "toxic int, features array<string>"), "toxicity_sample")
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not total.toxic or total.toxic == total.n:
        return ToxicityModel()
    counted = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
    evidence = F.col("hits") * F.log((F.col("hits") + 0.5) / (F.col("n") + 1) / (total.toxic / total.n))
    # A voter's documents are toxic for the most part; else it tells of their language or length.
    strong = counted.where(2 * F.col("hits") > F.col("n")).select("feature", evidence.alias("evidence")).where(F.col("evidence") > MIN_EVIDENCE)
    voters = sorted({r.feature for r in strong.orderBy(F.desc("evidence"), "feature").limit(VOTERS).collect()} | {"!!"})

    number = {v: i for i, v in enumerate(voters)}
    fired = sample.select("toxic", F.array_intersect("features", F.array(*map(F.lit, voters))).alias("fired")).collect()
    votes = np.zeros((len(fired), len(voters)), "u1")
    for row, r in enumerate(fired):
        votes[row, [number[f] for f in r.fired]] = 1
    posterior = label_model(votes, np.array([r.toxic for r in fired]))
    weights, bias = linear_classifier(*with_thinned(votes, posterior))
    return ToxicityModel({v: float(w) for v, w in zip(voters, weights, strict=True)}, bias)


def scorer(spark: SparkSession, model: ToxicityModel) -> Callable[..., Column]:
    """A column function from whole texts to scores between 0 and 1, higher for toxic ones. NULL
    and empty texts get the score of a text without any sign."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = by_size([pa.RecordBatch.from_arrays([texts], ["text"])], 0)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(part.column(0)) for part in slices)]))

    return lambda text: score(F.col(text).cast("string"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    score = scorer(spark, fit(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", score("text").alias("score")).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
