"""Language identification by nearest centroid.

A text is a vector of character trigrams, with logarithmic counts so that a word repeated many
times doesn't hide the others, weighted by inverse document frequency and scaled to length one.
Every language is described by several centroids, clustered from a bounded sample of its
documents, and a text gets the language of the centroid with the greatest cosine. Texts further
away from it than nearly all texts of that language with as many different trigrams are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.llm.samples import held_out
from sector_accounts.sources.tables import read_table, store

#: Labelled documents of each language that the classifier is fitted on: about so many, or all if there are fewer.
SAMPLE_PER_LANGUAGE = 1000

#: Centroids of each language at most, and the share of its texts that one must stand for. A few
#: texts partly in another language would else bring a centroid that draws that language in.
CENTROIDS = 4
LEAST_SHARE = 0.05

DIMENSIONS = 4096

#: A text is rejected below SLACK times this quantile of the cosines that texts of its language and
#: size have with centroids learned without them. The quantile passes over a few junk texts.
QUANTILE = 0.02
SLACK = 0.9

#: Texts that a size needs for a quantile of its own, and the parts that are left out in turn.
SUPPORT = 20
FOLDS = 4

#: Sizes, by powers of two of the number of different trigrams.
SIZES = DIMENSIONS.bit_length()

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter trigrams, words being set apart by blanks; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = codes[np.concatenate([[True], letter[1:] | letter[:-1]])]  # one blank between words
    codes = np.concatenate([[32], codes, [32]]).astype("u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS).astype("f4")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * idf)


def _size(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((counts > 0).sum(axis=-1), 1)).astype(int)


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced starts; centroids of length one, without those of few texts."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    share = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids)) / len(vectors)
    return centroids[share >= min(LEAST_SHARE, share.max())]


def lowest_cosines(vectors: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The lowest cosine by size that still counts as the language of ``vectors``; NaN for all
    sizes if there are too few texts to tell."""
    fold = np.arange(len(vectors)) % FOLDS
    cosines = np.zeros(len(vectors))
    for f in range(FOLDS if len(vectors) >= SUPPORT else 0):
        cosines[fold == f] = (vectors[fold == f] @ cluster(vectors[fold != f], CENTROIDS).T).max(axis=1)
    own = [c for c in range(SIZES) if (sizes == c).sum() >= SUPPORT]
    if not own:
        return np.full(SIZES, np.nan)
    lowest = {c: SLACK * float(np.quantile(cosines[sizes == c], QUANTILE)) for c in own}
    # A size with few texts follows the nearest one with enough. The cosine of a short text grows
    # with the root of its number of trigrams, that of a long one hardly at all.
    nearest = [min(own, key=lambda o: abs(o - c)) for c in range(SIZES)]
    return np.array([lowest[n] * 2 ** (min(c - n, 0) / 2) for c, n in enumerate(nearest)])


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    floor: np.ndarray  # lowest accepted cosine of each centroid by size

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is rejected."""
        counts = trigrams(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ _vectors(counts, self.idf)
        best = int(cosines.argmax())
        score = min(max(float(cosines[best]), 0.0), 1.0)
        return self.languages[best], score, score < self.floor[best, _size(counts)]


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) outside the held-out third: for each
    language about ``per_language`` documents, chosen by a hash of their id. NULL
    languages are left out; without any labelled text the model knows no language."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    chosen = labelled.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), "size") < per_language).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, counts.tobytes()) for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    if (counts := trigrams(text)) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "counts"])

    # About per_language ids of each language, so that broadcasting them is safe.
    sample = docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")
    sample = store(sample.mapInArrow(count, "lang string, counts binary"), "language_sample")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total += np.frombuffer(counts, "f4") > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([n])], ["total", "n"])

    parts = sample.select("counts").mapInArrow(presence, "total binary, n long").collect()
    n = sum(p.n for p in parts)
    idf = np.log((n + 1) / (sum((np.frombuffer(p.total) for p in parts), np.zeros(DIMENSIONS)) + 1)).astype("f4") + 0.1

    def centroids(group: pa.Table) -> pa.Table:
        counts = np.array([np.frombuffer(c, "f4") for c in group["counts"].to_pylist()])
        vectors = _vectors(counts, idf)
        found, lowest = cluster(vectors, CENTROIDS), lowest_cosines(vectors, _size(counts))
        return pa.table({"lang": [group["lang"][0].as_py()], "centroids": [found.astype("f4").tobytes()], "lowest": [lowest.tolist()]})

    fitted = sample.groupBy("lang").applyInArrow(centroids, "lang string, centroids binary, lowest array<double>").orderBy("lang").collect()
    vectors = [np.frombuffer(r.centroids, "f4").reshape(-1, DIMENSIONS) for r in fitted]
    floor = np.array([r.lowest for r in fitted]).reshape(-1, SIZES)
    # A language with too few texts takes the lowest bounds of the others, 0 if there are none.
    told = floor[~np.isnan(floor).any(axis=1)]
    floor = np.where(np.isnan(floor), told.min(axis=0) if len(told) else 0.0, floor)
    return LanguageModel(
        [r.lang for r, v in zip(fitted, vectors, strict=True) for _ in v],
        np.concatenate(vectors) if vectors else np.zeros((0, DIMENSIONS), "f4"), idf,
        np.repeat(floor, [len(v) for v in vectors], axis=0),
    )


def identifier(spark: SparkSession, model: LanguageModel) -> Callable[..., Column]:
    """A column function from whole texts to ``lang_pred``, ``score`` (cosine) and ``rejected``.
    Texts without letters, NULL ones too, are ``und`` and rejected."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for text in texts.to_pylist()]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return lambda text: identify(F.col(text).cast("string"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", identifier(spark, fit(docs))("text").alias("found"))
    return found.select("doc_id", held_out().alias("held_out"), "found.*")
