"""Spelling variants against a brute-force comparison of all words."""

from __future__ import annotations

import random

from sector_accounts.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if _near(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_equals_brute_force(spark):
    draw = random.Random(3)
    # Words made up for the test; few letters, so that anagrams, repeated letters and chains occur.
    counts = {"".join(draw.choice("aabcé") for _ in range(draw.randint(4, 7))): draw.choice([1, 2, 3, 4, 8, 16, 16, 40]) for _ in range(700)}
    counts |= {"harbour": 100, "harbor": 30, "harbr": 5, "abroad": 3, "aboard": 3, "straße": 9, "strase": 2, "𝒳ray": 2, "xray": 4}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    got = spelling.group_variants(rows)
    assert {tuple(r) for r in got.collect()} == _brute(counts) and got.count() == len(counts)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE école École×2 don't"), (2, None), (3, ""), (4, "12 34"), (None, "École")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, "École".replace("É", "É").replace("C", "c")), (1, "école"), (1, "École×"), (1, "don"), (1, "t"), (None, "École")]
    assert {tuple(r) for r in spelling.vocabulary(spelling.letter_runs(docs), 5, 2).collect()} == {("École", 2)}


def test_empty_vocabulary(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_signatures_are_never_sent_to_all_tasks(spark):
    words = spark.createDataFrame([("harbour", 9), ("harbor", 3)], "word string, n long")
    pairs = spelling.near_pairs(words)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("harbor", 3, "harbour", 9)]
