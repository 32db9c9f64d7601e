"""Operators on text corpora against brute force, exact round trips and odd rows. All texts,
pages and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from sector_accounts.llm import (
    bpe, exact_dedup, jaccard_join, language_id, main_text, packing, quality_rules, toxicity, url_filter, warc,
)
from sector_accounts.llm.batches import by_size
from sector_accounts.llm.components import components
from sector_accounts.llm.lexicon import Lexicon, compile_lexicon
from sector_accounts.llm.tokens import encode_column, split_parts, split_words, tokenizer_file, word_encoder

STORY = "The ship left the harbour at dawn and nobody on the pier knew where the captain meant to take her that day"
TEXTS = [
    None, "", "   ", "one", STORY, STORY, STORY.upper(), STORY.replace(" ", "\t \n"), STORY + " again", STORY + " or the next",
    "a  b   c\n\n\nd    e  f\x1c g", "x" * 5000, "don't <|endoftext|> stop", "Σίσυφος İstanbul é ﬁn 漢字 \U0001f600",
    f"{STORY}\n{STORY}\nend of text here", "!!! *** $$$ ### " * 20, " ".join(f"w{i}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


text = st.text(st.sampled_from("abcXYZ éßΣ  \n\t\r\x1c\x85  .,!'s0漢́<|"), max_size=40)


@settings(max_examples=150, deadline=None)
@given(st.lists(text, min_size=1, max_size=4))
def test_words_encode_as_whole_texts_do(texts):
    import pyarrow as pa

    for name, split, lower in ((packing.TOKENIZER, split_words, True), (bpe.TOKENIZER, split_parts, False)):
        spec = tokenizer_file(name)
        ends, ids = encode_column(split(pa.array(texts)), word_encoder(spec, lower))
        whole = Tokenizer.from_str(spec)
        for i, t in enumerate(texts):
            assert ids[ends[i] : ends[i + 1]].tolist() == whole.encode(t, add_special_tokens=False).ids, (name, t)


def test_packing_cuts_every_id_into_one_sequence(docs, empty):
    spec = tokenizer_file(packing.TOKENIZER)
    rows, whole = packing.pack(docs, spec).collect(), Tokenizer.from_str(spec)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, t in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert all(r.length == 1 << r.bucket <= 2048 and len(r.token_ids) == 4 * r.length for r in pieces)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == whole.encode(t or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    assert packing.pack(empty, spec).count() == 0


def test_bpe_round_trip(docs, empty):
    spec = tokenizer_file(bpe.TOKENIZER)
    whole = Tokenizer.from_str(spec)
    lexicon = bpe.share_lexicon(docs, spec)
    rows = bpe.decode(bpe.encode(docs, spec, lexicon), spec).collect()
    assert bpe.encode_and_decode(docs, spec, lexicon).collect() == rows
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {i: (whole.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(TEXTS)}
    assert bpe.encode(empty, spec, bpe.share_lexicon(empty, spec)).count() == 0


def test_lexicon_holds_its_words_alone(tmp_path):
    entries = {w: zlib.crc32(w.encode()).to_bytes(4, "little") * (len(w) % 3) for w in ("", "a", "ab", "nab", "tab", "tabs", "über", "nabs")}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    assert Lexicon(str(tmp_path / "lexicon")).lookup([*entries, "b", "ta", "tabss", "ü"]) == entries


def test_exact_dedup_keeps_the_smallest_id(docs, empty):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    digests = exact_dedup.text_digests(docs)
    for seen in (exact_dedup.first_half(digests), exact_dedup.F.lit(False), exact_dedup.F.lit(True)):
        for r in exact_dedup.deduplicate(digests, seen).collect():
            same = [i for i, t in enumerate(norm) if t == norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), same[0] == r.doc_id)
            assert bytes(r.digest) == hashlib.sha256(norm[r.doc_id].encode()).digest()
    none = exact_dedup.text_digests(empty)
    assert exact_dedup.deduplicate(none, exact_dedup.first_half(none)).count() == 0


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(1).integers(0, 2**64, (5000, 4), "u8")
    slots = exact_dedup.slots_of(exact_dedup.perfect_hash(digests), digests)
    assert sorted(slots) == list(range(5000))


def shingles(t: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("block", "bits"), [(jaccard_join.BLOCK_SHINGLES, jaccard_join.MAP_BITS), (4000, 64)])
def test_similar_documents_are_grouped_as_by_brute_force(spark, docs, empty, monkeypatch, block, bits):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "MAP_BITS", bits)
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in rng.integers(0, 500, 120)]
    edits = [" ".join(w if rng.random() > 0.015 else "edit" + str(k) for w in base) for k in range(300)]
    texts = TEXTS + edits
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(edits, len(TEXTS)))))
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(frame).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least, strict=True))}
    assert jaccard_join.group_similar(empty).count() == 0


def test_both_deduplications_keep_one_row_of_each_text(spark):
    other = "Nobody had told the miller that his barn would be sold before the winter and he laughed when he heard it"
    rows = [(7, STORY), (3, STORY), (3, STORY), (None, STORY), (None, other), (None, other), (5, "one"), (5, "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = {(3, STORY), (None, other), (5, "one"), (5, "two")}
    for stage in (corpus_pipeline.drop_repeats, corpus_pipeline.drop_near_copies):
        found = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert len(found) == len(kept) and set(found) == kept


def test_map_of_ids_passes_every_member_and_few_others(spark):
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "'text' AS text", "1 AS bit")
    found = jaccard_join.likely_members(docs, docs.where("doc_id % 7 = 0").select("doc_id"))
    ids = {r.doc_id for r in found.collect()}
    assert ids >= {i for i in range(-5000, 5000) if i % 7 == 0} and len(ids) < 1450


def test_components_of_a_long_path(spark):
    found = components(spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(100, 99)])))
    assert {r.id: r.component for r in found.collect()} == dict.fromkeys(range(1, 60), 0) | {100: 99}


def test_quality_counts(docs, empty):
    for r in quality_rules.judge(quality_rules.measure(docs)).collect():
        t = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(8)}
        lines = [line for line in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge(quality_rules.measure(empty)).count() == 0


def test_archive_gives_exact_records_back(spark, tmp_path):
    pages = [(1, "http://a/", "x" * 200), (2, "http://b/\r\nEvil: 1", "x" * 200), (3, None, None), (4, "http://c/", "é"), (5, "http://d/", "é")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS payload")
    warc.write_archive(frame, str(tmp_path / "archive"))
    rows = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).withColumns(
        {"kind": warc.header("WARC-Type"), "refers": warc.header("WARC-Refers-To"), "record": warc.record_bytes()}).collect()}
    assert {i: (r.kind, r.refers) for i, r in rows.items()} == {i: ("response", None) for i in (1, 3, 4, 5)} | {2: ("revisit", "<urn:page:1>")}
    for i, _, page in pages:
        r, payload = rows[i], (page or "").encode()
        assert bytes(r.payload) == payload and r.payload_digest == hashlib.sha256(payload).hexdigest()
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)$", head)[1]) == len(body) - 4 and b"\r\nEvil" not in head
    warc.write_archive(frame.where("false"), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header><h2>Site</h2></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies here on this page.</div><article><h1>Ships &amp; harbours</h1><p>The first <b>par</b>agraph is long enough.
<p>The second&nbsp;one<br>follows.<form><input>Search for it.</form><aside>Read more of this.</aside><p>Short</article>
<section id=comments><p>A reader disagrees with all of this, at length.</p></section><footer>Imprint and terms.</footer>"""


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "Ships & harbours The first paragraph is long enough. The second one follows. Short"
    assert [main_text.main_text(p) for p in (None, "", "<nav>x</nav>", "<p", "</p></div>", "<!-- x")] == [""] * 6
    frame = spark.createDataFrame([(1, None, None), (1, "u", PAGE)], "page_id long, url string, html string").selectExpr("*", "1 AS text")
    assert main_text.extract(frame).count() == 2


ARTICLE = "<h1>Ships</h1><p>The first paragraph is long enough.</p><p>The second one follows it closely.</p>"
ASIDE = '<div class="sidebar"><p>Other stories of this week.</p></div><div id="comments"><p>A reader disagrees with all of this, at length.</p></div>'


@pytest.mark.parametrize("page", [
    f'<html class="no-sidebar"><body class="has-sidebar"><article>{ARTICLE}</article>{ASIDE}</body></html>',
    f'<body><article class="post comments-open">{ARTICLE}</article>{ASIDE}</body>',
    f'<body><form id="page"><div>{ARTICLE}</div>{ASIDE}</form></body>',
    f'<body><main><div class="with-sidebar"><article>{ARTICLE}</article>{ASIDE}</div></main></body>',
    f'<body><div class="has-sidebar"><div class="text">{ARTICLE}</div>{ASIDE}</div></body>',
])
def test_names_around_the_article_do_not_hide_it(page):
    assert main_text.main_text(page) == "Ships The first paragraph is long enough. The second one follows it closely."


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', '<svg class="icon">', '<object data="film">', "<svg><svg/><text>no</text></svg>", "<object><object>no</object>no</object>"])
def test_icons_and_objects_do_not_cut_the_page(icon):
    for rest in ("", "<svg><text>no</text></svg><object>no</object>"):
        page = f"<body><article><p>The ship left at dawn.</p>{icon}<p>Nobody knew where it went.</p>{rest}</article></body>"
        assert main_text.main_text(page) == "The ship left at dawn. Nobody knew where it went."


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 6).flatmap(lambda n: st.tuples(*[st.lists(st.integers(0, 9), min_size=n, max_size=n)] * 2, st.lists(
    st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.integers(0, 5)), max_size=8))))
def test_cut_is_the_cheapest(case):
    content, other, edges = case

    def cost(side):
        return sum(c if s else b for s, c, b in zip(side, content, other, strict=True)) + sum(w for a, b, w in edges if side[a] != side[b])

    n = len(content)
    assert cost(main_text.minimum_cut(content, other, edges)) == min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))


def test_url_verdicts(spark):
    urls = {"http://www.Example.com/en/1": ("www.example.com/en/", "allow"), "http://a.example.com/en/1": ("example.com/en/", "block"),
            "http://example.com": (None, "allow"), "https://x.net/es/?q": ("net/es/", "block"), "http://m.casinowin.org/en/": (None, "block"),
            "http://harbour.org/en/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)) + [(9, "http://news.org/")] * 9, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS words")
    rows = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, tokenizer_file(url_filter.TOKENIZER)).collect()}
    assert [rows[i] for i in range(len(urls))] == list(urls.values())
    assert url_filter.filter_urls(pages.where("false"), tokenizer_file(url_filter.TOKENIZER)).count() == 0


def test_rare_and_ambiguous_words_of_harmless_names_do_not_block(spark, data_folder):
    harmless = ["https://harbour.eu/", "https://cityhospital.eu/visiting-hours", "https://trackandfield.org/", "https://adultlearning.org/courses"]
    added = spark.createDataFrame([(-i, u) for i, u in enumerate([*harmless, "https://best-casino.eu/", "https://adult.eu/"], 1)], "page_id long, url string")
    pages = spark.read.parquet(f"{data_folder}/pages.parquet").select("page_id", "url").union(added)
    rows = url_filter.filter_urls(pages, tokenizer_file(url_filter.TOKENIZER)).where("page_id < 0").collect()
    assert {r.page_id: r.verdict for r in rows} == {-1: "allow", -2: "allow", -3: "allow", -4: "allow", -5: "block", -6: "block"}


@pytest.mark.parametrize("word", url_filter.UNWANTED)
def test_every_unwanted_word_is_found_in_names(word):
    costs = url_filter.word_costs(tokenizer_file(url_filter.TOKENIZER))
    assert url_filter.segment(word, costs) == [word]
    assert url_filter.segment(f"free{word}", costs) == ["free", word]
    assert url_filter.segment(f"best{word}online", costs) == ["best", word, "online"]


def test_languages_that_nothing_was_learned_of_are_rejected(spark, data_folder):
    docs = spark.read.parquet(f"{data_folder}/documents.parquet")
    for left_out in ("en", "fr"):
        identify = language_id.identifier(spark, language_id.fit(docs.where(f"lang <> '{left_out}'")))
        rows = docs.where(language_id.held_out()).select((language_id.F.col("lang") == left_out).alias("foreign"), identify("text")["rejected"].alias("rejected"))
        share = {r.foreign: r.share for r in rows.groupBy("foreign").agg(language_id.F.avg(language_id.F.col("rejected").cast("int")).alias("share")).collect()}
        assert share[True] > 0.98 and share[False] < 0.03, (left_out, share)


def test_language_and_toxicity_on_held_out_documents(spark, data_folder):
    docs = spark.read.parquet(f"{data_folder}/documents.parquet")
    found = language_id.document_languages(spark, data_folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    labels = spark.read.parquet(f"{data_folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, data_folder).join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    # The small table has too few toxic texts in other languages to learn their words from.
    assert scored[(scored.toxic == 1) & (scored.lang == "en")].predicted.mean() > 0.9
    assert scored[scored.toxic == 0].predicted.mean() < 0.01


def test_classifiers_without_anything_to_learn_from(spark, docs):
    nothing = docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang", "CAST(NULL AS INT) AS toxic")
    identify = language_id.identifier(spark, language_id.fit(nothing))
    assert {r[0] for r in docs.select(identify("text")["lang_pred"]).collect()} == {"und"}
    score = toxicity.scorer(spark, toxicity.fit(nothing, nothing.select("doc_id", "toxic")))
    rows = spark.createDataFrame([("any text",), ("",), (None,)], "text string").select(score("text")).collect()
    assert len(set(rows)) == 1 and rows[0][0] < 0.1


@pytest.mark.parametrize("junk", ["<td>cell ", "<div>part ", "<a ", "<a href='x' ", "<dd><b>word "])
def test_long_pages_of_unclosed_tags_take_seconds(junk):
    start = time.process_time()
    text = main_text.main_text("<article><p>The story itself, told in one long and quiet sentence.</p></article>" + junk * (1_000_000 // len(junk)))
    assert "The story itself" in text and time.process_time() - start < 30


def test_crowded_shingles_tie_their_holders(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    holders = {1: range(1, 12), 2: [20, 21, 22], 3: [30, 31]}
    sets = spark.createDataFrame([(d, [s], 1) for s, ds in holders.items() for d in ds], "doc_id long, rare array<long>, need long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        found = {tuple(r) for r in jaccard_join.rare_ties(sets).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {d: {d} for ds in holders.values() for d in ds}
    for a, b in found:
        merged = groups[a] | groups[b]
        groups |= dict.fromkeys(merged, merged)
    assert {frozenset(g) for g in groups.values()} == {frozenset(ds) for ds in holders.values()}


def test_slices_hold_all_rows_and_little_text():
    texts = ["a" * 30, None, "", "b" * 5, "c" * 200, "d" * 60, "e" * 40, "f"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    slices = list(by_size([batch, batch.slice(0, 0), batch.slice(4, 3)], most=100))
    assert [s.column(0).to_pylist() for s in slices] == [[0, 1, 2, 3], [4], [5, 6], [7], [4], [5, 6]]


def test_a_worker_handles_two_megabytes_of_text_at_once():
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(["a" * (1 << 20)] * 8)], ["id", "text"])
    assert [s.num_rows for s in by_size([batch])] == [2, 2, 2, 2]
