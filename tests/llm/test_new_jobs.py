"""Lexical search, source divergence and byte-level BPE against plain Python and the tokenizer's library."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from martlet.llm import byte_bpe, divergence, lexical_search
from martlet.llm.batches import tokenizer_path
from martlet.llm.merge_replay import MergeRules, merge_rules, read_ranks
from martlet.llm.queries import document_byte_ids, document_source_divergence, documents_for_benchmark
from martlet.llm.token_counts import PRE_TOKEN

RANKS = tokenizer_path("byte_bpe_multi_50k.tiktoken")
LIBRARY = tiktoken.Encoding("plain", pat_str=PRE_TOKEN.pattern, mergeable_ranks=read_ranks(RANKS), special_tokens={})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up to hold what could be mistaken: control characters, other spaces, special strings, long runs.
TEXTS = [None, "", " ", "  a", "a ", "a  b   c ", "x<|endoftext|> y", "\0", " \0a \0", "\0 a", "a\n b\n  c \n", "a b　c",
         "\t\ttab \n\n x", "ΑΣ É ſ İ", "日本語 テスト 🙂", "a" * 3000, "ab" * 2500, "it's 12 o'clock!!", "one two three " * 400,
         "one two three " * 400, "One TWO, two 2two; zwei", "two"]


def plain_search(queries, docs, k):
    held = [(i, Counter(TERM.findall(t.translate(LOWER)))) for i, t in docs if t and TERM.search(t)]
    n, total, holding = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    for key, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in TERM.findall((text or "").translate(LOWER)) if t in holding}
        scored = []
        for i, c in held:
            m = 50 + (50 * c.total() * n) // total
            score = sum(w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items() if c[t])
            scored += [(-score, i)] * (score > 0)
        yield from ((key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize(("first", "bucket", "bound"), [(8_192, 4_096, 1 << 23), (20, 16, 400)])
def test_search_equals_scoring_every_document(spark, monkeypatch, first, bucket, bound):
    monkeypatch.setattr(lexical_search, "FIRST", first)
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", bound)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{w}" for w in rng.zipf(1.3, rng.integers(1, 120)) % 500) for _ in range(400)]
    docs = list(enumerate(TEXTS + texts + texts[:30]))
    queries = [(k, " ".join(t.split()[:12])) for k, t in enumerate(texts[:40])] + [(90, None), (91, "zzz"), (92, "TWO 日本語"), (93, "TWO 日本語")]
    found = lexical_search.best_documents(
        spark.createDataFrame(queries, "item_id int, text string"),
        spark.createDataFrame([(i, t, 0.5) for i, t in docs] + [(None, "two", 0.5)], "doc_id bigint, text string, score double").repartition(3), k=7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(queries, docs, 7))


def test_search_in_empty_tables(spark):
    table = spark.createDataFrame([(1, "two words")], "id bigint, text string")
    for queries, docs in ((table, table.limit(0)), (table.limit(0), table), (table.limit(0), table.limit(0))):
        assert lexical_search.best_documents(queries, docs, query_key="id", key="id").count() == 0


def plain_divergence(docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = LETTERS.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= 3]
        groups = {s: c for (owner, s), c in counts.items() if owner == lang}
        whole = sum(groups.values(), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, usual = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s)
            terms = sorted((-((p[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > usual[t])
            yield from ((lang, s, "pair", o, -v, rank) for rank, (v, o) in enumerate(pairs, 1))
            yield from ((lang, s, "term", t.decode(), -v, rank) for rank, (v, t) in enumerate(terms[:top], 1))


@pytest.mark.parametrize(("sources", "terms"), [(32, 8_192), (2, 16)])
def test_divergence_equals_comparing_all_sources(spark, monkeypatch, sources, terms):
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", terms)
    rng = np.random.default_rng(6)
    rows = [(" ".join(f"{'ÄÖxyz'[w % 5]}{'abcdefghij'[w % 10]}{'klmnop'[w % 6]}" for w in rng.zipf(1.2, 60) % 300),
             ["en", "de", None][k % 3], f"s{min(k % 11, k % 7)}") for k in range(300)]
    rows += [(t, "xx", None) for t in TEXTS] + [("1 2 3", "en", "numbers"), (None, "zz", "alone"), ("", "zz", "other"), (None, None, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string").repartition(3), top_terms=15)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_divergence(rows, 15))


def test_divergence_of_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string, item int")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aabbceinrst\n '1é日 \0.", min_size=1, max_size=30), min_size=1, max_size=20))
def test_merges_over_all_words_equal_merging_each(words):
    flat = [w.encode() for w in words]
    ids, counts = merge_rules(RANKS).replay(np.frombuffer(b"".join(flat), np.uint8), np.array([len(w) for w in flat]))
    each = [LIBRARY._encode_single_piece(w) for w in flat]
    assert (ids.tolist(), counts.tolist()) == ([i for e in each for i in e], [len(e) for e in each])


def test_merges_keep_their_order_for_every_token():
    rules = merge_rules(RANKS)
    held = np.array([len(t) for t in rules.tokens])
    ids, counts = rules.replay(np.frombuffer(b"".join(rules.tokens), np.uint8), held)
    assert (counts == 1).all() and (ids == np.arange(len(held))).all()


def test_ranks_out_of_order_raise_an_error():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 500, b"abc": 300}
    with pytest.raises(ValueError, match="order"):
        MergeRules(ranks).replay(np.frombuffer(b"abc", np.uint8), np.array([3]))


@pytest.mark.parametrize("shared", [400_000, 5, 0])
def test_byte_ids_equal_the_library_and_decode(spark, shared):
    table = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(TEXTS)] + [(None, "a b", b"x")], "doc_id bigint, text string, ids binary").repartition(3)
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(table, RANKS, shared=shared), RANKS).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "a b" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == LIBRARY.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert byte_bpe.encode_texts(table.limit(0), RANKS).count() == 0


def test_reports_over_the_documents(spark, sf0001):
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark")}
    docs = {r["doc_id"]: r for r in tables["documents"].collect()}
    items = [(r["item_id"], r["text"]) for r in tables["benchmark"].collect()]
    assert sorted(tuple(r) for r in documents_for_benchmark(spark, sf0001).collect()) == sorted(plain_search(items, [(k, r["text"]) for k, r in docs.items()], 50))
    expected = plain_divergence([(r["text"], r["lang"], r["source"]) for r in docs.values()], 200)
    assert sorted(tuple(r) for r in document_source_divergence(spark, sf0001).collect()) == sorted(expected)
    for r in document_byte_ids(spark, sf0001).collect():
        text = docs[r["doc_id"]]["text"] or ""
        ids = np.array(LIBRARY.encode_ordinary(text), "<u4")
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
