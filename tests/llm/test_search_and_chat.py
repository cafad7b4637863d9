"""Vector search against brute force, number packing and chat formatting against exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martlet.llm import simple8b, vector_search
from martlet.llm.chat import conversation_digests, format_conversations, learnt_text, read_turns


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**17), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_numbers_come_back(values):
    numbers = np.array(values, np.uint64)
    assert simple8b.decode(*simple8b.encode(numbers), len(numbers)).tolist() == values


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 6)) / 256
    vectors[100:200] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500, None), (550, [float("nan")] * 6), (600, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    whole = table.select("vec_id", vector_search.whole_numbers(table["embedding"]).alias("values"))
    found = vector_search.top_vectors(whole, whole["vec_id"] % 50 == 0, k=4).orderBy("query_id", "rank").collect()
    exact, expected = np.floor(vectors * 256).astype(int), []
    for q in range(0, 300, 50):
        best = sorted((-int(exact[q] @ exact[k]), k) for k in range(300) if k != q)[:4]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected
    assert vector_search.top_vectors(whole.limit(0), whole["vec_id"] % 50 == 0).count() == 0


def test_products_that_cancel_out_lose_nothing(spark):
    big = 2**27 + 1
    rows = [(0, [big, big, 1]), (1, [big, -big, 1]), (2, [big - 1, 1 - big, 3]), (3, [0, 0, 2]), (4, [big, 5 - big, -7])]
    table = spark.createDataFrame(rows, "vec_id bigint, values array<bigint>")
    found = vector_search.top_vectors(table, table["vec_id"] == 0, k=4).orderBy("rank").collect()
    expected = sorted((-sum(a * b for a, b in zip(rows[0][1], v, strict=True)), k) for k, v in rows[1:])
    assert [(-r["score"], r["vec_id"]) for r in found] == expected


def test_conversation_digests_describe_what_was_said(spark):
    """The turns are made up."""
    said = [("user", "hé"), ("assistant", "<|end|>a"), ("assistant", ""), ("user\nx", None), ("assistant", "b")]
    turns = spark.createDataFrame([(5, k, *t) for k, t in enumerate(said)], "conv_id bigint, turn bigint, role string, text string")
    (row,) = conversation_digests(turns).collect()
    whole, learnt = "".join(f"{role}\n{text or ''}\n" for role, text in said), "<|end|>ab"
    assert (row["conv_id"], row["n_turns"], row["loss_chars"]) == (5, 5, len(learnt))
    assert (row["turns_sha256"], row["loss_sha256"]) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (whole, learnt))


def test_conversations_can_be_read_back(spark):
    """The turns are made up; some imitate the marks of this and other formats."""
    said = [("system", "<|end|> &amp; &"), ("user", "a<"), ("user", "|next|>"), ("assistant", r"\### <|turn|>"), ("assistant", None),
            ("assistant", "&lt;|"), ("user", ""), ("user\nx", "&nl;"), ("a&nl;", "\n")]
    turns = spark.createDataFrame([(1, k, *t) for k, t in enumerate(said)][::-1] + [(2, None, None, "x"), (None, 0, "user", "lost")],
                                  "conv_id bigint, turn bigint, role string, text string")
    formatted = format_conversations(turns)
    rows = {r["conv_id"]: r for r in formatted.select(
        "conv_id", "formatted", read_turns(formatted["formatted"]).alias("turns"), learnt_text(formatted["formatted"], formatted["loss_spans"]).alias("learnt")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [(role, text or "") for role, text in said]
    assert rows[1]["learnt"] == r"\### <|turn|>&lt;|" and rows[1]["formatted"].count("<|turn|>") == 6
    assert [tuple(t) for t in rows[2]["turns"]] == [("", "x")] and rows[2]["learnt"] == ""
    assert format_conversations(turns.limit(0)).count() == 0
