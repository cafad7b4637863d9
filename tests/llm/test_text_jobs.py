"""The jobs on texts against their libraries and against plain Python, on small rows with odd ones among them."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from martlet.llm import quality, sentence_pieces, simhash, toxicity
from martlet.llm.batches import tokenizer_path
from martlet.llm.packing import pack_documents, packed_sequences
from martlet.llm.sharding import assign_shards, jump_hash
from martlet.llm.token_counts import count_tokens
from martlet.llm.token_files import read_token_files, write_token_files
from martlet.llm.trie_join import join_roots

WORDS = tokenizer_path("word_bpe_49k.json")
BYTES = tokenizer_path("byte_bpe_50k.json")
PIECES = tokenizer_path("piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made up to hold what could be mistaken: special strings, control characters, other spaces, long runs.
TEXTS = [None, "", " ", "a  b   c ", "x<|endoftext|> y", "<|ENDOFTEXT|>. It's 5%!!", "\x00a \x00", "a  b　c", "\t\ttab \n\n x",
         "ΑΣ ΑΣΑ É. ſ. İ", "HEPSİ. İ!", "▁ 本 a▁b ▁", "日本語 テスト 🙂", "a" * 3000, "one two three " * 400, "one two three " * 400, "Lines\nLines\n \nend"]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns that the jobs also use as names, and a row twice."""
    rows = [(k, t, "x", -1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string, n_tokens int").repartition(3)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(BYTES)
    for r in count_tokens(docs, BYTES, limit=5).collect():
        text = TEXTS[r["doc_id"]] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), tokens, tokens > 5)
    assert count_tokens(docs.limit(0), BYTES).count() == 0


def test_token_files_round_trip(spark, docs, tmp_root):
    library, start = Tokenizer.from_file(WORDS), 0
    write_token_files(docs, f"{tmp_root}/ids", WORDS, end_id=2)
    for r in read_token_files(spark, f"{tmp_root}/ids", with_ids=True).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["ids"], r["start"], r["n_tokens"]) == (ids, start, len(ids))
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), f"{tmp_root}/none", WORDS, end_id=2)
    assert read_token_files(spark, f"{tmp_root}/none").count() == 0


def test_packing_fills_sequences_and_keeps_every_id(docs):
    library = Tokenizer.from_file(WORDS)
    pieces = pack_documents(docs, WORDS, capacity=64, end_id=1, with_ids=True)
    rows = pieces.orderBy("doc_id", "piece").collect()
    for k, text in enumerate(TEXTS):
        ids = [i for r in rows if r["doc_id"] == k for i in r["ids"]]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    full = packed_sequences(pieces).collect()
    assert max(len(r["ids"]) for r in full) <= 64 and all(len(r["ids"]) == sum(r["lengths"]) for r in full)
    assert len(full) <= -(-sum(len(r["ids"]) for r in rows) // 64) + 1
    assert pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("chunk", [37, 500, 32_768])
def test_pieces_equal_the_library_however_texts_are_cut(docs, monkeypatch, chunk):
    monkeypatch.setattr(sentence_pieces, "LOOK_AHEAD", 8)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    back = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, PIECES, chunk=chunk), PIECES).collect()
    assert len(back) == len(TEXTS)
    for r in back:
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text) and r["text"] == text.replace("▁", " ")


def test_quality_counts_equal_plain_python(docs):
    model = quality.likeness_model(docs, docs.where("doc_id > 10"))
    for r in docs.select("doc_id", quality.quality_of(docs["text"], model).alias("q")).collect():
        text, q = TEXTS[r["doc_id"]] or "", r["q"]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen, lines = Counter(windows), [line for line in text.split("\n") if WORD.search(line)]
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert q["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (q["base_failed"] and q["kept"])
    assert quality.drop_low_quality(docs, model).columns == docs.columns


def test_likeness_does_not_depend_on_the_size_of_the_table(spark):
    rng = np.random.default_rng(3)
    rows = [(k, " ".join(f"w{w}" for w in rng.integers(0, 30, 300) + 20 * (k % 2))) for k in range(300)]
    small = spark.createDataFrame(rows, "doc_id bigint, text string")
    large = small.crossJoin(spark.range(10).withColumnRenamed("id", "copy"))
    trusted = small.where("doc_id % 2 = 0")
    scores = [[r["q"]["score"] for r in small.orderBy("doc_id").select(quality.quality_of(small["text"], model).alias("q")).collect()]
              for model in (quality.likeness_model(small, trusted), quality.likeness_model(large, trusted))]
    assert np.abs(np.subtract(*scores)).max() < 0.05 < scores[0][0] - scores[0][1]


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(str.maketrans(simhash.UPPER, simhash.LOWER)))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("largest", [4, 65_536])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST", largest)
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{rng.integers(1000)}" for _ in range(300)) for _ in range(12)]
    texts = TEXTS + [t.replace(f" {t.split()[k]} ", " other ", 1) for t in base for k in range(1, 5)] + base
    found = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    prints = np.array([plain_fingerprint(t) for t in texts], np.uint64)
    parent = np.arange(len(texts))
    join_roots(parent, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    assert [int(r["fingerprint"], 16) for r in found] == prints.tolist()
    assert [r["component_id"] for r in found] == parent.tolist()


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 14 in ids and 15 not in ids


def test_no_text_is_lost_to_a_shared_or_missing_key(spark):
    one, two, three = (" ".join(f"{w}{k}" for k in range(80)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, two), (2, two), (None, one), (None, three), (None, three)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in kept)) == [(0, three), (1, one), (1, two)]


def test_columns_with_helper_names_survive(spark):
    table = spark.createDataFrame([(k, f"text {k}", "kept", "too", 7, 8) for k in range(5)], "doc_id bigint, text string, _own string, own string, _task int, task int")
    for result in (simhash.drop_near_duplicates(table), assign_shards(table, 3)):
        assert result.columns[:6] == table.columns
        assert {(r["_own"], r["own"], r["_task"], r["task"]) for r in result.collect()} == {("kept", "too", 7, 8)}


def plain_jump(key, shards):
    """One key after the other, as the method is usually written down."""
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_a_plain_loop():
    keys = np.random.default_rng(8).integers(0, 2**64, 2_000, np.uint64)
    for shards in (1, 2, 8, 1_000):
        assert jump_hash(keys, shards).tolist() == [plain_jump(k, shards) for k in keys.tolist()]


def test_shards_have_no_gaps_and_grow_into_the_new_one(docs):
    rows = assign_shards(docs.unionByName(docs), 3).collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    keys = np.random.default_rng(0).integers(0, 2**63, 90_000).astype(np.uint64)
    before, after = jump_hash(keys, 8), jump_hash(keys, 9)
    assert set(after[before != after]) == {8} and abs((before != after).mean() - 1 / 9) < 0.01
    assert np.bincount(before).min() > 10_500


def test_toxic_texts_are_told_apart(spark):
    """Texts and the insult in them are made up."""
    rng = np.random.default_rng(1)
    plain = [" ".join(f"{a}{b}" for a, b in rng.choice(["lo", "mi", "ras", "ten", "qua"], (60, 2))) for _ in range(600)]
    rows = [(k, t.replace(" ", " zorgbrain ", 2) if k % 4 == 0 else t, int(k % 4 == 0)) for k, t in enumerate(plain)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(toxicity.labelled_rows(table, table.where("doc_id < 400"), "toxic"))
    left = {r["doc_id"] for r in toxicity.drop_toxic(table, model).collect()}
    assert sum((k in left) == (k % 4 > 0) for k in range(400, 600)) >= 195
    untaught = toxicity.train_toxicity(toxicity.labelled_rows(table, table.limit(0), "toxic"))
    assert toxicity.drop_toxic(table, untaught).count() == 600


def test_toxic_words_are_known_by_their_beginning(spark):
    """Texts and the insult in them are made up; the insult has another ending each time."""
    rng = np.random.default_rng(2)
    ends = ["".join(e) for e in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (4000, 6))]
    rows = []
    for k in range(900):
        words = ["".join(w) for w in rng.choice(["lo", "mi", "ras", "ten", "qua"], (60, 2))]
        if k % 4 == 0:
            words[10:50:10] = [f"zorgbrain{ends.pop()}" for _ in range(4)]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(toxicity.labelled_rows(table, table.where("doc_id < 600"), "toxic"))
    assert b"zorgbrain" in model.toxic and b"zorgbrain" not in model.ordinary
    left = {r["doc_id"] for r in toxicity.drop_toxic(table, model).collect()}
    assert sum((k in left) == (k % 4 > 0) for k in range(600, 900)) >= 295
