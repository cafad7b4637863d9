"""Texts to byte-level BPE ids and back, with the corpus's common words merged once for all texts.

First the words of the whole corpus are counted.  The commonest ones are encoded by replaying the
merges over all of them at once (``merge_replay``), and every task gets the finished ids.  Words
beyond them are rare; the tasks that meet one replay the merges over all such words of a slice of text.
Both ways give the same ids, so the number of shared words changes the speed and nothing else.

A word here is what lies between two spaces, with the space before it.  It holds one or more of the
tokenizer's pre-tokens, and no merge crosses from one into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import expand, text_slices
from martlet.llm.merge_replay import merge_rules
from martlet.llm.token_counts import PRE_TOKEN, UNCUT
from martlet.llm.word_ids import IdStore
from martlet.session import materialize

SHARED_WORDS = 400_000
SHARED_LENGTH = 40
SLICE = 8 << 20
REPLAYED = 200_000
IDS = "word string, ids array<int>"


def _named(pre_tokens: list[str]) -> list[str]:
    """Pre-tokens named like words, which have a space before them unless they are marked."""
    return [t[1:] if len(t) > 1 and t[0] == " " and t[1] != "\0" else "\0" + t for t in pre_tokens]


def words_in(texts: pa.Array) -> pa.Array:
    """The words of each text (no nulls) as a list.

    A word that has no space before it starts with a zero character, others stand without their space.
    Texts with spaces beside other white space are cut into pre-tokens instead.
    """
    wide = pc.match_substring_regex(texts, UNCUT)
    narrow = pc.split_pattern(pc.binary_join_element_wise("\0", texts.filter(pc.invert(wide)), ""), " ")
    if len(narrow) == len(texts):
        return narrow
    cut = pa.array([_named(PRE_TOKEN.findall(t)) for t in texts.filter(wide).to_pylist()], narrow.type)
    wide = wide.to_numpy(zero_copy_only=False)
    place = np.where(wide, len(narrow) + np.cumsum(wide) - 1, np.cumsum(~wide) - 1)
    return pa.concat_arrays([narrow, cut]).take(pa.array(place))


def encode_words(words: pa.Array, ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words in a row, and how many each has, by replaying all merges over them."""
    rules, found = merge_rules(ranks), []
    for at in range(0, len(words), REPLAYED):
        parts = [PRE_TOKEN.findall(w[1:] if w[:1] == "\0" else " " + w) for w in words[at:at + REPLAYED].to_pylist()]
        flat = [p.encode() for part in parts for p in part]
        ids, counts = rules.replay(np.frombuffer(b"".join(flat), np.uint8), np.fromiter(map(len, flat), np.int64, len(flat)))
        ends = np.append(0, np.cumsum(counts))[np.cumsum([len(part) for part in parts])]
        found.append((ids, np.diff(ends, prepend=0)))
    if not found:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def shared_words(texts: DataFrame, ranks: str, most: int = SHARED_WORDS) -> pa.Table:
    """The commonest words of column ``_text``, at most ``most``, with their ``ids``.

    Words are counted in their slice of text before they are moved.  All words of at least a power of
    two of occurrences are taken, for the least power that keeps the bound.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", size=SLICE):
                seen = words_in(part.column("_text")).flatten().value_counts()
                word, times = seen.field(0), seen.field(1)
                short = pc.less_equal(pc.binary_length(word), SHARED_LENGTH)
                yield pa.RecordBatch.from_arrays([word.filter(short), times.filter(short)], ["word", "times"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = [batch.column("word") for batch in batches]
        if words:
            words = pa.concat_arrays(words)
            ids, counts = encode_words(words, ranks)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([words, lists], ["word", "ids"])

    words = texts.mapInArrow(counted, "word string, times bigint").groupBy("word").agg(F.sum("times").alias("times"))
    words = words.select("word", F.floor(F.log2("times")).alias("power"))
    words = materialize(words, "words")
    least, held = 0, 0
    for power, count in sorted(words.groupBy("power").count().collect(), reverse=True):  # at most 64 rows
        held += count
        if held > most:
            least = power + 1
            break
    return words.where(F.col("power") >= least).mapInArrow(merged, IDS).toArrow()


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", shared: int = SHARED_WORDS) -> DataFrame:
    """Per row: its key and ``ids``, little-endian unsigned 32-bit numbers in a row.

    Ids are those that tiktoken gives for the whole text with the ranks file at ``ranks`` and no special
    tokens.  Null and empty texts have no ids.  Keys pass through, null and repeated ones included;
    other columns are not read; an empty table gives an empty one.
    """
    rows = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    common = docs.sparkSession.sparkContext.broadcast(shared_words(rows.select("_text"), ranks, shared))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lists = (common.value.column(c).combine_chunks() for c in ("word", "ids"))
        known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.uint32)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        rare = IdStore(lambda new: encode_words(new, ranks))
        for batch in batches:
            for part in text_slices(batch, "_text"):
                said = words_in(part.column("_text"))
                coded = said.flatten().dictionary_encode()
                place = pc.fill_null(pc.index_in(coded.dictionary, value_set=words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                other = np.flatnonzero(place < 0)
                more, more_sizes = rare(coded.dictionary.take(pa.array(other)))
                place[other] = len(sizes) + np.arange(len(other))
                every, length = np.concatenate([known, more]), np.concatenate([sizes, more_sizes])
                first = np.cumsum(length) - length
                at = place[coded.indices.to_numpy(zero_copy_only=False)]
                ids = every[expand(first[at], length[at])].astype("<u4")
                ends = np.append(0, np.cumsum(length[at]))[np.append(0, np.cumsum(pc.list_value_length(said).to_numpy(zero_copy_only=False)))]
                held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("_key"), held.cast(pa.binary())], ["_key", "ids"])

    return rows.mapInArrow(encoded, f"_key {docs.schema[key].dataType.simpleString()}, ids binary").withColumnRenamed("_key", key)


def decode_texts(encoded: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``ids`` and ``decoded``, the bytes they stand for.  Null ids count as none."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = merge_rules(ranks)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [rules.decode(np.frombuffer(ids.as_buffer(), "<u4")) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.select(key, "ids").mapInArrow(decoded, f"`{key}` {encoded.schema[key].dataType.simpleString()}, ids binary, decoded binary")
