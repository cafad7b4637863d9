"""Token ids as binary files: written in key order, packed with Simple-8b, read back in parallel.

A file is a row of blocks.  A block holds whole documents of about ``BLOCK_IDS`` ids, so a longer
document has a block of its own.  All fields are little-endian and 8 bytes wide:

    "MTOKENS1" | documents | ids | words | escapes | (key, ids) of each document
               | words of packed ids | escaped ids | 7 zero bytes and a line feed

The block's header gives the place of everything in it, and the words of one block decode at once.
Spark's own writer and committer make the files, so they can lie in any store that Spark can write,
and a task that is run again leaves no second copy.  File names sort by their part number, and the
keys rise from file to file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm import simple8b
from martlet.llm.batches import text_slices
from martlet.llm.word_ids import word_encoder
from martlet.session import materialize

MAGIC = b"MTOKENS1"
END = b"\0" * 7 + b"\n"
BLOCK_IDS = 1 << 16
BLOCKS_PER_FILE = 64


def pack_block(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block, without the line feed at its end, which the writer adds."""
    words, escaped = simple8b.encode(ids)
    head = np.array([len(keys), len(ids), len(words), len(escaped)], "<i8")
    table = np.stack([keys, lengths], axis=1).astype("<i8")
    return b"".join([MAGIC, head.tobytes(), table.tobytes(), words.astype("<u8").tobytes(),
                     escaped.astype("<u8").tobytes(), END[:-1]])


def read_blocks(content: bytes | memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, lengths and ids of each block of a file."""
    at = 0
    while at < len(content):
        if bytes(content[at:at + 8]) != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        docs, total, words, escapes = np.frombuffer(content, "<i8", 4, at + 8).tolist()
        table = np.frombuffer(content, "<i8", 2 * docs, at + 40).reshape(-1, 2)
        at += 40 + table.nbytes
        packed = np.frombuffer(content, "<u8", words, at)
        escaped = np.frombuffer(content, "<u8", escapes, at + packed.nbytes)
        at += packed.nbytes + escaped.nbytes + len(END)
        yield table[:, 0], table[:, 1], simple8b.decode(packed, escaped, total)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write the ids to the new folder ``path``.

    Documents go in ascending order of ``key``, a whole number; rows of one key in the order of a
    hash of their texts.  A null text counts as empty and has the end id alone.  A null key is
    written as the smallest 64-bit number, which comes first.  An empty table makes files without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, lengths, ids = word_encoder(tokenizer), [], [], []
        held = 0

        def block() -> pa.RecordBatch:
            packed = pack_block(np.concatenate(keys), np.concatenate(lengths), np.concatenate(ids))
            for kept in (keys, lengths, ids):
                kept.clear()
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["block"])

        for batch in batches:
            for part in text_slices(batch, "_text"):
                flat, ends = encoder.encode(part.column("_text"))
                flat = np.insert(flat, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                key_of = part.column("_key").to_numpy(zero_copy_only=False)
                first = 0
                while first < len(ends):
                    before = ends[first - 1] if first else 0
                    stop = int(np.searchsorted(ends, before + BLOCK_IDS - held, side="right"))
                    if stop <= first and not held:
                        stop = first + 1
                    if stop > first:
                        keys.append(key_of[first:stop])
                        lengths.append(np.diff(ends[first:stop], prepend=before))
                        ids.append(flat[before:ends[stop - 1]])
                        held += int(ends[stop - 1] - before)
                    if stop < len(ends):
                        yield block()
                        held = 0
                    first = stop
        if held:
            yield block()

    rows = docs.select(F.coalesce(docs[key].cast("bigint"), F.lit(-(1 << 63))).alias("_key"), docs[text].alias("_text"))
    ordered = rows.repartitionByRange("_key", F.xxhash64("_text")).sortWithinPartitions("_key", F.xxhash64("_text"))
    # The text writer puts the bytes of a row into the file as they are and ends it with a line feed.
    (ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Per document of the files in ``path``: key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the CRC-32 of its ids as little-endian unsigned 32-bit numbers; on demand its ``ids``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, piece, content in zip(*(batch.column(c) for c in ("_part", "_piece", "content")), strict=True):
                before = 0
                for keys, lengths, ids in read_blocks(memoryview(content.as_buffer())):
                    ends, plain = np.cumsum(lengths), ids.astype("<u4")
                    starts = ends - lengths
                    columns = [pa.array(np.full(len(keys), part.as_py())), pa.array(np.full(len(keys), piece.as_py())),
                               pa.array(keys), pa.array(before + starts), pa.array(lengths),
                               pa.array([zlib.crc32(plain[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64())]
                    names = ["_part", "_piece", key, "_start", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()),
                                                                pa.array(ids.astype(np.int64))))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)
                    before += int(ends[-1])

    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(
        F.regexp_extract(name, r"part-(\d+)", 1).cast("bigint").alias("_part"),
        F.regexp_extract(name, r"-c(\d+)", 1).cast("bigint").alias("_piece"), "content")
    found = materialize(files.mapInArrow(
        decoded, f"_part bigint, _piece bigint, `{key}` bigint, _start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids), "token-files")
    # One row for each file: few, and the only rows that need a running total.
    sizes = found.groupBy("_part", "_piece").agg(F.sum("n_tokens").alias("_ids"))
    before = sizes.select("_part", "_piece", (F.sum("_ids").over(Window.orderBy("_part", "_piece")) - F.col("_ids")).alias("_before"))
    return found.join(before, ["_part", "_piece"]).select(
        key, (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
