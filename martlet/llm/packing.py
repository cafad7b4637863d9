"""Documents packed into training sequences of a fixed number of tokens, in as few as possible.

Only documents longer than a sequence are cut.  Which lengths go together is planned from their
histogram (see ``packing_plan``); each piece then finds its place from its length and its number
among the pieces of that length, so no sequence and no length is ever gathered in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import text_slices
from martlet.llm.packing_plan import plan
from martlet.llm.word_ids import word_encoder
from martlet.session import materialize


def _running_number(keys: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each row's number among the rows of its key, going on from ``before``, which is brought up to date."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    number = np.empty(len(keys), np.int64)
    number[order] = np.arange(len(keys)) - np.searchsorted(ordered, ordered) + before[ordered]
    before += np.bincount(keys, minlength=len(before))
    return number


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id",
                  text: str = "text", with_ids: bool = False) -> DataFrame:
    """Token ids of every document, ``end_id`` last, in pieces of ``capacity`` (the last may be shorter).

    Columns: the key, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit numbers), on demand ``ids``, and
    for the packing ``_task`` and ``_number``, the piece's number among those of its length in its task.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before = word_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, ends = encoder.encode(part.column("_text"))
                ids = np.insert(ids, ends, end_id).astype("<u4")
                lengths = np.diff(ends, prepend=0) + 1
                each = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(ends)), each)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each)
                first = (np.cumsum(lengths) - lengths)[doc] + piece * capacity
                length = np.minimum(lengths[doc] - piece * capacity, capacity)
                checks = [zlib.crc32(ids[a:a + n]) for a, n in zip(first.tolist(), length.tolist(), strict=True)]
                columns = {key: part.column("_key").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(piece * capacity), "length": pa.array(length),
                           "ids_crc32": pa.array(checks, pa.int64()), "_task": pa.array(np.full(len(doc), task)),
                           "_number": pa.array(_running_number(length, before))}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, _task bigint, _number bigint"
              + ", ids array<int>" * with_ids)
    return docs.select(docs[key].alias("_key"), docs[text].alias("_text")).mapInArrow(pieces, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of all documents, each with its ``sequence_id`` and its ``offset`` there.

    The pieces of a sequence lie side by side from offset 0.  Null and empty texts are one piece with
    the end id alone.  Repeated rows and keys are packed each for itself; other columns are not read;
    an empty table gives no pieces.  The cut pieces are written once to the shared folder, so a lost
    task cannot number them anew.
    """
    cut = materialize(cut_documents(docs, tokenizer, capacity, end_id, key, text, with_ids), "pieces")
    per_task = cut.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, pieces in per_task.groupBy("length").agg(F.sum("_pieces")).collect():  # at most ``capacity`` rows
        counts[length] = pieces
    table = plan(counts, capacity)

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        row = np.searchsorted((table[:, 0] << 44) + table[:, 1], (length << 44) + number, side="right") - 1
        _, first, copies, sequence, offset = table[row].T
        beyond = number - first
        return pa.StructArray.from_arrays([pa.array(sequence + beyond // copies), pa.array(offset + beyond % copies * length)],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_task")
    before = per_task.select("length", "_task", (F.sum("_pieces").over(earlier) - F.col("_pieces")).alias("_before"))
    placed = cut.join(before, ["length", "_task"]).withColumn("_place", place("length", F.col("_number") + F.col("_before")))
    return placed.select(key, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset", *["ids"] * with_ids)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: all its ``ids`` in order, and the ``lengths`` of the pieces in it.

    ``pieces`` come from ``pack_documents`` with their ids; a sequence never exceeds its capacity.
    """
    ordered = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("_in")).select(
        "sequence_id", F.flatten("_in.ids").alias("ids"), F.col("_in.length").alias("lengths"))
