"""Texts to SentencePiece ids and back, with very long texts spread over many tasks.

Ordinary texts are encoded whole by the sentencepiece library.  A text of more than ``CHUNK``
characters is cut into chunks, which go through the parallel scan of ``piece_scan``: every chunk gives
a transfer matrix between the states at its ends, the matrices combine to the path through the whole
text, and each chunk is then traced on its own.  No piece reaches from a word into the space after it,
so a cut there has one state; between two such cuts the library encodes the chunk.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import slices, text_slices
from martlet.llm.piece_scan import SPACE, PieceWalker, best_path
from martlet.llm.word_ids import piece_encoder
from martlet.session import materialize

CHUNK = 32_768
LOOK_AHEAD = 1_024
CONTEXT = 64
CHUNKS_BYTES = 1 << 20
CHUNKS_PER_TASK = 32
DECODED_IDS = 1 << 18
WORD_END = re.compile(f"(?<=[^{SPACE}]){SPACE}")


@functools.cache
def piece_walker(path: str) -> PieceWalker:
    """The worker's walker for the model file at ``path``."""
    return PieceWalker(path)


def _chunks(text: str, size: int) -> Iterator[tuple[int, int, bool, bool]]:
    """Start and end of each chunk of an escaped text, and whether each is a clean cut."""
    start, clean = 0, True
    while start < len(text):
        stop = start + size
        found = WORD_END.search(text, stop, stop + LOOK_AHEAD) if stop < len(text) else None
        stop = found.start() if found else min(stop, len(text))
        ends_clean = bool(found) or stop == len(text)
        yield start, stop, clean, ends_clean
        start, clean = stop, ends_clean


def _list_column(lists: list[list[int]]) -> pa.Array:
    return pa.array(lists, pa.list_(pa.int32()))


def _encode_long(long: DataFrame, model: str, size: int) -> DataFrame:
    """``_key`` and ``ids`` of texts cut into chunks of about ``size`` characters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = SPACE + batch.column("_text")[row].as_py().replace(" ", SPACE)
                found = list(_chunks(text, size))
                yield pa.RecordBatch.from_pydict({
                    "_row": [batch.column("_row")[row].as_py()] * len(found), "_chunk": list(range(len(found))),
                    "_from": [min(a, CONTEXT) for a, *_ in found], "_length": [b - a for a, b, *_ in found],
                    "_clean": [c for *_, c, _ in found], "_ends_clean": [c for *_, c in found],
                    "_text": [text[max(0, a - CONTEXT):b + CONTEXT * (not c)] for a, b, _, c in found]})

    def ends(walker: PieceWalker, row: dict) -> tuple:
        start, stop = row["_from"], row["_from"] + row["_length"]
        return ([None] if row["_clean"] else walker.across(row["_text"], start),
                [None] if row["_ends_clean"] else walker.across(row["_text"], stop), start, stop)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = piece_walker(model)
        for part in (part for batch in batches for part in text_slices(batch, "_text", size=CHUNKS_BYTES)):
            rows = part.to_pylist()
            matrices = [np.zeros((1, 1)) if r["_clean"] and r["_ends_clean"] else walker.transfer(r["_text"], *ends(walker, r)) for r in rows]
            yield pa.RecordBatch.from_pydict({"_row": [r["_row"] for r in rows], "_chunk": [r["_chunk"] for r in rows],
                                              "_entries": [len(m) for m in matrices], "_reached": [(m == 0).ravel().tolist() for m in matrices]})

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["_chunk"])
        # A run of chunks begins and ends with a clean cut, where there is one state.
        matrices = [np.where(np.array(r["_reached"]).reshape(r["_entries"], -1), 0.0, -np.inf) for r in rows]
        path, run = [], []
        for matrix in matrices:
            run.append(matrix)
            if matrix.shape[1] == 1:
                path += best_path(run)
                run = []
        return pa.table({"_row": [r["_row"] for r in rows], "_chunk": [r["_chunk"] for r in rows],
                         "_entry": [p[0] for p in path], "_exit": [p[1] for p in path]})

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = piece_walker(model)
        for part in (part for batch in batches for part in text_slices(batch, "_text", size=CHUNKS_BYTES)):
            ids = []
            for row in part.to_pylist():
                if row["_clean"] and row["_ends_clean"]:
                    inside = row["_text"][row["_from"]:row["_from"] + row["_length"]]
                    ids.append(walker.model.encode(inside[1:].replace(SPACE, " ")) if len(inside) > 1 else walker.ids(inside))
                else:
                    entries, exits, start, stop = ends(walker, row)
                    ids.append(walker.trace(row["_text"], entries[row["_entry"]], exits[row["_exit"]], start, stop))
            yield pa.RecordBatch.from_arrays([part.column("_row"), part.column("_chunk"), _list_column(ids)], ["_row", "_chunk", "ids"])

    texts = materialize(long.withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    chunks = materialize(texts.select("_row", "_text").mapInArrow(
        cut, "_row bigint, _chunk bigint, _from bigint, _length bigint, _clean boolean, _ends_clean boolean, _text string"), "chunks")
    # Chunks are small for Spark and slow to encode, so their number decides how many tasks share them.
    tasks = chunks.count() // CHUNKS_PER_TASK + 1
    # Texts are only needed where a cut lies inside a word, so no others are moved.
    walked = chunks.withColumn("_text", F.when(~F.col("_clean") | ~F.col("_ends_clean"), F.col("_text"))).repartition(tasks, "_row", "_chunk")
    chosen = walked.mapInArrow(transfers, "_row bigint, _chunk bigint, _entries bigint, _reached array<boolean>").groupBy("_row").applyInArrow(
        combine, "_row bigint, _chunk bigint, _entry bigint, _exit bigint")
    pieces = chunks.repartition(tasks, "_row", "_chunk").join(chosen, ["_row", "_chunk"]).mapInArrow(traced, "_row bigint, _chunk bigint, ids array<int>")
    whole = pieces.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_chunk", "ids"))).alias("_all"))
    return texts.select("_row", "_key").join(whole, "_row").select("_key", F.flatten("_all.ids").alias("ids"))


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Per row: its key and ``ids``, as the sentencepiece library encodes the whole text.

    Serves BPE models that keep spaces as they are.  Null and empty texts have no ids.  Keys pass
    through, null and repeated ones included; other columns are not read; an empty table stays empty.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                ids, ends = encoder.encode(part.column("_text"))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("_key"), lists], ["_key", "ids"])

    rows = docs.select(docs[key].alias("_key"), F.coalesce(docs[text], F.lit("")).alias("_text"))
    is_long = F.char_length("_text") > chunk
    short = rows.where(~is_long).mapInArrow(encoded, f"_key {docs.schema[key].dataType.simpleString()}, ids array<int>")
    return short.unionByName(_encode_long(rows.where(is_long), model, chunk)).withColumnRenamed("_key", key)


def decode_pieces(encoded: DataFrame, model: str, key: str = "doc_id") -> DataFrame:
    """Per row: its key, ``ids`` and the ``text`` that they stand for.

    Bytes that form no character become U+FFFD, and the model's own mark for a space comes back as a space.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_walker(model).model
        said = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else p.replace(SPACE, " ").encode()
                for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]]
        for batch in batches:
            for part in slices(batch, pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False), DECODED_IDS):
                texts = [b"".join(map(said.__getitem__, ids or []))[1:].decode(errors="replace") for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "ids").mapInArrow(decoded, f"`{key}` {kind}, ids array<int>, text string")
