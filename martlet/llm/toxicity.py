"""Toxic texts found by how well they compress against toxic and against ordinary text.

Two zstandard dictionaries are trained on labelled texts.  The ordinary one holds passages of ordinary
texts; the toxic one holds the same and, nearest to its end, the segments that take up far more of toxic
texts than of ordinary ones: whole words, or the beginning that many forms of a word share.  A window of
a few words that compresses to fewer bytes with the toxic dictionary has a gain.  A logistic curve turns
a document's gains into a score; it is calibrated on labelled texts that the dictionaries have not seen.

Dictionaries and curve are fitted on at most ``SAMPLE`` labelled documents; every document is scored whole.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import text_slices
from martlet.llm.simhash import shingle_hashes

SAMPLE = 20_000
SPREAD = 64
PASSAGES = 400
PASSAGE_BYTES = 250
SEGMENTS = 1_000
SHORTEST, LONGEST = 3, 12
LARGEST_SHARE = 0.05
LEAST_RATIO = 4.0
LEAST_EVIDENCE = 8.0
WINDOW_WORDS = 3
LEAST_GAIN = 2
THRESHOLD = 0.7
NOT_LETTERS = r"[^\pL\pM]+"

# Zstandard stores very short inputs as they are and looks for no match in an input's last bytes.  A
# lead that both dictionaries hold, put before and after each window, makes it compress them all.
LEAD = bytes((k * 37 + 11) % 256 for k in range(48))


def _plain(texts: pa.Array) -> pa.Array:
    """The words of each text in lower case, with one space before, between and after them."""
    words = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), NOT_LETTERS, " "), " ")
    return pc.binary_join_element_wise(" ", words, " ", "")


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the weights of the score: constant, largest gains, share of gains."""
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]


class GainMeter:
    """Measures how many bytes the toxic dictionary saves on each window of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        import zstandard

        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            held = zstandard.ZstdCompressionDict(content + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters(
                window_log=18, hash_log=16, chain_log=17, search_log=4, min_match=5, target_length=64,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
            held.precompute_compress(compression_params=how)
            return zstandard.ZstdCompressor(dict_data=held, compression_params=how)

        self._ordinary, self._toxic, self._buffer = compressor(ordinary), compressor(toxic), zstandard.BufferWithSegments

    def _gains(self, windows: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, windows), np.uint64, len(windows))
        places = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1).tobytes()
        held = self._buffer(b"".join(windows), places)
        ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(held)), np.int64, len(windows))
                           for c in (self._ordinary, self._toxic))
        return ordinary - toxic

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: the sum of its three largest gains, and the logarithm of its mean gain per word."""
        plain = _plain(texts)
        starts = np.frombuffer(plain.buffers()[1], np.int32, len(plain) + 1)
        held = plain.buffers()[2].to_pybytes()[:starts[-1]]
        spaces = np.flatnonzero(np.frombuffer(held, np.uint8) == 32)
        first = np.searchsorted(spaces, starts)
        counts = np.diff(first) - 1
        windows = -(-counts // WINDOW_WORDS)
        text = np.repeat(np.arange(len(plain)), windows)
        word = WINDOW_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
        begin = spaces[first[text] + word].tolist()
        end = (spaces[first[text] + np.minimum(word + WINDOW_WORDS, counts[text])] + 1).tolist()
        gains = self._gains([LEAD + held[a:b] + LEAD[:12] for a, b in zip(begin, end, strict=True)])
        found = np.flatnonzero(gains >= LEAST_GAIN)
        text, gain = text[found], gains[found]
        order = np.lexsort([-gain, text])
        text, gain = text[order], gain[order]
        place = np.arange(len(text)) - np.searchsorted(text, text)
        top = np.bincount(text[place < 3], gain[place < 3], len(texts))
        mean = np.bincount(text, gain - LEAST_GAIN + 1, len(texts)) / counts
        return np.stack([top, np.log1p(100 * mean)], axis=1)


def _score(features: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ np.array(weights[1:]), -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``SAMPLE`` labelled documents, those whose keys have the smallest hashes.

    The bound lets Spark send the labels to the texts instead of moving every text.
    """
    few = labels.select(F.col(key).alias("_key"), F.col(label).alias("label")).dropna().orderBy(F.xxhash64("_key"), "_key", "label").limit(SAMPLE)
    texts = docs.select(docs[key].alias("_key"), docs[text].alias("text"))
    return texts.join(F.broadcast(few), "_key").select("text", "label")


def _segment_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and beginning of a word, with its number of toxic texts and its summed shares of toxic and of ordinary texts."""
    for batch in batches:
        for part in text_slices(batch):
            texts, shares = Counter(), (Counter(), Counter())
            for plain, label in zip(_plain(part.column("text")).to_pylist(), part.column("label").to_pylist(), strict=True):
                words, here = Counter(plain.split()), Counter()
                for word, times in words.items():
                    here[f" {word} "] += times
                    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                        here[f" {word[:size]}"] += times
                if label:
                    texts.update(here.keys())
                total, sums = words.total(), shares[label]
                for segment, times in here.items():
                    sums[segment] += min(times / total, LARGEST_SHARE)
            names = list(shares[0].keys() | shares[1].keys())
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(names, pa.string()), "texts": pa.array([texts[n] for n in names], pa.int64()),
                "toxic": pa.array([float(shares[1][n]) for n in names], pa.float64()),
                "ordinary": pa.array([float(shares[0][n]) for n in names], pa.float64())})


def _telling_segments(seen: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """The segments that tell toxic texts best, none of them the beginning of another."""
    sums = seen.mapInArrow(_segment_shares, "segment string, texts bigint, toxic double, ordinary double").groupBy("segment").agg(
        *[F.sum(c).alias(c) for c in ("texts", "toxic", "ordinary")])
    # Toxic texts with the segment, times the logarithm of how much more of them it takes up, beyond the least ratio.
    ratio = F.col("toxic") / toxic / ((F.col("ordinary") + LARGEST_SHARE / 10) / ordinary)
    evidence = F.round(F.col("texts") * F.log(ratio / LEAST_RATIO), 6)
    best = (sums.where("texts > 2").select("segment", evidence.alias("e")).where(F.col("e") >= LEAST_EVIDENCE)
            .orderBy(F.desc("e"), F.desc(F.length("segment")), "segment").limit(LONGEST * SEGMENTS).collect())
    chosen: list[str] = []
    for segment in (r["segment"] for r in best):
        if len(chosen) < SEGMENTS and not any(segment.startswith(c) or c.startswith(segment) for c in chosen):
            chosen.append(segment)
    return chosen


def _rehashed(seed: int, value: Column) -> Column:
    return F.xxhash64(value, F.lit(seed))


def _one_of_each(rows: DataFrame) -> DataFrame:
    """One row of each text and of nearly all its near copies: those that share the least hash of their word runs.

    What many copies of one text say would pass for what many texts say.
    """
    hashed = rows.withColumn("hashes", shingle_hashes(F.col("text"), 5))
    for seed in range(3):
        least = F.coalesce(F.array_min(F.transform("hashes", functools.partial(_rehashed, seed))), F.lit(0))
        first = F.min(F.struct(F.xxhash64("text"), F.struct("text", "label", "hashes").alias("row")))
        hashed = hashed.groupBy("label", least.alias("least")).agg(first.alias("first")).select("first.row.*")
    return hashed.select("text", "label")


def train_toxicity(labelled: DataFrame, text: str = "text", label: str = "label") -> ToxicityModel:
    """Fit the dictionaries and the curve to rows that have a text and a label, 1 for toxic.

    The ``SAMPLE`` rows whose texts have the smallest hashes are used, so the choice is the same in
    every run.  Two thirds of the texts train the dictionaries and the others calibrate the curve; copies
    of a text stay together.  Rows without text or label teach nothing.  Where either part has no toxic
    or no ordinary row, the model scores every text as 0.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[label].cast("int").alias("label")).dropna()
    sample = _one_of_each(rows.orderBy(F.xxhash64("text"), "label").limit(SAMPLE)).repartition(SPREAD).withColumn(
        "unseen", F.crc32("text") % 3 == 0).persist()
    sizes = {(r["unseen"], r["label"]): r["count"] for r in sample.groupBy("unseen", "label").count().collect()}
    if not all(sizes.get((part, kind)) for part in (False, True) for kind in (0, 1)):
        sample.unpersist()
        return ToxicityModel(b" ", b" ", (-30.0, 0.0, 0.0))
    seen = sample.where(~F.col("unseen")).select("text", "label")
    telling = [s.encode() for s in _telling_segments(seen, sizes[False, 1], sizes[False, 0])]
    heads = (seen.where("label = 0").select(F.xxhash64("text").alias("h"), F.substring("text", 1, 2 * PASSAGE_BYTES).alias("head"))
             .orderBy("h", "head").limit(PASSAGES).collect())
    base = b"".join(p.encode()[:PASSAGE_BYTES] for p in _plain(pa.array([r["head"] for r in heads], pa.string())).to_pylist())
    # Ordinary texts hold a few telling segments by chance; left in, they would take the gain away.
    for segment in telling:
        base = base.replace(segment.strip(), b" ")
    # What is nearest to the end is cheapest to refer to, so the most telling segments come last.
    extra = base + b"".join(reversed(telling))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = GainMeter(base, extra)
        for batch in batches:
            for part in text_slices(batch):
                found = meter.features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                                 ["label", "top", "mean"])

    unseen = sample.where("unseen").select("text", "label").mapInArrow(measured, "label int, top double, mean double").toPandas()
    sample.unpersist()
    return ToxicityModel(base, extra, _logistic(unseen[["top", "mean"]].to_numpy(), unseen["label"].to_numpy()))


def _scored(model: ToxicityModel, text: str):
    """Yields batches in slices with the scores of their texts; the first call in a task builds the dictionaries."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        meter = GainMeter(model.ordinary, model.toxic)
        for batch in batches:
            for part, whole in text_slices(batch, text, keep=True):
                yield whole, _score(meter.features(part.column(text)), model.weights)

    return scored


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key and ``score`` from 0 to 1.  Null and empty texts score like a text without gains."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, score in _scored(model, "_text")(batches):
            yield pa.RecordBatch.from_arrays([rows.column("_key"), pa.array(score)], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("_key"), docs[text].alias("_text")).mapInArrow(scores, f"`{key}` {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns as they are."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, score in _scored(model, text)(batches):
            yield rows.filter(pa.array(score < threshold))

    return docs.mapInArrow(kept, docs.schema)
