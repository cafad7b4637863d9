"""The best documents for each of many text queries, exactly, by buckets of impact vectors of like length.

A document is a vector of the impacts of its terms; a query is a vector of term weights.  Each task
orders its documents by the length of their vectors and cuts them into buckets.  For a query and a bucket:

1. By Cauchy-Schwarz no score exceeds the product of both lengths, so a bucket of short vectors is left out.
2. The query's heaviest terms are its focus, so many that the others alone cannot reach the k-th best
   score.  Only documents with a focus term remain, and of these only those whose focus part, with the
   most that the rest of the vector can add, comes up to that score.
3. What remains is scored again in whole numbers.

The longest vectors of all documents are searched first; each query's k-th best score there is the bar
for all tasks.  Texts are read once for each group of queries, and vectors never move between tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import expand, text_slices
from martlet.llm.terms import LETTERS_AND_DIGITS, cut_terms
from martlet.session import materialize

QUERY_BYTES = 8 << 20
FIRST = 8_192
BUCKET = 4_096
CHUNK_TERMS = 4_000_000
SLACK = 1 + 1e-9
FOUND = "query int, id bigint, score bigint"


@dataclass(frozen=True)
class Queries:
    """A group of queries: their keys, the distinct terms of each as numbers, and all their terms."""
    keys: pa.Array
    terms: list[np.ndarray]
    vocabulary: pa.Array


@dataclass(frozen=True)
class Weights:
    """What scores need to know of all documents: the weight of each term, their number, and their terms with repeats."""
    of_term: np.ndarray
    documents: int
    total: int

    def impacts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The impact of terms that occur ``times`` in documents of ``length`` terms."""
        m = 100 - 50 + (50 * length * self.documents) // self.total
        return (1_000_000_000 * times) // (1000 * times + 20 * m)

    def sizes(self, lengths: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The impact of each term, and the length of each document's vector of impacts times the root of the weights."""
        impact = self.impacts(times, np.repeat(lengths, counts))
        return impact, np.sqrt(np.bincount(np.repeat(np.arange(len(counts)), counts), self.of_term[terms] * impact.astype(np.float64) ** 2, len(counts)))


def read_queries(queries: pa.Table) -> Queries:
    """The terms of a table of keys and texts."""
    terms, counts = cut_terms(pc.fill_null(queries.column("text"), "").combine_chunks(), LETTERS_AND_DIGITS)
    coded = terms.dictionary_encode()
    each = np.split(coded.indices.to_numpy(zero_copy_only=False), np.cumsum(counts))[:-1]
    return Queries(queries.column("key").combine_chunks(), [np.unique(e) for e in each], coded.dictionary)


def _vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document with any term: ``id``, ``length``, and how often each term of the vocabulary occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                terms, lengths = cut_terms(part.column("text"), LETTERS_AND_DIGITS)
                known = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
                pair = np.repeat(np.arange(len(lengths)), lengths) * len(vocabulary) + known
                pair, times = np.unique(pair[known >= 0], return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(lengths) + 1) * len(vocabulary))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32)))
                         for values in (pair % max(len(vocabulary), 1), times)]
                rows = pa.RecordBatch.from_arrays([part.column("id"), pa.array(lengths), *lists], ["id", "length", "terms", "times"])
                yield rows.filter(pa.array(lengths > 0))

    return docs.mapInArrow(counted, "id bigint, length bigint, terms array<int>, times array<int>")


class Searcher:
    """Finds the ``k`` best documents of each query in chunks of vectors, and remembers them."""

    def __init__(self, queries: Queries, weights: Weights, k: int, bar: np.ndarray):
        self._k, self._bar, self._weights = k, bar.astype(np.int64), weights
        self._root = np.sqrt(weights.of_term)
        # The heaviest terms first; ``rest[i]`` is the length of what follows the first i of them.
        self._terms = [t[np.argsort(-self._root[t], kind="stable")] for t in queries.terms]
        self._rest = [np.sqrt(np.append(np.cumsum((self._root[t] ** 2)[::-1])[::-1], 0)) for t in self._terms]
        self._scores = [np.empty(0, np.int64)] * len(self._terms)
        self._ids = [np.empty(0, np.int64)] * len(self._terms)

    def add(self, ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search documents; ``counts`` tells how many ``terms`` belong to each, and each occurs ``times``."""
        impact, size = self._weights.sizes(lengths, counts, terms, times)
        part, ends = self._root[terms] * impact, np.cumsum(counts)
        order = np.argsort(-size, kind="stable")
        for at in range(0, len(order), BUCKET):
            rows = order[at:at + BUCKET]
            entries = expand(ends[rows] - counts[rows], counts[rows])
            self._bucket(ids[rows], size[rows], counts[rows], terms[entries], part[entries], self._weights.of_term[terms[entries]] * impact[entries])

    def _bucket(self, ids: np.ndarray, size: np.ndarray, counts: np.ndarray, terms: np.ndarray, part: np.ndarray, points: np.ndarray) -> None:
        order = np.argsort(terms, kind="stable")
        row, ordered = np.repeat(np.arange(len(ids)), counts)[order], part[order]
        begins = np.searchsorted(terms[order], np.arange(len(self._root) + 1))
        starts, asked = np.cumsum(counts) - counts, np.zeros(len(self._root), bool)
        for q, (mine, rest) in enumerate(zip(self._terms, self._rest, strict=True)):
            bar = max(self._bar[q], 1)
            if rest[0] * size[0] * SLACK < bar:
                continue
            focus = int(np.searchsorted(-rest * size[0] * SLACK, -bar, side="right"))
            chosen = mine[:focus]
            lengths = begins[chosen + 1] - begins[chosen]
            entries = expand(begins[chosen], lengths)
            near, value = row[entries], ordered[entries]
            reached = np.bincount(near, value * np.repeat(self._root[chosen], lengths), len(ids))
            left = np.sqrt(np.maximum(size ** 2 * SLACK - np.bincount(near, value ** 2, len(ids)), 0))
            found = np.flatnonzero((reached > 0) & ((reached + rest[focus] * left) * SLACK >= bar))
            if not len(found):
                continue
            asked[mine] = True
            own = expand(starts[found], counts[found])
            scores = np.add.reduceat(np.where(asked[terms[own]], points[own], 0), np.cumsum(counts[found]) - counts[found])
            asked[mine] = False
            good = scores >= bar
            scores, names = np.append(self._scores[q], scores[good]), np.append(self._ids[q], ids[found[good]])
            best = np.lexsort((names, -scores))[:self._k]
            self._scores[q], self._ids[q] = scores[best], names[best]
            if len(best) == self._k:
                self._bar[q] = max(self._bar[q], scores[best[-1]])

    def found(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self._ids)), [len(i) for i in self._ids])
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(np.concatenate([*self._ids, np.empty(0, np.int64)])),
                                           pa.array(np.concatenate([*self._scores, np.empty(0, np.int64)]))], ["query", "id", "score"])


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids and lengths of the documents, how many terms each has, and all terms with their occurrences."""
    terms, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
    counts = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False).astype(np.int64)
    return batch.column("id").to_numpy(), batch.column("length").to_numpy(), counts, terms, times


def _with_size(vectors: DataFrame, weights: Weights) -> DataFrame:
    """The vectors with their ``size``, the length that bounds their scores."""
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, lengths, counts, terms, times = _rows(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights.sizes(lengths, counts, terms, times)[1])], [*batch.schema.names, "size"])

    return vectors.mapInArrow(sized, "id bigint, length bigint, terms array<int>, times array<int>, size double")


def _search(vectors: DataFrame, queries: Queries, weights: Weights, k: int, bar: np.ndarray) -> DataFrame:
    """The best documents among those of each task, as ``query`` (its place in the group), ``id`` and ``score``."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, held, waiting = Searcher(queries, weights, k, bar), [], 0

        def search() -> None:
            searcher.add(*_rows(pa.Table.from_batches(held).combine_chunks().to_batches()[0]))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                waiting += len(batch.column("terms").flatten())
            if waiting > CHUNK_TERMS:
                search()
                held, waiting = [], 0
        if held:
            search()
        yield searcher.found()

    return vectors.select("id", "length", "terms", "times").mapInArrow(searched, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _group_result(docs: DataFrame, group: pa.Table, k: int) -> DataFrame:
    """``query`` (the key), ``rank``, ``id`` and ``score`` for one group of queries."""
    spark, queries = docs.sparkSession, read_queries(group)
    vectors = materialize(_vectors(docs, queries.vocabulary), "impacts")
    documents, total = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each query term
        holding[term] = count
    weights = Weights(np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64), documents, total)
    held = vectors.where(F.size("terms") > 0)
    # About the FIRST longest vectors, wherever they lie: a sort with a limit would gather as many from every task.
    sized = _with_size(held, weights)
    least = sized.agg(F.percentile_approx("size", max(0.0, 1 - FIRST / max(documents, 1)), 10_000)).first()[0]
    longest = sized.where(F.col("size") >= F.lit(least or 0.0))
    none = np.zeros(len(queries.terms), np.int64)
    bar = none.copy()
    for query, score in _best(_search(longest, queries, weights, k, none), k).where(F.col("rank") == k).select("query", "score").collect():
        bar[query] = score
    keys = spark.createDataFrame(pa.table({"query": pa.array(range(len(queries.terms)), pa.int32()), "key": queries.keys}))
    return _best(_search(held, queries, weights, k, bar), k).join(F.broadcast(keys), "query").select("key", "rank", "id", "score")


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 50, query_key: str = "item_id", key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score for each query: its key, ``rank`` from 1, the document's key and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A term weighs
    1000 times the logarithm of how rare it is among documents with any term; its impact grows with its
    occurrences in a document and falls with the document's length.  A score sums weight times impact over
    the query's distinct terms, in whole numbers.  Equal scores go by ascending key.

    Scores above 0 are returned, so null and empty texts find nothing and are never found.  Documents
    without a key take no part; repeated rows are documents of their own.  Equal queries are answered
    each for itself.  Either table may be empty.
    """
    rows = docs.where(docs[key].isNotNull()).select(docs[key].cast("bigint").alias("id"), docs[text].alias("text"))
    asked = queries.select(queries[query_key].alias("key"), queries[text].alias("text"))
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, found = math.ceil(size / QUERY_BYTES) or 1, None
    for group in range(groups):
        part = _group_result(rows, asked.where(F.pmod(F.xxhash64("key", "text"), F.lit(groups)) == group).toArrow(), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("key").alias(query_key), "rank", F.col("id").alias(key), "score")
