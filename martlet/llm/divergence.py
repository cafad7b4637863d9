"""How far the words of each source are from those of the other sources in its language.

Every pair of sources is compared over all terms of the language, so the work is a cube: source by
source by term.  It is cut into cells of one block of sources, another block of sources and one block of
terms.  Each source's slice of a block of terms goes to all cells that need it; a cell returns one
partial sum for each pair of its sources, and these are added up along the terms.

Frequencies are whole numbers: a source's p of a term is 1 + floor(SCALE * (count + 1) / (N + V)), with N
the source's terms and V the language's distinct ones.  Terms in fewer than ``LEAST_DOCUMENTS`` documents
of the language are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import text_slices
from martlet.llm.terms import LETTERS, cut_terms
from martlet.session import materialize

LEAST_DOCUMENTS = 3
SCALE = 1_000_000_000
SOURCES = 32
TERMS = 8_192
TOP_TERMS = 200
SLICE = 8 << 20
AT_ONCE = 1 << 20
CELL = "lang string, source string, item string, value bigint"


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(np.int64)


def count_terms(docs: DataFrame) -> DataFrame:
    """``count`` and ``documents`` of each ``term`` per ``lang`` and ``source``, and one row with a null term for each such pair.

    Terms are counted in slices of text before they are moved.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SLICE):
                terms, lengths = cut_terms(part.column("text"), LETTERS)
                coded, (lang, source) = terms.dictionary_encode(), (part.column(c).dictionary_encode() for c in ("lang", "source"))
                width, known = len(source.dictionary), max(len(coded.dictionary), 1)
                code = _numbers(lang.indices) * width + _numbers(source.indices)
                pairs, pair = np.unique(code, return_inverse=True)
                # Occurrences in each document first, then documents and occurrences in each pair.
                held, times = np.unique(np.repeat(np.arange(part.num_rows), lengths) * known + _numbers(coded.indices), return_counts=True)
                cell, back = np.unique(pair[held // known] * known + held % known, return_inverse=True)
                owner, none = np.append(pairs[cell // known], pairs), np.zeros(len(pairs), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(owner // width)), source.dictionary.take(pa.array(owner % width)),
                     pa.concat_arrays([coded.dictionary.take(pa.array(cell % known)), pa.nulls(len(pairs), pa.string())]),
                     pa.array(np.append(np.bincount(back, times, len(cell)).astype(np.int64), none)),
                     pa.array(np.append(np.bincount(back, minlength=len(cell)), none))],
                    ["lang", "source", "term", "count", "documents"])

    found = docs.select("text", "lang", "source").mapInArrow(counted, "lang string, source string, term string, count bigint, documents bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _over(value: Column, by: Column) -> Column:
    return F.call_function("div", value, by)


def _share(count: Column, total: Column, terms: Column) -> Column:
    return 1 + _over(F.lit(SCALE) * (count + 1), total + terms)


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The sum over all terms (columns) of floor((p - q)^2 / q), for each row of ``p`` with each of ``q``."""
    total = np.zeros((len(p), len(q)), np.int64)
    step = max(1, AT_ONCE // max(1, len(p) * len(q)))
    for at in range(0, p.shape[1], step):
        own, other = p[:, None, at:at + step], q[None, :, at:at + step]
        total += ((own - other) ** 2 // other).sum(axis=2)
    return total


def _cell(table: pa.Table) -> pa.Table:
    """Partial distances of one cell, in both directions, for each pair of a source on the left and one on the right."""
    numbers = {c: table.column(c).to_numpy() for c in ("a", "b", "number", "share", "absent", "right", "terms")}
    names = table.column("source").combine_chunks().dictionary_encode()
    name, itself = _numbers(names.indices), numbers["a"][0] == numbers["b"][0]
    seen = np.unique(numbers["number"][numbers["number"] >= 0])
    unseen = int(numbers["terms"][0]) - len(seen)  # terms that none of these sources has

    def side(right: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sources of one side, what each has for an absent term, and for every term seen."""
        rows = numbers["right"] == right
        held, row = np.unique(name[rows], return_inverse=True)
        absent = np.zeros((len(held), 1), np.int64)
        absent[row, 0] = numbers["absent"][rows]
        values, term = np.repeat(absent, len(seen), axis=1), numbers["number"][rows]
        values[row[term >= 0], np.searchsorted(seen, term[term >= 0])] = numbers["share"][rows][term >= 0]
        return held, absent, values

    left, p_absent, p = side(False)
    other, q_absent, q = (left, p_absent, p) if itself else side(True)
    source, item = np.repeat(left, len(other)), np.tile(other, len(left))
    value = (_distances(p, q) + unseen * _distances(p_absent, q_absent)).ravel()
    if not itself:
        back = _distances(q, p) + unseen * _distances(q_absent, p_absent)
        source, item, value = np.append(source, item), np.append(item, source), np.append(value, back.T.ravel())
    different = source != item
    return pa.table({"lang": pa.repeat(table.column("lang")[0].as_py(), int(different.sum())),
                     "source": names.dictionary.take(pa.array(source[different])),
                     "item": names.dictionary.take(pa.array(item[different])), "value": value[different]})


def _pair_distances(shares: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, summed over all cells of the cube."""
    per_lang = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"), F.max("terms").alias("terms")).select(
        "lang", F.ceil(F.col("sources") / SOURCES).alias("source_blocks"), F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).alias("term_blocks"))
    in_block = kept.join(per_lang, "lang").groupBy("lang", F.pmod("number", "term_blocks").alias("c")).agg(F.count(F.lit(1)).alias("terms"))
    own = groups.join(per_lang, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks"))
    # Every source has one row without a term in each block of terms, so it is there even where it has none of them.
    bare = own.select("lang", "source", "block", "source_blocks", "absent", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("term_blocks") - 1)).alias("c"),
                      F.lit(-1).cast("bigint").alias("number"), F.col("absent").alias("share"))
    real = shares.join(own.select("lang", "source", "block", "source_blocks", "term_blocks", "absent"), ["lang", "source"]).select(
        "lang", "source", "block", "source_blocks", "absent", F.pmod("number", "term_blocks").alias("c"), "number", "share")
    partner = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("source_blocks") - 1)).alias("partner")
    cells = bare.unionByName(real).select("*", partner).select(
        "lang", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"), "c", "source", "absent",
        "number", "share", (F.col("block") > F.col("partner")).alias("right"))
    sized = cells.join(in_block, ["lang", "c"], "left").fillna(0, ["terms"])
    return sized.groupBy("lang", "a", "b", "c").applyInArrow(_cell, CELL).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per ``lang`` and ``source``: its distance to each other source, and the terms that it uses most beyond the language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty texts, and other columns are not read.
    ``part`` is "pair" with another source as ``item``, or "term" with a term.  ``value`` is the sum of, or one,
    floor((p - q)^2 / q), where q is the other source's p, or the language's.  ``rank`` goes by value, largest
    first, then by item; terms are listed to rank ``top_terms``.  Repeated rows count each time.  A source
    without terms is compared like any other; an empty table gives an empty one.
    """
    filled = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = materialize(count_terms(filled), "source-terms")
    kept = materialize(counts.where(F.col("term").isNotNull()).groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"))
                       .where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "in_lang", F.monotonically_increasing_id().alias("number")), "kept-terms")
    used = counts.join(kept, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    zero = F.lit(0).cast("bigint")
    groups = (counts.where(F.col("term").isNull()).select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")]))
    groups = materialize(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(zero, F.col("total"), F.col("terms"))).otherwise(1)), "sources")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("usual"))
    pairs = _pair_distances(shares.select("lang", "source", "number", "share"), groups, kept)
    gap = F.col("share") - F.col("usual")
    terms = shares.where(gap > 0).select("lang", "source", F.col("term").alias("item"), _over(gap * gap, F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"), F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))
