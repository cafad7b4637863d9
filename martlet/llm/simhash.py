"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every run of three words is hashed; a bit of the fingerprint is set if it is set in over half of a
text's hashes.  Distinct fingerprints are joined with each other by a binary trie (``trie_join``):
Spark deals its subtrees out, each together with the subtrees whose paths are close enough, and every
task reports sets of linked fingerprints by one link each.  Copies share a fingerprint, so a text that
occurs a million times takes part once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.batches import free_name
from martlet.llm.components import connected_components
from martlet.llm.quality import words_of
from martlet.llm.trie_join import HALF, link_close
from martlet.session import materialize

WORDS = 3
MOST_BITS = 3
SUBTREE = 8_192
LARGEST = 65_536
DEEPER = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_hashes(text: Column, width: int) -> Column:
    """XXH64 (seed 42) of each run of ``width`` words, A-Z in lower case; of all words if there are fewer."""
    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                           lambda k: F.xxhash64(F.concat_ws(" ", *[words[k + i] for i in range(width)])))
        return (F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
                .when(F.size(words) < width, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(runs))

    return F.element_at(F.transform(F.array(words_of(F.translate(text, UPPER, LOWER))), hashed), 1)


def _majority(hashes: pa.Array) -> np.ndarray:
    """The fingerprint of each list of hashes; 0 for an empty list."""
    counts = pc.list_value_length(hashes).to_numpy(zero_copy_only=False).astype(np.int64)
    flat, ends = hashes.flatten().to_numpy(zero_copy_only=False), np.cumsum(counts)
    prints = np.zeros(len(counts), np.uint64)
    first = 0
    while first < len(counts):
        before = ends[first] - counts[first]
        stop = max(first + 1, int(np.searchsorted(ends, before + (1 << 18), side="right")))
        full = first + np.flatnonzero(counts[first:stop])
        if len(full):
            bits = np.unpackbits(flat[before:ends[stop - 1]].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_bits = np.add.reduceat(bits, ends[full] - counts[full] - before, axis=0, dtype=np.int32)
            prints[full] = np.packbits(2 * set_bits > counts[full, None], axis=1, bitorder="little").view(np.uint64).ravel()
        first = stop
    return prints


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS) -> DataFrame:
    """Per row: ``key`` and ``print``, the text's 64-bit fingerprint as a signed number; 0 for texts without words."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(_majority(batch.column("hashes")).view(np.int64))], ["key", "print"])

    hashed = docs.select(docs[key].alias("key"), shingle_hashes(docs[text], width).alias("hashes"))
    return hashed.mapInArrow(printed, f"key {docs.schema[key].dataType.simpleString()}, print bigint")


def _deepen(members: DataFrame, depth: int, bits: int, most: int) -> DataFrame:
    """Deal the members of each pair of subtrees to the pairs ``bits`` further down.

    A pair is named by the two paths ``a`` and ``b``; ``right`` says on which a member lies.
    """
    allowed = most // 2 if depth + bits <= HALF else most
    flips = F.array(*[F.lit(m).cast("bigint") for m in range(1 << bits) if m.bit_count() <= allowed]) if bits <= DEEPER or allowed > 1 else \
        F.array(F.lit(0).cast("bigint"), *[F.lit(1 << k).cast("bigint") for k in range(bits)])
    step = F.lit(1 << bits).cast("bigint")
    path = F.shiftrightunsigned("print", 64 - depth - bits).bitwiseAND(step - 1)
    own = F.when(F.col("right"), F.col("b")).otherwise(F.col("a")) * step + path
    other = F.when(F.col("right"), F.col("a")).otherwise(F.col("b")) * step + path.bitwiseXOR(F.col("flip"))
    right = F.when(F.col("a") == F.col("b"), own > other).otherwise(F.col("right"))
    dealt = members.select("*", F.explode(flips).alias("flip")).select(
        "turn", "print", F.when(right, other).otherwise(own).alias("a"), F.when(right, own).otherwise(other).alias("b"), right.alias("right"))
    return dealt.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= allowed)


def _links(members: DataFrame, depth: int, most: int) -> DataFrame:
    """Links within each pair of subtrees: one from every linked fingerprint to the first of its set."""
    def walk(table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy().view(np.uint64)
        right = table.column("right").to_numpy()
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        order = np.lexsort([prints, right])
        split = len(prints) - int(right.sum())
        prints = prints[order]
        if a != b and split in (0, len(prints)):
            prints = prints[:0]
        parent = link_close(prints, split, depth, (a ^ b).bit_count(), most) if len(prints) else np.empty(0, np.int64)
        if table.column("turn")[0].as_py():
            prints = (prints << np.uint64(HALF)) | (prints >> np.uint64(HALF))
        ends = np.stack([prints, prints[parent]]).view(np.int64)
        linked = ends[0] != ends[1]
        return pa.table({"a": ends.max(axis=0)[linked], "b": ends.min(axis=0)[linked]})

    return members.groupBy("turn", "a", "b").applyInArrow(walk, "a bigint, b bigint")


def close_fingerprints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a`` > ``b`` that connect all distinct ``print`` values at ``most`` or fewer differing bits.

    The number of subtrees follows the number of fingerprints, and pairs of subtrees that are still too
    large are dealt out further down, so no task gets more than ``LARGEST`` of them.
    """
    turned = F.shiftleft("print", HALF).bitwiseOR(F.shiftrightunsigned("print", HALF))
    start = [F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), F.lit(False).alias("right")]
    members = prints.select(F.lit(0).alias("turn"), "print", *start).unionByName(
        prints.select(F.lit(1).alias("turn"), turned.alias("print"), *start))
    depth = min(HALF, max(1, math.ceil(math.log2(max(1, prints.count()) / SUBTREE))))
    members, found = _deepen(members, 0, depth, most), None
    while True:
        sizes = members.groupBy("turn", "a", "b").agg(F.count(F.lit(1)).alias("size"))
        large = sizes.where(F.col("size") > LARGEST).drop("size")
        ended = not large.take(1)
        links = _links(members if ended else members.join(large, ["turn", "a", "b"], "left_anti"), depth, most)
        found = links if found is None else found.unionByName(links)
        if ended:
            return found
        members = materialize(_deepen(members.join(large, ["turn", "a", "b"], "left_semi"), depth, DEEPER, most), "subtrees")
        depth += DEEPER


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS,
                          most: int = MOST_BITS) -> DataFrame:
    """Per row: its key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    The component is the smallest key that can be reached over close fingerprints.  Texts without words
    and null texts have the fingerprint 0 and are linked like any other.  Repeated rows fall into one
    component; a null key is reached but never names a component unless all its keys are null.  Other
    columns are not read, and an empty table gives an empty one.
    """
    rows = materialize(fingerprints(docs, key, text, width), "fingerprints")
    first = materialize(rows.groupBy("print").agg(F.min("key").alias("first")), "fingerprints")
    stars = connected_components(close_fingerprints(first.select("print"), most))
    rooted = first.join(stars.withColumnRenamed("a", "print"), "print", "left").select(
        "print", "first", F.coalesce("b", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WORDS,
                         most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest key, as it is.

    Rows are told apart by key and text, so different texts with the same key are different documents.
    Rows without a key take part and stay only where their group has no key.
    """
    own = F.struct(docs[key].isNull().alias("unnamed"), docs[key].alias("name"), F.xxhash64(docs[text]).alias("hash"))
    name = free_name("own", docs.columns)
    rows = docs.withColumn(name, own)
    groups = near_duplicate_groups(rows, name, text, width, most)
    kept = groups.where(F.col(name) == F.col("component_id")).select(name).distinct()
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
