"""Documents kept or dropped by rules on their words and by likeness to trusted text.

Words and pairs of adjacent words are hashed into a fixed number of buckets.  Two multinomials over
the buckets are counted, one from trusted documents and one from the whole corpus.  A document's
score is the mean logarithm, per word or pair, of how much likelier the trusted one makes it; low
scores are dropped.  Everything is done by Spark expressions, a text at a time, so texts never move.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = "\t\n\x0b\f\r "
GAP = r"[\x20\x09-\x0D]+"
BUCKETS = 10_000
TRUSTED = 20_000
PRIOR_SHARE = 1.0
LEAST_SCORE = -0.025
LEAST_WORDS = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, without a column of its own."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    inner = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP, -1))


def _buckets(hashes: Column) -> Column:
    """The buckets of all words and of all adjacent pairs, given the words' hashes."""
    pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes)),
                       lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    The hash of each window gives its lower bits to the window's place, so that one sort of whole
    numbers brings equal windows together and still tells where they are.
    """
    def marked(room: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda k: F.xxhash64(
            hashes[k], hashes[k + 1], hashes[k + 2]).bitwiseAND(-room).bitwiseOR(k.cast("bigint")))

        def covered(sorted_windows: Column) -> Column:
            def same(x: Column, k: Column) -> Column:
                return F.get(sorted_windows, k).bitwiseXOR(x).bitwiseAND(-room) == 0

            twice = F.filter(sorted_windows, lambda x, k: same(x, k - 1) | same(x, k + 1))
            places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(room - 1)))
            return _let(places, lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(3).cast("bigint"), F.get(p, k + 1) - x)), F.lit(0).cast("bigint"), lambda a, b: a + b))

        return _let(F.sort_array(windows), covered)

    bits = F.ceil(F.log2(F.size(hashes))).cast("int")
    return F.when(F.size(hashes) < 4, F.lit(0).cast("bigint")).otherwise(_let(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits), marked))


def quality_of(text: Column, model: np.ndarray) -> Column:
    """A text's counts and verdict as one struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated windows), ``score`` and ``kept``.
    Null and empty texts have no words, so they fail; a text without words scores 0.
    """
    ratios = F.lit(model)

    def measured(t: Column) -> Column:
        lines = F.filter(F.split(t["text"], "\n", -1), lambda line: F.trim(line, F.lit(WHITE)) != "")
        total = F.aggregate(_buckets(t["hashes"]), F.lit(0.0), lambda s, b: s + F.get(t["model"], b))
        return F.struct(
            F.size(t["words"]).cast("bigint").alias("n_words"), F.char_length(F.array_join(t["words"], "")).cast("bigint").alias("word_chars"),
            F.regexp_count(t["text"], F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(t["hashes"]).alias("n_repeat_words"),
            (total / F.greatest(2 * F.size(t["words"]) - 1, F.lit(1))).alias("score"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), m["score"].alias("score"),
                        (~failed & (m["score"] >= LEAST_SCORE)).alias("kept"))

    whole = F.struct(F.coalesce(text, F.lit("")).alias("text"), words_of(text).alias("words"), ratios.alias("model"))
    hashed = _let(whole, lambda t: F.struct(t["text"].alias("text"), t["words"].alias("words"), _hashes(t["words"]).alias("hashes"), t["model"].alias("model")))
    return _let(_let(hashed, measured), judged)


def likeness_model(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """The log-ratio of each bucket, from all of ``docs`` and those whose keys are in ``trusted``.

    At most ``TRUSTED`` keys are used, those with the smallest hashes, so they can be sent to every
    task.  Ratios lean towards one by ``PRIOR_SHARE`` of the trusted counts, so that trusted text weighs
    the same in tables of any size.  Without trusted documents every ratio is one and no score is low.
    """
    name = "_key"
    keys = trusted.select(trusted[key].alias(name)).dropna().distinct().orderBy(F.xxhash64(name), name).limit(TRUSTED)
    rows = docs.select(docs[key].alias(name), docs[text].alias("text")).join(
        F.broadcast(keys.withColumn("trusted", F.lit(1))), name, "left")
    buckets = rows.select("trusted", F.explode(_let(_hashes(words_of(F.col("text"))), _buckets)).alias("bucket"))
    found = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("seen"), F.count("trusted").alias("liked")).toPandas()
    seen, liked = np.zeros(BUCKETS), np.zeros(BUCKETS)
    seen[found["bucket"]], liked[found["bucket"]] = found["seen"], found["liked"]
    usual = (seen + 1) / (seen.sum() + BUCKETS)
    prior = max(PRIOR_SHARE * liked.sum(), 1.0)
    return np.log((liked + prior * usual) / (liked.sum() + prior) / usual)


def drop_low_quality(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns as they are."""
    return docs.where(quality_of(docs[text], model)["kept"])
