"""Quantiles without gathering a column into one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer.  ``exact_quantiles``
selects each wanted rank in rounds instead.  A rank lies in a bracket between two values.  A round

1. sketches the values inside every bracket and takes two of them, close to the wanted rank on either side;
2. counts exactly how many values lie below, on, between and above them.

A rank that falls on one of the values is settled, so a value that a third of all rows share is
counted and never sorted.  Otherwise the part that holds the rank becomes its bracket: the narrow middle
as a rule, one of the outer parts if the sketch missed.  Only brackets of at most ``RANKED`` values are
sorted, so no task ever ranks more, whatever the sketch gives.

Input is long format: one row per ``(column_name, value)`` with nulls and NaN already removed.  The
result has one row per column and quantile; between two neighbours it is interpolated linearly.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
PIVOTS = 1_000
RANKED = 10_000


@dataclass(frozen=True)
class Bracket:
    """The ``size`` values of a column strictly between ``low`` and ``high`` (None: open); ``before`` lie below them."""
    column_name: str
    low: float | None
    high: float | None
    size: int
    before: int

    def around(self, rank: int, pivots: list[float]) -> tuple[float, float]:
        """Two of the evenly spaced ``pivots`` that should have the rank between them."""
        near = round((rank - self.before) / self.size * (len(pivots) - 1))
        return pivots[max(near - 1, 0)], pivots[min(near + 1, len(pivots) - 1)]

    def narrowed(self, rank: int, first: float, last: float, counts: tuple[int, ...]) -> float | Bracket:
        """The value at the rank if it is ``first`` or ``last``, else the part that holds the rank.

        ``counts`` tells how many values of the bracket lie below ``first``, on it, between both and on ``last``.
        """
        below, to_first, to_last, passed = (self.before + n for n in itertools.accumulate(counts))
        if rank < below:
            return replace(self, high=first, size=counts[0])
        if rank < to_first:
            return first
        if rank < to_last:
            return replace(self, low=first, high=last, size=counts[2], before=to_first)
        if rank < passed:
            return last
        return replace(self, low=last, size=self.before + self.size - passed, before=passed)


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value)`` rows of the present, non-NaN values of ``cols`` as doubles."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                            for c in cols])).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _inside(values: DataFrame, brackets: list[Bracket], cuts: list[tuple[float, float]] | None = None) -> DataFrame:
    """The values in every bracket, with its ``place`` in the list and its two ``cuts``."""
    rows = [(place, b.column_name, b.low, b.high, *(cuts[place] if cuts else (None, None))) for place, b in enumerate(brackets)]
    held = values.sparkSession.createDataFrame(rows, "place int, column_name string, low double, high double, first double, last double")
    above = F.col("low").isNull() | (F.col("value") > F.col("low"))
    # There are two brackets at most for each wanted quantile.
    return values.join(F.broadcast(held), "column_name").where(above & (F.col("high").isNull() | (F.col("value") < F.col("high"))))


def _sketched(values: DataFrame, brackets: list[Bracket], accuracy: int) -> dict[Bracket, list[float]]:
    """Evenly spaced values of every bracket, as near as the sketch comes."""
    shares = [k / PIVOTS for k in range(PIVOTS + 1)]
    found = _inside(values, brackets).groupBy("place").agg(F.percentile_approx("value", shares, accuracy).alias("pivots"))
    return {brackets[r["place"]]: r["pivots"] for r in found.collect()}


def _counted(values: DataFrame, cuts: list[tuple[Bracket, tuple[float, float]]]) -> dict[tuple, tuple[int, ...]]:
    """For every bracket and two values in it, how many of its values lie below, on, between and on them."""
    v, first, last = F.col("value"), F.col("first"), F.col("last")
    counts = _inside(values, [b for b, _ in cuts], [c for _, c in cuts]).groupBy("place").agg(
        F.count_if(v < first), F.count_if(v == first), F.count_if((v > first) & (v < last)), F.count_if((v == last) & (last > first)))
    return {cuts[r["place"]]: tuple(r)[1:] for r in counts.collect()}


def _ranked(values: DataFrame, wanted: dict[tuple[str, int], Bracket]) -> dict[tuple[str, int], float]:
    """The value at each rank, by sorting the few values of its bracket."""
    brackets = list(dict.fromkeys(wanted.values()))
    places = values.sparkSession.createDataFrame(
        [(brackets.index(b), rank - b.before + 1, rank) for (_, rank), b in wanted.items()], "place int, number int, rank bigint")
    number = F.row_number().over(Window.partitionBy("place").orderBy("value")).alias("number")
    found = _inside(values, brackets).select("place", "column_name", "value", number).join(F.broadcast(places), ["place", "number"])
    return {(r["column_name"], r["rank"]): r["value"] for r in found.collect()}


def exact_quantiles(values: DataFrame, probs: list[float], accuracy: int = ACCURACY, ranked: int = RANKED) -> DataFrame:
    """Exact linear-interpolated quantiles per column: ``(column_name, p, quantile)``; no values, no rows.

    ``accuracy`` is the first round's sketch's; a lower one takes more rounds and gives the same result.
    """
    sizes = {r["column_name"]: r["count"] for r in values.groupBy("column_name").count().collect()}
    places = {(c, p): p * (n - 1) for c, n in sizes.items() for p in probs}
    ranks = {(c, k) for (c, _), at in places.items() for k in (math.floor(at), math.ceil(at))}
    found: dict[tuple[str, int], float] = {}
    waiting = {(c, k): Bracket(c, None, None, sizes[c], 0) for c, k in sorted(ranks)}
    while waiting:
        few = {k: b for k, b in waiting.items() if b.size <= ranked}
        found |= _ranked(values, few) if few else {}
        waiting = {k: b for k, b in waiting.items() if b.size > ranked}
        if waiting:
            pivots = _sketched(values, list(dict.fromkeys(waiting.values())), accuracy)
            cuts = {(c, k): (b, b.around(k, pivots[b])) for (c, k), b in waiting.items()}
            counts = _counted(values, list(dict.fromkeys(cuts.values())))
            after = {(c, k): b.narrowed(k, *cut, counts[b, cut]) for (c, k), (b, cut) in cuts.items()}
            found |= {k: v for k, v in after.items() if not isinstance(v, Bracket)}
            waiting = {k: b for k, b in after.items() if isinstance(b, Bracket)}
            accuracy = min(10 * accuracy, 1 << 30)  # a sketch that missed isn't asked again
    rows = []
    for (c, p), at in places.items():
        low, high = found[c, math.floor(at)], found[c, math.ceil(at)]
        rows.append((c, float(p), low + (high - low) * (at - math.floor(at))))
    return values.sparkSession.createDataFrame(rows, "column_name string, p double, quantile double")


def approx_quantiles(values: DataFrame, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per column with rank error at most ``count / accuracy``."""
    return values.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", probs, accuracy).alias("quantiles"),
    )
