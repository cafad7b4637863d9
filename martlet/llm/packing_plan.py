"""How many pieces of which lengths share a sequence, decided from the lengths' histogram alone.

A pattern is a set of lengths that fits a sequence.  The configuration linear program asks for amounts
of patterns that hold all pieces in the fewest sequences.  It is solved by multiplicative weights: each
round prices the lengths, lets a knapsack program find the dearest pattern, takes as much of it as the
pieces allow, and lowers the prices of the lengths it used.  The amounts are rounded down, and what
remains is packed by best fit, longest first.  The work depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

ROUNDS = 150
STEP = 0.5


def dearest_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """The lengths, with repeats, of greatest summed price within ``capacity``; ``prices[n]`` is that of length n."""
    prices = prices.astype(np.float32)
    # best[capacity - room] is the worth of a room, so that what is added up lies side by side.
    best, last = np.zeros(capacity + 1, np.float32), [0] * (capacity + 1)
    worth = np.empty(capacity, np.float32)
    for room in range(1, capacity + 1):
        np.add(prices[1:room + 1], best[capacity - room + 1:], out=worth[:room])
        pick = int(worth[:room].argmax())
        best[capacity - room] = worth[pick]
        last[room] = pick + 1
    lengths, room = [], capacity
    while room:
        if prices[last[room]] > 0:
            lengths.append(last[room])
        room -= last[room]
    return np.array(lengths, np.int64)


def solve_patterns(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], float]]:
    """Patterns and their fractional amounts; together they hold no more pieces of a length than there are."""
    left, used = counts.astype(np.float64), []
    # Long pieces are priced a little above their length, which leaves the short ones for the gaps at the end.
    weights = (np.arange(capacity + 1) / capacity) ** 1.05
    for _ in range(ROUNDS):
        open_lengths = left >= 1
        if not open_lengths.any():
            break
        lengths, copies = np.unique(dearest_pattern(np.where(open_lengths, weights, 0), capacity), return_counts=True)
        amount = float((left[lengths] / copies).min())
        if amount >= 1:
            used.append((dict(zip(lengths.tolist(), copies.tolist(), strict=True)), amount))
            left[lengths] -= amount * copies
        share = np.minimum(1, amount * copies / np.maximum(counts[lengths], 1))
        weights[lengths] *= np.exp(-STEP * np.maximum(share, 0.01) / 10)
    return used


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Pack all pieces, longest first, each where it leaves the least room; equal sequences stay one group."""
    groups: dict[int, list[tuple[dict[int, int], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, pattern: dict[int, int], amount: int) -> None:
        if room not in groups:
            insort(rooms, room)
        groups[room].append((pattern, amount))

    for length in np.flatnonzero(counts)[::-1].tolist():
        waiting = int(counts[length])
        while waiting:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                full, rest = divmod(waiting, fit)
                if full:
                    put(capacity - fit * length, {length: fit}, full)
                if rest:
                    put(capacity - rest * length, {length: rest}, 1)
                break
            room = rooms[at]
            pattern, amount = groups[room].pop()
            if not groups[room]:
                del groups[room], rooms[at]
            fit = min(room // length, waiting)
            taken = min(amount, waiting // fit)
            put(room - fit * length, pattern | {length: pattern.get(length, 0) + fit}, taken)
            if taken < amount:
                put(room, pattern, amount - taken)
            waiting -= taken * fit
    return [group for room in groups.values() for group in room]


def plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by length and number.

    ``counts[n]`` pieces have length n.  A row says: from piece ``number`` of ``length`` on, pieces lie
    ``copies`` to a sequence, side by side, from sequence ``sequence`` and place ``offset`` on.
    """
    left = counts.astype(np.int64)
    groups = []
    for pattern, amount in solve_patterns(counts, capacity):
        whole = int(amount)
        groups.append((pattern, whole))
        for length, copies in pattern.items():
            left[length] -= whole * copies
    rows, given, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, amount in groups + best_fit(left, capacity):
        offset = 0
        for length, copies in pattern.items():
            rows.append((length, given[length], copies, sequence, offset))
            given[length] += amount * copies
            offset += length * copies
        sequence += amount
    return np.array(sorted(rows), np.int64).reshape(-1, 5)
