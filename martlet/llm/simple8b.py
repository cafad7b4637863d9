"""Simple-8b: whole numbers packed into 64-bit words, as many in each word as fit.

The top four bits of a word are its selector: how many numbers it holds and in how many bits each.
A number of more than 60 bits is an escape: its word names a place in a list of full numbers beside
the words, so a run of words can be decoded all at once.
"""

from __future__ import annotations

import numpy as np

# Numbers per word and bits per number, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(values: np.ndarray) -> np.ndarray:
    """At every place, the selector that would pack the most numbers from there on (past the end: zeros)."""
    n = len(values)
    bits = np.zeros(n + int(COUNTS[0]), np.uint8)
    for b in range(60):
        if not (values >> np.uint64(b)).any():
            break
        bits[:n] += (values >> np.uint64(b)) > 0
    bits[:n][values > PAYLOAD] = 64
    chosen = np.where(bits[:n] > 60, ESCAPE, len(COUNTS) - 1).astype(np.uint8)
    widest = {1: bits}
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        near = max(k for k in widest if k < count)
        rest = max(k for k in widest if k >= count - near)
        size = len(bits) - count + 1
        widest[count] = np.maximum(widest[near][:size], widest[rest][count - rest:][:size])
        chosen[widest[count][:n] <= WIDTHS[selector]] = selector
    return chosen


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``values`` (unsigned 64-bit) and the list of escaped numbers."""
    values = values.astype(np.uint64)
    selectors = _selectors(values)
    steps = np.append(COUNTS, [0, 1])[selectors].tolist()
    places, at = [], 0
    while at < len(steps):
        places.append(at)
        at += steps[at]
    places = np.array(places, np.int64)
    chosen = selectors[places] if len(places) else np.empty(0, np.uint8)
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(int(COUNTS[0]), np.uint64))
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        mine = np.flatnonzero(chosen == selector)
        for k in range(count if len(mine) else 0):
            words[mine] |= padded[places[mine] + k] << np.uint64(k * width)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, values[places[escaped]] if len(escaped) else np.empty(0, np.uint64)


def decode(words: np.ndarray, escaped: np.ndarray, total: int) -> np.ndarray:
    """The first ``total`` numbers that ``words`` hold."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        mine = np.flatnonzero(selectors == selector)
        for k in range(count if len(mine) else 0):
            values[starts[mine] + k] = (words[mine] >> np.uint64(k * width)) & np.uint64((1 << int(width)) - 1)
    mine = np.flatnonzero(selectors == ESCAPE)
    values[starts[mine]] = escaped[(words[mine] & PAYLOAD).astype(np.int64)]
    return values[:total]
