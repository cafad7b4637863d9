"""All pairs of 64-bit fingerprints that differ in few bits, by walking a binary trie against itself.

Two nodes of one depth are visited together with the number of bits in which their paths differ, and
left as soon as that exceeds what is allowed.  Of two halves of a close pair, one differs in at most
half of the allowed bits; so the trie is walked twice, each time with another half on top and only
that half's share allowed there, which keeps the number of visited pairs near the number of nodes.
"""

from __future__ import annotations

import numpy as np

BITS, HALF = 64, 32
AT_ONCE = 1 << 20


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in ``parent``, where each item points at its set's least item."""
    while len(a):
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def link_close(prints: np.ndarray, split: int, depth: int, differ: int, most: int) -> np.ndarray:
    """Sets of fingerprints linked by ``most`` or fewer differing bits: for each, the least item of its set.

    ``prints`` are distinct and unsigned, in two runs that are sorted: before ``split`` and from there
    on.  Each run shares its first ``depth`` bits, and the two runs differ in ``differ`` of them.  Pairs
    lie across the runs; with ``split`` at the end, within the one run.
    """
    parent, n = np.arange(len(prints)), len(prints)
    ones, changes = np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    # Neighbours in order are often close; linked ones need not be visited again.
    near = np.flatnonzero(np.bitwise_count(prints[1:] ^ prints[:-1]) <= most)
    join_roots(parent, near, near + 1)
    pairs = np.array([[0, split, split, n, differ]] if split < n else [[0, n, 0, n, 0]])
    waiting = [(depth, pairs)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > AT_ONCE:
            half = len(pairs) // 2
            waiting += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        a, a_end, b, b_end, differ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        close = np.bitwise_count(prints[x] ^ prints[y]) <= most
        join_roots(parent, x[close], y[close])
        pairs = pairs[~single]
        if not len(pairs) or depth == BITS:
            continue
        a, a_end, b, b_end, differ = pairs.T
        # Subtrees that already lie in one set have nothing left to link.
        np.cumsum(parent[1:] != parent[:-1], out=changes[1:])
        same = parent[a] == parent[b]
        same &= (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
        a, a_end, b, b_end, differ = pairs[~same].T
        np.cumsum(prints >> np.uint64(BITS - 1 - depth) & np.uint64(1), out=ones[1:], dtype=np.int64)
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        itself = a == b
        below = [np.stack(k, axis=1) for k in (
            (a, a_mid, b, b_mid, differ), (a_mid, a_end, b_mid, b_end, differ), (a, a_mid, b_mid, b_end, differ + 1))]
        below.append(np.stack((a_mid, a_end, b, b_mid, differ + 1), axis=1)[~itself])
        below = np.concatenate(below)
        allowed = most // 2 if depth < HALF else most
        lone = (below[:, 0] == below[:, 2]) & (below[:, 1] - below[:, 0] == 1)
        full = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
        waiting.append((depth + 1, below[full & ~lone & (below[:, 4] <= allowed)]))
    return parent
