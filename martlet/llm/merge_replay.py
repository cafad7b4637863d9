"""Byte-level BPE of many distinct words at once, one merge after the other.

All words lie side by side.  An inverted index leads from each joined token to the places where two
neighbours would form it.  Merges are taken from the index in the order of their ranks and applied to
all words that hold them; only the neighbours of a merged pair get new entries.
"""

from __future__ import annotations

import base64
import functools
import heapq

import numpy as np

NO_TOKEN = (1 << 20) - 1


class MergeRules:
    """The tokens of a ranks file, and which two neighbours form which token.

    A token's rank is its id.  Ids must stay below 2^20 and cover all 256 bytes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= NO_TOKEN or any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("ranks must lie below 2^20 and cover every single byte")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        formed = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    formed[left << 20 | right] = rank
        self._pairs = np.array(sorted(formed), np.int64)
        self._formed = np.array([formed[p] for p in self._pairs.tolist()] + [NO_TOKEN], np.int32)
        self._pairs = np.append(self._pairs, np.iinfo(np.int64).max)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours form, or ``NO_TOKEN``."""
        pair = left.astype(np.int64) << 20 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._formed[at], NO_TOKEN)

    def replay(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has.

        ``words`` holds the bytes of all words, ``lengths`` how many belong to each; none may be empty.
        Rank order gives what merging each word by itself gives, unless a merge opens one of lower rank.
        Ranks from training never do; others raise an error.
        """
        n, ends = len(words), np.cumsum(lengths)
        token = np.append(self._of_byte[words], np.int32(NO_TOKEN))
        # Position n stands for "no neighbour" on either side of a word.
        after, before = np.arange(1, n + 2, dtype=np.int64), np.arange(-1, n, dtype=np.int64)
        after[ends - 1], before[ends - lengths] = n, n
        of_bytes = self.joined(self._of_byte[:, None], self._of_byte[None, :])
        forms = np.full(n + 1, NO_TOKEN, np.int32)
        forms[:max(n - 1, 0)] = of_bytes[words[:-1], words[1:]]
        forms[ends - 1] = NO_TOKEN
        index: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def enter(places: np.ndarray, rank: np.ndarray) -> None:
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for first, group in zip(rank[np.append(0, cuts)].tolist(), np.split(places, cuts), strict=True):
                if first not in index:
                    index[first] = []
                    heapq.heappush(ranks, first)
                index[first].append(group)

        open_pairs = np.flatnonzero(forms != NO_TOKEN)
        if len(open_pairs):
            enter(open_pairs, forms[open_pairs])
        while ranks:
            rank = heapq.heappop(ranks)
            found = index.pop(rank)
            at = np.sort(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[forms[at] == rank]  # other merges have changed the rest
            if not len(at):
                continue
            right = after[at]
            shared = right[:-1] == at[1:]
            if shared.any():  # in a run like "aaaa" pairs overlap, and the first goes first
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(True, ~shared), place, 0))
                at = at[(place - run) % 2 == 0]
                right = after[at]
            beyond = after[right]
            token[at], token[right], forms[right] = rank, -1, NO_TOKEN
            after[at], before[beyond] = beyond, at
            left = before[at]
            touched = np.unique(np.concatenate([at, left[left < n]]))
            formed = self.joined(token[touched], token[after[touched]])
            forms[touched] = formed
            new = formed != NO_TOKEN
            if new.any():
                if formed[new].min() < rank:
                    raise ValueError("these ranks are not in the order in which their tokens are formed")
                enter(touched[new], formed[new])
        kept = token[:n] >= 0
        counts = np.diff(np.append(0, np.cumsum(kept))[ends], prepend=0)
        return token[:n][kept].astype(np.uint32), counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a row of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@functools.cache
def merge_rules(path: str) -> MergeRules:
    """The worker's rules for the ranks file at ``path``."""
    return MergeRules(read_ranks(path))
