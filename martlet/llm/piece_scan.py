"""BPE pieces of one very long text, found in chunks that know nothing of each other.

A row of pieces is the tokenizer's own exactly if each two neighbours stay apart when encoded alone.
So a chunk can be walked from every piece that may lie across its start to every piece that may lie
across its end; reachable pairs weigh 0 and others minus infinity.  These transfer matrices combine
by the max-plus product in any grouping, and the one path that is left tells each chunk its two ends.
"""

from __future__ import annotations

import functools

import numpy as np

SPACE = "▁"
NONE = -np.inf


class PieceWalker:
    """Walks chunks of escaped text (a mark for each space) with the pieces of a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(self.model.get_piece_size())
                 if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.pieces = {self.model.id_to_piece(i) for i in plain}
        self.longest = max(map(len, self.pieces))
        self._stay_apart = functools.lru_cache(1 << 18)(self._apart)

    def ids(self, escaped: str) -> list[int]:
        """Ids of a stretch of escaped text without the space that the model puts before a text."""
        return self.model.encode("\n" + escaped.replace(SPACE, " "))[2:]

    def _apart(self, left: str, right: str) -> bool:
        return self.ids(left + right) == self.ids(left) + self.ids(right)

    def across(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Starts and ends of the pieces that may be the last to begin before ``cut``."""
        return [(a, b) for a in range(max(0, cut - self.longest), cut) for b in range(cut, min(len(text), a + self.longest) + 1)
                if b == a + 1 or text[a:b] in self.pieces]

    def walk(self, text: str, entries: list[tuple[int, int] | None], start: int, stop: int) -> dict:
        """All pieces ``(from, to)`` reachable from the entries, up to the first that ends at or after ``stop``.

        Each has the set of entries that reach it, as bits, and the pieces before it.
        """
        reached: dict[int, dict[int, list]] = {}
        for k, entry in enumerate(entries):
            a, b = entry or (start, start)
            reached.setdefault(b, {}).setdefault(a, [0, []])[0] |= 1 << k
        for at in range(start, stop):
            for a, (bits, _) in reached.get(at, {}).items():
                for end in range(at + 1, min(len(text), at + self.longest) + 1):
                    piece = text[at:end]
                    if (end == at + 1 or piece in self.pieces) and (a == at or self._stay_apart(text[a:at], piece)):
                        node = reached.setdefault(end, {}).setdefault(at, [0, []])
                        node[0] |= bits
                        node[1].append((a, at, bits))
        return reached

    def transfer(self, text: str, entries: list, exits: list, start: int, stop: int) -> np.ndarray:
        """0 where an entry leads to an exit, else minus infinity; ``None`` stands for a clean cut."""
        reached = self.walk(text, entries, start, stop)
        matrix = np.full((len(entries), len(exits)), NONE)
        for j, leave in enumerate(exits):
            found = reached.get(stop, {}).values() if leave is None else [reached.get(leave[1], {}).get(leave[0], [0])]
            bits = functools.reduce(int.__or__, (node[0] for node in found), 0)
            matrix[[k for k in range(len(entries)) if bits >> k & 1], j] = 0
        return matrix

    def trace(self, text: str, entry: tuple[int, int] | None, leave: tuple[int, int] | None, start: int, stop: int) -> list[int]:
        """Ids of the pieces from an entry (left out) to an exit (included)."""
        reached = self.walk(text, [entry], start, stop)
        first = entry or (start, start)
        a, b = leave or (next(iter(reached[stop])), stop)
        ids: list[list[int]] = []
        while (a, b) != first:
            ids.append(self.ids(text[a:b]))
            a, b, _ = reached[b][a][1][0]
        return [i for piece in reversed(ids) for i in piece]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_path(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """Entry and exit of each chunk on the best path through all of them, from state 0 to state 0."""
    ahead = [np.zeros((1, 1))]
    for matrix in reversed(matrices):
        ahead.append(max_plus(matrix, ahead[-1]))
    path, state = [], 0
    for matrix, rest in zip(matrices, reversed(ahead[:-1]), strict=True):
        leave = int((matrix[state] + rest[:, 0]).argmax())
        path.append((state, leave))
        state = leave
    return path
