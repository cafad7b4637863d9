"""Terms of texts by the bytes that may stand in them, cut by numpy for a whole batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Every byte as it stands in a term: A-Z in lower case, others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes that belong to terms: letters and everything beyond ASCII; in the second set also digits.
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
LETTERS_AND_DIGITS = LETTERS | np.array([48 <= b < 58 for b in range(256)])


def cut_terms(texts: pa.Array, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of ``texts`` (no nulls) in a row, and how many each text has.

    A term is a longest run of bytes that ``inside`` allows; A-Z become lower case.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]:offsets[-1]] if held and len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    kept = inside[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = kept[begins]
    starts = np.flatnonzero(first)
    place = np.cumsum(kept, dtype=np.int32)
    ends = np.append(place[starts] - 1, place[-1] if len(place) else 0).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(LOWER[data[kept]]))
    return terms, np.diff(np.searchsorted(starts, offsets))
