"""Small helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
KEPT_STRINGS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, or the first longer one that none of the ``taken`` column names equals."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, sizes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that add up to about ``size``; a larger row stands alone."""
    ends, start = np.cumsum(sizes.astype(np.int64)), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batch: pa.RecordBatch, text: str = "text", keep: bool = False, size: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of rows of about ``size`` bytes of text; nulls become empty texts.

    One row is never cut, so a slice is longer only where a single text is.  With ``keep``, each slice
    comes with the same rows as they were.
    """
    column, whole = pc.fill_null(batch.column(text), ""), batch
    batch = batch.set_column(batch.schema.get_field_index(text), text, column)
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        part = batch.slice(start, stop - start)
        yield (part, whole.slice(start, stop - start)) if keep else part
        start = stop


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``starts[i] .. starts[i] + lengths[i]``, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class PerString:
    """Applies a function to every distinct string once per worker, and remembers what it gave.

    ``value_of`` takes a list of strings and returns a number for each.  Texts repeat most of their
    words, so few strings reach it.
    """

    def __init__(self, value_of: Callable[[list[str]], np.ndarray]):
        self._value_of = value_of
        self._strings, self._values = pa.array([], pa.string()), np.empty(0, np.int64)

    def __call__(self, strings: pa.Array) -> np.ndarray:
        if len(self._strings) > KEPT_STRINGS:
            self._strings, self._values = pa.array([], pa.string()), np.empty(0, np.int64)
        coded = strings.dictionary_encode()
        new = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, value_set=self._strings)))
        if len(new):
            self._strings = pa.concat_arrays([self._strings, new])
            self._values = np.concatenate([self._values, self._value_of(new.to_pylist())])
        known = pc.index_in(coded.dictionary, value_set=self._strings).to_numpy(zero_copy_only=False)
        return self._values[known.astype(np.int64)][coded.indices.to_numpy(zero_copy_only=False)]
