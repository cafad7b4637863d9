"""Token counts of whole texts under a byte-level BPE tokenizer, mostly without encoding them.

A byte-level tokenizer first splits a text into pre-tokens and then merges bytes inside each one.
Once per worker, every vocabulary string is encoded alone; those that come back as one token are
proven whole.  A pre-token among them counts one, and only the rest go through the merges.
Texts are cut before spaces, where pre-tokens always end, so each distinct piece is counted once.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from martlet.llm.batches import PerString, text_slices

# The split pattern of the tokenizer's pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Outside these ranges two Unicode versions may disagree on what is a letter, so the library decides.
UNSETTLED = regex.compile(r"[^\u0000-՗ -₎₠-ꟍ가-힣]")
# A space beside other white space, where a cut before the space could split a pre-token, and the
# mark of first pieces: such texts are counted whole.
BLANK = r"\x{00}-\x{20}\x{7f}-\x{a0}\x{1680}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}\x{3000}"
UNCUT = rf"[{BLANK}] ([{BLANK}]|$)|\x{{00}}"
KEPT_MERGES = 300_000


class TokenCounter:
    """Counts tokens exactly as ``len(Tokenizer.encode(text, add_special_tokens=False).ids)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        strings = self._tokenizer.decode_batch([[i] for i in range(self._tokenizer.get_vocab_size())],
                                               skip_special_tokens=False)
        self._whole = {s for s, n in zip(strings, self._lengths(strings), strict=True) if n == 1}
        self._merged: dict[str, int] = {}
        self._pieces = PerString(self._count_pieces)

    def _lengths(self, strings: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def count_strings(self, strings: list[str]) -> np.ndarray:
        """Tokens of each string on its own."""
        counts, rest, owner = np.zeros(len(strings), np.int64), [], []
        for k, s in enumerate(strings):
            if UNSETTLED.search(s) or self._special.search(s):
                rest.append(s)
                owner.append(k)
                continue
            for pre in PRE_TOKEN.findall(s):
                if pre in self._whole:
                    counts[k] += 1
                elif pre in self._merged:
                    counts[k] += self._merged[pre]
                else:
                    rest.append(pre)
                    owner.append(k)
        if rest:
            distinct = list(set(rest))
            found = dict(zip(distinct, self._lengths(distinct), strict=True))
            np.add.at(counts, owner, [found[s] for s in rest])
            if len(self._merged) > KEPT_MERGES:
                self._merged.clear()
            self._merged.update((s, n) for s, n in found.items() if len(s) < 100)
        return counts

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        return self.count_strings([s[1:] if s[:1] == "\x00" else " " + s for s in pieces])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each of ``texts`` (no nulls)."""
        counts = np.zeros(len(texts), np.int64)
        wide = pc.match_substring_regex(texts, UNCUT).to_numpy(zero_copy_only=False)
        counts[wide] = self.count_strings(texts.filter(pa.array(wide)).to_pylist())
        # The first piece of a text has no space before it; a mark keeps it apart from the others.
        pieces = pc.split_pattern(pc.binary_join_element_wise("\x00", texts.filter(pa.array(~wide)), ""), " ")
        ends = np.concatenate([[0], np.cumsum(self._pieces(pieces.flatten()))])
        stops = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        counts[~wide] = np.diff(ends[stops], prepend=0)
        return counts


@functools.cache
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for the tokenizer file at ``path``."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty: no bytes, no tokens.  Keys pass through as they are, null and
    repeated ones included; other columns of ``docs`` are not read.  An empty table gives an empty one.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                tokens = counter.count(part.column("_text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), pc.binary_length(part.column("_text")).cast(pa.int64()),
                     pa.array(tokens), pa.array(tokens > limit)], [key, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("_key"), docs[text].alias("_text")).mapInArrow(
        counted, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
