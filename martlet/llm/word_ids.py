"""Token ids of whole texts, with every distinct word encoded once per worker.

The tokenizers served here never build a token from a word and what follows the white space after it,
so a text's ids are the ids of its words in a row.  Arrow splits texts into words and numbers the
distinct ones; only words that this worker has not met yet reach the tokenizer's library.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martlet.llm.batches import expand

KEPT_STRINGS = 300_000
AT_ONCE = 20_000
# A word that ends in a letter or digit, and punctuation after it, which the tokenizer always keeps apart.
# Not so after a capital I with a dot, whose lower case ends in a mark of its own.
STEM_AND_TAIL = r"^(?P<stem>.*[A-Za-z0-9À-ÖØ-öø-įı-ſ])(?P<tail>[.,;:!?%&$#*|]+)$"


class IdStore:
    """Ids of distinct strings, each encoded once while it is remembered.

    Most distinct strings are seen once and few of them ever again, so when there are more than
    ``KEPT_STRINGS``, those that have not come back are forgotten.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._strings, self._ids = pa.array([], pa.string()), np.empty(0, np.uint32)
        self._starts, self._lengths, self._again = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    def _keep_repeated(self) -> None:
        kept = np.flatnonzero(self._again)
        if len(kept) > KEPT_STRINGS // 2:
            kept = kept[:0]
        self._ids = self._ids[expand(self._starts[kept], self._lengths[kept])]
        self._strings, self._lengths = self._strings.take(pa.array(kept)), self._lengths[kept]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._again = np.zeros(len(kept), bool)

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``strings`` in a row, and how many each has."""
        coded = strings.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, value_set=self._strings), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        self._again[place[place >= 0]] = True
        if len(new):
            added = coded.dictionary.take(pa.array(new))
            ids, lengths = self._encode(added)
            place[new] = len(self._strings) + np.arange(len(new))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._again = np.concatenate([self._again, np.zeros(len(new), bool)])
            self._ids, self._strings = np.concatenate([self._ids, ids]), pa.concat_arrays([self._strings, added])
        found = place[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self._lengths[found]
        result = self._ids[expand(self._starts[found], lengths)], lengths
        if len(self._strings) > KEPT_STRINGS:
            self._keep_repeated()
        return result


def _flat(each: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, each), np.int64, len(each))
    return np.fromiter(itertools.chain.from_iterable(each), np.uint32, int(lengths.sum())), lengths


def _in_parts(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """``encode`` for many strings, a bounded number at a time."""
    def encoded(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [_flat(encode(strings[at:at + AT_ONCE].to_pylist())) for at in range(0, len(strings), AT_ONCE)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    return encoded


class WordEncoder:
    """Encodes texts by their words: ``split`` cuts texts, ``encode`` gives the ids of distinct words."""

    def __init__(self, split: Callable[[pa.Array], pa.Array], encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._split, self._words = split, IdStore(encode)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (no nulls) in a row, and where each text's ids end."""
        words = self._split(texts)
        ids, lengths = self._words(words.flatten())
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))]


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizers file whose tokens drop white space and letter case.

    Gives what ``Tokenizer.encode(text, add_special_tokens=False)`` gives for the whole text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    stems = IdStore(_in_parts(lambda strings: [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]))

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Special strings hold a "<" and are told by their case, so words with one stay as they are.
        words = pc.if_else(pc.match_substring(words, "<"), words, pc.ascii_lower(words))
        parts = pc.extract_regex(words, STEM_AND_TAIL)
        stem, tail = (pc.struct_field(parts, k) for k in (0, 1))
        both = pa.concat_arrays([pc.coalesce(stem, words), pc.fill_null(tail, "")])
        ids, lengths = stems(both)
        starts, n = np.cumsum(lengths) - lengths, len(words)
        order = np.arange(2 * n).reshape(2, n).T.ravel()
        return ids[expand(starts[order], lengths[order])], lengths[:n] + lengths[n:]

    return WordEncoder(pc.ascii_split_whitespace, encode)


@functools.cache
def piece_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a SentencePiece BPE model that keeps spaces and puts one before a text.

    Spaces that stand alone start a new word.  Texts with other spaces or the mark itself go to the library whole, with the
    model's own mark for a space, at which nothing is cut.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def split(texts: pa.Array) -> pa.Array:
        whole = pc.match_substring_regex(texts, "^ |  | $|▁")
        return pc.split_pattern(pc.if_else(whole, pc.replace_substring(texts, " ", "▁"), texts), " ")

    return WordEncoder(split, _in_parts(lambda strings: model.encode(strings, num_threads=1)))
