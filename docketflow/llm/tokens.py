"""Token ids of whole texts, with each distinct word encoded once a worker.

Byte-level BPE vocabularies split a text before the white space that leads a word, and
merge nothing across that split.  So the ids of a text are those of its words, each with
the white space before it, and a word met again costs a look-up.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketflow.llm.words import Chunk

VOCABULARY = "byte_bpe_50k.json"
#: Words whose ids a worker keeps.
_REMEMBERED = 1 << 21
#: New words encoded in one call, where each is led by white space.
_TOGETHER = 256
# White space of Unicode that separates no words here; a text with any is encoded in one piece.
_OTHER_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes chunks of texts with a byte-level BPE vocabulary given as text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        known = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(known.values()) + 1, np.int64)
        for token, i in known.items():  # byte-level tokens are written with one character a byte
            self.bytes_of[i] = len(token)
        self._forget()

    def _forget(self):
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes of known words, and their places below
        self.begin, self.size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int32)
        self.ids, self.used = np.zeros(1 << 18, np.uint16), 0

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Encode new words many at a time; the ids' lengths in bytes tell where each word ends."""
        alone = np.fromiter((w[0] not in b" \t\n\v\f\r" or w[-1] in b" \t\n\v\f\r" for w in words), bool, len(words))
        order = np.argsort(~alone, kind="stable")
        keys, words, single = keys[order], [words[i] for i in order], int(alone.sum())
        texts = words[:single] + [b"".join(words[i:i + _TOGETHER]) for i in range(single, len(words), _TOGETHER)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(found), np.int64)
        ends = np.searchsorted(np.cumsum(self.bytes_of[flat]), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))) + 1
        sizes = np.diff(ends, prepend=0)
        if flat.max(initial=0) > 0xFFFF:
            raise ValueError("token ids of more than 16 bits")
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        first = len(self.keys)
        while first + len(keys) > len(self.begin):
            self.begin, self.size = np.concatenate([self.begin, np.zeros_like(self.begin)]), np.concatenate([self.size, np.zeros_like(self.size)])
        self.begin[first:first + len(keys)] = self.used + np.cumsum(sizes) - sizes
        self.size[first:first + len(keys)] = sizes
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        order = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[order])
        self.keys, self.entry = np.insert(self.keys, place, keys[order]), np.insert(self.entry, place, first + order)

    def _knows(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, keys)
        return np.append(self.keys, np.uint64(0))[place] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def encode(self, chunk: Chunk, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's rows (whose ``texts`` it was made of), and how many each row has."""
        begins = np.concatenate([[0], chunk.ends[:-1]])
        # each word with what leads it, then the white space at a row's end
        stop = np.insert(chunk.stop, chunk.first_word[1:], chunk.ends)
        row = np.repeat(np.arange(chunk.rows), chunk.n_words + 1)
        odd = pc.match_substring_regex(texts, _OTHER_SPACE).fill_null(False).to_numpy(zero_copy_only=False)
        if odd.any():
            keep = ~odd[row]
            keep[np.cumsum(chunk.n_words + 1) - 1] = True
            stop, row = stop[keep], row[keep]
        start = np.empty_like(stop)
        start[1:] = stop[:-1]
        first = np.searchsorted(row, np.arange(chunk.rows))
        start[first] = begins
        keep = start < stop
        start, stop, row = start[keep], stop[keep], row[keep]
        keys, at, place = np.unique(chunk.spans(start, stop), return_index=True, return_inverse=True)
        if len(self.keys) > _REMEMBERED:
            self._forget()
        new = np.flatnonzero(~self._knows(keys))
        if len(new):
            data = chunk.data
            self._learn(keys[new], [data[a:b].tobytes() for a, b in zip(start[at[new]], stop[at[new]])])
        entry = self.entry[np.searchsorted(self.keys, keys)][place]
        size = self.size[entry].astype(np.int64)
        ends = np.cumsum(size)
        source = np.repeat(self.begin[entry] - (ends - size), size)
        source += np.arange(len(source))
        return self.ids[source], np.bincount(row, size, chunk.rows).astype(np.int64)


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary; it lives on for later tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def append_id(ids: np.ndarray, sizes: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``last`` after each row's."""
    return np.insert(ids, np.cumsum(sizes), last), sizes + 1
