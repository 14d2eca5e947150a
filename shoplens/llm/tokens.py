"""Token ids of whole texts, computed in tasks with the tokenizers library.

A byte-level BPE tokeniser never merges across the pieces its split pattern makes, so a text
may be cut at places where that pattern always splits, and each distinct piece is encoded once
per worker. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from shoplens.llm.textbytes import prefix_hashes, span_hashes, spread, text_slices

END_OF_DOCUMENT = 2
KNOWN_PIECES = 3_000_000  # a worker forgets its pieces beyond this many and starts anew
LONG_PIECE = 200  # bytes; regular texts from about 500 bytes on can share a sum hash, so these are told apart by BLAKE2

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32, 28, 29, 30, 31]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where the split pattern splits whatever stands around them.

    Before a single space or line break between characters that are no white space, after such
    a line break, and between an ASCII letter and a comma or full stop. Other white space, which
    outside ASCII includes the bytes from 0x80, is left to the tokeniser.
    """
    n = len(data)
    if n < 3:
        return offsets[:-1][np.diff(offsets) > 0]
    solid = ~_SPACE[data] & (data < 0x80)
    # the second byte of Latin letters such as e-acute, never part of white space
    latin = (data[1:] >= 0x80) & (data[:-1] == 0xC3)
    solid[1:] |= latin
    first_of_latin = solid.copy()
    first_of_latin |= data == 0xC3
    cut = np.zeros(n + 1, bool)
    alone = solid[:-2] & first_of_latin[2:]
    single = alone & ((data[1:-1] == 32) | (data[1:-1] == 10))
    cut[1:n - 1] |= single
    cut[2:n] |= alone & (data[1:-1] == 10)
    cut[1:n] |= _LETTER[data[:-1]] & _STOP[data[1:]]
    cut[offsets] = True
    cut[n] = False
    return np.flatnonzero(cut)


class Encoder:
    """Encodes Arrow text columns; one per worker process and tokeniser file."""

    _made: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # "<|endoftext|>" inside a text is text, not an end
        self.forget()

    @classmethod
    def of(cls, path: str) -> "Encoder":
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.int32, int(lengths.sum()))
        if len(self.keys) + len(keys) > KNOWN_PIECES:
            self.forget()
        at = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, flat])
        where = np.searchsorted(self.keys, keys)  # keys come sorted
        self.at, self.lengths = np.insert(self.at, where, at), np.insert(self.lengths, where, lengths)
        self.keys = np.insert(self.keys, where, keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        where = np.searchsorted(self.keys, keys)
        where[where == len(self.keys)] = 0
        return where, (self.keys[where] == keys) if len(self.keys) else np.zeros(len(keys), bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each text's first place in them)."""
        starts = safe_cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        raw, hashes = data.tobytes(), span_hashes(prefix_hashes(data), starts, ends)
        for i in np.flatnonzero(ends - starts > LONG_PIECE).tolist():
            hashes[i] = int.from_bytes(blake2b(raw[starts[i]:ends[i]], digest_size=8).digest(), "little")
        keys, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        where, known = self.find(keys)
        if not known.all():
            new = np.flatnonzero(~known)
            pieces = [raw[a:b].decode("utf-8", "replace")
                      for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())]
            before = len(self.keys)
            self.learn(keys[new], pieces)
            if len(self.keys) < before + len(new):  # started anew: learn this slice's other pieces too
                old = np.flatnonzero(known)
                self.learn(keys[old], [raw[a:b].decode("utf-8", "replace") for a, b in
                                       zip(starts[example[old]].tolist(), ends[example[old]].tolist())])
            where, _ = self.find(keys)
        lengths = self.lengths[where][place]
        ids = self.ids[spread(self.at[where][place], lengths)]
        firsts = np.append(0, np.cumsum(lengths))
        return ids, firsts[np.searchsorted(starts, offsets)]


def token_batches(column: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, ids, offsets) of runs of texts, each text closed by END_OF_DOCUMENT."""
    encoder = Encoder.of(path)
    for first, data, offsets in text_slices(column):
        ids, bounds = encoder.encode(data, offsets)
        closed = np.insert(ids, bounds[1:], END_OF_DOCUMENT)
        yield first, closed, bounds + np.arange(len(bounds))
