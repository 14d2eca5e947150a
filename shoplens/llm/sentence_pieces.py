"""Exact encoding and decoding with a SentencePiece BPE model, by backtracking over longest matches.

Merging always gives one sequence of pieces, and a sequence is that one if re-merging each two neighbours
gives the same two pieces again. So pieces are taken from left to right, each the longest that an Aho-Corasick
automaton finds. One that its left neighbour doesn't bear gives way to the next shorter, and when none is left, the
place is marked as failed and the piece before it gives way. No place fails twice, so time grows with the length.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
KNOWN_STRETCHES = 200_000  # beyond this many, a worker forgets those that weren't seen since it last forgot any
KNOWN_NEIGHBOURS = 300_000  # a worker forgets its neighbours beyond this many and starts anew
KEPT_LENGTH = 64  # longer stretches seldom come again and aren't kept
IDS = "doc_id long, ids array<int>"


def _replace_one(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("replace-each-byte", _replace_one)


class Neighbours(dict):
    """Whether merging the text of two neighbours gives both again; at a text's start the left one is empty."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best pair first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            best, place = None, 0
            for i, pair in enumerate(zip(parts, parts[1:])):
                score = self.scores.get(pair[0] + pair[1])
                if score is not None and (best is None or score > best):
                    best, place = score, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        fits = self[pair] = self.merged("".join(pair)) == [piece for piece in pair if piece]
        return fits


class PieceModel(dict):
    """Ids of stretches of normalised text, as bytes of int32; one model per worker process and file.

    The model must be a BPE model with byte fallback and without pieces defined by its user.
    """

    _made: dict[str, "PieceModel"] = {}

    def __init__(self, path: str):
        super().__init__()
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.earlier: dict[str, bytes] = {}  # stretches seen before those in the model itself
        self.library = library = SentencePieceProcessor(model_file=path)
        kinds = [(i, library.id_to_piece(i)) for i in range(len(library))]
        self.bytes = [i for i, _ in kinds if library.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no byte fallback")
        if any(library.is_unused(i) for i, _ in kinds):
            raise ValueError(f"{path} has unused pieces")
        self.ids = {p: i for i, p in kinds
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.known = {p: i.to_bytes(4, sys.byteorder) for p, i in [*self.ids.items(), *enumerate(self.bytes)]}
        self.fits = Neighbours({p: library.get_score(i) for p, i in self.ids.items()})
        self.found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.found.add_word(piece)
        self.found.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), p[:1] if len(p) > 1 else "")
                        for p in self.ids}
        # Merging never crosses a place before a space that follows another character, if no piece holds one, nor the
        # border between a letter and a character that follows letters in no piece. So texts are cut there.
        space = "" if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) else SPACE
        after = re.escape("".join(sorted({c for p in self.ids for c in re.findall(f"(?<=[{LETTERS}])[^{LETTERS}]", p)})))
        other = f"[^{LETTERS}{space}]*+"
        bridges = f"(?:[{LETTERS}]++[{after}]{other})*+" if after else ""
        self.stretches = re.compile(f"(?!\\Z){SPACE}*+{other}{bridges}[{LETTERS}]*+")
        self.surfaces = [b"" if library.is_control(i) else " \u2047 ".encode() if library.is_unknown(i)
                         else p.replace(SPACE, " ").encode() for i, p in kinds]
        self.controls = {i for i, _ in kinds if library.is_control(i)}
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        for value, i in enumerate(self.bytes):
            self.surfaces[i] = bytes([value])

    @classmethod
    def of(cls, path: str) -> "PieceModel":
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text; a character of no piece stands alone."""
        end, fits = len(text), self.fits
        taken, left, at = [], "", 0
        for last, length in self.found.iter_long(text):  # many texts need no step back
            piece = text[at:last + 1]
            if len(piece) != length or not fits[left, piece]:
                break
            taken.append(piece)
            left, at = piece, last + 1
        if at == end:
            return taken
        longest, failed = [1] * end, bytearray(end + 1)
        for last, length in self.found.iter(text):
            if length > longest[last - length + 1]:
                longest[last - length + 1] = length
        piece = text[at:at + longest[at]]
        while at < end:
            after = at + len(piece)
            if not failed[after] and fits[left, piece]:
                taken.append(piece)
                left, at = piece, after
                if at < end:
                    piece = text[at:at + longest[at]]
                continue
            piece = self.shorter.get(piece, "")
            while not piece:
                failed[at] = True
                piece = taken.pop()
                at -= len(piece)
                left = taken[-1] if taken else ""
                piece = self.shorter.get(piece, "")
        return taken

    def __missing__(self, stretch: str) -> bytes:
        if stretch in self.earlier:
            raw = self[stretch] = self.earlier[stretch]
            return raw
        pieces = self.pieces(stretch)
        try:
            raw = b"".join(map(self.known.__getitem__, pieces))
        except KeyError:  # characters of no piece are spelled in bytes
            raw = b"".join([self.known[p] if p in self.known else b"".join([self.known[b] for b in p.encode()]) for p in pieces])
        if len(stretch) <= KEPT_LENGTH:
            self[stretch] = raw
        return raw

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.stretches.findall(self.library.Normalize(text))))

    def trim(self) -> None:
        if len(self) > KNOWN_STRETCHES:
            self.earlier = dict(self)
            self.clear()
        if len(self.fits) > KNOWN_NEIGHBOURS:
            self.fits.clear()

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without the space put before a text, and with U+FFFD for bytes that form no character."""
        runs = [ids]
        if not self.controls.isdisjoint(ids):  # bytes on both sides of a control piece form no character
            runs = [list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "replace-each-byte") for run in runs)
        return text[1:] if runs and runs[0] and runs[0][0] in self.spaced else text


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = PieceModel.of(path)
    for batch in batches:
        raw = []
        for text in batch.column(1):
            raw.append(model.encode(text.as_py() or ""))
            model.trim()
        offsets = np.cumsum([0, *map(len, raw)]) // 4
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(raw))])
        yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)})


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = PieceModel.of(path)
    for batch in batches:
        texts = [None if ids is None else model.decode(ids) for ids in (x.as_py() for x in batch.column(1))]
        yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "text": pa.array(texts, pa.string())})


def encode(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and piece ids of every whole text, as the sentencepiece library gives them.

    `model` is the path of the model file on every machine. A null or empty text gives an empty list; repeated and
    null ids are kept; other columns are ignored; an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _encoded(batches, model), IDS)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add the text that the piece ids of each row stand for; a null list gives a null text."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, model), f"{IDS}, text string")
