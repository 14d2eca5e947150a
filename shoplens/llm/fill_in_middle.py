"""Fill-in-the-middle training texts: the middle of a document moves to its end.

Places are counted in units, a word with the white space before it, or the white space that ends a text. Units
are counted by chunks. A rolling hash cuts each text where its content says so, and passages that many
documents share fall into the same chunks. A worker keeps a summary for each chunk it has met, looked up by the
chunk's own bytes: how many words end inside, whether its edges lie in a word, and its characters.
The summaries of a text's chunks add up to its units, and lead to the one chunk where a cut lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textbytes import U64, prefix_hashes, span_hashes, text_slices

WINDOW = 32
CHUNK_BITS = 9  # a chunk ends after one window in 2**CHUNK_BITS
KEPT_BYTES = 64 << 20  # a worker forgets its chunks beyond this size and starts anew
MARKS = (b"<P>", b"<S>", b"<M>")  # before the prefix, the suffix and the middle
FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_WORD_END = re.compile(rb"(?<=\S)\s")


def _characters(part: bytes) -> int:
    if part.isascii():
        return len(part)
    return int(np.count_nonzero((np.frombuffer(part, np.uint8) & 0xC0) != 0x80))


class Chunks(dict):
    """Summary of each chunk: (word ends inside, starts with white space, ends in a word, characters)."""

    size = 0

    def __missing__(self, chunk: bytes) -> tuple[int, bool, bool, int]:
        in_word = not chunk[-1:].isspace()
        summary = self[chunk] = (len(chunk.split()) - in_word, chunk[:1].isspace(), in_word, _characters(chunk))
        self.size += len(chunk)
        return summary

    def trim(self) -> None:
        if self.size > KEPT_BYTES:
            self.clear()
            self.size = 0


KNOWN = Chunks()


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks; a text's last chunk ends with it, and no window crosses two texts."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.unique(offsets[1:])
    starts = np.arange(n)
    hashes = span_hashes(prefix_hashes(data), starts, starts + WINDOW)
    ends = np.flatnonzero(hashes >> U64(64 - CHUNK_BITS) == 0) + WINDOW
    inside = ends - offsets[np.searchsorted(offsets, ends) - 1] >= WINDOW
    return np.union1d(ends[inside], offsets[1:])


class Text:
    """A text's chunks with the word ends and characters before each."""

    def __init__(self, raw: bytes, cuts: list[int]):
        self.raw, self.cuts, self.ends, self.characters = raw, cuts, [0], [0]
        in_word = False
        for a, b in zip(cuts, cuts[1:]):
            ends, spaced, last, characters = KNOWN[raw[a:b]]
            self.ends.append(self.ends[-1] + ends + (in_word and spaced))
            self.characters.append(self.characters[-1] + characters)
            in_word = last
        self.units = self.ends[-1] + 1 if raw else 0  # the text's end closes its last word or its last white space

    def cut(self, units: int) -> tuple[int, int]:
        """(bytes, characters) that the first units take."""
        if units in (0, self.units):
            return (len(self.raw), self.characters[-1]) if units else (0, 0)
        chunk = int(np.searchsorted(self.ends, units)) - 1
        first = self.cuts[chunk]
        # one byte more to the left shows whether a word ends at the chunk's edge
        part = self.raw[max(0, first - 1):self.cuts[chunk + 1]]
        ends = _WORD_END.finditer(part)
        for _ in range(units - self.ends[chunk]):
            place = next(ends).start()
        place += max(0, first - 1)
        return place, self.characters[chunk] + _characters(self.raw[first:place])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that seed and id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def _moved(doc_id: int | None, text: Text, seed: int, moved: int, suffix_first: int) -> tuple:
    """(form, prefix characters, middle characters, output) of one document."""
    h1, h2, h3, h4 = draws(doc_id, seed)
    raw = text.raw
    if not raw or h3 % 100 >= moved or any(mark in raw for mark in MARKS):
        return "plain", None, None, raw
    places = sorted((h1 % (text.units + 1), h2 % (text.units + 1)))
    (a, before), (b, until) = map(text.cut, places)
    prefix, middle, suffix = MARKS[0] + raw[:a], MARKS[2] + raw[a:b], MARKS[1] + raw[b:]
    form = "spm" if h4 % 100 < suffix_first else "psm"
    parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
    return form, before, until - before, b"".join(parts)


def _transform(batches: Iterator[pa.RecordBatch], *settings: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for first, data, offsets in text_slices(batch.column(1)):
            raw, ends = data.tobytes(), chunk_ends(data, offsets)
            units, rows = [], []
            for key, a, b in zip(keys[first:], offsets[:-1].tolist(), offsets[1:].tolist()):
                inner = ends[np.searchsorted(ends, a, "right"):np.searchsorted(ends, b, "right")]
                text = Text(raw[a:b], [0, *(inner - a).tolist()])
                units.append(text.units)
                rows.append(_moved(key, text, *settings))
            KNOWN.trim()
            form, prefix, middle, output = zip(*rows)
            yield pa.record_batch({
                "doc_id": pa.array(keys[first:first + len(rows)], pa.int64()), "n": pa.array(units, pa.int64()),
                "form": pa.array(form, pa.string()), "prefix_chars": pa.array(prefix, pa.int64()),
                "middle_chars": pa.array(middle, pa.int64()), "output": pa.array(output, pa.binary()).cast(pa.string())})


def fill_in_middle(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of `moved` percent of the documents to their end.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output. Forms: `plain`, the text itself; `psm`,
    prefix, suffix, middle; `spm`, suffix, prefix, middle (`suffix_first` percent of the moved ones). A text that is
    empty or holds one of the marks stays plain; a null text counts as empty. doc_id and seed alone decide the
    form and the places, so repeated ids are treated alike, null ids too. Other columns are ignored; an empty table
    gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _transform(batches, seed, moved, suffix_first), FIELDS)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from a transformed one and its form."""
    part = F.split(output, "<[PSM]>")
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(output)))
