"""Whole Arrow text columns as NumPy arrays of words and word n-grams.

Operators that look at every word of a corpus work on the UTF-8 bytes of a
batch at once: one pass finds the words of all its texts, another gives each
word a 64-bit hash. Nothing is done text by text or word by word in Python.
A null text has no words, like an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 0x20
#: Bytes of text handled at a time; NumPy's working arrays take about ten times as much.
CHUNK_BYTES = 4 << 20
#: Words longer than this are hashed one by one.
LONG_WORD = 4096

_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
                 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], dtype=np.uint64)


def byte_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns every separator into a space."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


#: Words are runs of anything but ASCII white space.
BY_SPACE = byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BY_PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of several texts: byte positions, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Text ``i`` has the words ``offsets[i]:offsets[i + 1]``.
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that any of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts, without copying the text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, at, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(data: np.ndarray, offsets: np.ndarray, table: bytes) -> Words:
    """Words of all texts; ``table`` names the separators (see :func:`byte_table`)."""
    flat = np.frombuffer(data.tobytes().translate(table) + bytes([SPACE]) * 8, np.uint8)
    inside = flat[:len(data) + 1] != SPACE
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside[:-1]
    edge = inside != before
    # A text's first character opens a word even if the text before it ends in one.
    joined = offsets[1:-1]
    joined = np.unique(joined[inside[joined] & before[joined]])
    starts = np.flatnonzero(edge & inside)
    ends = np.flatnonzero(edge & before)
    if len(joined):
        starts = np.sort(np.concatenate([starts, joined]))
        ends = np.sort(np.concatenate([ends, joined]))
    return Words(starts, ends, hash_spans(flat, starts, ends), np.searchsorted(starts, offsets))


def hash_spans(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. ``flat`` has eight spare bytes at its end."""
    lengths = ends - starts
    eights = np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))
    hashes = mix((eights[starts] & _MASKS[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _ODD[0])
    longer = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(longer):
        left = lengths[longer] - done
        piece = eights[starts[longer] + done] & _MASKS[np.minimum(left, 8)]
        hashes[longer] = mix(hashes[longer] * _ODD[1] + piece)
        longer = longer[left > 8]
        done += 8
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(flat[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words, text boundaries not minded; empty if there are fewer."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total += hashes[i:i + count] * _ODD[i]
    return mix(total)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``n``-word shingles, repeats included, and the offsets of the texts.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    counts = np.diff(words.offsets)
    grams = ngrams(words.hashes, n)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(words.offsets[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])
    out = np.zeros(offsets[-1], np.uint64)
    usable = at < len(grams)
    out[usable] = grams[at[usable]]
    for size in range(1, n):
        short = np.flatnonzero(counts == size)
        if len(short):
            whole = np.full(len(short), size, np.uint64)
            for i in range(size):
                whole += words.hashes[words.offsets[short] + i] * _ODD[i]
            out[offsets[short]] = mix(whole)
    return out, offsets
