"""Range asymmetric numeral system coding of token ids, on NumPy arrays.

One frequency table serves a large block of ids. The block is coded by many
interleaved states: id ``i`` belongs to state ``i % lanes``, and all states
move on together. The states at the start of each segment are its checkpoint,
so segments can be decoded apart from each other.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 1024
SEGMENT = 256 * LANES
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)
_HEADER = struct.Struct("<IIII")


@dataclass(frozen=True)
class FrequencyTable:
    """Parts of ``2 ** SCALE_BITS`` for every id up to the largest; each has one at least."""

    parts: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> FrequencyTable:
        size = 1 << SCALE_BITS
        if not 0 < len(counts) <= size // 2:
            raise ValueError(f"a frequency table holds 1 to {size // 2} ids")
        counts = counts.astype(np.float64)
        free = size - len(counts)
        parts = 1 + np.floor(counts / max(counts.sum(), 1) * free).astype(np.int64)
        parts[np.argmax(counts)] += size - parts.sum()
        return FrequencyTable(parts.astype(np.uint64))

    def to_bytes(self) -> bytes:
        return zlib.compress(self.parts.astype("<u4").tobytes())

    @staticmethod
    def from_bytes(data: bytes) -> FrequencyTable:
        return FrequencyTable(np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint64))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.parts) - self.parts

    def ids_of_slots(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.parts), dtype=np.uint32), self.parts.astype(np.int64))


def encode_segment(ids: np.ndarray, parts: np.ndarray, starts: np.ndarray) -> bytes:
    """Header (ids, lanes, words, checksum of the rest), states, words."""
    lanes = min(LANES, max(1, len(ids)))
    state = np.full(lanes, _LOW)
    words = []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        step = ids[at:at + lanes]
        part, x = parts[step], state[:len(step)]
        over = x >= part << np.uint64(63 - SCALE_BITS)
        words.append((x[over] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(over, x >> _WORD, x)
        whole = x // part
        state[:len(step)] = (whole << _SCALE) + (x - whole * part) + starts[step]
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
    body = state.astype("<u8").tobytes() + stream.tobytes()
    return _HEADER.pack(len(ids), lanes, len(stream), zlib.crc32(body)) + body


def decode_segment(data: memoryview, parts: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, int]:
    """The ids of the segment at the start of ``data`` and its length in bytes."""
    n, lanes, count, checksum = _HEADER.unpack_from(data)
    end = _HEADER.size + 8 * lanes + 4 * count
    if zlib.crc32(data[_HEADER.size:end]) != checksum:
        raise ValueError("a segment's checksum does not match: the file is damaged")
    state = np.frombuffer(data, "<u8", lanes, _HEADER.size).copy()
    words = np.frombuffer(data, "<u4", count, _HEADER.size + 8 * lanes).astype(np.uint64)
    ids = np.empty(n, np.uint32)
    used = 0
    for at in range(0, n, lanes):
        x = state[:min(lanes, n - at)]
        slot = x & _MASK
        found = slots[slot]
        ids[at:at + lanes] = found
        x = parts[found] * (x >> _SCALE) + slot - starts[found]
        under = np.flatnonzero(x < _LOW)
        x[under] = x[under] << _WORD | words[used:used + len(under)]
        used += len(under)
        state[:len(x)] = x
    return ids, end


class Coder:
    """Codes and decodes blocks with one frequency table."""

    def __init__(self, table: FrequencyTable):
        self.parts, self.starts, self.slots = table.parts, table.starts, table.ids_of_slots()

    def encode(self, ids: np.ndarray) -> bytes:
        return b"".join(encode_segment(ids[at:at + SEGMENT], self.parts, self.starts) for at in range(0, len(ids), SEGMENT))

    def decode(self, data: bytes) -> np.ndarray:
        view, found = memoryview(data), []
        while len(view):
            ids, end = decode_segment(view, self.parts, self.starts, self.slots)
            found.append(ids)
            view = view[end:]
        return np.concatenate(found) if found else np.zeros(0, np.uint32)
