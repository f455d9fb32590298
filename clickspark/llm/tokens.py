"""Token ids of whole text columns with a byte-level BPE tokenizer.

Such a tokenizer never joins a character to white space after it, so a text
falls into pieces - white space and the characters up to the next white space -
that are encoded apart. Corpora repeat their pieces: each worker encodes a
piece once and remembers its ids under a 64-bit hash.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from clickspark.llm import words as W

#: Pieces that a worker remembers; after that many it starts anew.
REMEMBERED = 2_000_000
#: Pieces encoded in one string.
JOINED = 500
#: Strings handed to the tokenizer at a time: what it returns takes far more memory than the ids.
BATCH = 20
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


class PieceEncoder:
    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.lengths[number] = len(token)  # a character of a byte-level token stands for a byte
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of the texts."""
        data, offsets = W.text_bytes(column)
        flat = np.concatenate([data, np.zeros(8, np.uint8)])
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes = W.hash_spans(flat, starts, ends)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        if not known.all():
            new = np.flatnonzero(~known)
            ids, counts = self._encode_pieces(flat, starts[first[new]], ends[first[new]])
            begin = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, ids])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], begin)
            self.counts = np.insert(self.counts, at[new], counts)
            at = np.searchsorted(self.hashes, distinct)
        entry = at[place]
        counts = self.counts[entry]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[entry] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]

    @staticmethod
    def _cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the pieces: white space after a character that surely isn't white space, and starts of texts."""
        if not len(data):
            return np.zeros(0, np.int64)
        # Beyond ASCII some characters are white space too; Latin letters (lead byte C3) are not.
        solid = (data > 32) & (data < 127)
        solid[1:] |= data[:-1] == 0xC3
        cut = _WHITE[data]
        cut[1:] &= solid[:-1]
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def _encode_pieces(self, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and each piece's number of ids."""
        # Pieces at the border of a text may lack the white space or the solid end that keeps neighbours apart.
        joins = _WHITE[flat[starts]] & (flat[ends - 1] > 32) & (flat[ends - 1] < 127)
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        text = flat.tobytes()
        pieces = [text[a:b] for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        n = int(joins.sum())
        groups = [b"".join(pieces[i:min(n, i + JOINED)]) for i in range(0, n, JOINED)] + pieces[n:]
        ids = np.concatenate([
            np.array(encoded.ids, np.uint32) for i in range(0, len(groups), BATCH)
            for encoded in self.tokenizer.encode_batch_fast([g.decode() for g in groups[i:i + BATCH]], add_special_tokens=False)])
        sizes = (ends - starts)[order]
        token_ends = np.cumsum(self.lengths[ids])
        stops = np.searchsorted(token_ends, np.cumsum(sizes), "right")
        if stops[-1] != len(ids) or token_ends[-1] != sizes.sum():
            raise ValueError("the tokenizer is not byte-level BPE: its tokens don't add up to the text")
        counts = np.diff(stops, prepend=0)
        # Back into the order of the pieces.
        begin = np.empty(len(order), np.int64)
        own = np.empty(len(order), np.int64)
        begin[order], own[order] = stops - counts, counts
        total = np.cumsum(own) - own
        return ids[np.repeat(begin - total, own) + np.arange(len(ids))], own


@cache
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    return PieceEncoder(tokenizer_json)
