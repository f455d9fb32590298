"""Byte-pair encoding of whole texts by a segment tree over the ranks of adjacent pairs.

A word starts as single characters. The leaves of a segment tree hold the merge
ranks of its neighbouring pairs, so the root always names the leftmost pair of
the lowest rank. Merging it changes three leaves, each in logarithmic time,
until no pair can be merged. A word of any length therefore takes n log n steps.

The vocabulary, the merges and the rules that normalise a text and cut it into
words come from a tokenizer file; ids are those that the tokenizers library
gives for it. Its words must not cross white space: texts are cut there, and
each distinct piece is encoded once by a worker and then remembered.

A null text is encoded like an empty one: no ids, and an empty text again.
Repeated rows are encoded again. Other columns are left out.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickspark.llm import words as W

#: Pieces that a worker remembers; after that many it starts anew.
REMEMBERED = 500_000
#: Words up to this length are encoded many at a time.
SHORT_WORD = 64
NO_MERGE = 1 << 62
_PLACE_BITS = 32
_PLACE = (1 << _PLACE_BITS) - 1
_BY_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Merges:
    """Which pairs of symbols merge: ``pairs`` in order of rank, and the new symbol of each."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        self.found = {pair: (rank, new) for rank, (pair, new) in enumerate(zip(pairs, merged))}
        keys = np.array([a << _PLACE_BITS | b for a, b in pairs] or [-1], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.ranks], np.array(merged or [0], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 if it doesn't merge. A missing symbol is negative."""
        wanted = left << _PLACE_BITS | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (right >= 0), self.ranks[at], -1)


def merge_word(symbols: list[int], merges: Merges) -> list[int]:
    """Merge neighbouring symbols of a word, lowest rank first and leftmost among equals."""
    n, found = len(symbols), merges.found
    symbols = list(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    half = 1 << max(0, n - 1).bit_length()

    def key(i: int) -> int:
        """Rank of the pair that begins at ``i``, with its place behind to order equal ranks."""
        pair = found.get((symbols[i], symbols[after[i]])) if after[i] < n else None
        return pair[0] << _PLACE_BITS | i if pair else NO_MERGE

    tree = [NO_MERGE] * half + [key(i) for i in range(n)] + [NO_MERGE] * (half - n)
    for at in range(half - 1, 0, -1):
        tree[at] = min(tree[2 * at], tree[2 * at + 1])

    def update(i: int, value: int) -> None:
        at = half + i
        tree[at] = value
        while at > 1:
            value = min(tree[at], tree[at ^ 1])
            at >>= 1
            tree[at] = value

    while tree[1] < NO_MERGE:
        left = tree[1] & _PLACE
        right = after[left]
        symbols[left] = found[symbols[left], symbols[right]][1]
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        update(right, NO_MERGE)
        update(left, key(left))
        if before[left] >= 0:
            update(before[left], key(before[left]))
    kept, i = [], 0
    while i < n:
        kept.append(symbols[i])
        i = after[i]
    return kept


def merge_words(symbols: np.ndarray, merges: Merges) -> np.ndarray:
    """:func:`merge_word` for many words at once, one in a row, each with its own tree.

    Rows are filled up with -1, in the result also between symbols. Their width is a power of two.
    """
    n, width = symbols.shape
    # The last column stands for the places before a word's start and behind its end.
    symbols = np.hstack([symbols, np.full((n, 1), -1)])
    before = np.tile(np.append(np.arange(-1, width - 1), 0), (n, 1))
    after = np.tile(np.append(np.arange(1, width + 1), width), (n, 1))
    before[:, 0] = width
    tree = np.full((n, 2 * width), NO_MERGE)

    def key(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = merges.rank(symbols[rows, at], symbols[rows, after[rows, at]])
        return np.where(rank >= 0, rank << _PLACE_BITS | at, NO_MERGE)

    every = np.arange(n)
    for at in range(width - 1):
        tree[:, width + at] = key(every, np.full(n, at))
    for at in range(width - 1, 0, -1):
        tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])
    rows = np.flatnonzero(tree[:, 1] < NO_MERGE)
    while len(rows):
        rank, left = tree[rows, 1] >> _PLACE_BITS, tree[rows, 1] & _PLACE
        right = after[rows, left]
        symbols[rows, left], symbols[rows, right] = merges.merged[rank], -1
        after[rows, left] = after[rows, right]
        before[rows, after[rows, left]] = left
        previous = before[rows, left]
        tree[rows, width + right] = NO_MERGE
        tree[rows, width + left] = key(rows, left)
        inner = previous < width
        tree[rows[inner], width + previous[inner]] = key(rows[inner], previous[inner])
        for at in (right, left, np.where(inner, previous, left)):
            at = (width + at) >> 1
            while at[0]:
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])
                at >>= 1
        rows = rows[tree[rows, 1] < NO_MERGE]
    return symbols[:, :-1]


class WordEncoder:
    """Encodes whole text columns with the tokenizer that ``tokenizer_json`` describes."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.normalizer, self.cutter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.vocabulary, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        number = self.vocabulary.__getitem__
        self.merges = Merges([(number(a), number(b)) for a, b in pairs], [number(a + b) for a, b in pairs])
        self.special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def words_of(self, piece: str) -> list[str | int]:
        """The words of a text without white space; special tokens in it come as their ids."""
        words: list[str | int] = []
        for part in self.specials.split(piece) if self.specials else [piece]:
            if part in self.special:
                words.append(self.special[part])
            elif part:
                plain = self.normalizer.normalize_str(part) if self.normalizer else part
                words += [word for word, _ in self.cutter.pre_tokenize_str(plain)]
        return words

    def symbols(self, word: str) -> list[int]:
        """The single characters of a word, the last one with the sign of a word's end."""
        return [self.vocabulary[s] for s in (*word[:-1], word[-1] + self.word_end) if s in self.vocabulary]

    def ids_of_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each word. Short ones are encoded together, by length rounded up to a power of two."""
        ids, by_width = {}, defaultdict(list)
        for word in words:
            symbols = self.symbols(word)
            if len(symbols) > SHORT_WORD:
                ids[word] = merge_word(symbols, self.merges)
            else:
                by_width[1 << max(1, len(symbols) - 1).bit_length()].append((word, symbols))
        for width, group in by_width.items():
            rows = np.array([symbols + [-1] * (width - len(symbols)) for _, symbols in group])
            merged = merge_words(rows, self.merges)
            flat, ends = merged[merged >= 0].tolist(), np.cumsum((merged >= 0).sum(axis=1)).tolist()
            ids |= {word: flat[a:b] for (word, _), a, b in zip(group, [0, *ends], ends)}
        return ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of the texts."""
        data, offsets = W.text_bytes(column)
        pieces = W.find_words(data, offsets, _BY_SPACE)
        distinct, first, place = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.hashes))
        if len(new):
            text = data.tobytes()
            spans = zip(pieces.starts[first[new]].tolist(), pieces.ends[first[new]].tolist())
            cut = [self.words_of(text[a:b].decode()) for a, b in spans]
            ids = self.ids_of_words(list({word for words in cut for word in words if isinstance(word, str)}))
            found = [[i for word in words for i in (ids[word] if isinstance(word, str) else [word])] for words in cut]
            counts = np.array([len(ids) for ids in found], np.int64)
            at = np.searchsorted(self.hashes, distinct[new])
            self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at, counts)
            self.hashes = np.insert(self.hashes, at, distinct[new])
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        entry = np.searchsorted(self.hashes, distinct)[place]
        counts = self.counts[entry]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[entry] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[pieces.offsets]


@cache
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(tokenizer_json)


@cache
def token_texts(tokenizer_json: str) -> dict[int, str]:
    """The token of each id, special ones included."""
    described = json.loads(tokenizer_json)
    texts = {number: token for token, number in described["model"]["vocab"].items()}
    return texts | {token["id"]: token["content"] for token in described["added_tokens"]}


ENCODED = "doc_id long, n_tokens long, ids binary"


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_json)
    for batch in W.chunks(batches):
        ids, offsets = encoder.encode(batch["text"])
        data = ids.astype("<u4").tobytes()
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(offsets)),
            "ids": pa.array([data[4 * a:4 * b] for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})


def _decode(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    token = token_texts(tokenizer_json).__getitem__
    for batch in batches:
        texts = [" ".join(map(token, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in batch["ids"]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def _apply(rows: DataFrame, tokenizer_path: str, steps: Sequence[Callable], schema: str) -> DataFrame:
    """Run the steps one after another in the same worker, batch by batch."""
    shared = rows.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    return rows.mapInArrow(lambda batches: reduce(lambda done, step: step(done, shared.value), steps, batches), schema)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document; ``ids`` are little-endian unsigned 32-bit integers."""
    return _apply(_texts(docs), tokenizer_path, [_encode], ENCODED)


def decode_texts(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of :func:`encode_texts` with ``text`` added: their tokens with a space between them."""
    return _apply(tokens.select("doc_id", "n_tokens", "ids"), tokenizer_path, [_decode], ENCODED + ", text string")


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """What :func:`decode_texts` makes of :func:`encode_texts`, in one pass with half the workers."""
    return _apply(_texts(docs), tokenizer_path, [_encode, _decode], ENCODED + ", text string")
