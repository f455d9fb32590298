"""Benchmark decontamination: find and cut passages of test items in training text.

The items are made into one suffix automaton over words. Each document then
runs through it, keeping the length of the longest item passage that ends at
the current word. Wherever that length reaches ``window`` words, the words are
marked. An item shorter than a window, but not empty, counts as one window.

Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
case. A null or empty text has no words: such an item matches nothing, such a
document has no hits. Each row is handled by itself, so repeated and null ids
don't matter. Columns named ``_n_words``, ``_spans`` and ``_items`` are replaced;
other columns of the documents are passed on, those of the items not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W
from clickspark.llm.storage import stored

WINDOW = 10
#: Words of items in one automaton. More items make more automata; the documents pass them one after another.
AUTOMATON_WORDS = 100_000
#: Words in a row that must occur in the items before the automaton looks at a document.
PROBE = 4
FILTER_BITS = 20
MARKS = {"_n_words": "long", "_items": "array<string>",
         "_spans": "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"}


class ItemAutomaton:
    """Generalised suffix automaton of word sequences.

    A state stands for item passages that end at the same places; ``link``
    leads to the longest shorter ending kept in another state.
    """

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: State of each window to the items that hold it, and the same for items shorter than a window.
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            if len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(words), item))
                continue
            for _, state, length in self.matches(words):
                if length >= window:
                    self.holders.setdefault(self._window_state(state), set()).add(item)
        self._fill_probes(items)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the passages of ``target`` that are at most one word longer than ``at`` their own state."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its index, the state reached and the length of the longest passage ending there."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield i, state, length

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _fill_probes(self, items: list[tuple[str, list[int]]]) -> None:
        """Hashes of all runs of words that a match must contain, by run length."""
        lengths = {min(PROBE, self.window)} | {len(words) for _, words in items if len(words) < min(PROBE, self.window)}
        self.probes = {}
        for n in lengths:
            exact = n < min(PROBE, self.window)
            found = [W.ngrams(np.array(words, np.uint64), n) for _, words in items
                     if (len(words) == n if exact else len(words) >= n)]
            known = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
            table = np.zeros(1 << FILTER_BITS, bool)
            table[known >> np.uint64(64 - FILTER_BITS)] = True
            self.probes[n] = (table, known)

    def stretches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of words that can hold a match: all others lack the runs that the items are made of."""
        change = np.zeros(len(hashes) + 1, np.int64)
        for n, (table, known) in self.probes.items():
            grams = W.ngrams(hashes, n)
            at = np.flatnonzero(table[grams >> np.uint64(64 - FILTER_BITS)])
            at = at[np.isin(grams[at], known)]
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
        covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edges = np.flatnonzero(covered[1:] != covered[:-1])
        return edges[::2], edges[1::2]

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Marked word ranges of one stretch, merged, and the items found in it."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for i, state, length in self.matches(words):
            reach = 0
            if length >= self.window:
                reach = self.window
                found |= self.holders.get(self._window_state(state), set())
            at = state if self.short else 0
            while at > 0:
                for size, item in self.short.get(at, ()):
                    if size <= length:
                        reach = max(reach, size)
                        found.add(item)
                at = self.link[at]
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found


def item_blocks(items: DataFrame, limit: int, window: int) -> Iterator[list[tuple[str, list[int]]]]:
    """Items as word hashes, a block of about ``limit`` words at a time.

    The driver holds one block. An item longer than that is cut into parts
    that share ``window - 1`` words, so that none of its windows is lost.
    """
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        found = W.find_words(*W.text_bytes(pa.array([row.text], pa.string())), W.BY_PUNCTUATION).hashes.tolist()
        for at in range(0, max(1, len(found) - window + 1), limit):
            part = found[at:at + limit + window - 1]
            block.append((row.id or "", part))
            size += len(part)
            if size >= limit:
                yield block
                block, size = [], 0
    if block or not size:
        yield block


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Add each document's number of words, the items found and the marked passages.

    The new columns are ``_n_words, _items, _spans``. ``_spans`` is a sorted
    array of ``(first_word, end_word, first_byte, end_byte)``, ends exclusive;
    with several automata its ranges may overlap. ``_items`` holds item ids as
    strings, sorted.
    """
    docs = docs.drop(*MARKS)
    schema = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in MARKS.items())).schema
    for number, block in enumerate(item_blocks(items, automaton_words, window)):
        if number:  # so that a task holds one automaton at a time
            docs = stored(docs, "marked-documents")
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def mark(batches, shared=shared):
            for batch in W.chunks(batches):
                yield _mark_batch(batch, shared.value)

        docs = docs.mapInArrow(mark, schema)
    return docs


SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "first_byte", "end_byte")]))


def _mark_batch(batch: pa.RecordBatch, automaton: ItemAutomaton) -> pa.RecordBatch:
    data, text_at = W.text_bytes(batch["text"])
    words = W.find_words(data, text_at, W.BY_PUNCTUATION)
    spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    items: list[set[str]] = [set() for _ in range(batch.num_rows)]
    for start, end in zip(*automaton.stretches(words.hashes)):
        doc = int(np.searchsorted(words.offsets, start, "right")) - 1
        while start < end:  # a stretch may run over the border between texts
            first, stop = int(words.offsets[doc]), min(int(end), int(words.offsets[doc + 1]))
            marked, found = automaton.hits(words.hashes[start:stop].tolist())
            spans[doc] += [{
                "first_word": int(start) + a - first, "end_word": int(start) + b - first,
                "first_byte": int(words.starts[start + a] - text_at[doc]),
                "end_byte": int(words.ends[start + b - 1] - text_at[doc])} for a, b in marked]
            items[doc] |= found
            start, doc = stop, doc + 1
    own = [name for name in batch.schema.names if name not in MARKS]
    if len(own) < batch.num_columns:  # marks of the automata before
        for i, (before, known) in enumerate(zip(batch["_spans"].to_pylist(), batch["_items"].to_pylist())):
            spans[i] = sorted(before + spans[i], key=lambda span: (span["first_word"], span["end_word"]))
            items[i] |= set(known)
    return pa.RecordBatch.from_arrays(
        [*(batch[name] for name in own), pa.array(np.diff(words.offsets)),
         pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, SPANS)], [*own, *MARKS])


def count_marked(spans: Column) -> Column:
    """Number of words covered by sorted ranges, which may overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("n"), zero.alias("end")),
        lambda got, s: F.struct(
            (got["n"] + F.greatest(zero, s["end_word"] - F.greatest(s["first_word"], got["end"]))).alias("n"),
            F.greatest(got["end"], s["end_word"]).alias("end")),
        lambda got: got["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """A row per document: ``doc_id, n_words, n_hit, items, contaminated``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return mark_passages(docs, items, window).select(
        "doc_id", F.col("_n_words").alias("n_words"), count_marked(F.col("_spans")).alias("n_hit"),
        F.col("_items").alias("items")).withColumn("contaminated", F.col("n_hit") > 0)


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Documents without the marked passages, in the columns of ``docs``.

    A document of whose words more than ``max_coverage`` are marked is left
    out. Texts without a mark stay as they are, null ones too.
    """
    data = F.encode("text", "UTF-8")
    state = "struct<kept: binary, at: bigint>"
    cut = F.aggregate(
        "_spans", F.struct(F.encode(F.lit(""), "UTF-8").alias("kept"), F.lit(0).cast("long").alias("at")).cast(state),
        lambda got, s: F.struct(
            F.concat(got["kept"], F.substring(data, (got["at"] + 1).cast("int"),
                                              F.greatest(F.lit(0), s["first_byte"] - got["at"]).cast("int"))).alias("kept"),
            F.greatest(got["at"], s["end_byte"]).alias("at")).cast(state),
        lambda got: F.decode(F.concat(got["kept"], F.substring(data, (got["at"] + 1).cast("int"), F.length(data))), "UTF-8"))
    return mark_passages(docs, items, window).where(
        count_marked(F.col("_spans")) <= max_coverage * F.col("_n_words")
    ).select(*(F.when(F.size("_spans") == 0, F.col("text")).otherwise(cut).alias("text") if c == "text" else F.col(c)
               for c in docs.columns))
