"""Remove long byte strings that an earlier document holds already.

This sorts suffixes by blocks, with a sample of positions in the part of a
difference cover. The sample depends on content: of the 16-byte strings that
start in each window of ``LENGTH`` bytes, the one with the smallest hash is
sampled. Equal windows therefore have their sampled position, the anchor, at
the same offset, and suffixes can be sorted one bucket of anchors at a time:

1. Anchors are counted by hash. Those of a single document can't lie in a
   repeated string and are left out; that is most of them.
2. The others go to buckets by hash, with the bytes around them. Each bucket
   ranks its anchors once by the bytes that follow and once by those before.
3. Two windows are equal if their anchors agree on both sides as far as the
   window reaches. The ranks and the lengths of common prefixes between
   neighbours in rank answer that for all offsets, without sorting the other
   suffixes.

The surroundings of an anchor that very many documents hold would fill a bucket.
They are cut into single windows, which go to buckets by a hash of their own.

Texts are UTF-8 bytes, and what is left of one may begin or end inside a
character. A null text is empty. Matches don't cross documents, and repeats
within one document don't count. ``doc_id`` orders documents and tells them
apart; rows without one take no part and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W

LENGTH = 50
GRAM = 16
#: Windows that share a 16-byte string at most; also the number of offsets of an anchor.
OFFSETS = LENGTH - GRAM + 1
#: Text of documents that are handled together.
GROUP_BYTES = 8 << 20
#: An anchor that more documents hold is frequent.
FREQUENT_DOCS = 10_000


class Runs:
    """Windows of several texts, in runs of neighbours that share an anchor."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, self.offsets = W.text_bytes(batch["text"])
        self.docs = batch["doc_id"].to_numpy()
        n = len(self.data)
        self.first = self.last = self.anchor = self.text = np.zeros(0, np.int64)
        self.hashes = np.zeros(0, np.uint64)
        if n < LENGTH:
            return
        flat = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((n,), "<u8", flat, strides=(1,))
        grams = W.mix(eights[:n - 8] * W._ODD[0] + eights[8:])[:n - GRAM + 1]
        least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while 2 * step <= OFFSETS:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < OFFSETS:
            least = np.minimum(least[:step - OFFSETS], least[OFFSETS - step:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(anchor) + 1, np.int8)  # windows that end in the text where they start
        long_ = np.flatnonzero(np.diff(self.offsets) >= LENGTH)
        inside[self.offsets[long_]] += 1
        inside[self.offsets[long_ + 1] - LENGTH + 1] -= 1
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        new = np.ones(len(at), bool)
        new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (at[1:] != at[:-1] + 1)
        self.first = at[new]
        self.last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else at
        self.anchor = anchor[self.first]
        self.hashes = grams[self.anchor]
        self.text = np.searchsorted(self.offsets, self.first, "right") - 1


def _runs(table: pa.Table) -> Iterator[Runs]:
    for batch in W.chunks(iter(table.select(["doc_id", "text"]).to_batches()), limit=W.CHUNK_BYTES // 2):
        yield Runs(batch)


def _pack(*arrays: np.ndarray) -> bytes:
    return pa.compress(b"".join(a.tobytes() for a in arrays), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> memoryview:
    return memoryview(pa.decompress(data, size, codec="zstd", asbytes=True))


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    # Anchors have small hashes; mixed once more, they spread evenly.
    bucket = (W.mix(hashes) >> np.uint64(32)).astype(np.int64) * buckets >> 32
    by = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[by], np.arange(buckets + 1))
    for i in np.flatnonzero(np.diff(ends)):
        yield int(i), by[ends[i]:ends[i + 1]]


def sample_anchors(table: pa.Table, buckets: int) -> pa.Table:
    """Hashes of a group's anchors by bucket, and how many documents hold each."""
    found = []
    for runs in _runs(table):
        by = np.lexsort((runs.docs[runs.text], runs.hashes))
        hashes, docs = runs.hashes[by], runs.docs[runs.text][by]
        new = np.ones(len(by), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
        found.append(hashes[new])
    hashes, docs = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    docs = np.minimum(docs, 0xFFFF).astype(np.uint16)
    rows = [(bucket, hashes[at].tobytes(), docs[at].tobytes()) for bucket, at in _by_bucket(hashes, buckets)]
    group = table["group"][0].as_py() if len(table) else 0
    return pa.table({"group": pa.array([group] * len(rows), pa.int64()), "bucket": pa.array([b for b, _, _ in rows], pa.int64()),
                     "hashes": pa.array([h for _, h, _ in rows], pa.binary()), "docs": pa.array([d for _, _, d in rows], pa.binary())})


def repeated_anchors(table: pa.Table, most: int) -> pa.Table:
    """Of a bucket's anchors, those that two documents hold and those that over ``most`` do, for each group that has them."""
    parts = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    docs = np.bincount(place, np.frombuffer(b"".join(table["docs"].to_pylist()), np.uint16))[place]
    docs = np.split(docs, np.cumsum([len(part) for part in parts])[:-1])
    repeated, frequent = ([part[own > n].tobytes() for part, own in zip(parts, docs)] for n in (1, most))
    return pa.table({"group": table["group"], "repeated": pa.array(repeated, pa.binary()), "frequent": pa.array(frequent, pa.binary())})


def send_regions(table: pa.Table, marks: pa.Table, buckets: int) -> pa.Table:
    """The bytes around repeated anchors, by bucket.

    Of equal regions in one group only the first document's is sent. The rest
    are repeats for certain: their windows go straight back to the group, as
    bucket ``buckets + group``. Around frequent anchors the same holds for each
    window by itself.
    """
    repeated, frequent = (np.sort(np.frombuffer(b"".join(marks[x].to_pylist()), np.uint64)) for x in ("repeated", "frequent"))
    group = table["group"][0].as_py() if len(table) else 0
    rows: list[tuple[int, int, int, bytes]] = []
    seen: dict[int, int] = {}
    for runs in _runs(table.sort_by("doc_id")):
        at = np.flatnonzero(np.isin(runs.hashes, repeated))
        first, last, anchor, text, hashes = (x[at] for x in (runs.first, runs.last, runs.anchor, runs.text, runs.hashes))
        flat = np.concatenate([runs.data, np.zeros(8, np.uint8)])
        names = W.mix(W.hash_spans(flat, first, last + LENGTH) + (anchor - first).astype(np.uint64))
        known = np.array([seen.setdefault(name, doc) < doc for name, doc in zip(names.tolist(), runs.docs[text].tolist())], bool)
        cut = ~known & np.isin(hashes, frequent)
        if cut.any():
            count = (last - first + 1)[cut]
            run = np.repeat(np.flatnonzero(cut), count)
            window = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            names = W.mix(W.hash_spans(flat, window, window + LENGTH) + (anchor[run] - window).astype(np.uint64))
            _, earliest, same = np.unique(names, return_index=True, return_inverse=True)
            doc = runs.docs[text[run]]
            first, last, anchor, text, hashes, known = (np.concatenate([x[~cut], y]) for x, y in (
                (first, window), (last, window), (anchor, anchor[run]), (text, text[run]), (hashes, names), (known, doc > doc[earliest][same])))
        end = last + LENGTH
        docs, place = runs.docs[text], first - runs.offsets[text]
        if known.any():
            rows.append((buckets + group, int(known.sum()), 0, _pack(
                docs[known].astype(np.int64), place[known].astype(np.int64), (place + last - first)[known].astype(np.int64))))
        new = np.flatnonzero(~known)
        for bucket, own in _by_bucket(hashes[new], buckets):
            own = new[own]
            size = end[own] - first[own]
            total = np.cumsum(size) - size
            region = runs.data[np.repeat(first[own] - total, size) + np.arange(int(size.sum()))]
            rows.append((bucket, len(own), len(region), _pack(
                docs[own].astype(np.int64), place[own].astype(np.int64), size.astype(np.uint8), (anchor - first)[own].astype(np.uint8), region)))
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int64()), "group": pa.array([group] * len(rows), pa.int64()),
                     "n": pa.array([r[1] for r in rows], pa.int64()), "size": pa.array([r[2] for r in rows], pa.int64()),
                     "data": pa.array([r[3] for r in rows], pa.binary())})


def rank(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte strings (rows, a multiple of 8 wide), and the common prefix of each with the one before in that order."""
    by = np.lexsort(np.ascontiguousarray(context).view(">u8").T[::-1])
    ordered = context[by]
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), context.shape[1])
    return by, np.concatenate([[0], common])


def find_repeats(table: pa.Table, buckets: int) -> pa.Table:
    """Windows of a bucket that a smaller document holds too: first and last start in the document, by group."""
    parts: dict[str, list[np.ndarray]] = {x: [] for x in ("group", "doc", "place", "size", "before", "data")}
    out = []
    for row in table.to_pylist():
        n = row["n"]
        direct = row["bucket"] >= buckets
        data = _unpack(row["data"], 24 * n if direct else 18 * n + row["size"])
        doc, place = np.frombuffer(data, np.int64, n), np.frombuffer(data, np.int64, n, 8 * n)
        if direct:
            out.append((row["group"], n, _pack(doc, place, np.frombuffer(data, np.int64, n, 16 * n))))
            continue
        for name, value in (("group", np.full(n, row["group"])), ("doc", doc), ("place", place),
                            ("size", np.frombuffer(data, np.uint8, n, 16 * n)), ("before", np.frombuffer(data, np.uint8, n, 17 * n)),
                            ("data", np.frombuffer(data, np.uint8, row["size"], 18 * n))):
            parts[name].append(value)
    if parts["doc"]:
        group, doc, place, size, before, data = (np.concatenate(x) for x in parts.values())
        size, before = size.astype(np.int64), before.astype(np.int64)
        anchor = np.cumsum(size) - size + before
        padded = np.concatenate([np.zeros(64, np.uint8), data, np.zeros(64, np.uint8)])
        after = padded[(anchor + 64)[:, None] + np.arange(56)]
        after[np.arange(56) >= (size - before)[:, None]] = 0
        left = padded[(anchor + 63)[:, None] - np.arange(40)]
        left[np.arange(40) >= before[:, None]] = 0
        orders = [rank(after), rank(left)]
        least = before - (size - LENGTH)  # offset of the anchor in the run's last window
        hit = np.zeros((len(doc), OFFSETS), bool)
        for offset in range(OFFSETS):
            own = np.flatnonzero((least <= offset) & (offset <= before))
            name = np.zeros(len(doc), np.int64)
            for (by, common), depth in zip(orders, (LENGTH - offset, offset)):
                name[by] = name[by] << 32 | np.cumsum(common < depth)
            name = name[own]
            by = np.argsort(name)
            name, docs = name[by], doc[own][by]
            start = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))[:len(name)]
            smallest = np.repeat(np.minimum.reduceat(docs, start), np.diff(np.append(start, len(name)))) if len(name) else docs
            hit[own[by], offset] = docs > smallest
        # Neighbouring offsets make one range of starts; a start lies ``offset`` before the anchor.
        edge = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1] - 1
        at = place[row] + before[row]
        for g in np.unique(group[row]):
            own = group[row] == g
            out.append((int(g), int(own.sum()), _pack(doc[row][own], at[own] - high[own], at[own] - low[own])))
    return pa.table({"group": pa.array([g for g, _, _ in out], pa.int64()), "n": pa.array([n for _, n, _ in out], pa.int64()),
                     "data": pa.array([d for _, _, d in out], pa.binary())})


def cut_repeats(table: pa.Table, marks: pa.Table) -> pa.Table:
    """A group's documents without the marked windows."""
    found = [np.frombuffer(_unpack(row["data"], 24 * row["n"]), np.int64).reshape(3, -1) for row in marks.to_pylist()]
    doc, first, last = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    by = np.argsort(doc)
    doc, first, last = doc[by], first[by], last[by]
    out = []
    for batch in W.chunks(iter(table.to_batches())):
        data, offsets = W.text_bytes(batch["text"])
        ids = batch["doc_id"].to_numpy()
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        count = high - low
        at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        start = np.repeat(offsets[:-1], count)
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, start + first[at], 1)
        np.add.at(change, start + last[at] + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        opens[inner] |= gone[inner]  # a run ends with its document
        total, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
        kept = data[~gone].tobytes()
        rest = offsets - total
        out.append(pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(total)),
            "n_spans": pa.array(np.diff(runs)),
            "kept": pa.array([kept[a:b] for a, b in zip(rest[:-1].tolist(), rest[1:].tolist())], pa.binary())}))
    return pa.Table.from_batches(out, KEPT)


KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def without_repeats(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and ``kept``, the rest.

    Documents are shuffled once, into groups by a hash of their id; all steps
    that need the texts read the same shuffle.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    groups = buckets = 1 + total // GROUP_BYTES
    most = FREQUENT_DOCS
    grouped = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "doc_id", "text").groupBy("group")

    anchors = grouped.applyInArrow(lambda table: sample_anchors(table, buckets), "group long, bucket long, hashes binary, docs binary")
    repeated = anchors.groupBy("bucket").applyInArrow(
        lambda table: repeated_anchors(table, most), "group long, repeated binary, frequent binary")
    regions = grouped.cogroup(repeated.groupBy("group")).applyInArrow(
        lambda table, marks: send_regions(table, marks, buckets), "bucket long, group long, n long, size long, data binary")
    found = regions.groupBy("bucket").applyInArrow(lambda table: find_repeats(table, buckets), "group long, n long, data binary")
    return grouped.cogroup(found.groupBy("group")).applyInArrow(
        cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
