"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two documents are linked when their sets of ``n``-word shingles have a Jaccard
similarity of at least ``percent`` / 100. The join looks at set sizes:

* Small sets list all pairs of shingles from their prefix - the first
  shingles in one order of all, so few that similar sets must share two of
  them. Sets that share such a pair are candidates.
* Large sets, for which that would be too many pairs, are found through
  inverted lists of the single shingles of their prefix.

The size between the two is the one with the least expected cost. Frequent
shingles come last in the order, so their lists stay short or unread.

A list never gives all pairs of its sets. First each set meets only the list's
leader, which links the bulk of any group of copies. Then, of the lists that
still hold sets of different components, the pairs across components follow. So
no link between components is missed, and the result is exact. Most candidates
are ruled out by bit maps of their sets, which bound from below how many
shingles only one of the two has; what is left is compared in full.

A null or empty text has an empty set and no links; one of fewer than ``n``
words has its whole word sequence as its only shingle. ``doc_id`` tells
documents apart; rows without one have no links. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W
from clickspark.llm.components import components
from clickspark.llm.storage import stored

SHINGLE_WORDS = 5
PERCENT = 75
#: 64-bit words in the smallest bit map of a set. Sets of over 512 shingles have larger ones.
MAP_WORDS = 16
#: Shingles that count as frequent. They only change the order, never the result.
FREQUENT = 100_000
#: Shingles counted together when looking for frequent ones.
COUNTED_TOGETHER = 4_000_000
#: List entries in one bucket of lists.
BUCKET_ENTRIES = 1_000_000
#: List entries made together, whatever the number of texts they come from.
LISTED_TOGETHER = 500_000
#: Sets in a list from which on it is long, so that its pairs are found by several tasks.
LONG_LIST = 10_000
#: Rows of long lists in one of these tasks, and as many again of sets outside the largest components.
TASK_ROWS = 200_000
#: Pairs of list entries looked at together.
BLOCK_PAIRS = 1_000_000
#: Bits of the map of documents whose sets are compared in full.
MAP_BITS = 23
_TOP = np.uint64(1 << 63)


@dataclass
class Order:
    """One order of all shingles: by hash, with the frequent ones behind, rarest first."""

    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    rank: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        place = shingles >> np.uint64(1)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
            found = np.flatnonzero(self.frequent[at] == shingles)
            place[found] = _TOP | self.rank[at[found]] << np.uint64(40)
        return place


@dataclass
class Sets:
    """Distinct shingles of several texts, each text's in the common order."""

    shingles: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def only(self, texts: np.ndarray) -> Sets:
        """The sets of some of the texts."""
        sizes = self.sizes[texts]
        starts = np.cumsum(sizes) - sizes
        return Sets(self.shingles[np.repeat(self.starts[texts] - starts, sizes) + np.arange(sizes.sum())], sizes, starts)

    def names(self) -> np.ndarray:
        """A hash of each whole set."""
        total = np.zeros(len(self.sizes) + 1, np.uint64)
        full = np.flatnonzero(self.sizes)
        if len(full):
            total[full] = np.add.reduceat(W.mix(self.shingles ^ np.uint64(0x5DEECE66D)), self.starts[full])
        return W.mix(total[:-1] + self.sizes.astype(np.uint64)).view(np.int64)


def shingle_sets(batch: pa.RecordBatch, n: int, order: Order = Order()) -> Sets:
    shingles, offsets = W.shingles(W.find_words(*W.text_bytes(batch["text"]), W.BY_SPACE), n)
    text = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(offsets))
    bits = np.uint64(max(1, batch.num_rows.bit_length()))
    by = np.argsort(text << (np.uint64(64) - bits) | order.places(shingles) >> bits)
    shingles, text = shingles[by], text[by]
    new = np.ones(len(by), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    sizes = np.bincount(text[new].astype(np.int64), minlength=batch.num_rows)
    return Sets(shingles[new], sizes, np.cumsum(sizes) - sizes)


def prefix_size(sizes: np.ndarray, percent: int, shared: int) -> np.ndarray:
    """Similar sets share at least ``shared`` of their first so many shingles, if they share that many at all."""
    return np.minimum(sizes, sizes - -(-sizes * percent // 100) + shared)


def choose_boundary(sizes: dict[int, int], scanned: float, percent: int = PERCENT) -> int:
    """Largest size of a small set: the one for which listing pairs and scanning lists cost least together.

    ``sizes`` has the number of sets of each size. A listed pair costs one, a
    list entry one and the ``scanned`` sets that it meets on average.
    """
    size = np.array(sorted(sizes), np.int64)
    sets = np.array([sizes[s] for s in size.tolist()], np.float64)
    first = prefix_size(size, percent, 2)
    pairs = np.concatenate([[0], np.cumsum(sets * first * (first - 1) / 2)])
    lists = np.concatenate([[0], np.cumsum(sets * prefix_size(size, percent, 1) * (1 + scanned))])
    # Just above size / similarity, the sets of that size need no lists any more.
    options = [0, *(size[size <= 1000] * 100 // percent + 1).tolist()]
    cost = [pairs[np.searchsorted(size, x, "right")] + lists[-1] - lists[np.searchsorted(size, x * percent / 100, "left")]
            for x in options]
    return options[int(np.argmin(cost))]


def count_entries(sizes: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """Number of keys under which a set of each size is listed."""
    first = prefix_size(sizes, percent, 2)
    return (np.where(sizes * 100 >= boundary * percent, prefix_size(sizes, percent, 1), 0)
            + np.where((sizes <= boundary) & (sizes > 1), first * (first - 1) // 2, 0))


def listed_together(sizes: np.ndarray, names: np.ndarray, boundary: int, percent: int) -> list[np.ndarray]:
    """The different sets of a batch in parts of about ``LISTED_TOGETHER`` entries, so that memory doesn't grow with their number."""
    different = np.sort(np.unique(names, return_index=True)[1])
    ends = np.cumsum(count_entries(sizes[different], boundary, percent))
    return np.split(different, np.searchsorted(ends, np.arange(LISTED_TOGETHER, ends[-1], LISTED_TOGETHER)))


def entries(sets: Sets, boundary: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which the sets are listed, and the text of each."""
    text = sets.text()
    place = np.arange(len(text)) - sets.starts[text]
    single = (place < prefix_size(sets.sizes, percent, 1)[text]) & (sets.sizes[text] * 100 >= boundary * percent)
    keys, texts = [sets.shingles[single]], [text[single]]
    small = np.flatnonzero((sets.sizes <= boundary) & (sets.sizes > 1))
    first = prefix_size(sets.sizes[small], percent, 2)
    for b in range(1, int(first.max(initial=0))):
        own = small[first > b]
        right = sets.shingles[sets.starts[own] + b]
        for a in range(b):
            keys.append(W.mix(sets.shingles[sets.starts[own] + a] * W._ODD[2] + right))
            texts.append(own)
    return np.concatenate(keys), np.concatenate(texts)


@dataclass
class BitMaps:
    """A bit map per set: bit ``i`` is on if an odd number of its shingles end in the bits of ``i``.

    Their lengths are powers of two. The exclusive or of two maps has at most
    as many bits on as there are shingles in only one of the sets.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_sets(cls, sets: Sets) -> BitMaps:
        lengths = np.full(len(sets.sizes), MAP_WORDS, np.int64)
        while (short := lengths * 32 < sets.sizes).any():
            lengths[short] *= 2
        starts = np.cumsum(lengths) - lengths
        text = sets.text()
        bit = (sets.shingles & (lengths[text] * 64 - 1).astype(np.uint64)).astype(np.int64)
        count = np.zeros(int(lengths.sum()) * 64, np.uint8)  # may run over, which keeps odd and even apart
        np.add.at(count, starts[text] * 64 + bit, np.uint8(1))
        return cls(np.packbits(count & 1, bitorder="little").view("<u8"), starts, lengths)

    @classmethod
    def from_arrow(cls, column: pa.Array) -> BitMaps:
        data, offsets = W.text_bytes(column)
        return cls(np.frombuffer(data.tobytes(), "<u8"), offsets[:-1] // 8, np.diff(offsets) // 8)

    def to_arrow(self) -> pa.Array:
        data = self.words.tobytes()
        return pa.array([data[8 * a:8 * (a + n)] for a, n in zip(self.starts.tolist(), self.lengths.tolist())], pa.binary())

    def folded(self, sets: np.ndarray, length: int) -> np.ndarray:
        """The maps of some sets as rows of ``length`` words; longer ones are folded."""
        out = np.zeros((len(sets), length), np.uint64)
        for done in range(0, int(self.lengths[sets].max(initial=0)), length):
            own = np.flatnonzero(self.lengths[sets] > done)
            out[own] ^= self.words[(self.starts[sets[own]] + done)[:, None] + np.arange(length)]
        return out


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, node, bits``: ``node`` names the set, ``bits`` is its bit map."""
    def describe(batches):
        for batch in W.chunks(batches):
            sets = shingle_sets(batch, n)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sets.sizes), "node": pa.array(sets.names()),
                "bits": BitMaps.of_sets(sets).to_arrow()})

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, bits binary")


def frequent_shingles(docs: DataFrame, n: int) -> tuple[Order, float]:
    """The order of shingles, and how many other sets share a shingle of the rest on average.

    Counts shingles that several documents of one task share; the average comes
    from one in 1,024 of all different shingles, counted over all documents.
    """
    def count(batches):
        held, size = [], 0

        def row():
            shingles = np.concatenate(held)
            held.clear()
            shingles.sort()
            at = np.flatnonzero(np.insert(shingles[1:] != shingles[:-1], 0, True))
            found, times = shingles[at], np.diff(at, append=len(shingles))
            sample = found < np.uint64(1 << 54)
            keep = (times > 2) | sample
            return pa.RecordBatch.from_pydict({"shingle": pa.array(found[keep].view(np.int64)), "n": pa.array(times[keep])})

        for batch in W.chunks(batches):
            held.append(shingle_sets(batch, n).shingles)
            size += len(held[-1])
            if size > COUNTED_TOGETHER:
                yield row()
                size = 0
        if size:
            yield row()

    counts = stored(docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    rows = counts.where("n > 2").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    frequent = rows["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    rank = np.arange(len(frequent), dtype=np.uint64)[::-1]
    by = np.argsort(frequent)
    seen = counts.where((F.col("shingle") >= 0) & (F.col("shingle") < 1 << 54)).agg(F.sum("n"), F.count("*")).collect()[0]
    return Order(frequent[by], rank[by]), (seen[0] or 0) / max(1, seen[1])


def list_sets(docs: DataFrame, n: int, percent: int, order: Order, boundary: int, buckets: int) -> DataFrame:
    """Entries of all lists: ``bucket, key, node``. Those of one set only are left out.

    Of a batch's sets with the same key, two go to the key's bucket, which is
    enough to tell there that the list has company. The others are spread by
    their own hash, so no task gets the whole of a long list. Equal sets of a
    batch are listed once, those of different batches up to twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(order)

    def bucket_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32

    def listed(batches):
        for batch in W.chunks(batches):
            sets = shingle_sets(batch, n, shared.value)
            names = sets.names()
            for part in listed_together(sets.sizes, names, boundary, percent):
                yield by_bucket(sets.only(part), names[part])

    def by_bucket(sets: Sets, names: np.ndarray) -> pa.RecordBatch:
        keys, text = entries(sets, boundary, percent)
        nodes = names[text]
        by = np.argsort(keys)
        keys, nodes = keys[by], nodes[by]
        bucket = bucket_of(keys)
        more = 2 + np.flatnonzero(keys[2:] == keys[:-2])
        bucket[more] = buckets + bucket_of(nodes[more].view(np.uint64))
        by = np.argsort(bucket, kind="stable")
        keys, nodes = keys[by], nodes[by]
        ends = np.searchsorted(bucket[by], np.arange(2 * buckets + 1))
        used = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(used), "keys": pa.array([keys[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary()),
            "nodes": pa.array([nodes[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary())})

    def group(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        nodes = np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64)
        if len(table) and table["bucket"][0].as_py() < buckets:
            by = np.argsort(keys)
            keys, nodes = keys[by], nodes[by]
            same = keys[1:] == keys[:-1]
            shared_key = np.append(same, False) | np.insert(same, 0, False)
            keys, nodes = keys[shared_key], nodes[shared_key]
        by = np.lexsort((nodes, keys))
        keys, nodes = keys[by], nodes[by]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        return pa.table({"bucket": pa.array(bucket_of(keys[new])), "key": pa.array(keys[new].view(np.int64)),
                         "node": pa.array(nodes[new])})

    return docs.select("text").mapInArrow(listed, "bucket long, keys binary, nodes binary").groupBy("bucket").applyInArrow(
        group, "bucket long, key long, node long")


def leader_pairs(lists: DataFrame) -> DataFrame:
    """Each set with the leader of its list: the one that shares most of its shingles.

    In a group of copies that is the text which the others were made from, or
    one close to it, so most of the group is linked at once.
    """
    shares = lists.groupBy("node").agg(F.count("*").alias("shared"))
    ranked = lists.join(shares, "node")
    leaders = ranked.groupBy("bucket", "key").agg(F.max_by("node", F.struct("shared", "node")).alias("leader"))
    return lists.join(leaders, ["bucket", "key"]).where("node <> leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def apart(lists: np.ndarray, label: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one list that differ in label and whose sizes allow a link, a block at a time.

    ``lists`` numbers the lists from 0; rows come by list, then size. Rows with
    their list's commonest label meet only the others, so a list that one large
    component fills costs no more than its few strangers times its length.
    """
    by = np.lexsort((label, lists))
    runs = np.flatnonzero(np.insert((lists[by][1:] != lists[by][:-1]) | (label[by][1:] != label[by][:-1]), 0, True))
    ascending = by[runs[np.argsort(np.diff(np.append(runs, len(by))), kind="stable")]]
    commonest = np.zeros(int(lists[-1]) + 1, np.int64)
    commonest[lists[ascending]] = label[ascending]  # of several, the last one stays
    common = label == commonest[lists]

    rare = np.flatnonzero(~common)
    place, own = lists << 32 | size, lists[rare] << 32
    first = np.searchsorted(place, own | -(-size[rare] * percent // 100))
    count = np.searchsorted(place, own | size[rare] * 100 // percent, "right") - first
    ends = np.cumsum(count)
    for block in np.split(np.arange(len(rare)), np.searchsorted(ends, np.arange(BLOCK_PAIRS, count.sum(), BLOCK_PAIRS))):
        a = np.repeat(rare[block], count[block])
        before = ends[block] - count[block]
        b = np.arange(len(a)) + np.repeat(first[block] - before + before[:1], count[block])
        keep = (label[a] != label[b]) & (common[b] | (a < b))
        yield a[keep], b[keep]


def spread_long_lists(lists: DataFrame) -> DataFrame:
    """``task, key, node, label``: long lists dealt so that any two sets of different labels meet in some task.

    A bucket's tasks form a grid. Every set goes to one column of it. Those
    without their list's commonest label also go to one row; they are usually
    few, and the grid then has a single row.
    """
    labels = lists.groupBy("bucket", "key", "label").agg(F.count("*").alias("sets"))
    keys = labels.groupBy("bucket", "key").agg(
        F.max_by("label", F.struct("sets", "label")).alias("common"), F.sum("sets").alias("length"), F.max("sets").alias("most"))
    grids = keys.groupBy("bucket").agg(
        F.expr(f"1 + sum(length) div {TASK_ROWS}").alias("columns"), F.expr(f"1 + sum(length - most) div {TASK_ROWS}").alias("rows"))
    place = lambda size: f"pmod(xxhash64(node), {size})"
    column = f"transform(sequence(0L, rows - 1), r -> r * columns + {place('columns')})"
    row = f"transform(sequence(0L, columns - 1), c -> {place('rows')} * columns + c)"
    cells = F.expr(f"if(label = common, {column}, array_union({column}, {row}))")
    return lists.join(keys.join(grids, "bucket").select("bucket", "key", "common", "columns", "rows"), ["bucket", "key"]).select(
        "bucket", "key", "node", "label", F.explode(cells).alias("cell")).select(
        F.xxhash64("bucket", "cell").alias("task"), "key", "node", "label")


def cross_pairs(lists: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a list but not a component, if sizes and bit maps allow a link."""
    def pairs(table: pa.Table, described: pa.Table) -> pa.Table:
        names = described["node"].to_numpy()
        by_name = np.argsort(names)
        names, sizes = names[by_name], described["n_shingles"].to_numpy()[by_name]
        maps = BitMaps.from_arrow(described["bits"])
        key, label = table["key"].to_numpy(), table["label"].to_numpy()
        node = np.searchsorted(names, table["node"].to_numpy())
        by = np.lexsort((sizes[node], key))
        key, node, label = key[by], node[by], label[by]
        found = [np.zeros(0, np.int64)]
        for a, b in apart(np.cumsum(np.insert(key[1:] != key[:-1], 0, False)), label, sizes[node], percent):
            pair = np.unique(np.minimum(node[a], node[b]) * len(names) + np.maximum(node[a], node[b]))
            a, b = pair // len(names), pair % len(names)
            found.append(pair[may_link(maps, by_name[a], maps, by_name[b], sizes[a], sizes[b], percent)])
        pair = np.unique(np.concatenate(found))
        a, b = names[pair // max(1, len(names))], names[pair % max(1, len(names))]
        return pa.table({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    labelled = lists.join(labels, "node", "left").select("bucket", "key", "node", F.coalesce("component", "node").alias("label"))
    mixed = labelled.groupBy("bucket", "key").agg(
        F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("length")).where("x <> y")
    rows = stored(labelled.join(mixed.select("bucket", "key", "length"), ["bucket", "key"]), "mixed-lists")
    tasks = rows.where(F.col("length") <= LONG_LIST).select(F.col("bucket").alias("task"), "key", "node", "label")
    long_lists = rows.where(F.col("length") > LONG_LIST)
    if not long_lists.isEmpty():
        tasks = tasks.unionAll(spread_long_lists(long_lists))
    members = tasks.select(F.col("task").alias("own_task"), F.col("node").alias("member")).distinct()
    described = members.join(sets, members["member"] == sets["node"]).select("own_task", "node", "n_shingles", "bits")
    return tasks.groupBy("task").cogroup(described.groupBy("own_task")).applyInArrow(pairs, "a long, b long").distinct()


def may_link(left: BitMaps, a: np.ndarray, right: BitMaps, b: np.ndarray,
             size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets ``a`` of ``left`` and ``b`` of ``right`` can be similar enough, by their sizes and bit maps."""
    differ = np.zeros(len(a), np.int64)
    length = np.minimum(left.lengths[a], right.lengths[b])
    for words in np.unique(length).tolist():
        pairs = np.flatnonzero(length == words)
        for own in np.array_split(pairs, 1 + len(pairs) * words // 1_000_000):
            differ[own] = np.bitwise_count(left.folded(a[own], words) ^ right.folded(b[own], words)).sum(axis=1, dtype=np.int64)
    total = size_a + size_b
    return (total - differ) * (100 + percent) >= 2 * percent * total


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and bit maps allow a link."""
    def check(batches):
        for batch in batches:
            row = np.arange(batch.num_rows)
            keep = may_link(BitMaps.from_arrow(batch["bits_a"]), row, BitMaps.from_arrow(batch["bits_b"]), row,
                            batch["size_a"].to_numpy(), batch["size_b"].to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda x: sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent).mapInArrow(check, "a long, b long")


def full_sets(nodes: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """``node, shingles`` for the given ``node, doc_id``: 40 bits of each shingle's hash.

    Executors get a bit map of the documents asked for, of fixed size. If many
    are, it lets others pass too, which the join at the end removes.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << MAP_BITS))
    marks = np.zeros(1 << (MAP_BITS - 6), np.int64)
    words = nodes.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    for row in words.collect():
        marks[row.word] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def collect(batches):
        for batch in W.chunks(batches):
            bit = batch["bit"].to_numpy()
            batch = batch.filter(pa.array(shared.value[bit >> 6] >> (bit & 63) & 1 == 1))
            if not batch.num_rows:
                continue
            sets = shingle_sets(batch, n)
            data = sets.shingles.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "node": pa.array(sets.names()), "shingles": pa.array(
                    [data[5 * a:5 * (a + size)] for a, size in zip(sets.starts.tolist(), sets.sizes.tolist())], pa.binary())})

    found = docs.select("doc_id", "text", bit.alias("bit")).where("doc_id is not null").mapInArrow(
        collect, "doc_id long, node long, shingles binary")
    return found.join(nodes, ["node", "doc_id"]).select("node", "shingles")


def linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Of the given pairs of sets, those that are similar enough, compared in full."""
    def unpack(data: bytes) -> np.ndarray:
        wide = np.zeros((len(data) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
        return wide.view(np.uint64).ravel()

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = unpack(left.as_buffer()), unpack(right.as_buffer())
                both = np.sort(np.concatenate([left, right]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(sets, "node").select("node", "doc_id")
    full = stored(full_sets(stored(nodes, "compared-nodes"), docs, n), "compared-sets")
    return stored(pairs.join(full.toDF("a", "left"), "a").join(full.toDF("b", "right"), "b").select(
        "a", "b", "left", "right").mapInArrow(compare, "a long, b long"), "links")


def similar_documents(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """A row per document: ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` reachable by links."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(describe_sets(docs, n), "shingle-sets")
    sets = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("bits").alias("bits")), "distinct-sets")
    sizes = {r.n_shingles: r["count"] for r in sets.groupBy("n_shingles").count().collect()}  # a row per size
    if not sizes:
        return described.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    order, scanned = frequent_shingles(docs, n)
    boundary = choose_boundary(sizes, scanned, percent)
    total = sum(count * int(count_entries(np.array(size), boundary, percent)) for size, count in sizes.items())
    lists = stored(list_sets(docs.where("doc_id is not null"), n, percent, order, boundary, 1 + total // BUCKET_ENTRIES), "shingle-lists")

    links = linked(stored(possible(leader_pairs(lists), sets, percent), "leader-pairs"), docs, sets, n, percent)
    labels = components(links)
    rest = stored(cross_pairs(lists, labels, sets, percent), "cross-pairs")
    if not rest.isEmpty():
        labels = components(links.unionAll(linked(rest, docs, sets, n, percent)))

    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    labelled = described.drop("bits").join(labels, "node", "left").select("doc_id", "n_shingles", own.alias("label"))
    least = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest ``doc_id`` stays."""
    copies = similar_documents(docs, n, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
