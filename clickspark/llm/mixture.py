"""Mix the texts of several sources in target proportions.

The words of each source are packed into blocks of fixed length, without gaps
between documents. The mix is a row of output shards with a fixed number of
slots. Each shard draws how many of its slots each source fills; the source's
slots then run through pseudorandom permutations of its blocks, one after
another, so no block comes a second time before all have come once. Joining
slots and blocks by block number gives the words taken from each document.

Draws depend on the seed and the shard alone, and the order of documents on
their ids: reruns agree, whatever the cluster. The draws of all shards add up
to the source's target exactly, to within half a block.

A null text has no words, and a null source is a source of its own, listed
last. ``doc_id`` tells documents apart. An empty table, or one without words,
gives an empty mix.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 14
#: A text is taken this often at most.
MOST_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of one source that are put in order together.
RUN_ROWS = 10_000


@dataclass(frozen=True)
class Source:
    """A source's words, its share of the mix in words, its number of blocks and of slots to fill."""

    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def share_out(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weight; what lies above ``most`` times a size goes to the others."""
    targets = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_counts(slots: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of ``shard`` each source fills, and how many it fills in the shards before.

    Walks down a tree that halves the range of shards. Each source's part of a
    half is a binomial draw; then single slots change sides at random until the
    half is full. So every shard can be drawn by itself, and the shards together
    use up ``slots`` exactly.
    """
    inside, before = np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    first, last = 0, shards
    while last - first > 1:
        middle = (first + last) // 2
        take = int(inside.sum()) * (middle - first) // (last - first)
        rng = np.random.default_rng([seed, first, last])
        left = rng.binomial(inside, take / max(1, int(inside.sum())))
        while surplus := int(left.sum()) - take:
            pool = left if surplus > 0 else inside - left
            moved = np.minimum(rng.multinomial(abs(surplus), pool / pool.sum()), pool)
            left = left - moved if surplus > 0 else left + moved
        if shard < middle:
            inside, last = left, middle
        else:
            before, inside, first = before + left, inside - left, middle
    return inside, before


def permute(index: np.ndarray, size: int, key: str) -> np.ndarray:
    """Pseudorandom permutation of ``range(size)``: a Feistel network, repeated until its value is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.frombuffer(hashlib.blake2b(key.encode(), digest_size=32).digest(), np.uint64)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for k in keys:
            value = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
            value *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (value >> np.uint64(32) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def plan_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS) -> list[Source]:
    """Sources by code point, null last, with their share. ``weights`` repeat along the list."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = share_out([r.size for r in rows], [weights[i % len(weights)] for i in range(len(rows))])
    sources = []
    for row, target in zip(rows, targets):
        blocks = -(-row.size // block_words)
        sources.append(Source(row.source, row.size, target, blocks, round(blocks * target / row.size) if row.size else 0))
    return sources


def place_documents(sized: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source that come before the document.

    Documents are spread over runs of bounded length by a hash of their id, so
    a source with most of the rows is added up by many tasks.
    """
    runs = max(1, sized.count() // RUN_ROWS)
    sized = sized.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    totals = sized.groupBy("source", "run").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(Window.partitionBy("source").orderBy("run")) - F.col("words")).drop("words")
    inside = F.sum("size").over(Window.partitionBy("source", "run").orderBy("doc_id")) - F.col("size")
    joined = sized.withColumn("inside", inside).alias("d").join(
        totals.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.run") == F.col("t.run")))
    return joined.select("d.doc_id", "d.source", "d.size", (F.col("inside") + F.col("before")).alias("start"))


def fill_slots(sized: DataFrame, sources: list[Source], seed: int) -> DataFrame:
    """Which block fills each slot: ``shard, source_no, block, round``."""
    slots = [s.slots for s in sources]
    shards = max(1, -(-sum(slots) // SHARD_SLOTS))

    def draw(batches):
        for batch in batches:
            for shard in batch["id"]:
                counts, before = draw_counts(slots, shards, int(shard), seed)
                for number in np.flatnonzero(counts):
                    slot = np.arange(before[number], before[number] + counts[number])
                    size = sources[number].blocks
                    turn = slot // size
                    block = np.empty_like(slot)
                    for t in np.unique(turn):
                        own = turn == t
                        block[own] = permute(slot[own] % size, size, f"{seed}:{sources[number].name}:{t}")
                    yield pd.DataFrame({"shard": shard, "source_no": number, "block": block, "round": turn})

    return sized.sparkSession.range(shards if sum(slots) else 0, numPartitions=min(shards, 1000)).mapInPandas(
        draw, "shard long, source_no int, block long, round int")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS,
        seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and shares, and the pieces of them that the mix takes.

    The first table has ``doc_id, size, source_size, target``, a row for every
    document. The second has ``doc_id, shard, round, first, end``: words
    ``first`` to ``end`` (exclusive) of the document, once per time taken.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = plan_sources(sized, weights, block_words)
    spark = docs.sparkSession
    table = spark.createDataFrame(pa.table({
        "source_no": pa.array(range(len(sources)), pa.int32()), "name": pa.array([s.name for s in sources], pa.string()),
        "source_size": pa.array([s.size for s in sources], pa.int64()),
        "target": pa.array([s.target for s in sources], pa.float64())}))
    known = F.broadcast(table)
    shares = sized.join(known, sized["source"].eqNullSafe(known["name"])).select("doc_id", "size", "source_size", "target")
    placed = place_documents(sized.where("size > 0")).join(known, F.col("source").eqNullSafe(F.col("name")))
    pieces = placed.select(
        "doc_id", "source_no", "size", "start",
        F.explode(F.sequence(F.floor(F.col("start") / block_words),
                             F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    # Both sides grow with the documents: neither may be broadcast.
    taken = fill_slots(sized, sources, seed).hint("merge").join(pieces, ["source_no", "block"]).select(
        "doc_id", "shard", "round",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).alias("first"),
        F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("start")).alias("end"))
    return shares, taken


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS,
                    seed: int = 17) -> DataFrame:
    """The documents as the mix takes them, in the columns of ``docs``.

    A text holds the words that were taken, as often as they were: first all
    pieces of the first round in their order, then, on a new line, those of the
    next. Neighbouring pieces stay joined as they were written. Documents of
    which nothing is taken are left out; ``n_chars`` is counted anew if present.
    """
    _, taken = mix(docs, weights, block_words, seed)
    added = max(docs.columns, key=len) + "_"  # longer than any column's name, so none has it
    parts = taken.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("round", "first", "end"))).alias(added))
    joined = docs.join(parts, docs["doc_id"] == parts["doc_id"]).drop(parts["doc_id"])

    def rebuild(batches):
        word = re.compile(WORD)
        for batch in batches:
            texts = []
            for text, parts in zip(batch["text"].to_pylist(), batch[added].to_pylist()):
                spans = [m.span() for m in word.finditer(text)]
                runs: list[list[int]] = []
                for part in parts:
                    if runs and runs[-1][0] == part["round"] and runs[-1][2] == part["first"]:
                        runs[-1][2] = part["end"]
                    else:
                        runs.append([part["round"], part["first"], part["end"]])
                texts.append("\n".join(text[spans[first][0]:spans[end - 1][1]] for _, first, end in runs))
            columns = {name: batch[name] for name in docs_columns}
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    docs_columns = docs.columns
    out = joined.mapInArrow(rebuild, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
