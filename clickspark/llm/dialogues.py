"""Prefix tree of conversations: which turns many conversations share from their start.

Conversations that begin alike share the tokens of their common turns, in
training as in a server's cache. Each distinct sequence of first turns is a node
of a tree; its parent is the sequence without the last turn, and the root is the
empty one. Sums over all continuations of a node come from
:mod:`clickspark.llm.tree_sums`.

A node is known by a 128-bit hash of its turns and their places, which grows
from turn to turn by an exclusive or. Long conversations are cut into sections
whose hashes are combined afterwards, so that no task needs a whole one.

Turns are ordered by ``turn`` (null first), then by role and a hash of the text.
A null role or text counts as empty. Repeated rows are turns of their own. Rows
without a ``conv_id`` are left out. No conversation at all gives no rows, not
even a root. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.storage import stored
from clickspark.llm.tree_sums import subtree_sums
from clickspark.operators.relational import dense_row_index

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation that are hashed in one go.
SECTION = 1000
#: Ids are joined in blocks of this range before a node's digest is taken.
ID_BLOCK = 1024
_NOTHING = hashlib.sha256(b"").hexdigest()


def _hashes(*columns: Column) -> list[Column]:
    return [F.xxhash64(*columns).alias("h1"), F.xxhash64(F.lit(1), *columns).alias("h2")]


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(F.coalesce(b, F.lit(0).cast("long")))


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, last``: the node that each turn leads to, and the one before."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    slim = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"], role.alias("role"), *_hashes(text),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = dense_row_index(slim, ["conv_id", "turn", "role", "h1", "h2"], "row")
    ends = rows.groupBy("conv_id").agg(F.min("row").alias("first"), F.max("row").alias("final"))
    rows = rows.join(ends, "conv_id").withColumn("depth", F.col("row") - F.col("first") + 1)
    rows = rows.select("conv_id", "depth", "words", (F.col("row") == F.col("final")).alias("last"),
                       F.expr(f"(depth - 1) div {SECTION}").alias("section"),
                       (F.col("final") - F.col("first") >= SECTION).alias("long"),
                       *_hashes(F.col("depth"), F.col("role"), F.col("h1"), F.col("h2")))
    inside = Window.partitionBy("conv_id", "section").orderBy("depth")
    rows = rows.select("*", F.bit_xor("h1").over(inside).alias("p1"), F.bit_xor("h2").over(inside).alias("p2"))
    before = Window.partitionBy("conv_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = rows.where("long").groupBy("conv_id", "section").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2"))
    sections = sections.select("conv_id", "section", F.bit_xor("s1").over(before).alias("s1"), F.bit_xor("s2").over(before).alias("s2"))
    p1, p2 = (_xor(F.col(f"p{i}"), F.col(f"s{i}")) for i in (1, 2))
    return rows.join(sections, ["conv_id", "section"], "left").select(
        "conv_id", "depth", F.struct(p1.alias("a"), p2.alias("b")).alias("node"),
        F.struct(_xor(p1, F.col("h1")).alias("a"), _xor(p2, F.col("h2")).alias("b")).alias("parent"), "words", "last")


def digests_of_ids(members: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of each node's conversation ids, ascending and comma-joined."""
    blocks = members.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            rows = zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            for key, group in groupby(rows, lambda row: (row[0]["a"], row[0]["b"])):
                if key != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(next(group)[1].encode())
                for _, ids in group:
                    digest.update(b"," + ids.encode())
            yield table(done)
        if node is not None:
            yield table([(node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        nodes = pa.array([{"a": a, "b": b} for (a, b), _ in rows], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.RecordBatch.from_arrays([nodes, pa.array([text for _, text in rows], pa.string())], ["node", "digest"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        digest, "node struct<a: long, b: long>, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones by ``conv_id``, which have no turns
    and end at the root. For each node:

    * ``conv_id``: the smallest conversation that begins with it; ``depth``: its number of turns;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``: conversations that begin with it; ``n_children``: nodes right below it;
    * ``n_leaves``: nodes without children from it down;
    * ``saved_tokens``: words that need not be read again from it down: those of
      each node's last turn, for all its conversations but one;
    * ``ends_sha256``: digest of the ids of the conversations that end there.
    """
    paths = stored(turn_paths(turns), "turn-paths")
    known = paths.select("conv_id").where("depth = 1")
    if conversations is not None:
        known = known.unionAll(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")).distinct()
    nothing = F.struct(*(F.lit(0).cast("long").alias(c) for c in "ab"))
    has_turns = paths.where("depth = 1").select("conv_id", F.lit(False).alias("empty"))
    roots = known.join(has_turns, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("node"), F.lit(None).cast(paths.schema["parent"].dataType).alias("parent"),
        F.lit(0).cast("long").alias("words"), F.coalesce("empty", F.lit(True)).alias("last"))
    paths = paths.unionByName(roots)
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words")), "tree-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree-nodes")
    sums = subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(parents, "parent", "left")
            .join(digests_of_ids(paths.where("last")), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("digest", F.lit(_NOTHING)).alias("ends_sha256")))
