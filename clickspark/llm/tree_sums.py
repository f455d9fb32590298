"""Sums over every subtree of a tree of any size and shape, by parallel tree contraction.

Each round takes away two kinds of nodes at once:

* **rake**: a leaf's sum is complete, so it is added to its parent's;
* **compress**: a node with a single child is cut out of its chain, and its own
  value travels on with the child. Of two neighbours in a chain only one may go,
  which a bit of the depth decides at first, and a hash later on.

A tree of n nodes is gone after about log n rounds, whether it is flat, bushy or
one long chain. Then the rounds are undone in reverse: the sum of a node that
was cut out is its child's sum plus what the two had gathered by then. Each
round is a grouping by parent, which combines rows before the shuffle, and joins
on unique keys, so a node with very many children needs no task of its own. What
a round leaves is written to the shared folder and shrinks from round to round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.storage import stored


def _coin(node: Column, depth: Column, turn: int, depth_bits: int) -> Column:
    bits = F.shiftright(depth, turn) if turn < depth_bits else F.xxhash64(F.lit(turn), node)
    return bits.bitwiseAND(F.lit(1).cast("long")) == 1


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all below it.

    ``tree`` has a row for each node: ``node`` (a unique key of any type),
    ``parent`` (null for a root; there may be several), ``depth`` (long, one
    more than the parent's) and the columns ``values`` (long, not null). Other
    columns are left out. An empty tree gives no rows.
    """
    own, extra = [f"own_{i}" for i in range(len(values))], [f"extra_{i}" for i in range(len(values))]
    zero = F.lit(0).cast("long")
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    live = stored(tree.join(children, "node", "left").select(
        "node", "parent", "depth", F.coalesce("children", zero).alias("children"),
        *(F.col(v).alias(o) for v, o in zip(values, own)), *(zero.alias(e) for e in extra)), "tree")
    depth_bits = (live.agg(F.max("depth")).first()[0] or 0).bit_length()
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        # May go if its only child stays. Roots always stay.
        loose = (F.col("children") == 1) & F.col("parent").isNotNull() & _coin(F.col("node"), F.col("depth"), len(rounds), depth_bits)
        leaf = F.col("children") == 0
        below = live.groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("leaves"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(o) + F.col(e))), zero).alias(f"raked_{o}") for o, e in zip(own, extra)),
            # Read only where there is a single child.
            F.first(F.struct("node", *extra, (leaf | loose).alias("goes"))).alias("child"))
        marked = live.join(below, "node", "left").withColumn(
            "fate", F.when(leaf, "raked").when(loose & ~F.col("child.goes"), "cut").otherwise("stays"))
        marked = stored(marked, "tree-round")
        rounds.append(marked)
        cut = marked.where("fate = 'cut'").select(
            F.col("child.node").alias("node"), F.col("parent").alias("above"),
            *((F.col(o) + F.col(e)).alias(f"cut_{e}") for o, e in zip(own, extra)))
        live = stored(marked.where("fate = 'stays'").join(cut, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "depth", (F.col("children") - F.col("leaves")).alias("children"),
            *((F.col(o) + F.col(f"raked_{o}")).alias(o) for o in own),
            *((F.col(e) + F.coalesce(f"cut_{e}", zero)).alias(e) for e in extra)), "tree")
    # The sums of the nodes that a round began with, from those that the next one began with.
    names = [f"sum_{v}" for v in values]
    sums = live.select(F.col("node").alias("known"), *(F.col(o).alias(n) for o, n in zip(own, names)))
    for marked in reversed(rounds):
        cut = F.col("fate") == "cut"
        found = marked.join(sums, F.when(cut, F.col("child.node")).when(F.col("fate") == "stays", F.col("node")) == F.col("known"), "left")
        sums = stored(found.select(F.col("node").alias("known"), *(
            F.when(F.col("fate") == "raked", F.col(o)).when(cut, F.col(o) + F.col(f"child.{e}") + F.col(n)).otherwise(F.col(n)).alias(n)
            for o, e, n in zip(own, extra, names))), "tree-sums")
    return sums.select(F.col("known").alias("node"), *(F.col(n).alias(v) for n, v in zip(names, values)))
