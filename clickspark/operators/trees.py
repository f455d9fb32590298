"""Fitted classification trees cut back afterwards, from the rows counted in each leaf.

A tree has few nodes, however many rows it was fitted on. One pass over the rows
counts them by leaf and class. The Spark driver then works out from those counts
what every smaller version of the tree would predict and cost, without reading
the rows again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clickspark.operators.growing import Tree

#: Counts of rows without and with the label, by leaf.
LeafCounts = dict[int, tuple[int, int]]


@dataclass
class Node:
    """A node of a fitted tree: the class it predicts and, for a split, its information gain and children.

    Leaves are numbered in the order in which the fitted model numbers them.
    """

    prediction: float
    leaf: int | None = None
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def leaves(self) -> Iterator["Node"]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


def tree_nodes(model: PipelineModel) -> Node:
    """The nodes of the tree at the end of a fitted pipeline."""
    number = iter(range(1 << 62))

    def walk(node) -> Node:
        if node.getClass().getSimpleName() != "InternalNode":
            return Node(float(node.prediction()), next(number))
        return Node(float(node.prediction()), None, float(node.gain()), (walk(node.leftChild()), walk(node.rightChild())))

    return walk(model.stages[-1]._java_obj.rootNode())


def grown_nodes(tree: Tree, miss_cost: float) -> Node:
    """The nodes of a grown tree, which predict a click where misses would cost more than false alarms."""
    def walk(i: int) -> Node:
        none, some = tree.rows[i]
        prediction, child = float(some * miss_cost > none), int(tree.child[i])
        return Node(prediction, i) if child == i else Node(prediction, None, float(tree.gain[i]), (walk(child), walk(child + 1)))

    return walk(0)


def leaf_rows(tree: Tree) -> LeafCounts:
    """The rows of each class that the tree was grown on, by leaf."""
    return {i: tuple(map(int, tree.rows[i])) for i, child in enumerate(tree.child) if child == i}


def cut_back(node: Node, least_gain: float, settled: float | None = None) -> dict[int, float]:
    """Prediction for the rows of each leaf by the tree grown with ``least_gain`` as the least gain of a split.

    A node stays unsplit when its best split gains less, and the least gain
    never changes which split is best. So that tree is this one, grown with a
    smaller least gain, cut back at every node whose gain is below the larger.
    """
    if settled is None and (not node.children or node.gain < least_gain):
        settled = node.prediction
    if not node.children:
        return {node.leaf: settled}
    return {leaf: p for child in node.children for leaf, p in cut_back(child, least_gain, settled).items()}


@dataclass
class Pruned:
    """A tree pruned at some complexity: its splits, its cost, and the class that each leaf's rows get."""

    splits: int
    cost: float
    classes: dict[int, int]


def prune(node: Node, counts: LeafCounts, miss_cost: float, penalty: float) -> Pruned:
    """The smallest subtree with the lowest cost + ``penalty`` x splits.

    A false alarm costs 1, a missed row of class 1 ``miss_cost``; each leaf
    takes the class that is cheaper for the counted rows.
    """
    leaves = [leaf.leaf for leaf in node.leaves()]
    none, some = (sum(counts.get(leaf, (0, 0))[c] for leaf in leaves) for c in (0, 1))
    alone = Pruned(0, min(none, some * miss_cost), dict.fromkeys(leaves, int(some * miss_cost > none)))
    if not node.children:
        return alone
    left, right = (prune(child, counts, miss_cost, penalty) for child in node.children)
    splits, cost = left.splits + right.splits + 1, left.cost + right.cost
    # Rounding must not decide a tie against the smaller tree.
    worth = alone.cost > cost + penalty * splits + 1e-9 * (1 + alone.cost)
    return Pruned(splits, cost, left.classes | right.classes) if worth else alone


def pruning_sequence(node: Node, counts: LeafCounts, miss_cost: float, least: float) -> list[tuple[float, Pruned]]:
    """The subtrees kept for every complexity from ``least`` up, largest first, each with the least complexity that keeps it.

    Complexity is what a split must save, as a share of the cost of the root alone.
    """
    root = prune(node, counts, miss_cost, math.inf).cost
    found = [(least, prune(node, counts, miss_cost, least * root))]
    while found[-1][1].splits:
        now = found[-1][1]
        # The weakest link: the subtree whose splits save least. Between two known
        # subtrees the lines cost + complexity x splits cross where it gives way.
        smaller = prune(node, counts, miss_cost, math.inf)
        while True:
            complexity = (smaller.cost - now.cost) / (now.splits - smaller.splits)
            between = prune(node, counts, miss_cost, complexity)
            if between.splits == smaller.splits:
                break
            smaller = between
        found.append((complexity / root, smaller))
    return found


def held_out_cost(classes: dict[int, int], counts: LeafCounts, miss_cost: float) -> float:
    """Cost of the given classes on other rows."""
    return sum(none if classes[leaf] else some * miss_cost for leaf, (none, some) in counts.items())


def pruning_table(spark: SparkSession, grown: Tree, parts: Sequence[tuple[Tree, LeafCounts]], miss_cost: float,
                  least: float) -> DataFrame:
    """(splits, complexity, relative_cost, cv_cost, selected) for each subtree of ``grown``.

    ``parts`` are the trees of a cross-validation, each grown without one part
    of the rows, with the counts of that part by leaf. Each part is scored by
    the tree that was grown and pruned without it. Costs are relative to the root alone.
    """
    tree, counts = grown_nodes(grown, miss_cost), leaf_rows(grown)
    steps = pruning_sequence(tree, counts, miss_cost, least)
    root_cost = prune(tree, counts, miss_cost, math.inf).cost
    # A subtree stands for all complexities up to the next one's; their geometric mean is tested.
    ends = [complexity for complexity, _ in steps[1:]] + [math.inf]
    tested = [math.sqrt(low * high) for (low, _), high in zip(steps, ends)]

    def unseen(part: Tree, rest: LeafCounts) -> list[float]:
        nodes, own = grown_nodes(part, miss_cost), leaf_rows(part)
        top = prune(nodes, own, miss_cost, math.inf).cost
        return [held_out_cost(prune(nodes, own, miss_cost, c * top if top else math.inf).classes, rest, miss_cost) for c in tested]

    costs = [sum(each) for each in zip(*[unseen(part, rest) for part, rest in parts])]

    def relative(cost: float) -> float:
        return cost / root_cost if root_cost else 1.0

    best = min(range(len(steps)), key=lambda i: (costs[i], steps[i][1].splits))
    return spark.createDataFrame(
        [(step.splits, float(complexity), relative(step.cost), relative(cost), i == best)
         for i, ((complexity, step), cost) in enumerate(zip(steps, costs))],
        "splits int, complexity double, relative_cost double, cv_cost double, selected boolean")
