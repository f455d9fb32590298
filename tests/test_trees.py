"""Pruning of a small tree, against a sequence worked out by hand and a search of all subtrees."""

import itertools
import random

import pytest

from clickspark.operators.trees import Node, prune, pruning_sequence


def subtrees(node):
    """(splits, classes by leaf) of every subtree with the same root, for either class at each of its leaves."""
    leaves = [leaf.leaf for leaf in node.leaves()]
    yield from ((0, dict.fromkeys(leaves, c)) for c in (0, 1))
    if node.children:
        for left, right in itertools.product(*map(list, map(subtrees, node.children))):
            yield left[0] + right[0] + 1, left[1] | right[1]


def grown(rng, depth, number):
    if not depth or rng.random() < 0.2:
        return Node(0.0, next(number))
    return Node(0.0, None, 1.0, (grown(rng, depth - 1, number), grown(rng, depth - 1, number)))


def test_sequence_worked_out_by_hand():
    # Root 60:20. Its left part holds 50:4, in leaves of 40:0 and 10:4; the right one 10:16.
    tree = Node(0.0, None, 1.0, (Node(0.0, None, 1.0, (Node(0.0, 0), Node(0.0, 1))), Node(1.0, 2)))
    counts = {0: (40, 0), 1: (10, 4), 2: (10, 16)}
    steps = pruning_sequence(tree, counts, 3.0, 0.001)
    # Costs: root alone 60 (all missed 20 x 3, or 60 alarms); one split 12 + 10; two splits 0 + 10 + 10.
    assert [(s.splits, s.cost) for _, s in steps] == [(2, 20.0), (1, 22.0), (0, 60.0)]
    assert [c for c, _ in steps] == pytest.approx([0.001, 2 / 60, 38 / 60])
    assert steps[1][1].classes == {0: 0, 1: 0, 2: 1}


def test_pruned_tree_is_the_best_of_all_subtrees():
    rng = random.Random(3)
    for _ in range(60):
        tree = grown(rng, 3, itertools.count())
        counts = {leaf.leaf: (rng.randrange(20), rng.randrange(6)) for leaf in tree.leaves()}
        for penalty in (0.0, 1.0, 2.5, 7.0, 100.0):
            best = min((sum(n if classes[leaf] else 4 * s for leaf, (n, s) in counts.items()) + penalty * splits, splits)
                       for splits, classes in subtrees(tree))
            found = prune(tree, counts, 4.0, penalty)
            assert (pytest.approx(found.cost + penalty * found.splits), found.splits) == best
        steps = pruning_sequence(tree, counts, 4.0, 0.001)
        assert steps[-1][1].splits == 0
        if steps[-1][1].cost:
            for (_, large), (complexity, small) in zip(steps, steps[1:]):
                assert complexity * steps[-1][1].cost == pytest.approx((small.cost - large.cost) / (large.splits - small.splits))
            assert [c for c, _ in steps] == sorted(c for c, _ in steps)
