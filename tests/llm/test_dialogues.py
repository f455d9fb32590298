"""Subtree sums and the prefix tree of conversations, against plain recursion. All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

from clickspark.llm import dialogues
from clickspark.llm.dialogues import prefix_tree
from clickspark.llm.tree_sums import subtree_sums


def forest(rng):
    """Parent and depth of each node: a long chain, a star, a spine with a leaf at each joint, and random trees."""
    rows = [(0, None, 0)] + [(i, i - 1, i) for i in range(1, 70)]
    rows += [(1000, None, 5)] + [(1000 + i, 1000, 6) for i in range(1, 300)]
    rows += [(2000, None, 0)] + [(2000 + i, 2000 + i - 1 - (i % 2 == 0), (i + 1) // 2) for i in range(1, 80)]
    for start in (3000, 4000):
        depths = {start: 0}
        rows.append((start, None, 0))
        for i in range(start + 1, start + 400):
            parent = rng.choice(sorted(depths)[-rng.choice([2, 400]):])
            depths[i] = depths[parent] + 1
            rows.append((i, parent, depths[i]))
    return rows + [(5000, None, 0)]


def test_subtree_sums_equal_plain_sums(spark):
    rng = random.Random(1)
    rows = [(*row, rng.randrange(-5, 100), 1) for row in forest(rng)]
    sums = {node: [a, b] for node, _, _, a, b in rows}
    for node, parent, *_ in sorted(rows, reverse=True):  # children have higher numbers than their parents
        if parent is not None:
            sums[parent] = [x + y for x, y in zip(sums[parent], sums[node])]
    tree = spark.createDataFrame(rows, "node long, parent long, depth long, own_0 long, size long")
    found = subtree_sums(tree, ["own_0", "size"]).collect()
    assert len(found) == len(rows) and {r.node: [r.own_0, r["size"]] for r in found} == sums
    assert subtree_sums(tree.where("node < 0"), ["size"]).count() == 0


def by_hand(turns, idle=()):
    def order(turn):
        number, role, text = turn
        return number is not None, number or 0, role or "", text or ""

    talks = defaultdict(list, {i: [] for i in idle})
    for conv_id, *turn in turns:
        if conv_id is not None:
            talks[conv_id].append(turn)
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id in sorted(talks):
        path = tuple((role or "", text or "") for _, role, text in sorted(talks[conv_id], key=order))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
            if d:
                children[path[:d - 1]].add(path[:d])
        ends[path].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def found_rows(tree):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


def test_prefix_tree_equals_plain_recursion(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "SECTION", 4)  # also combines the sections of long conversations
    monkeypatch.setattr(dialogues, "ID_BLOCK", 16)
    rng = random.Random(2)
    texts = ["hello there", "a b  c\td", "", None, "é\x85x y"]
    turns = []
    for conv_id in range(120):
        roles = [None, "user"] if conv_id % 5 == 0 else ["user"]
        turns += [(conv_id * 3, t, rng.choice(roles), rng.choice(texts[:1 + t % 5])) for t in range(rng.choice([1, 2, 3, 6, 13]))]
    turns += [(conv_id * 3 + 1, t, "user", texts[t % 2]) for conv_id in range(60) for t in range(9)]
    turns += [(2, None, "user", "first"), (2, 0, "user", "next"), (2, 0, "user", "next"), (None, 0, "user", "nobody's")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS depth", "2 AS node")
    idle = [5, 900, 900, 3]
    assert found_rows(prefix_tree(frame, spark.createDataFrame([(i,) for i in idle], "conv_id long"))) == by_hand(turns, idle)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
