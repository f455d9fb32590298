"""The Jaccard join, against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from clickspark.llm import similar
from clickspark.llm.similar import choose_boundary, one_of_each, similar_documents


def shingles(text, n=5):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def by_hand(docs):
    sets = {doc: shingles(text) for doc, text in docs}
    component = {doc: doc for doc in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "Ab", "aB"]
    docs = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "one two three four five six", "x " * 30_000]
    for _ in range(40):
        text = rng.choices(words, k=rng.choice([3, 8, 12, 30, 60, 200]))
        docs.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 3, 8])):  # chains of copies, each a little further from the first
            text = text[:]
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            docs.append(rng.choice([" ", "\n"]).join(text[rng.randint(0, 1):]))
    passage = " ".join(rng.choices(words, k=60))
    docs += [f"{passage} {' '.join(rng.choices(words, k=rng.randint(5, 40)))}" for _ in range(40)]
    ids = rng.sample(range(-50, 2000), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("seed,boundary", [(1, None), (2, 0), (3, 100)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, boundary):
    if boundary is not None:
        monkeypatch.setattr(similar, "choose_boundary", lambda *_: boundary)
    docs = made_up(seed)
    table = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, node string")
    expected = by_hand(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()} == expected
    if seed == 1:
        kept = one_of_each(table)
        assert kept.columns == table.columns
        assert {r.doc_id for r in kept.collect()} == {group for _, group in expected.values()}


def test_long_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar, "choose_boundary", lambda *_: 0)
    monkeypatch.setattr(similar, "LONG_LIST", 4)
    monkeypatch.setattr(similar, "TASK_ROWS", 60)
    docs = made_up(4)
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_hand(docs)


@pytest.mark.parametrize("strangers", [3, 900])
def test_no_task_gets_a_whole_long_list(spark, monkeypatch, strangers):
    monkeypatch.setattr(similar, "TASK_ROWS", 100)
    label = {node: node if node < strangers else -1 for node in range(1000)}
    lists = spark.createDataFrame([(0, 5, *pair) for pair in label.items()], "bucket long, key long, node long, label long")
    tasks = {}
    for row in similar.spread_long_lists(lists).collect():
        tasks.setdefault(row.task, set()).add(row.node)
    assert max(map(len, tasks.values())) < 300
    met = np.zeros((1000, 1000), bool)
    for nodes in tasks.values():
        met[np.ix_(list(nodes), list(nodes))] = True
    assert met[:strangers].all()


def test_near_copies_without_an_id_have_no_links(spark):
    text = [f"w{i}" for i in range(60)]
    docs = [(None, " ".join(text)), (None, " ".join(text[1:])), (7, "some other text of more than five words")]
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found if r.doc_id is None) == [(None, 55, None), (None, 56, None)]
    assert [tuple(r) for r in found if r.doc_id is not None] == [(7, 4, 7)]


def test_boundary_follows_cost():
    sizes = {8: 1000, 300: 1000}
    assert choose_boundary(sizes, 0.1) == 0
    assert choose_boundary(sizes, 10) == 11
    assert choose_boundary(sizes, 50) == 401


def test_pairs_apart_equal_all_pairs_of_different_labels(monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_PAIRS", 50)
    rng = np.random.default_rng(5)
    lists = np.unique(np.sort(rng.integers(0, 12, 150)), return_inverse=True)[1]
    size = rng.integers(1, 30, 150)
    size = size[np.lexsort((size, lists))]
    label = rng.choice([7, 7, 7, 7, -3, 4, 9], 150)
    found = [tuple(sorted(pair)) for a, b in similar.apart(lists, label, size, 75) for pair in zip(a.tolist(), b.tolist())]
    assert sorted(found) == [(a, b) for a in range(150) for b in range(a + 1, 150) if lists[a] == lists[b]
                             and label[a] != label[b] and min(size[a], size[b]) * 100 >= max(size[a], size[b]) * 75]


@pytest.mark.parametrize("boundary", [0, 11, 400])
def test_entries_of_many_sets_are_not_made_at_once(monkeypatch, boundary):
    monkeypatch.setattr(similar, "LISTED_TOGETHER", 5000)
    sizes = np.random.default_rng(2).integers(0, 90, 300)
    sets = similar.Sets(np.arange(sizes.sum()).astype(np.uint64), sizes, np.cumsum(sizes) - sizes)
    parts = similar.listed_together(sizes, np.arange(300), boundary, 75)
    made = [similar.entries(sets.only(part), boundary, 75) for part in parts]
    assert max(len(keys) for keys, _ in made) < 5400
    text = np.concatenate([part[text] for part, (_, text) in zip(parts, made)])
    keys, whole = similar.entries(sets, boundary, 75)
    assert sorted(zip(np.concatenate([k for k, _ in made]).tolist(), text.tolist())) == sorted(zip(keys.tolist(), whole.tolist()))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bit_maps_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    sizes = [1, 2, 40, 500, 700, 3000]
    pairs = []
    for size in sizes:
        for share in (0.5, 0.74, 0.75, 0.8, 1):
            both = int(np.ceil(size * share))
            pool = rng.integers(0, 1 << 63, 2 * size, np.int64).astype(np.uint64)
            pairs.append((pool[:size], np.concatenate([pool[:both], pool[size:2 * size - both]])[:max(both, int(size * 0.9))]))

    def maps(side):
        sets = [pair[side] for pair in pairs]
        counts = np.array([len(x) for x in sets])
        return similar.BitMaps.of_sets(similar.Sets(np.concatenate(sets), counts, np.cumsum(counts) - counts)), counts

    (left, size_a), (right, size_b) = maps(0), maps(1)
    right = similar.BitMaps.from_arrow(right.to_arrow())
    row = np.arange(len(pairs))
    allowed = similar.may_link(left, row, right, row, size_a, size_b, 75)
    common = np.array([len(np.intersect1d(a, b)) for a, b in pairs])
    assert allowed[100 * common >= 75 * (size_a + size_b - common)].all()
    assert not allowed[(size_a >= 40) & (common < 0.6 * size_a)].any()
