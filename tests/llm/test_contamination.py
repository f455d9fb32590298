"""Benchmark passages in documents, against a plain scan of every window."""

import random
import re

import pytest

from clickspark.llm.contamination import contamination, cut_passages

DOCS = "doc_id long, text string, n_chars long, item_id string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window=10):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[i:i + window]), set()).add(str(item))
    out = {}
    for doc, text, *_ in docs:
        found, hit, held = words(text), set(), set()
        for i in range(len(found)):
            for n in {len(w) for w in windows}:
                if tuple(found[i:i + n]) in windows and i + n <= len(found):
                    hit |= set(range(i, i + n))
                    held |= windows[tuple(found[i:i + n])]
        out[doc] = (len(found), len(hit), sorted(held))
    return out


def made_up(seed, short_items):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "C", "d", "été", "f1", "longerword-x", "Ünd"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary[:rng.randint(2, 8)]) for _ in range(n))
    items = [(i, text(rng.randint(10, 25))) for i in range(12)] + [(50, None), (51, ""), (52, " ... ")]
    if short_items:
        items += [(60, text(3)), (61, "f1"), (62, text(7))]
    items.append((70, items[0][1]))
    docs = [(i, text(rng.randint(0, 60)), 1, "x") for i in range(40)]
    docs += [(100 + i, f"{text(5)} {items[i][1]} {text(rng.randint(0, 9))}", None, None) for i in range(12)]
    return docs + [(200, None, 1, "x"), (201, "", 1, "x"), (202, "!? -", 1, "x"), (203, "z" * 9000 + " a", 1, "x")], items


@pytest.mark.parametrize("seed,short_items,automaton_words", [(1, False, 100_000), (2, True, 100_000), (3, True, 40)])
def test_hits_equal_a_plain_scan(spark, monkeypatch, seed, short_items, automaton_words):
    monkeypatch.setattr("clickspark.llm.contamination.mark_passages.__defaults__", (10, automaton_words))
    docs, items = made_up(seed, short_items)
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert rows == by_hand(docs, items)


def test_cut_keeps_the_rest_of_the_text(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Début here. {passage.upper()}! The end is longer than the passage itself, by a few more words.", 1, "x"),
            (2, passage, 1, "x"), (3, None, 1, "x"), (4, "clean text", 1, "x")]
    cut = cut_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(5, passage)], "item_id long, text string"))
    assert cut.columns == ["doc_id", "text", "n_chars", "item_id"]
    assert {r.doc_id: r.text for r in cut.collect()} == {
        1: "Début here. ! The end is longer than the passage itself, by a few more words.", 3: None, 4: "clean text"}


@pytest.mark.parametrize("automaton_words", [100_000, 5])
def test_rows_with_equal_or_null_ids_are_cut_by_themselves(spark, monkeypatch, automaton_words):
    monkeypatch.setattr("clickspark.llm.contamination.mark_passages.__defaults__", (10, automaton_words))
    passage = " ".join(f"w{i}" for i in range(12))
    rest = " ".join(f"r{i}" for i in range(20))
    docs = [(1, f"{passage} {rest}", 1, "x"), (1, rest, 1, "x"), (1, rest, 1, "x"), (None, f"{rest} {passage}", 1, "x")]
    items = spark.createDataFrame([(5, passage), (6, "another item of a few words")], "item_id long, text string")
    cut = cut_passages(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in cut) == [(0, rest), (1, rest), (1, rest), (1, rest)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c", 1, "x")], DOCS)
    assert contamination(docs, none).collect()[0].n_hit == 0
    assert contamination(docs.limit(0), none).count() == 0
