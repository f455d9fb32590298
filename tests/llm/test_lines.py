"""Shared lines, against a plain count of every key."""

import hashlib
import random
from collections import defaultdict

from clickspark.llm.jobs import shared_line_removal
from clickspark.llm.lines import LEAST_PARTS, without_shared_lines

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(docs):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text, _ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_lines_equal_a_plain_count(spark):
    rng = random.Random(3)
    shared = [f"This line is shared by many, number {i}" for i in range(30)]
    shared += ["ÉTÉ IST SCHÖN UND ÉCOLE", "Été ist schön und école", "short", "", "x" * 19, "y" * 20, "\x85 nineteen chars long", "K" * 20]
    docs = []
    for i in range(400):
        lines = rng.choices(shared, k=rng.choice([0, 1, 3, 20])) + [f"own line of document {i} with enough text"]
        lines = [rng.choice(["", " ", "\t\r"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", " \v"]) for x in lines]
        rng.shuffle(lines)
        docs.append((i * 7, "\n".join(lines + ["all documents share this very line"] * (i % 3)), "x"))
    docs += [(9001, None, "x"), (9002, "", "x"), (9003, "\n\n", "x"), (9004, "y" * 20 + "\n" + "z " * 50_000, "x")]
    found = without_shared_lines(spark.createDataFrame(docs, "doc_id long, text string, n_lines string"))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == by_hand(docs)


def test_documents_of_one_key_in_uneven_parts(spark):
    """A document alone in its part loses its line too if all others share another part."""
    parts = {r.id: r.part for r in spark.range(3000).selectExpr("id", f"pmod(xxhash64(id), {LEAST_PARTS}) AS part").collect()}
    others = [i for i in range(1, 3000) if parts[i] == parts[1500]][:3]
    alone = next(i for i in range(1, 3000) if parts[i] != parts[1500] and i < others[0])
    docs = [(i, "a line that four documents have\nown") for i in [alone, *others]]
    found = without_shared_lines(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS _dropped", "2 AS _doc"))
    assert found.columns == ["doc_id", "text", "_dropped", "_doc", "n_lines", "n_dropped"]
    assert {r.doc_id: r.n_dropped for r in found.collect()} == {alone: 1, others[0]: 1, others[1]: 1, others[2]: 0}


def test_digests_of_whole_table(spark, odd):
    docs = [(r.doc_id, r.text, None) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    expected = {doc: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for doc, (n, dropped, text) in by_hand(docs).items()}
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in shared_line_removal(spark, odd).collect()} == expected


def test_empty_table(spark):
    assert without_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
