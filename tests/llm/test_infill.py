"""Texts rearranged for fill-in-the-middle training, against plain slicing."""

import hashlib
import random
import re

from clickspark.llm.infill import fill_in_middle, restore
from clickspark.llm.jobs import infilled_documents


def by_hand(doc_id, text, seed=7, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return text, len(lines), "plain", None, None
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(lines), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(lines), "psm", len(prefix), len(middle)


def texts():
    rng = random.Random(5)
    parts = ["\n", "\r\n", "\n\n", "one line", " $1 \\2 ", "é\U0001F600", "<P", ">", "<", "S>", "\x85", " ", "\t"]
    made = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    made += [None, "", "\n", "no line end", "a <P> marker", "<M>", "x\n" * 50_000, "y" * 300_000, "<\n<\nP>\n" * 9]
    return [(i * 3, text, "kept") for i, text in enumerate(made)] + [(None, "no\nid\n", "kept"), (3, "twice\nhere", "kept")]


def test_texts_equal_plain_slicing_and_come_back(spark):
    docs = spark.createDataFrame(texts(), "doc_id long, text string, form string")
    for options in ({}, {"seed": 3, "percent": 40, "suffix_first": 10}):
        arranged = fill_in_middle(docs, **options)
        assert arranged.columns == ["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars"]
        order = lambda row: (row[0] is None, row[0], str(row[1:]))
        expected = sorted(((i, *by_hand(i, text, **options)) for i, text, _ in texts()), key=order)
        assert sorted((tuple(r) for r in arranged.collect()), key=order) == expected
        restored = restore(arranged).select("doc_id", "text").collect()
        assert sorted(map(tuple, restored), key=order) == sorted(((i, t or "") for i, t, _ in texts()), key=order)


def test_digests_of_whole_table(spark, odd):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in rows:
        output, *counts = by_hand(doc_id, text)
        expected.append((doc_id, *counts, sha(output), sha(text or "")))
    assert sorted(map(str, map(tuple, infilled_documents(spark, odd).collect()))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert restore(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
