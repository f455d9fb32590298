"""Removal of repeated byte strings, against a table of all 50-byte strings."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickspark.llm import repeats
from clickspark.llm.repeats import sample_anchors, without_repeats


def by_hand(docs):
    first = {}
    data = {doc: (text or "").encode() for doc, text in docs}
    for doc in sorted(data):
        for i in range(len(data[doc]) - 49):
            first.setdefault(data[doc][i:i + 50], doc)
    out = {}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i:i + 50] = b"\x01" * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(text), sum(gone), spans, bytes(t for t, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("seed,group_bytes,frequent", [(1, 8 << 20, 10_000), (2, 9000, 10_000), (3, 9000, 4), (4, 8 << 20, 1)])
def test_bytes_equal_a_plain_search(spark, monkeypatch, seed, group_bytes, frequent):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(repeats, "FREQUENT_DOCS", frequent)
    rng = random.Random(seed)
    words = ["the", "of", "été", "straße", "reason", "日本", "x", "\x00", "a1b2c3"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ing"]) for _ in range(n))
    passages = [text(rng.randint(5, 40)) for _ in range(12)] + ["a" * 120, "ab" * 60]
    docs = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "b" * 3000]
    for _ in range(120):
        docs.append("".join(rng.choice(passages) if rng.random() < 0.5 else text(rng.randint(0, 30)) for _ in range(rng.randint(1, 6))))
    docs += [docs[20], docs[20], docs[30][5:]]
    ids = rng.sample(range(-100, 5000), len(docs))
    rows = list(zip(ids, docs))
    found = without_repeats(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == by_hand(rows)


def test_surroundings_of_a_frequent_string_are_spread():
    rng = random.Random(6)
    letters = lambda: "".join(rng.choices("abcdefghij", k=40))
    docs = pa.table({"group": [0] * 400, "doc_id": range(400), "text": [f"{letters()}0123456789ABCDEF{letters()}" for _ in range(400)]})
    anchors = repeats.sample_anchors(docs, 16).to_pylist()
    found = [repeats.repeated_anchors(pa.Table.from_pylist([row]), 100) for row in anchors]
    sent = repeats.send_regions(docs, pa.concat_tables(found), 16)["n"].to_pylist()
    assert len(sent) == 16 and max(sent) < 0.1 * sum(sent)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_anchors_spread_evenly_over_buckets(sf01):
    """The smallest hashes of their windows are chosen, so their leading bits alone would fill the first buckets."""
    texts = pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"])
    found = sample_anchors(texts.append_column("group", pa.array([0] * len(texts))), 30)
    sizes = [len(x) for x in found["hashes"].to_pylist()]
    assert len(sizes) == 30 and max(sizes) < 2 * sum(sizes) / 30
