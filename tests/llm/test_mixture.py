"""The mix of sources: totals, repeats and texts, counted again from the pieces."""

import re
from collections import Counter, defaultdict

import numpy as np

from clickspark.llm import jobs
from clickspark.llm.mixture import WORD, draw_counts, mix, mixed_documents, permute, share_out


def test_share_out():
    assert share_out([100, 100], [1, 1]) == [100, 100]
    assert share_out([10, 190], [5, 1]) == [30, 170]
    assert share_out([0, 100, 100], [5, 2, 1]) == [0, 100 * 4 / 3, 200 / 3]
    assert share_out([], []) == []


def test_shards_use_up_all_slots():
    slots = [1000, 0, 37, 5]
    drawn = [draw_counts(slots, 9, k, 3) for k in range(9)]
    assert sum(counts for counts, _ in drawn).tolist() == slots
    assert {int(counts.sum()) for counts, _ in drawn} <= {115, 116}
    for k in range(1, 9):
        assert (drawn[k][1] == drawn[k - 1][0] + drawn[k - 1][1]).all()
    large = [10**12, 3 * 10**12]
    assert sum(draw_counts(large, 4, k, 3)[0] for k in range(4)).tolist() == large


def test_permute():
    for size in (1, 2, 5, 1000):
        assert sorted(permute(np.arange(size), size, "a")) == list(range(size))
    assert permute(np.arange(1000), 1000, "a").tolist() != permute(np.arange(1000), 1000, "b").tolist()


def test_sources_come_near_their_targets(spark, sf01):
    rows = jobs.source_mixture(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 130 for s in target)
    assert sorted(rows) == sorted(jobs.source_mixture(spark, sf01).collect())


def test_texts_hold_the_words_taken(spark):
    docs = [(i, " ".join(f"d{i}w{j}" for j in range(i * 7 % 200)), ["b", "a", None][i % 3], 0, "x") for i in range(60)]
    docs += [(100, None, "a", 0, "x"), (101, "", "c", 0, "x"), (102, "\n \t", None, 0, "x"), (103, "y " * 30_000, "a", 0, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int, size string")
    shares, taken = mix(table, block_words=16)
    expected = Counter()
    for r in taken.collect():
        for word in re.findall(WORD, docs[r.doc_id][1] if r.doc_id < 60 else "y " * 30_000)[r.first:r.end]:
            expected[r.doc_id, word] += 1
    out = mixed_documents(table, block_words=16)
    assert out.schema == table.schema
    found = Counter((r.doc_id, word) for r in out.collect() for word in re.findall(WORD, r.text))
    assert found == expected and shares.count() == len(docs)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    shares, taken = mix(table)
    assert shares.count() == taken.count() == mixed_documents(table).count() == 0
