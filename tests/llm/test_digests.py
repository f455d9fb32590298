"""Digest columns of the jobs over whole tables, worked out again from plain searches."""

import hashlib
import re

from clickspark.llm import jobs
from tests.llm import test_contamination, test_repeats


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def documents(spark, source):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]


def test_benchmark_overlap(spark, odd):
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    expected = {doc: (n, hit, len(held), sha(",".join(held)), hit > 0)
                for doc, (n, hit, held) in test_contamination.by_hand(documents(spark, odd), items).items()}
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.benchmark_overlap(spark, odd).collect()}
    assert found == expected and any(r[-1] for r in expected.values())


def test_repeated_passages(spark, odd):
    expected = {doc: (n, gone, spans, sha(kept)) for doc, (n, gone, spans, kept) in test_repeats.by_hand(documents(spark, odd)).items()}
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.repeated_passages(spark, odd).collect()}
    assert found == expected


def test_document_secrets(spark, odd):
    kinds = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    expected = {}
    for doc, text in documents(spark, odd):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        counts = [sum(order == i for _, order, _ in spans) for i in range(3)]
        expected[doc] = (*counts, sha(",".join(name for *_, name in sorted(spans))))
    rows = jobs.document_secrets(spark, odd).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == expected
    assert sum(sum(r[:3]) for r in expected.values()) > 0
