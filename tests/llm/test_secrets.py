"""Secrets found through the trigram index, against every rule run over every text.

All credentials here are made up for the test.
"""

import random
import re

from clickspark.llm.secrets import RULES, find_secrets, trigram_query


def test_queries_of_patterns():
    assert trigram_query("abcd") == (frozenset({"abc", "bcd"}),)
    assert trigram_query("abc|x") == ()
    assert trigram_query("abc[0-9]def") == (frozenset({"abc", "def"}),)
    assert set(trigram_query("ab?cd")) == {frozenset({"abc", "bcd"}), frozenset({"acd"})}
    assert trigram_query("(?:abc)+d") == (frozenset({"abc"}),)
    assert trigram_query("[a-z]{24,}") == ()


def test_spans_equal_a_full_scan(spark):
    rng = random.Random(5)
    parts = ["PassWord = 'hunter2x'", "api_key:abcdefgh", "apikey=short", "token", "secret:\"a.b-c_d=\"", "AKIA" + "Q7" * 8,
             "AKIASHORT", "0123456789abcdef" * 2, "0123456789abcdef", "Zürich", "日本", "\n", "'", "akia" + "q7" * 9, "ſecret=abcdefgh",
             "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "aB3" * 12, "xoxb-123456789012", "toKEN=" + "f" * 30]
    docs = [(i, rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(0, 12))), "x") for i in range(300)]
    docs += [(900, None, "x"), (901, "to", "x"), (902, "ken=abcdefgh", "x"), (903, "a" * 200_000, "x")]
    found = find_secrets(spark.createDataFrame(docs, "doc_id long, text string, secrets string"))
    assert found.columns == ["doc_id", "text", "secrets"]
    expected = {}
    for i, text, _ in docs:
        spans = [(m.start(), order, m.end()) for order, r in enumerate(RULES)
                 for m in re.finditer(r.pattern, text or "", r.flags) if len(m[r.group]) >= r.least]
        expected[i] = [(RULES[order].kind, start, end) for start, order, end in sorted(spans)]
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found.collect()} == expected
    assert sum(map(len, expected.values())) > 300
