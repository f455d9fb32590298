"""Byte-pair encoding with a segment tree, against a plain search for the best pair and the tokenizers library."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickspark.llm.jobs import word_token_digests
from clickspark.llm.pair_merges import Merges, decode_texts, encode_texts, merge_word, merge_words
from clickspark.llm.token_files import tokenizer_file


def by_hand(symbols, found):
    symbols = list(symbols)
    while True:
        ranks = [found.get(pair, (1 << 60,))[0] for pair in zip(symbols, symbols[1:])]
        if not ranks or min(ranks) == 1 << 60:
            return symbols
        i = ranks.index(min(ranks))
        symbols[i:i + 2] = [found[symbols[i], symbols[i + 1]][1]]


def test_merges_equal_a_plain_search():
    rng = random.Random(2)
    pairs = list({(rng.randrange(9), rng.randrange(9)) for _ in range(25)})
    merges = Merges(pairs, [rng.randrange(9) for _ in pairs])
    words = [[rng.randrange(6) for _ in range(rng.randrange(17))] for _ in range(500)]
    expected = [by_hand(word, merges.found) for word in words]
    assert [merge_word(word, merges) for word in words] == expected
    rows = merge_words(np.array([word + [-1] * (16 - len(word)) for word in words]), merges)
    assert [row[row >= 0].tolist() for row in rows] == expected


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_ids_and_texts_equal_the_library(spark, tokenizer):
    rng = random.Random(4)
    alphabet = list("aAbEsStl'1 .,\n\t\r") + ["É", "é", "H̱", "Σ", "ς", "İ", "ß", "中", " ", "\x85", "\U0001F600",
                                               "ﬁ", "\x00", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(2000)]
    texts += [None, "", " ", "the same text", "the same text", "ab" * 5000, "word " * 50_000, "".join(rng.choices("abcdef", k=20_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    path = tokenizer_file("word_bpe_49k.json")
    found = decode_texts(encode_texts(docs.selectExpr("*", "'x' AS ids", "'y' AS n_tokens"), path), path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_digests_of_whole_table(spark, odd, tokenizer):
    expected = []
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, word_token_digests(spark, odd).collect()))) == sorted(map(str, expected))


def test_empty_table(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_texts(encode_texts(docs, path), path).count() == 0
