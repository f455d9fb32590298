"""Token files: ids as the tokenizer gives them text by text, and an exact round trip."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickspark.llm import rans
from clickspark.llm.token_files import digests, read_token_files, tokenizer_file, write_token_files
from clickspark.llm.tokens import PieceEncoder
from clickspark.session import run_folder


@pytest.mark.parametrize("n", [0, 1, 5, 1024, 1025, 300_000])
def test_coder_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n) - 1, 4999).astype(np.uint32)
    coder = rans.Coder(rans.FrequencyTable.from_counts(np.bincount(ids, minlength=5000)))
    data = coder.encode(ids)
    assert (coder.decode(data) == ids).all()
    if n > 100_000:
        p = np.bincount(ids) / n
        assert len(data) * 8 / n < -(p[p > 0] * np.log2(p[p > 0])).sum() + 0.4
        with pytest.raises(ValueError, match="checksum"):
            coder.decode(data[:100] + bytes([data[100] ^ 1]) + data[101:])


def odd_texts():
    rng = random.Random(4)
    parts = ["The", " ", "  ", "\n", "\t", "don't", "été", " ", "　", "日本", "x1", "!?", "\x00", "\x1c", "\u0085", "ß", "…", "<|endoftext|>"]
    return [None, "", " ", "\n\n", " a", "a ", "a" * 50_000] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(800)]


def test_files_hold_the_tokenizers_ids(spark, sf001):
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = [(3 * i - 50, text, "x") for i, text in enumerate(texts)]
    random.Random(1).shuffle(docs)
    path = run_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame(docs, "doc_id long, text string, ids string"), path, tokenizer_file())
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in digests(read_token_files(spark, path)).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    start = 0
    for doc, text, _ in sorted(docs, key=lambda d: d[0]):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert found[doc] == (start, len(ids), zlib.crc32(ids.tobytes())), repr(text)[:80]
        start += len(ids)
    assert len(found) == len(docs)


def test_empty_table(spark):
    path = run_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file())
    assert read_token_files(spark, path).count() == 0


def test_the_tokenizer_gets_little_text_at_a_time():
    class Watched:
        """Passes everything on and notes how much text comes at once."""

        def __init__(self, tokenizer):
            self.tokenizer, self.most = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.most = max(self.most, sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = PieceEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    text = " ".join(f"word{i}" for i in range(50_000))
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = watched = Watched(encoder.tokenizer)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == expected
    assert watched.most < len(text) / 4
