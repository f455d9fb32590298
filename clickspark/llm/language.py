"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vector of a letter
trigram binds the three by shifting the first twice and the second once and
multiplying them. A text's vector is the sum over its trigrams, a language's
prototype the sum over its training texts, and a text gets the language whose
prototype has the largest cosine with it.

Trigrams run over lower-case letters, with any run of other characters as a
border. A text that is null or has no letter gets ``und`` and score 0; so does
every text if no training text has letters. Equal cosines go to the language
that comes first by name. Repeated rows are handled one by one.
"""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W

DIMENSIONS = 512
SYMBOLS = 64
#: Texts that share one matrix product.
GROUP_BYTES = 256 << 10
UNKNOWN = "und"


@dataclass(frozen=True)
class Prototypes:
    languages: list[str]
    vectors: np.ndarray


@functools.cache
def letter_symbols() -> np.ndarray:
    """Symbol of each code point: 0 for what is no letter, 1-26 for a-z, the rest shared by all other letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            lower = ord(char.lower()[0])
            table[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (SYMBOLS - 27)
    return table


@functools.cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    letters = letter_vectors()
    bound = np.roll(letters, 2, axis=1)[codes >> 12] * np.roll(letters, 1, axis=1)[codes >> 6 & 63]
    return bound * letters[codes & 63]


def trigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of every trigram whose middle is a letter."""
    data, offsets = W.text_bytes(batch["text"])
    symbols = letter_symbols()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    first = (data & 0xC0) != 0x80
    counted = np.concatenate([[0], np.cumsum(first)])[offsets]
    at = np.flatnonzero(symbols)
    text = np.searchsorted(counted, at, "right") - 1
    padded = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    before = np.where(at == counted[text], 0, padded[at])
    after = np.where(at + 1 == counted[text + 1], 0, padded[at + 2])
    return text, before << 12 | padded[at + 1] << 6 | after


def learn_languages(docs: DataFrame) -> Prototypes:
    """Prototypes from all rows of ``docs`` that have a ``lang``. Each task sends one vector per language."""
    def bundle(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in W.chunks(batches):
            text, code = trigrams(batch)
            names = batch["lang"].to_pylist()
            index = {name: i for i, name in enumerate(dict.fromkeys(names))}
            group = np.array([index[name] for name in names])[text]
            found = np.bincount(group * SYMBOLS ** 3 + code, minlength=len(index) * SYMBOLS ** 3)
            for name, i in index.items():
                counts[name] = counts.get(name, 0) + found[i * SYMBOLS ** 3:(i + 1) * SYMBOLS ** 3]
        for name, count in counts.items():
            total = np.zeros(DIMENSIONS)
            seen = np.flatnonzero(count)
            for at in range(0, len(seen), 8192):
                part = seen[at:at + 8192]
                total += count[part] @ trigram_vectors(part).astype(np.float64)
            yield pa.RecordBatch.from_pydict({
                "lang": [name] * DIMENSIONS, "dimension": pa.array(range(DIMENSIONS), pa.int32()),
                "value": pa.array(total.astype(np.int64))})

    summed = (docs.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(bundle, "lang string, dimension int, value long")
              .groupBy("lang", "dimension").agg(F.sum("value").alias("value")))
    vectors: dict[str, np.ndarray] = {}
    for row in summed.collect():
        vectors.setdefault(row.lang, np.zeros(DIMENSIONS))[row.dimension] = row.value
    names = sorted(name for name, vector in vectors.items() if vector.any())
    return Prototypes(names, np.array([vectors[name] / np.linalg.norm(vectors[name]) for name in names]))


class TrigramTable:
    """Vectors of the trigrams met so far, one row each."""

    def __init__(self):
        self.row = np.full(SYMBOLS ** 3, -1, np.int32)
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)

    def get(self, codes: np.ndarray) -> np.ndarray:
        new = codes[self.row[codes] < 0]
        if len(new):
            self.row[new] = np.arange(len(self.vectors), len(self.vectors) + len(new))
            self.vectors = np.concatenate([self.vectors, trigram_vectors(new)])
        return self.vectors[self.row[codes]].astype(np.float32)


def text_vectors(batch: pa.RecordBatch, table: TrigramTable) -> np.ndarray:
    """One vector per text; zero for a text without letters."""
    text, code = trigrams(batch)
    codes = np.flatnonzero(np.bincount(code, minlength=1))
    place = np.zeros(SYMBOLS ** 3, np.int64)
    place[codes] = np.arange(len(codes))
    counts = np.bincount(text * len(codes) + place[code], minlength=batch.num_rows * len(codes))
    return counts.reshape(batch.num_rows, len(codes)).astype(np.float32) @ table.get(codes)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and its cosine as ``score`` (0 to 1) to the documents, replacing columns so named."""
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def identify(batches):
        known = shared.value
        table = TrigramTable()
        for batch in W.chunks(batches, limit=GROUP_BYTES):
            vectors = text_vectors(batch, table)
            sizes = np.linalg.norm(vectors, axis=1)
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if known.languages:
                cosines = vectors @ known.vectors.T / np.maximum(sizes, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                scores = np.where(sizes > 0, np.clip(cosines.max(axis=1), 0, 1), 0)
                names = [known.languages[i] if size else UNKNOWN for i, size in zip(best, sizes)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(identify, schema)
