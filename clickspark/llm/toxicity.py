"""Toxicity scores from a sparse logistic model over hashed word n-grams and skip-grams.

FTRL-proximal learning gives each weight its own learning rate and sets the
weights of uninformative features to exactly zero, so the model that every
executor receives is a short list of weights, whatever the corpus.

A text's features are the distinct words, word pairs and pairs with one or two
words between them. A null or empty text has none and gets the model's base
rate. Repeated rows are scored one by one; only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.llm import words as W

BUCKET_BITS = 20
#: Labelled documents that the model learns from: a fixed sample in the order of a hash of their ids.
SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    epochs: int = 5


@dataclass(frozen=True)
class SparseModel:
    """Non-zero weights by feature bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS)
        weights[self.buckets] = self.weights
        return weights


def features(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, pair and skip-gram, repeats included."""
    texts, buckets = [], []
    text = words.text_of_word()
    for gap in range(4):
        left = words.hashes[:len(words.hashes) - gap]
        if gap:
            inside = text[gap:] == text[:-gap]
            value = W.mix(left * W._ODD[gap] + words.hashes[gap:])[inside]
            texts.append(text[:-gap][inside])
        else:
            value = left
            texts.append(text)
        buckets.append((value >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(texts), np.concatenate(buckets)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> SparseModel:
    """Learn from examples given as arrays of distinct buckets, in the order given.

    Buckets of a single example say nothing about others and are left out.
    """
    size = 1 << BUCKET_BITS
    seen = np.zeros(size, np.int32)
    for example in examples:
        seen[example] += 1
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, settings.l1)
    penalty[size] = 0  # the intercept

    def weights(at) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - penalty[at], 0) * np.sign(z[at])
        return -pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for example, label in zip(examples, labels):
            at = np.append(example[seen[example] > 1], size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / settings.alpha * w
    learned = weights(slice(None))
    kept = np.flatnonzero(learned[:size])
    return SparseModel(kept, learned[kept], float(learned[size]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                   settings: FtrlSettings = FtrlSettings()) -> SparseModel:
    """Fit the model on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows without it don't
    count). Many tasks find the sample and turn it into features; only those
    are shuffled to the one task that learns.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    ).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches):
        for batch in W.chunks(batches):
            text, bucket = features(W.find_words(*W.text_bytes(batch["text"]), W.BY_PUNCTUATION))
            found = np.unique(text.astype(np.int64) << BUCKET_BITS | bucket)
            at = np.searchsorted(found, np.arange(batch.num_rows + 1, dtype=np.int64) << BUCKET_BITS)
            bucket = (found & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "buckets": pa.array([bucket[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})

    def learn(batches):
        # One array for all features: thousands of small ones would stay in the worker's memory.
        parts = [(batch["doc_id"].to_numpy(), batch["toxic"].to_numpy(), *W.text_bytes(batch["buckets"])) for batch in batches if batch.num_rows]
        if not parts:
            return
        ids, labels, data, offsets = zip(*parts)
        ids, labels, ends = np.concatenate(ids), np.concatenate(labels), np.cumsum(np.concatenate([np.diff(x) for x in offsets])) // 4
        buckets, starts = np.concatenate(data).view(np.int32), np.append(0, ends[:-1])
        del parts, data
        by = np.lexsort((ends - starts, labels, W.mix(ids.astype(np.int64).view(np.uint64))))
        model = fit_ftrl([buckets[starts[i]:ends[i]] for i in by], labels[by], settings)
        yield pa.RecordBatch.from_pydict({
            "buckets": pa.array([model.buckets.tolist()], pa.list_(pa.int64())),
            "weights": pa.array([model.weights.tolist()], pa.list_(pa.float64())), "intercept": [model.intercept]})

    learned = (sample.mapInArrow(extract, "doc_id long, toxic int, buckets binary").repartition(1)
               .mapInArrow(learn, "buckets array<long>, weights array<double>, intercept double").collect())
    if not learned:
        return SparseModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return SparseModel(np.array(learned[0].buckets, np.int64), np.array(learned[0].weights), learned[0].intercept)


def score_toxicity(docs: DataFrame, model: SparseModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the documents. An existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    schema = docs.select("*", F.lit(0.0).alias("toxicity")).schema

    def score(batches):
        model = shared.value
        weights = model.dense()
        for batch in W.chunks(batches):
            text, bucket = features(W.find_words(*W.text_bytes(batch["text"]), W.BY_PUNCTUATION))
            used = np.flatnonzero(weights[bucket])
            found = np.unique(text[used].astype(np.int64) << BUCKET_BITS | bucket[used])
            total = np.bincount(found >> BUCKET_BITS, weights[found & ((1 << BUCKET_BITS) - 1)], batch.num_rows)
            value = 1 / (1 + np.exp(-np.clip(total + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, schema)
