"""Write a corpus as files of token ids and read it back.

The files are a Parquet table whose rows are blocks of whole documents in
ascending order of ``doc_id``:

* ``shard, block``: the block's place; a shard is what one task wrote;
* ``first``: ids in the shard before this block;
* ``doc_ids, lengths``: its documents and their numbers of ids, end id included;
* ``frequencies``: the table that all segments of the block are coded with;
* ``data``: the ids, coded by :mod:`clickspark.llm.rans` in segments that have
  their own states and checksum, so they can be decoded in parallel.

The strings of special tokens in a text are ordinary text, as the tokenizer
files' own guide has it: they are cut into pieces and never become special ids.

A null text is written like an empty one: its end id alone. Repeated rows are
written again, rows without a ``doc_id`` come first.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm import words as W
from clickspark.llm.rans import Coder, FrequencyTable
from clickspark.llm.tokens import PieceEncoder, piece_encoder

END_ID = 0
#: A block is closed after this many ids. A task holds one block in memory.
BLOCK_IDS = 1 << 20
#: Bytes of text encoded at a time.
CHUNK_BYTES = 1 << 20
BLOCKS = ("shard int, block int, first long, doc_ids array<long>, lengths array<long>, "
          "frequencies binary, data binary")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def encode_texts(encoder: PieceEncoder, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each with the end id behind it, and the offsets of the texts."""
    ids, offsets = encoder.encode(column)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Tokenize ``docs`` and write them as coded blocks under ``path``, which must be new."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def write(batches):
        encoder = piece_encoder(shared.value)
        shard, block, first, size = TaskContext.get().partitionId(), 0, 0, 0
        docs, lengths, parts = [], [], []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            table = FrequencyTable.from_counts(np.bincount(ids))
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "first": [first],
                "doc_ids": pa.array([[x for part in docs for x in part]], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                "frequencies": pa.array([table.to_bytes()], pa.binary()),
                "data": pa.array([Coder(table).encode(ids)], pa.binary())})

        for batch in W.chunks(batches, limit=CHUNK_BYTES):
            ids, offsets = encode_texts(encoder, batch["text"], end_id)
            docs.append(batch["doc_id"].to_pylist())
            lengths.append(np.diff(offsets))
            parts.append(ids)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield row()
                docs, lengths, parts, block, first, size = [], [], [], block + 1, first + size, 0
        if size:
            yield row()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, BLOCKS).write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_ids, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before, starts = 0, {}
    ends = blocks.select("shard", (F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("end"))
    for row in ends.groupBy("shard").agg(F.max("end").alias("ids")).orderBy("shard").collect():  # one row a file
        starts[row.shard] = before
        before += row.ids

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                coder = Coder(FrequencyTable.from_bytes(row["frequencies"].as_py()))
                ids = coder.decode(row["data"].as_buffer()).astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values,
                    "start": pa.array(offsets[:-1] + starts[row["shard"].as_py()] + row["first"].as_py()),
                    "n_ids": pa.array(lengths),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})

    return blocks.mapInArrow(read, "doc_id long, start long, n_ids long, ids binary")


def digests(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents that were read from token files."""
    return tokens.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
