"""Remove lines that many documents share, with built-in functions only.

Lines are compared by key: white space stripped at both ends, A-Z in lower
case. A key of at least 20 characters found in three or more documents loses
all its lines but those of the last document that holds it.

Only hashes of keys travel. They are range-partitioned, with the documents of a
key in descending order, and each key's rows are marked as they stream by. A
key that a large part of all documents holds would end up in one task, so keys
are first split by a salt of the document. A part with three documents keeps the
lines of its last one only; what is left of all parts, and how many documents
each of them had, meets in a second pass. The result for a document is a bitmap
of its dropped lines, not its text.

A null or empty text is one empty line. ``doc_id`` tells documents apart; rows
without one keep all their lines and don't count as holders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.storage import stored

LEAST_CHARACTERS = 20
#: Parts of each key at least, and rows of a part at most if one key had all rows.
LEAST_PARTS, PART_ROWS = 64, 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WHITE = " \t\n\v\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    key = F.btrim(line, F.lit(_WHITE))
    # lower() also changes letters beyond ASCII, but is much faster where there are none.
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, _UPPER, _LOWER))


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id, line, h1, h2``: position and 128-bit key hash of every line that is long enough."""
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(_lines(F.col("text"))).alias("line", "text"))
    keys = lines.select("doc_id", "line", _key(F.col("text")).alias("key")).where(F.char_length("key") >= LEAST_CHARACTERS)
    return keys.select("doc_id", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _mark(rows: DataFrame, *keys: str) -> DataFrame:
    """Set ``drop`` where a later document holds the key and it has three documents in all.

    ``holders`` sums up to a key's number of documents, before and after.
    """
    group = Window.partitionBy(*keys)
    order = group.orderBy(F.col("doc_id").desc(), "line")
    rows = rows.select("*", F.sum("holders").over(group).alias("documents"),
                       F.row_number().over(order).alias("place"), F.max("doc_id").over(group).alias("last"))
    return rows.select("doc_id", "line", "h1", "h2", F.when(F.col("place") == 1, F.col("documents")).otherwise(0).alias("holders"),
                       ((F.col("documents") > 2) & (F.col("doc_id") < F.col("last"))).alias("drop"))


def dropped_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, dropped``: for documents that lose lines, a map from each 64 lines to the bits of those dropped."""
    hashes = stored(line_hashes(docs), "line-hashes")
    parts = max(LEAST_PARTS, hashes.count() // PART_ROWS)
    salted = hashes.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).repartitionByRange("h1", "h2", "salt")
    of_document = Window.partitionBy("h1", "h2", "salt").orderBy(F.col("doc_id").desc(), "line")
    repeated = F.lag("doc_id").over(of_document).eqNullSafe(F.col("doc_id"))
    salted = salted.withColumn("holders", F.when(repeated, 0).otherwise(1).cast("long"))
    first = stored(_mark(salted, "h1", "h2", "salt"), "line-marks")
    second = _mark(first.where(~F.col("drop")), "h1", "h2")
    dropped = first.where("drop").select("doc_id", "line").unionAll(second.where("drop").select("doc_id", "line"))
    words = dropped.groupBy("doc_id", F.expr("line div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    return words.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` less its dropped lines, and ``n_lines`` and ``n_dropped`` added or replaced."""
    marks = dropped_lines(docs)
    dropped = marks["dropped"]
    rows = docs.join(marks, docs["doc_id"] == marks["doc_id"], "left")
    text = docs["text"]
    kept = F.filter(_lines(text), lambda line, i: F.coalesce(
        F.getbit(F.try_element_at(dropped, F.floor(i / 64)), (i % 64).cast("int")), F.lit(0)) == 0)
    count = F.aggregate(F.map_values(dropped), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return rows.select(
        *(F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(count, F.lit(0).cast("long")).alias("n_dropped"))
