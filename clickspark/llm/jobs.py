"""Jobs over the tables of a source folder: each reads its whole tables and runs one operator on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm.contamination import contamination
from clickspark.llm.infill import fill_in_middle, restore
from clickspark.llm.language import identify_languages, learn_languages
from clickspark.llm.lines import without_shared_lines
from clickspark.llm.mixture import mix
from clickspark.llm.neighbours import nearest
from clickspark.llm.pair_merges import encode_and_decode
from clickspark.llm.repeats import without_repeats
from clickspark.llm.secrets import find_secrets
from clickspark.llm.similar import similar_documents
from clickspark.llm.token_files import digests, read_token_files, tokenizer_file, write_token_files
from clickspark.llm.toxicity import learn_toxicity, score_toxicity
from clickspark.session import run_folder

#: Toxicity score from which a document is rejected.
TOXIC_SCORE = 0.7


def _fold(folds: int) -> Column:
    """Fold of a document by its id, to keep some documents out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, with a digest of the items found."""
    found = contamination(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = _read(spark, source_dir, "documents")
    prototypes = learn_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out of learning."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, _read(spark, source_dir, "labels").where(_fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and all places."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(_read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document and how many of them a mix of all sources by weight takes."""
    shares, taken = mix(_read(spark, source_dir, "documents"))
    words = taken.groupBy("doc_id").agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
    return shares.join(words, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document as coded token ids, read the files back and return a digest per document."""
    path = run_folder(spark, "token-files")
    write_token_files(_read(spark, source_dir, "documents"), path, tokenizer_file())
    return digests(read_token_files(spark, path))


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, how many of them are dropped as shared, and a digest of the rest."""
    docs = without_shared_lines(_read(spark, source_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document's shingle set and the group of near copies that it belongs to."""
    return similar_documents(_read(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(_read(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that an earlier one holds already, and a digest of the rest."""
    return without_repeats(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids with a word-level tokenizer, and a digest of the decoded text."""
    return encode_and_decode(_read(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle(_read(spark, source_dir, "documents").select("doc_id", "text"))
    return restore(arranged.withColumn("output_sha256", F.sha2(F.col("text").cast("binary"), 256))).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))
