"""Prepare a corpus of documents as training data, stage by stage.

``documents`` (doc_id, text, lang, source, n_chars) pass through these stages,
each of which works on all that the one before kept:

1. toxicity: documents that score as toxic are rejected; the model learns from
   the table ``labels``;
2. near duplicates: of each group of near copies one document stays;
3. decontamination: passages of the table ``benchmark`` are cut, and documents
   that consist of them for the most part are left out;
4. mixture: sources are mixed to their target weights; a text holds the words
   that the mix takes, as often as it takes them;
5. tokens: the texts are written as files of token ids and read back as one
   digest for each document.

Each result is written to the shared work folder and read again.

Null and empty texts are neither toxic nor copies; the mixture leaves them out,
as they have no words. Rows that share a ``doc_id`` stay or go together. A table
without rows gives a result without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm.contamination import cut_passages
from clickspark.llm.mixture import mixed_documents
from clickspark.llm.similar import one_of_each
from clickspark.llm.storage import stored
from clickspark.llm.token_files import digests, read_token_files, tokenizer_file, write_token_files
from clickspark.llm.toxicity import learn_toxicity, score_toxicity
from clickspark.session import run_folder

#: Toxicity score from which a document is rejected.
TOXIC_SCORE = 0.7


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cut = cut_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = run_folder(spark, "pipeline-tokens")
    write_token_files(docs, path, tokenizer_file())
    return digests(read_token_files(spark, path))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
