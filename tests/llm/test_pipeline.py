"""The corpus pipeline over a whole small source folder, also one with nulls and repeated rows."""

import pytest

import corpus_pipeline
from clickspark.llm.language import identify_languages, learn_languages
from clickspark.llm.secrets import find_secrets
from clickspark.llm.storage import stored


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_stage_keeps_the_columns(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, source_dir), "test-pipeline")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
    assert counts[1] >= 0.7 * counts[0] and counts[2] < counts[1] and counts[3] >= 0.9 * counts[2] and counts[5] == counts[4] > 0
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_tables_without_rows(spark, tmp_path, sf001):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert identify_languages(docs, learn_languages(docs)).count() == find_secrets(docs).count() == 0
