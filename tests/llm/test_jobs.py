"""Whole corpus jobs and the pipeline over small tables."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freshlane.llm import jobs
from freshlane.llm.common import held_out, table


@pytest.mark.parametrize("score,label,threshold", [(jobs.score_toxicity, "toxic", 0.5), (jobs.score_quality, "quality", 0.3)])
def test_scores_ignore_held_out_labels(spark, small_dir, tmp_path, score, label, threshold):
    """Turning every held-out label round changes no score."""
    docs, labels = table(spark, small_dir, "documents"), table(spark, small_dir, "labels")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    turned = F.when(held_out(F.col("doc_id")), 1 - F.col(label)).otherwise(F.col(label)).cast(labels.schema[label].dataType)
    labels.withColumn(label, turned).write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in score(spark, small_dir).collect()}
    assert len(found) == docs.count()
    for r in found.values():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
    again = {r.doc_id: r.score for r in score(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in found.items()}, abs=1e-6)


def test_pipeline_keeps_clean_documents_only(spark, small_dir, tmp_path):
    """A copy and a text with a benchmark item go; null and empty texts stay, and an address is masked."""
    docs = table(spark, small_dir, "documents")
    item = table(spark, small_dir, "benchmark").orderBy(F.length("text").desc()).first().text
    own = " ".join(f"meadow{i} river{i * 7 % 31}" for i in range(60))
    # The address is made up for the test.
    texts = {10**6: own, 10**6 + 1: own, 10**6 + 2: f"{own[:200]} {item} {own[200:300]}", 10**6 + 3: None, 10**6 + 4: "",
             10**6 + 5: "Please write to anna.example@mail.example about the garden."}
    more = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = table(spark, str(tmp_path), "documents")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(apply(spark, kept, str(tmp_path)), "test")
        assert kept.columns == docs.columns
    found = {r.doc_id: r.text for r in kept.where(F.col("doc_id") >= 10**6).collect()}
    assert set(found) == {10**6, 10**6 + 3, 10**6 + 4, 10**6 + 5}
    assert found[10**6] == own and not found[10**6 + 3] and not found[10**6 + 4]
    assert "anna.example" not in found[10**6 + 5] and found[10**6 + 5].endswith("about the garden.")
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert tokens.count() == kept.count()
