"""Corpus jobs over a folder of Parquet tables: documents, labels, benchmark, embeddings and pages.

Each job takes a session and the folder, and returns one DataFrame. The operators
behind them take any table with the same columns and more options.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.llm import (
    contamination,
    divergence,
    near_copies,
    pieces,
    private_data,
    quality,
    repeated_passages,
    secret_ledger,
    top_k,
    toxicity,
    vector_copies,
    web_archive,
)
from freshlane.llm.common import held_out, labelled_sample, table
from freshlane.session import new_run_folder

# Labelled texts that a classifier is fitted on.
SAMPLE_TEXTS = 8000


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Subword tokens of every document, and whether they decode to the same text."""
    return pieces.encode_checked(table(spark, folder, "documents"), pieces.load_pieces(vocabulary_path()))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, network addresses, card and phone numbers in every document."""
    docs = table(spark, folder, "documents")
    return private_data.find_private_data(docs, private_data.fit_span_model(docs))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with a ledger of scanned contents of its own."""
    docs = table(spark, folder, "documents")
    ledger = f"{new_run_folder(spark, 'secret-ledger')}/findings"
    return secret_ledger.summarise(secret_ledger.scan_versions(docs, ledger, "doc_id"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without passages of 35 words that occur elsewhere."""
    return repeated_passages.drop_repeated_passages(table(spark, folder, "documents"), 35).drop("kept")


def judged(scores: DataFrame, threshold: float) -> DataFrame:
    """Scores with the held-out mark and the decision at a threshold."""
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.NgramModel:
    """The n-gram classifier, fitted on labels outside the held-out fifth."""
    labels = table(spark, folder, "labels")
    return toxicity.fit_ngram_model(labelled_sample(docs, labels, "toxic", SAMPLE_TEXTS, ~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = table(spark, folder, "documents")
    return judged(toxicity.score_texts(docs, toxicity_model(spark, docs, folder).score), 0.5)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that each holds."""
    return contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return top_k.top_k(table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as seekable WARC bundles and report what the archives hold."""
    archive = f"{new_run_folder(spark, 'web-archive')}/bundles"
    web_archive.write_bundles(web_archive.mark_revisits(table(spark, folder, "pages")), archive)
    return web_archive.read_bundles(spark, archive)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 % or more."""
    return near_copies.group_near_copies(table(spark, folder, "documents"), 4, 80)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of high quality."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    sample = labelled_sample(docs, labels, "quality", SAMPLE_TEXTS, ~held_out(F.col("doc_id")))
    return judged(quality.score_quality(docs, quality.fit_quality_model(sample)), 0.3)


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms that it overuses."""
    return divergence.audit_sources(table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    return vector_copies.group_near_copies(table(spark, folder, "embeddings"))
