"""Cleaning of a text corpus in stages, from raw documents to subword tokens.

``run`` applies the stages one after another. Each is a function of the session, the
documents that its predecessor kept and the folder of tables; its result is written
to the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshlane.llm import contamination, jobs, near_copies, pieces, private_data, toxicity
from freshlane.llm.common import stage, table, text_session


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    text_session(spark)
    return toxicity.keep_clean(docs, jobs.toxicity_model(spark, docs, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    text_session(spark)
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.keep_uncontaminated(docs, table(spark, folder, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    text_session(spark)
    return private_data.mask_private_data(docs, private_data.fit_span_model(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword tokens of each document."""
    text_session(spark)
    return pieces.encode_checked(docs, pieces.load_pieces(jobs.vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", mask_private_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the tokens of what is left."""
    docs = table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs
