"""Steps that the corpus operators share: text batches, word hashes, staged tables, label samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshlane.session import configure, new_run_folder

TEXT_CONF = {
    # Rows handed to Python at once: whole texts, so few enough that long ones fit in memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Joins that need some texts only filter them by a Bloom filter of the keys (2 MB) before the shuffle.
    # With more keys than it was made for the filter lets more texts pass, never fewer.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "2000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 24),
}


def text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's runtime options and those for tables of whole texts."""
    configure(spark)
    for key, value in TEXT_CONF.items():
        spark.conf.set(key, value)
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return text_session(spark).read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Key and text alone, a null text being empty; other columns never reach Python."""
    return docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it again: cuts lineage, survives lost executors."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, convert: Callable[[dict[str, list]], dict[str, object]], schema: str | StructType
) -> DataFrame:
    """Rows from a function of column lists to column lists, batch by batch."""
    result = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = convert(batch.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v, f.type) for f, v in zip(arrow, out.values())],
                    schema=arrow,
                )

    return df.mapInArrow(run, result)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by key; only one key's rows are held at once."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key) for key in keys]
        changes = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        for low, high in zip(starts, starts[1:]):
            own = tuple(column[low].as_py() for column in columns)
            if held and own != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = own
    if held:
        yield pa.Table.from_batches(held)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of each word, one row a word."""
    joined = b"".join(map(xxhash.xxh3_128_digest, words))
    return np.frombuffer(joined, "<u8").reshape(-1, 2)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits serve as a hash."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, from their word hashes."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[offset : offset + count]
    return mix(total)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, limit: int, learn: Column | None = None
) -> DataFrame:
    """Texts with their 0/1 label, at most ``limit`` of them, chosen by a hash of the key.

    ``learn`` limits the labels that may be used. The chosen labels are few by
    construction, so they are broadcast and the texts stay where they are.
    """
    known = labels.where(F.col(label).isin(0, 1))
    if learn is not None:
        known = known.where(learn)
    chosen = (
        known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.drop("label").join(F.broadcast(chosen), "doc_id").withColumn("text", F.coalesce("text", F.lit("")))
