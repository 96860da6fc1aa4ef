"""Near copies among vectors, by Euclidean p-stable hashing.

Vectors of one label are linked if their cosine reaches a threshold.

1. Equal vectors of a label form one class; only one of each goes on.
2. A class's vector is scaled to length one and projected on random directions. A table's
   bucket is the list of its projections, each shifted and cut into steps of ``WIDTH``.
   There are as many tables as it takes to miss at most one link in ``MISSED`` at the
   threshold; closer links are missed less. At a cosine of 0.98 that is 22 tables of 16
   projections, and unrelated vectors share a bucket with a chance of 1 in 9,000. For
   labels of many millions of vectors, raise ``projections``.
3. Members of a bucket that are alone in their direction leave it by a sketch of 64 signs,
   so whole vectors move only for those that are close to another.
4. What is left is compared by exact cosine in tiles of bounded size. A pair counts in
   the first table whose bucket it shares, so links are counted once and no pair is ever
   written: a tile reports the number of links of each member, and one other member that
   it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, mix, sorted_groups, stage
from freshlane.llm.links import components

WIDTH = 2.5
MISSED = 10_000
TILE_VECTORS = 1024


def class_key(label: object, vector: list | None) -> bytes | None:
    """Digest of label and vector; None for vectors that are linked with nothing."""
    if label is None or not vector or None in vector:
        return None
    values = np.asarray(vector, np.float64) + 0.0
    if not np.isfinite(values).all() or not values.any():
        return None
    return xxhash.xxh3_128_digest(repr(label).encode() + b"\0" + values.tobytes())


def tables_for(cosine: float, projections: int) -> int:
    """Tables that miss at most one in ``MISSED`` pairs of the given cosine."""
    steps = WIDTH / math.sqrt(2 - 2 * cosine)
    same = math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-(steps**2) / 2))
    return math.ceil(-math.log(MISSED) / math.log1p(-(same**projections)))


def signs_apart(cosine: float) -> float:
    """Most signs, of 64, in which vectors of at least the given cosine differ: eight deviations above the mean."""
    share = math.acos(cosine) / math.pi
    return 64 * share + 8 * math.sqrt(64 * share * (1 - share))


@lru_cache
def directions(length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Random directions and shifts for vectors of one length, the same in every task."""
    chance = np.random.default_rng(length)
    return chance.standard_normal((length, count)), chance.uniform(0, WIDTH, count)


def buckets(labels: list, vectors: np.ndarray, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's sketch, and its bucket in every table as a hash that also covers label, length and table."""
    along, shifts = directions(vectors.shape[1], tables * projections + 64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    placed = vectors @ along
    sketches = np.packbits(placed[:, -64:] > 0, axis=1).view(np.int64)[:, 0]
    steps = np.floor((placed + shifts)[:, :-64] / WIDTH).astype(np.int64).view(np.uint64).reshape(len(vectors), tables, -1)
    start = np.array([xxhash.xxh3_64_intdigest(f"{label!r}:{vectors.shape[1]}") for label in labels], np.uint64)
    hashes = mix(start[:, None] + np.arange(tables, dtype=np.uint64))
    for place in range(projections):
        hashes = mix(hashes + steps[:, :, place])
    return sketches, hashes.view(np.int64)


def in_tiles(members: DataFrame) -> DataFrame:
    """Members of a bucket, dealt to tiles (i, j) of two blocks each so that all pairs meet; sorted by tile."""
    blocks = F.ceil(F.col("size") / TILE_VECTORS)
    placed = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("i", F.least("block", "met")).withColumn("j", F.greatest("block", "met")).drop("met")
    )
    return placed.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")


def keep_close(apart: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members of each tile whose sketch is close to that of another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["token", "i", "j"]):
            sketches = group.column("sketch").to_numpy().view(np.uint64)
            close = np.flatnonzero((np.bitwise_count(sketches[:, None] ^ sketches) <= apart).sum(1) > 1)
            if len(close):
                yield group.select(["node", "token", "size"]).take(close).combine_chunks().to_batches()[0]

    return run


def tile_links(
    vectors: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, token: int, across: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors linked with each member, and the first member of its connected group.

    ``across`` is the number of members of the first of two blocks, of which only pairs
    between both count; 0 if the tile is one block. Pairs that share the bucket of an
    earlier table were compared there.
    """
    norms = np.linalg.norm(vectors, axis=1)
    linked = (vectors / norms[:, None]) @ (vectors / norms[:, None]).T >= least
    np.fill_diagonal(linked, False)
    if across:
        linked[:across, :across] = linked[across:, across:] = False
    if linked.any():
        table = int(np.flatnonzero((tokens == token).all(0))[0])
        for earlier in range(table):
            linked &= tokens[:, earlier, None] != tokens[:, earlier]
    counts = linked @ sizes
    group = np.arange(len(vectors))
    while True:
        nearest = np.where(linked, group, len(group)).min(1, initial=len(group))
        merged = np.minimum(group, nearest)
        merged = np.minimum(merged, merged[merged])
        if (merged == group).all():
            return counts, group
        group = merged


def compare_tiles(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows node, other and links from rows that are sorted by token and tile."""

    def links(group: pa.Table) -> pa.RecordBatch:
        members = group.column("node").to_numpy()
        second = group.column("block").to_numpy() != group.column("i")[0].as_py()
        order = np.argsort(second, kind="stable")
        matrix = lambda name: group.column(name).combine_chunks().flatten().to_numpy().reshape(len(members), -1)[order]
        counts, first = tile_links(
            matrix("vector"), matrix("tokens"), group.column("n").to_numpy()[order], group.column("token")[0].as_py(),
            int((~second).sum()) if second.any() else 0, least,
        )
        found = np.flatnonzero(counts)
        members = members[order]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (members[found], members[first[found]], counts[found])], ["node", "other", "links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["token", "i", "j"]):
            found = links(group)
            if found.num_rows:
                yield found

    return run


def group_near_copies(
    vectors: DataFrame, cosine: float = 0.98, projections: int = 16,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """vec_id, n_links, component_id (smallest vec_id of the group) and kept, for every row.

    ``n_links`` counts the other rows linked directly, equal vectors included. Vectors are
    compared with those of the same label and length. A null label, and a vector that is
    null, empty, zero or holds a null or non-finite component, is linked with nothing. Rows
    that repeat a vec_id are vectors of their own; one without vec_id never names a group.
    """
    tables = tables_for(cosine, projections)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    label_type, vector_type = (rows.schema[name].dataType.simpleString() for name in ("label", "vector"))

    def add_key(batch: dict[str, list]) -> dict[str, object]:
        return batch | {"key": list(map(class_key, batch["label"], batch["vector"]))}

    def project(batch: dict[str, list]) -> dict[str, object]:
        sketches: list = [None] * len(batch["key"])
        tokens: list = [None] * len(batch["key"])
        lengths = np.array(list(map(len, batch["vector"])))
        for length in set(lengths):
            own = np.flatnonzero(lengths == length)
            matrix = np.array([batch["vector"][i] for i in own], np.float64)
            found = buckets([batch["label"][i] for i in own], matrix, projections, tables)
            for i, sketch, row in zip(own, *found):
                sketches[i], tokens[i] = sketch, row
        return {name: batch[name] for name in ("key", "node", "n", "first", "vector")} | {"sketch": sketches, "tokens": tokens}

    keyed = map_batches(rows, add_key, f"vec_id long, label {label_type}, vector {vector_type}, key binary")
    equal = keyed.where("key is not null").groupBy("key").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("first"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = stage(
        map_batches(
            equal.withColumn("node", F.monotonically_increasing_id()), project,
            f"key binary, node long, n long, first long, vector {vector_type}, sketch long, tokens array<long>",
        ),
        "vector-classes",
    )
    postings = classes.select("node", "sketch", F.explode("tokens").alias("token"))
    common = stage(postings.groupBy("token").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    # The condition always holds; with it Spark filters postings by their bucket before it shuffles them.
    shared = in_tiles(postings.join(common.where("size > 1"), "token"))
    close = stage(shared.mapInArrow(keep_close(signs_apart(cosine)), "node long, token long, size long").distinct(), "close")
    tiles = in_tiles(close.where("size > 1").join(classes.select("node", "n", "vector", "tokens"), "node"))
    links = stage(tiles.mapInArrow(compare_tiles(cosine), "node long, other long, links long"), "vector-links")

    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (
        classes.select("key", "node", "n", "first").join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    per_class = (
        named.join(smallest, "component").join(linked, "node", "left")
        .select("key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id").where("n_links > 0")
    )
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(per_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
