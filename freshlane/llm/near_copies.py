"""Near copies among documents, by a MinHash inverted index.

Two documents are linked if their sets of word shingles overlap by at least the
given share of their union. Groups are connected through links.

1. Documents with equal sets form one class; only one of each goes on.
2. A class's signature has 64 coordinates. Its document is posted under each
   (coordinate, value) pair. Linked documents agree in at least a number of
   coordinates that follows from the share, but for a chance of one in 20,000. So a
   class with fewer shared postings is skipped, and the others are read from the rarest
   posting on, only as far as a partner with enough agreement must have turned up.
   Common passages fill the longest postings, which this leaves unread.
3. Agreeing coordinates are counted for pairs of a posting, and pairs with enough of them
   make neighbourhoods: first every member with the posting's leader, then the members
   that are still apart from most of the posting with all of it, in tiles of bounded size.
   Documents that merely share a passage stay apart here.
4. Links are confirmed on whole sets: first between each member and its
   neighbourhood's leader, then for the members that this leaves out, against the
   rest, in tiles again. A tile reports how its members hang together, not every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, mix, run_hashes, sorted_groups, stage, texts, word_hashes
from freshlane.llm.links import components

COORDINATES = 64
MISSED = 20_000
TILE_DOCUMENTS = 256
TILE_BYTES = 32 << 20
TILE_POSTINGS = 1024
FACTORS = np.random.default_rng(11).integers(1, 2**62, COORDINATES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; shorter texts are one run."""
    words = text.encode().translate(LOWER).split()
    return np.unique(run_hashes(word_hashes(words)[:, 0], min(size, len(words)))) if words else np.empty(0, np.uint64)


def signature(own: np.ndarray) -> np.ndarray:
    """One token for each coordinate: the coordinate in the upper six bits, its smallest value below."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for low in range(0, len(own), 4096):
        smallest = np.minimum(smallest, (own[None, low : low + 4096] * FACTORS[:, None]).min(1))
    return (mix(smallest) >> np.uint64(6) | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(58)).view(np.int64)


def matches_for(percent: int) -> int:
    """Coordinates in which all but one in ``MISSED`` pairs at the threshold agree."""
    share, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * share**matches * (1 - share) ** (COORDINATES - matches)
        if below > 1 / MISSED:
            return max(matches, 1)
    return COORDINATES


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, 128-bit digest of the set, signature and its lowest bytes, for every document."""

    def convert(rows: dict[str, list]) -> dict[str, object]:
        sets = [shingles(text, size) for text in rows["text"]]
        signatures = [signature(s) if len(s) else np.empty(0, np.int64) for s in sets]
        digests = [np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64).tolist() for s in sets]
        return {
            "doc_id": rows["doc_id"], "n_shingles": list(map(len, sets)),
            "high": [d[0] for d in digests], "low": [d[1] for d in digests],
            "tokens": signatures, "sketch": [s.astype(np.uint8).tobytes() for s in signatures],
        }

    return map_batches(
        texts(docs), convert, "doc_id long, n_shingles long, high long, low long, tokens array<long>, sketch binary"
    )


def as_bytes(sketches: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    """Sketches as a matrix, one row each."""
    return np.frombuffer(b"".join(sketches if isinstance(sketches, list) else sketches.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def in_tiles(members: DataFrame, asks: Column, asking: Column, blocks: Column) -> DataFrame:
    """Members dealt to tiles (i, j) so that each that asks meets every other one of its group.

    Those that ask are split into ``asking`` blocks and all members into ``blocks``; ``asker``
    tells in which role a member comes to a tile.
    """
    def deal(role: str, count: Column) -> Column:
        return F.pmod(F.xxhash64("member", F.lit(role)), count)

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    ask = members.where(asks).select("*", F.lit(True).alias("asker"), deal("asks", asking).alias("i"), every(blocks).alias("j"))
    met = members.select("*", F.lit(False).alias("asker"), every(asking).alias("i"), deal("met", blocks).alias("j"))
    return ask.unionByName(met)


def posting_edges(matches: int):
    """Edges a, b that join the groups of a tile's members whose sketches agree often enough."""

    def edges(tile: pa.Table) -> pa.RecordBatch | None:
        asker = tile.column("asker").to_numpy()
        member, group = tile.column("member").to_numpy(), tile.column("group").to_numpy()
        sketch = as_bytes(tile.column("sketch"))
        ask, met = np.flatnonzero(asker), np.flatnonzero(~asker)
        agree = np.zeros((len(ask), len(met)), np.uint8)
        for own, other in zip(sketch[ask].T, sketch[met].T):
            agree += own[:, None] == other
        left, right = np.nonzero((agree >= matches) & (group[ask, None] != group[met]))
        if not len(left):
            return None
        # One edge for each member that asks and each group that it meets.
        _, first = np.unique(np.stack([left, group[met][right]]), axis=1, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(member[ask][left[first]]), pa.array(member[met][right[first]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in sorted_groups(batches, ["token", "i", "j"]):
            found = edges(tile)
            if found is not None:
                yield found

    return run


def neighbourhoods(classes: DataFrame, matches: int) -> DataFrame:
    """member and hood (its smallest member) of all classes with a partner that agrees in enough coordinates, and weight."""
    postings = classes.select("member", F.explode("tokens").alias("token"))
    common = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    shared = (
        postings.join(common, "token").groupBy("member")
        .agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("held"), F.sum("n").alias("weight"))
        .where(F.size("held") >= matches)
    )
    read = stage(
        shared.select("member", "weight", F.explode(F.slice("held", F.lit(1), F.size("held") - matches + 1)["token"]).alias("token")),
        "postings",
    )
    leaders = read.groupBy("token").agg(F.max(F.struct("weight", "member")).alias("top"), F.count("*").alias("n")).where("n > 1")
    led = stage(read.join(leaders, "token").select("token", "member", F.col("top.member").alias("leader")), "led")

    def agreeing(rows: dict[str, list]) -> dict[str, object]:
        enough_agree = (as_bytes(rows["sketch"]) == as_bytes(rows["other"])).sum(1) >= matches
        return {"a": np.array(rows["member"])[enough_agree], "b": np.array(rows["leader"])[enough_agree]}

    sketches = classes.select("member", "sketch")
    pairs = (
        led.where("member <> leader").select("member", "leader").distinct().join(sketches, "member")
        .join(sketches.select(F.col("member").alias("leader"), F.col("sketch").alias("other")), "leader")
    )
    with_leader = stage(map_batches(pairs, agreeing, "a long, b long"), "agreeing")
    joined = components(with_leader).withColumnRenamed("node", "member")
    placed = led.join(joined, "member", "left").select("token", "member", F.coalesce("component", "member").alias("group"))
    # Members of a posting that are joined already need not meet; the others meet all of it.
    groups = placed.groupBy("token", "group").agg(F.count("*").alias("n"))
    apart = groups.groupBy("token").agg(
        F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups")
    ).where("groups > 1 and size > 2")
    asking, size = F.col("size") - F.col("main.n"), F.col("size")
    open_postings = placed.join(apart, "token").select(
        "token", "member", "group", (F.col("group") != F.col("main.group")).alias("asks"),
        F.ceil(asking / TILE_POSTINGS).alias("asking"), F.ceil(size / TILE_POSTINGS).alias("blocks"),
    ).join(sketches, "member")
    tiles = in_tiles(open_postings, F.col("asks"), F.col("asking"), F.col("blocks")).select(
        "token", "i", "j", "member", "group", "sketch", "asker"
    ).repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")
    across = stage(tiles.mapInArrow(posting_edges(matches), "a long, b long"), "across")
    weights = read.select(F.col("member").alias("node"), "weight").distinct()
    return components(with_leader.unionByName(across)).join(weights, "node").select(
        F.col("node").alias("member"), F.col("component").alias("hood"), "weight"
    )


def enough(common: np.ndarray, union: np.ndarray, percent: int) -> np.ndarray:
    """Whether common values are at least the given percentage of the union, in whole numbers."""
    return 100 * common >= percent * union


def tile_links(members: np.ndarray, sets: list[np.ndarray], settled: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect linked members of a tile like all its links would.

    Intersections of all pairs come from products of membership matrices over the
    shingles that at least two members hold. Settled members are known to be in one group.
    """
    sizes = np.array(list(map(len, sets)))
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(place, minlength=len(values)) > 1
    column = np.cumsum(often) - 1
    keep = often[place]
    owner, place = owner[keep], column[place[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(often.sum()), 8192):
        begin, end = np.searchsorted(place, (low, low + 8192))
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[begin:end], place[begin:end] - low] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    linked = enough(common, sizes[:, None] + sizes - common, percent)
    label = np.where(settled, np.flatnonzero(settled)[0] if settled.any() else 0, np.arange(len(sets)))
    edges = []
    for i, j in zip(*np.nonzero(np.triu(linked & (label[:, None] != label), 1))):
        if label[i] != label[j]:
            edges.append((int(members[i]), int(members[j])))
            label[label == label[j]] = label[i]
    return edges


def confirm_links(docs: DataFrame, hoods: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges a, b between members of the same neighbourhood that connect them as their links do."""

    def to_sets(rows: dict[str, list]) -> dict[str, object]:
        return {k: rows[k] for k in ("member", "hood", "leader", "n")} | {
            "grams": [shingles(text, size).tobytes() for text in rows["text"]]
        }

    tops = hoods.groupBy("hood").agg(F.max(F.struct("weight", "member")).alias("top"), F.count("*").alias("n"))
    members = stage(hoods.join(tops, "hood").select("member", "hood", F.col("top.member").alias("leader"), "n"), "members")
    texts_of = texts(docs).select(F.col("doc_id").alias("member"), "text")
    # The condition always holds; with it Spark filters texts by their ids before it shuffles them.
    wanted = texts_of.join(members.where("n > 1"), "member").select(*members.columns, "text")
    sets = stage(map_batches(wanted, to_sets, "member long, hood long, leader long, n long, grams binary"), "sets")
    led = sets.where("member = leader").select("hood", F.col("grams").alias("leader_grams"))

    def to_leader(rows: dict[str, list]) -> dict[str, object]:
        near = []
        for own, other in zip(rows["grams"], rows["leader_grams"]):
            left, right = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            near.append(bool(enough(common, len(left) + len(right) - common, percent)))
        return {k: rows[k] for k in ("member", "hood", "leader", "n")} | {"near": near}

    judged = stage(
        map_batches(sets.join(led, "hood"), to_leader, "member long, hood long, leader long, n long, near boolean"), "judged"
    )
    held = judged.join(sets.select("member", F.length("grams").alias("bytes")), "member")
    # A tile is bounded in documents and in bytes.
    blocks = [
        F.greatest(F.ceil(F.count_if(which) / TILE_DOCUMENTS), F.ceil(F.sum(F.when(which, F.col("bytes"))) / TILE_BYTES)).alias(name)
        for name, which in (("asking", ~F.col("near")), ("blocks", F.lit(True)))
    ]
    left_out = held.groupBy("hood").agg(*blocks).where("asking > 0")
    rest = judged.join(left_out, "hood").select("member", "near", "hood", "asking", "blocks")
    tiles = in_tiles(rest, ~F.col("near"), F.col("asking"), F.col("blocks")).select("member", "near", "hood", "i", "j").distinct().join(
        sets.select("member", "grams"), "member"
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.select(["member", "near", "grams"])
        members = tile.column("member").to_numpy()
        _, first = np.unique(members, return_index=True)
        grams = tile.column("grams").to_pylist()
        edges = tile_links(
            members[first], [np.frombuffer(grams[i], np.uint64) for i in first],
            np.asarray(tile.column("near").to_pylist(), bool)[first], percent,
        )
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    across = tiles.groupBy("hood", "i", "j").applyInArrow(link_tile, "a long, b long")
    return judged.where("near").select(F.col("member").alias("a"), F.col("leader").alias("b")).unionByName(across)


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept, for every row.

    Null and empty texts have no shingles and are linked with nothing. Rows without
    doc_id are left alone: they have no component and are kept. Every row of a repeated
    doc_id is judged by its own text.
    """
    described = stage(describe_sets(docs, size), "shingle-sets")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    firsts = usable.groupBy("high", "low").agg(F.min("doc_id").alias("member"))
    classes = (
        usable.join(firsts, ["high", "low"]).where("doc_id = member").select("member", "tokens", "sketch").dropDuplicates(["member"])
    )
    hoods = stage(neighbourhoods(classes, matches_for(percent)), "neighbourhoods")
    groups = components(confirm_links(docs, hoods, size, percent))
    named = firsts.join(groups.withColumnRenamed("node", "member"), "member", "left").select(
        "high", "low", F.coalesce("component", "member").alias("component_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return described.join(named, ["high", "low"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows, all columns included, of one document of each group of near copies.

    Of rows that repeat a doc_id, one stays; rows without doc_id all stay.
    """
    judged = group_near_copies(docs, size, percent).where("doc_id is not null")
    counts = judged.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    counts = stage(counts.where("not kept or n > 1"), "dropped")
    once = docs.join(counts.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(counts.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(*docs.columns)
