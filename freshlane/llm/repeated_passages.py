"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Windows are too many to group them
all, so a count-min sketch picks those that may be repeated, and only these are
grouped exactly:

1. Every window has an anchor: the run of eight words in it with the smallest
   hash. Equal windows have equal anchors, and neighbouring windows share one,
   so a sketch of anchors counts a fourteenth as many things and still never
   underestimates a window. Each partition counts its anchors' cells, and the
   shuffle merges these counts. The sketch is a table of the cells in use, dealt
   by cell, so its width grows with the corpus and no task or broadcast holds it
   whole. As width costs no memory, one wide row does the work of several.
2. Windows whose anchor may be repeated are counted exactly by 128-bit hash.
   Those that turn out to be alone are few; they go back to their document.
3. Every document drops the words under its remaining windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, mix, run_hashes, stage, texts, word_hashes

ANCHOR_WORDS = 8
# A text has about one anchor for so many bytes; the sketch has so many cells for each.
ANCHOR_BYTES = 90
CELLS = 64
MULTIPLIER = pow(0xD6E8FEB86659FD93, 1, 1 << 64)
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base², ... modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window from word hashes, one column or more, by differences of running sums."""
    ups, downs = powers(MULTIPLIER, len(hashes)), powers(INVERSE, len(hashes))
    sums = np.zeros((len(hashes) + 1, hashes.shape[1]), np.uint64)
    np.cumsum(hashes * downs[:, None], axis=0, out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * ups[: len(hashes) - length + 1, None])


def anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window's anchor, and where it starts (the leftmost of equal ones)."""
    size = min(ANCHOR_WORDS, length)
    least = run_hashes(hashes[:, 0], size)
    place = np.arange(len(least))
    reach, wanted = 1, length - size + 1
    while reach < wanted:  # the smallest of twice as many runs in each step
        step = min(reach, wanted - reach)
        later = least[step:] < least[:-step]
        least = np.where(later, least[step:], least[:-step])
        place = np.where(later, place[step:], place[:-step])
        reach += step
    return least, place


def cells(values: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in a sketch of 2^bits cells."""
    return (mix(values + np.uint64(1)) >> np.uint64(64 - bits)).view(np.int64)


def among(values: np.ndarray, chosen: list[int] | None) -> np.ndarray:
    """True where a value is one of the chosen."""
    if not chosen:
        return np.zeros(len(values), bool)
    known = np.sort(np.array(chosen, np.int64))
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


def sketch_bits(docs: DataFrame) -> int:
    """Log2 of the sketch's width for these texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(np.clip(np.ceil(np.log2(size / ANCHOR_BYTES * CELLS + 1)), 16, 62))


def arrow_id(docs: DataFrame) -> pa.DataType:
    """Arrow type of the documents' key."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()


def repeated_cells(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """For each document with any (``owner``), the ``cells`` of its anchors that the sketch counts twice or more."""
    kind, id_type = docs.schema["doc_id"].dataType.simpleString(), arrow_id(docs)

    def note(rows: dict[str, list]) -> dict[str, object]:
        found, sizes = [np.empty(0, np.uint64)], np.zeros(len(rows["text"]), np.int64)
        for number, text in enumerate(rows["text"]):
            words = text.encode().split()
            if len(words) >= length:
                least, place = anchors(word_hashes(words), length)
                found.append(least[np.flatnonzero(np.diff(place, prepend=-1))])
                sizes[number] = len(found[-1])
        owners = pa.array(rows["doc_id"], id_type).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        return {"cell": pa.array(cells(np.concatenate(found), bits)), "owner": owners}

    noted = stage(map_batches(docs, note, f"cell long, owner {kind}"), "anchor-cells")
    # Written, so that the join below reads both sides from plain shuffles and can split a frequent cell.
    often = stage(noted.groupBy("cell").count().where("count > 1").select("cell"), "repeated-cells")
    return noted.join(often, "cell", "left_semi").groupBy("owner").agg(F.collect_set("cell").alias("cells"))


def suspect_windows(docs: DataFrame, suspects: DataFrame, length: int, bits: int) -> DataFrame:
    """128-bit hash (``low``, ``high``) and doc_id of every window whose anchor may be repeated."""
    kind, id_type = docs.schema["doc_id"].dataType.simpleString(), arrow_id(docs)

    def convert(rows: dict[str, list]) -> dict[str, object]:
        found, sizes = [np.empty((0, 2), np.uint64)], np.zeros(len(rows["text"]), np.int64)
        for number, (text, chosen) in enumerate(zip(rows["text"], rows["cells"])):
            words = text.encode().split()
            if len(words) >= length:
                hashes = word_hashes(words)
                found.append(window_hashes(hashes, length)[among(cells(anchors(hashes, length)[0], bits), chosen)])
                sizes[number] = len(found[-1])
        both = np.concatenate(found).view(np.int64)
        owners = pa.array(rows["doc_id"], id_type).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        return {"low": pa.array(both[:, 0]), "high": pa.array(both[:, 1]), "doc_id": owners}

    held = docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("owner"))).select("doc_id", "text", "cells")
    return map_batches(held, convert, f"low long, high long, doc_id {kind}")


def drop_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Each document without the words of windows that also start anywhere else, itself included.

    Returns doc_id, n_words, n_removed, the kept text (words joined by one space) and its
    SHA-256. Texts are null-safe: null is empty. Repeated rows count as documents of their own,
    so all their windows are repeated. Documents shorter than a window stay whole.
    """
    docs = texts(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    bits = sketch_bits(docs)
    suspects = stage(repeated_cells(docs, length, bits), "suspects")
    alone = (
        suspect_windows(docs, suspects, length, bits)
        .groupBy("low", "high").agg(F.count("*").alias("n"), F.min("doc_id").alias("single"))
        .where("n = 1").groupBy("single").agg(F.collect_list("low").alias("alone"))
    )
    marks = suspects.join(alone, F.col("owner").eqNullSafe(F.col("single")), "left").drop("single")
    marks = stage(marks, "window-marks")

    def trim(rows: dict[str, list]) -> dict[str, object]:
        out: dict[str, list] = {"doc_id": rows["doc_id"], "n_words": [], "n_removed": [], "kept": [], "kept_sha256": []}
        for text, chosen, alone in zip(rows["text"], rows["cells"], rows["alone"]):
            words = text.encode().split()
            removed = 0
            if chosen and len(words) >= length:
                hashes = word_hashes(words)
                often = among(cells(anchors(hashes, length)[0], bits), chosen)
                if alone:
                    often &= ~among(window_hashes(hashes, length)[:, 0].view(np.int64), alone)
                if often.any():
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(often)] += often
                    edges[length : length + len(often)] -= often
                    covered = np.cumsum(edges[:-1]) > 0
                    removed = int(covered.sum())
                    words = [w for w, gone in zip(words, covered.tolist()) if not gone]
            kept = b" ".join(words)
            out["n_words"].append(len(words) + removed)
            out["n_removed"].append(removed)
            out["kept"].append(kept.decode())
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
        return out

    return map_batches(
        docs.join(marks, F.col("doc_id").eqNullSafe(F.col("owner")), "left").select("doc_id", "text", "cells", "alone"),
        trim, f"doc_id {kind}, n_words long, n_removed long, kept string, kept_sha256 string",
    )
