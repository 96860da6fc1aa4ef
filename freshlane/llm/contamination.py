"""Benchmark items inside training documents.

An item counts as leaked into a document that holds at least 80 % of its
five-word shingles. Items are short and documents long, so their similarity as
sets says little; what is searched is how much of the item a document contains.

Items are partitioned by their number of shingles. Each partition keeps as many
of an item's smallest shingle hashes (its MinHash sketch) as make a miss
impossible: an item of n shingles may lack a fifth of them, so one more than that
always leaves a hit. Documents look their shingles up among the sketches and
verify the items hit on the shingles themselves.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshlane.llm.common import map_batches, run_hashes, texts, word_hashes

SHINGLE_WORDS = 5
# Items of one block are handed to every task; more items make more blocks.
ITEMS_PER_BLOCK = 20_000
BYTES_PER_BLOCK = 16 << 20
PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(PUNCTUATION).split()


def sketch_length(shingles: int, threshold: float) -> int:
    """Smallest hashes to keep so that a document with enough of the item holds one of them."""
    upper = 1 << max(shingles - 1, 0).bit_length()  # the largest item of the same partition
    return min(shingles, upper - math.ceil(threshold * upper - 1e-9) + 1)


class ItemBlock:
    """Shingles and sketches of some items, ready for lookups."""

    def __init__(self, items: list[tuple[object, str]], threshold: float) -> None:
        self.threshold = threshold
        self.items: list[tuple[object, int, set[bytes]]] = []
        holders: defaultdict[int, defaultdict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = words_of(text)
            size = min(SHINGLE_WORDS, len(words))
            if size:
                own = {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
                hashes = np.unique(run_hashes(word_hashes(words)[:, 0], size))
                for value in hashes[: sketch_length(len(hashes), threshold)].tolist():
                    holders[size][value].append(len(self.items))
                self.items.append((item, size, own))
        self.holders = {size: dict(found) for size, found in holders.items()}
        self.filters = {}
        for size, found in self.holders.items():
            self.filters[size] = np.zeros(1 << 22, bool)
            self.filters[size][np.array(list(found), np.uint64) >> np.uint64(42)] = True

    def leaks(self, text: str) -> list[tuple[object, float]]:
        """Items that a text contains, with the share of their shingles that it holds."""
        words, hit = words_of(text), set()
        hashes = word_hashes(words)[:, 0] if words else np.empty(0, np.uint64)
        for size, found in self.holders.items():
            values = run_hashes(hashes, size)
            for value in values[self.filters[size][values >> np.uint64(42)]].tolist():
                hit.update(found.get(value, ()))
        out, seen = [], {}
        for number in sorted(hit):
            item, size, own = self.items[number]
            if size not in seen:
                seen[size] = {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
            share = len(own & seen[size]) / len(own)
            if share >= self.threshold:
                out.append((item, share))
        return out


def item_blocks(items: DataFrame, threshold: float) -> Iterator[ItemBlock]:
    """Items in blocks of bounded size, built one after another. Items without id or words are in no document."""
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // ITEMS_PER_BLOCK), -(-size // BYTES_PER_BLOCK))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        yield ItemBlock(items.where(number == block).distinct().collect(), threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, item_id and containment of every benchmark item found in a document.

    Repeated documents each give their rows; an item id with several texts gives one for each text found.
    """
    keys = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"

    def search(block: ItemBlock) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def convert(rows: dict[str, list]) -> dict[str, object]:
            found = [(d, *leak) for d, text in zip(rows["doc_id"], rows["text"]) for leak in shared.value.leaks(text)]
            return {name: [f[i] for f in found] for i, name in enumerate(("doc_id", "item_id", "containment"))}

        return map_batches(texts(docs), convert, f"{keys}, containment double")

    return reduce(DataFrame.unionByName, map(search, item_blocks(items, threshold)))


def keep_uncontaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows, all columns included, whose text contains no benchmark item."""
    for block in item_blocks(items, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(rows: dict[str, list], shared=shared) -> dict[str, object]:
            good = [not shared.value.leaks(text or "") for text in rows["text"]]
            return {name: [v for v, g in zip(values, good) if g] for name, values in rows.items()}

        docs = map_batches(docs, keep, docs.schema)
    return docs
