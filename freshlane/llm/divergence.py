"""How the wording of each source differs from that of its language.

Every language keeps the terms that enough of its documents hold. A source gives each of
them a smoothed share of its words, in billionths; shares are compared with those of the
language and of its other sources by ``(p - q)^2 / (p + q)``, in whole numbers throughout.

1. Each task splits whole documents into terms and counts them in arrays, many documents
   at once. Counts are merged into stripes, rows that lead from a term to its document
   frequency and to its count in each source, whenever a task holds ``SPILL_CELLS`` of
   them, and at the end.
2. Stripes of one term are merged by key. A term sends one stripe for each spill, however
   many documents hold it, so neither a common word nor a large source makes a hot key.
3. Divergences come straight from the merged stripes: a task adds up those of all pairs of
   sources and names the terms that each source overuses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshlane.llm.common import stage

# Counts that a task holds before it spills them, about 200 bytes each while they are merged.
SPILL_CELLS = 1_000_000
# Texts are split into words in runs of whole documents of about this many bytes.
RUN_BYTES = 4_000_000
ROWS_PER_BATCH = 20_000
# This term of every document stands for the document alone; real terms are not empty.
NO_TERM = ""
# Letters: A-Z in lower case and every byte of a character beyond ASCII; all else separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
STRIPES = "lang string, term string, documents long, counts map<string, long>"


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sum of each array over each of them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], *(np.add.reduceat(value[order], first, dtype=np.int64) for value in values)


def count_terms(words: pa.ListArray, groups: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each group of documents: term, group, occurrences and document frequency."""
    terms = words.flatten().dictionary_encode()
    document = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    cells = (groups[document] * len(terms.dictionary) + terms.indices.to_numpy()) * len(words) + document
    cells, n = np.unique(cells, return_counts=True)
    cells, n, documents = add_up(cells // len(words), n, np.ones_like(n))
    group, term, n, documents = (x.astype(np.int32) for x in (*np.divmod(cells, len(terms.dictionary)), n, documents))
    return pa.DictionaryArray.from_arrays(term, terms.dictionary), group, n, documents


def merge_counts(held: list[tuple], groups: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """Stripes from counts of terms in groups, which are pairs of language and source."""
    terms, *numbers = zip(*held)
    chunks = pa.chunked_array(terms).unify_dictionaries().chunks
    words = chunks[0].dictionary
    group, n, documents = map(np.concatenate, numbers)
    langs, sources = (pa.array(names, pa.string()).dictionary_encode() for names in zip(*groups))
    cells = langs.indices.to_numpy().astype(np.int64)[group] * len(words)
    cells += np.concatenate([chunk.indices for chunk in chunks])
    cells, n, documents = add_up(cells * len(groups) + group, n, documents)
    stripe, group = np.divmod(cells, len(groups))
    first = np.flatnonzero(np.diff(stripe, prepend=-1))
    lang, term = np.divmod(stripe[first], len(words))
    columns = [
        langs.dictionary.take(pa.array(lang)), words.take(pa.array(term)), pa.array(np.add.reduceat(documents, first)),
        pa.MapArray.from_arrays(
            np.append(first, len(stripe)).astype(np.int32), sources.dictionary.take(sources.indices.take(pa.array(group))), n
        ),
    ]
    rows = pa.RecordBatch.from_arrays(columns, ["lang", "term", "documents", "counts"])
    for low in range(0, rows.num_rows, ROWS_PER_BATCH):
        yield rows.slice(low, ROWS_PER_BATCH)


def fold_documents(batches: Iterator[pa.RecordBatch], spill_cells: int = SPILL_CELLS) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents of a task; each text starts with a separator, so that its first term is ``NO_TERM``."""
    known: dict[tuple[str, str], int] = {}
    held: list[tuple] = []
    cells = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        _, starts, data = text.buffers()
        letters = pa.py_buffer(data.to_pybytes().translate(LETTERS))
        text = pa.Array.from_buffers(text.type, len(text), [None, starts, letters], offset=text.offset)
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        groups = np.array([known.setdefault(pair, len(known)) for pair in pairs])
        runs = np.cumsum(pc.binary_length(text).to_numpy().astype(np.int64)) // RUN_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1), len(text)]
        for low, high in zip(cuts, cuts[1:]):
            held.append(count_terms(pc.ascii_split_whitespace(text[low:high]), groups[low:high]))
            cells += len(held[-1][0])
            if cells >= spill_cells:
                yield from merge_counts(held, list(known))
                held, cells = [], 0
    if held:
        yield from merge_counts(held, list(known))


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """One stripe for each term that enough documents of its language hold, and one for the documents alone."""
    cells = stripes.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode("counts").alias("place", "source", "n")
    )
    by_source = cells.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("place") == 0, F.col("documents")).otherwise(0)).alias("documents")
    )
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"),
    )
    return merged.where((F.col("documents") >= least) | (F.col("term") == NO_TERM))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    below = totals + 2 * terms
    whole, rest = np.divmod(counts + 2, below)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def emit_divergences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overused terms of each source, and a task's part of the sums of each pair of sources."""
    pairs: dict[str, tuple[list[str], np.ndarray]] = {}

    def rows(lang: str, part: str, sources: list, items: list, values: np.ndarray) -> pa.RecordBatch:
        n = len(sources)
        columns = [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string())]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"]
        )

    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            own = batch.take(pa.array(np.flatnonzero(langs == lang)))
            names = own.column("sources")[0].as_py()
            totals = np.asarray(own.column("totals")[0].as_py(), np.int64)
            counts = own.column("counts").flatten().to_numpy().reshape(own.num_rows, -1)
            terms = own.column("terms")[0].as_py()
            p = shares(counts, totals, terms)
            whole = shares(counts.sum(1), totals.sum(), terms)[:, None]
            row, column = np.nonzero((counts > 0) & (p > whole))
            words = own.column("term").to_pylist()
            yield rows(
                lang, "term", [names[c] for c in column], [words[r] for r in row], divergence(p, whole)[row, column]
            )
            sums = pairs.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))[1]
            for i in range(len(names)):
                sums[i] += divergence(p, p[:, i : i + 1]).sum(0)
    for lang, (names, sums) in pairs.items():
        i, j = np.nonzero(sums)
        yield rows(lang, "pair", [names[x] for x in i], [names[x] for x in j], sums[i, j])


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source is from the others of its language.

    Part ``pair`` has a row for every other source, its value summed over all kept terms.
    Part ``term`` has the ``top`` terms that the source overuses most against its language.
    Ranks go from the highest value down; equal values in order of item.

    A null text, lang or source is read as empty. Documents without terms still make their
    source known; a language without kept terms has pairs of value 0. Repeated rows count
    each. A term needs ``least`` documents of its language to be kept.
    """
    columns = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")]
    # The separator in front makes NO_TERM a term of every document.
    columns[0] = F.concat(F.lit(" "), columns[0]).alias("text")
    stripes = docs.select(*columns).mapInArrow(fold_documents, STRIPES)
    merged = stage(merge_stripes(stripes, least), "stripes")
    by_source = merged.select("lang", "term", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(
        F.sum(F.when(F.col("term") != NO_TERM, F.col("n")).otherwise(0)).alias("total")
    )
    kept = merged.groupBy("lang").agg(F.count_if(F.col("term") != NO_TERM).alias("terms"))
    # A language's sources fit in one row: the result has a row for every pair of them.
    listed = by_source.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("s"))
    known = stage(listed.join(kept, "lang").select("lang", "terms", F.col("s.source").alias("sources"), F.col("s.total").alias("totals")), "sources")
    dense = merged.where(F.col("term") != NO_TERM).join(known, "lang").select(
        "lang", "term", "terms", "sources", "totals",
        F.transform("sources", lambda s: F.coalesce(F.try_element_at("counts", s), F.lit(0))).alias("counts"),
    )
    found = stage(dense.mapInArrow(emit_divergences, "lang string, source string, part string, item string, value long"), "divergences")
    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        known.select("lang", F.explode("sources").alias("source"), "sources")
        .select("lang", "source", F.explode("sources").alias("item")).where("source <> item")
        .join(sums, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)
