"""Source divergences and near copies among vectors against plain versions."""

import random
from collections import Counter
from time import process_time

import numpy as np
import pyarrow as pa
import pytest

from freshlane.llm import divergence, vector_copies
from tests.llm import plain


def wording(seed: int, length: int) -> str:
    chance = random.Random(seed)
    return " ".join(f"{'Wört' if chance.random() < 0.5 else 'word'}{'abcdefghij'[int(chance.random() ** 3 * 10)]}" for _ in range(length))


@pytest.fixture(scope="module")
def sourced(spark):
    rows = [(wording(i, 5 + i % 40), "en" if i % 3 else "de", f"s{int((i * 7 % 11) ** 0.5)}") for i in range(120)]
    rows += [(None, "en", "silent"), ("", None, None), ("12 _ 34", "fr", "a"), ("two Words", "fr", "b"), ("İ é-É a'b", "de", None)]
    rows += [("x " * 5000 + wording(7, 3000), "en", "s0")] + [("the same words", "en", "s1")] * 12
    return rows, spark.createDataFrame([(i, *r, "x", 1) for i, r in enumerate(rows)], "doc_id int, text string, lang string, source string, term string, n int")


@pytest.mark.parametrize("spill", [50, divergence.SPILL_CELLS])
def test_source_divergences(sourced, monkeypatch, spill):
    rows, docs = sourced
    monkeypatch.setattr(divergence.fold_documents, "__defaults__", (spill,))
    for least in (10, 2):
        found = divergence.audit_sources(docs.repartition(3), least)
        assert sorted(map(tuple, found.collect())) == sorted(plain.source_audit(rows, least, 10))


def word_batches(documents: int, length: int) -> list[pa.RecordBatch]:
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20_000)]
    rows = [
        {"text": f" {' '.join(words[int(chance.random() ** 4 * 20_000)] for _ in range(length))} ", "lang": f"l{i % 2}", "source": f"s{i % 5}"}
        for i in range(documents)
    ]
    return [pa.RecordBatch.from_pylist(rows[low : low + 200]) for low in range(0, documents, 200)]


@pytest.mark.parametrize("run", [1, 2000, divergence.RUN_BYTES])
def test_folded_counts_do_not_depend_on_runs(monkeypatch, run):
    monkeypatch.setattr(divergence, "RUN_BYTES", run)
    batches = word_batches(250, 30)
    counts, documents = Counter(), Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        words = Counter(row["text"].encode().translate(divergence.LETTERS).decode().split())
        documents.update((row["lang"], word) for word in words)
        counts.update({(row["lang"], word, row["source"]): n for word, n in words.items()})
    found, held = Counter(), Counter()
    for stripe in (stripe for part in divergence.fold_documents(iter(batches), 300) for stripe in part.to_pylist()):
        if stripe["term"] != divergence.NO_TERM:
            held[stripe["lang"], stripe["term"]] += stripe["documents"]
            found.update({(stripe["lang"], stripe["term"], source): n for source, n in stripe["counts"]})
    assert found == counts and held == documents


def test_folding_costs_less_than_counting_word_by_word():
    batches = word_batches(600, 1000)

    def seconds(work) -> float:
        start = process_time()
        work()
        return process_time() - start

    def by_word() -> None:
        counts = {}
        for batch in batches:
            for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
                for term, n in Counter(text.encode().translate(divergence.LETTERS).split()).items():
                    counts[lang, term, source] = counts.get((lang, term, source), 0) + n

    assert min(seconds(lambda: list(divergence.fold_documents(iter(batches)))) for _ in range(5)) < min(
        seconds(by_word) for _ in range(5)
    )


def test_shares_do_not_overflow():
    counts, total = np.array([5 * 10**12, 0, 3]), np.array([7 * 10**12, 9, 8 * 10**13])
    want = [1 + 10**9 * (int(c) + 2) // (int(n) + 2 * 50) for c, n in zip(counts, total)]
    assert divergence.shares(counts, total, 50).tolist() == want


def cloud() -> list[tuple]:
    chance = np.random.default_rng(5)
    centres = chance.standard_normal((30, 24))
    rows = []
    for i in range(600):
        noise = chance.standard_normal(24) * (0.02, 0.1, 0.14, 0.6)[i % 4]
        rows.append((i, i % 2, (centres[i % 30] + noise).tolist()))
    rows += [(1000 + i, 1, rows[3][2]) for i in range(40)] + [(1100 + i, 0, rows[4][2]) for i in range(3)]
    rows += [(1200, 1, [2 * x for x in rows[3][2]]), (1201, None, rows[3][2]), (1202, 1, None), (1203, 1, [0.0] * 24)]
    rows += [(1204, 1, []), (1205, 1, [None] + rows[3][2][1:]), (1206, 1, [float("nan")] + rows[3][2][1:]), (1207, 1, [1.0]), (1208, 1, [3.0])]
    return rows + [(1209, 1, [float("inf")] + rows[3][2][1:])]


@pytest.mark.parametrize("tile", [16, vector_copies.TILE_VECTORS])
def test_near_copies_of_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_copies, "TILE_VECTORS", tile)
    rows = cloud()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, label int, embedding array<double>, n int, node string")
    found = vector_copies.group_near_copies(table.repartition(3)).collect()
    want = plain.near_vectors(rows, 0.98)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want and len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert sum(n > 0 for n, _ in want.values()) > 200


def test_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    again = [(1, 0, [1.0, 0.0]), (1, 0, [0.0, 1.0]), (1, 0, [0.0, 1.0]), (None, 0, [1.0, 0.001]), (7, 0, [0.001, 1.0])]
    found = vector_copies.group_near_copies(spark.createDataFrame(again, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (1, 2, 1, True), (1, 2, 1, True), (7, 2, 1, False), (None, 1, 1, True)]
    assert vector_copies.group_near_copies(spark.createDataFrame([], schema)).count() == 0
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
