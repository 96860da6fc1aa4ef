"""Exact vector search and web archives against plain versions."""

import random

import pytest

from freshlane.llm import top_k, web_archive
from tests.llm import plain


def vectors_table(spark, vectors):
    return spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").repartition(3)


@pytest.mark.parametrize("numbers", [top_k.SHARD_NUMBERS, 50])
def test_top_lists(spark, monkeypatch, numbers):
    """In one shard and block, and in many."""
    monkeypatch.setattr(top_k, "SHARD_NUMBERS", numbers)
    chance = random.Random(5)
    vectors = {i: [chance.choice([-1.5, 0.0, 0.013, 1.0, 2.25]) for _ in range(4)] for i in range(300)}
    vectors |= {300: None, 301: [1.0, None, 0.0, 0.0], 302: [float("nan")] * 4, 303: [float("inf"), 0.0, 0.0, 0.0], 320: [0.0] * 4, 340: vectors[0]}
    found = top_k.top_k(vectors_table(spark, vectors), "vec_id % 20 = 0", 20).collect()
    want = plain.top_lists(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert sorted(map(tuple, found)) == sorted(want)


def test_fewer_vectors_than_k_and_none(spark):
    vectors = {0: [1.0, 2.0], 20: [3.0, -1.0], 3: [3.0, -1.0]}
    found = top_k.top_k(vectors_table(spark, vectors), "vec_id % 20 = 0", 20).collect()
    assert sorted(map(tuple, found)) == sorted(plain.top_lists(vectors, [0, 20], 20))
    assert top_k.top_k(vectors_table(spark, vectors).where("false"), "vec_id % 20 = 0").count() == 0


def test_repeated_query_has_a_list_for_each_vector(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [2.0, 1.0]), (2, [1.0, 3.0]), (3, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k.top_k(table, "vec_id = 0", 1, scale=1.0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2), (0, 1, 2, 3)]


def test_archive_round_trip(spark, tmp_path):
    long, other = "<p>" + "é" * 600, "x" * 999
    pages = {1: long, 2: long, 9: long, 3: other, 4: other, 5: None, 6: "", 7: "\r\n\r\nWARC/1.1\r\n", 8: "z" * 3_000_000, 10: "y" * 1000, 11: "y" * 1000}
    table = spark.createDataFrame([(i, f"http://site.example/{i} x" if i % 3 else None, h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = str(tmp_path / "bundles")
    web_archive.write_bundles(web_archive.mark_revisits(table.repartition(2)), folder)
    rows = web_archive.read_bundles(spark, folder).collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert len(rows) == len(pages) and found == plain.archived(pages)


def test_records_are_read_from_their_frame_alone(spark, tmp_path):
    records = [(i, bytes([65 + i]) * 100_000) for i in range(8)]
    content = web_archive.bundle(records)
    index = web_archive.read_index(content)
    assert len({frame for _, frame, _, _ in index}) == 3
    for (name, data), (listed, *place) in zip(records, index):
        assert name == listed and web_archive.read_record(content, *place) == data
    stream = web_archive.zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True)
    assert stream.read() == b"".join(data for _, data in records)


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_bundles(web_archive.mark_revisits(table), str(tmp_path / "bundles"))
    assert web_archive.read_bundles(spark, str(tmp_path / "bundles")).count() == 0
