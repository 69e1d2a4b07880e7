"""Operators on embeddings and web pages against plain versions of them, on rows made up here."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest

import brute
from tessera.llm import vector_codes, vector_tree, warc
from tessera.session import new_work_folder

DDL = "vec_id long, embedding array<float>, label int, leaf string, id string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, close and exact copies, and odd ones."""
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.standard_normal((300, 32)).astype(np.float32)]
    vectors += [(np.array(vectors[0]) + 0.1 * rng.standard_normal(32)).astype(np.float32).tolist() for _ in range(60)]
    vectors += [vectors[1]] * 40 + [(2 * np.array(vectors[2])).tolist()]
    vectors += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    return [(i, v, None if i % 50 == 7 else i % 2, "x", "y") for i, v in enumerate(vectors)]


def test_linked_vectors(spark, rows):
    found = vector_codes.link_vectors(spark.createDataFrame(rows, DDL), 0.93, recall=0.9999).collect()
    expected = brute.vector_links([r[:3] for r in rows], 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_codes.link_vectors(spark.createDataFrame([], DDL)).count() == 0


def test_nearest_vectors(spark, rows):
    found = {}
    for r in vector_tree.nearest_vectors(spark.createDataFrame(rows, DDL), "vec_id % 20 = 0", 10, sample=150).collect():
        found.setdefault(r.query_id, []).append(r)
    sound = [(i, np.array(v, float)) for i, v, *_ in rows if brute.usable(v) and len(v) == 32]
    ids, matrix = np.array([i for i, _ in sound]), np.stack([v for _, v in sound])
    hits = total = 0
    for i, v in sound:
        if i % 20 == 0:
            score = matrix @ v
            best = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:10]
            own = sorted(found[i], key=lambda r: r.rank)
            assert [r.rank for r in own] == list(range(1, 11))
            assert own == sorted(own, key=lambda r: (-r.score, r.vec_id)) and all(r.vec_id != i for r in own)
            assert all(r.score == pytest.approx(score[ids == r.vec_id][0], abs=1e-12) for r in own)
            hits, total = hits + len({r.vec_id for r in own} & set(ids[best])), total + 10
    assert len(found) == total // 10 and hits >= 0.9 * total
    assert vector_tree.nearest_vectors(spark.createDataFrame([], DDL), "true").count() == 0


def test_rows_that_repeat_a_query_are_asked_once_each(spark):
    """Two equal rows are two candidates and two questions: every neighbour comes four times."""
    matrix = np.random.default_rng(3).standard_normal((30, 8)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)] * 2, "vec_id long, embedding array<float>")
    found = [r.vec_id for r in vector_tree.nearest_vectors(rows, "vec_id = 0", 8).orderBy("rank").collect()]
    assert len(found) == 8 and sorted(found.count(i) for i in set(found)) == [4, 4]


def test_neighbouring_leaves_share_a_region():
    """A query is sent to a few regions, however many leaves it visits, and a region stays small."""
    held = np.array([30, 0, 50, 40, 500, 10, 90, 20])
    region = vector_tree.leaf_regions(held, 100)
    assert (np.diff(region) >= 0).all()
    total = np.bincount(region, held)
    assert all(n <= 100 + held[region == r].max() for r, n in enumerate(total) if n)
    assert len(vector_tree.leaf_regions(np.full(512, 10), 1024)) == 512 and vector_tree.leaf_regions(np.full(512, 10), 1024).max() == 4


def test_neighbours_come_from_the_leaves_visited(spark):
    """Also where the tree was fitted on the whole table; ``k`` are found even if one leaf has fewer."""
    matrix = np.random.default_rng(7).standard_normal((1500, 16))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    score = matrix @ matrix.T
    np.fill_diagonal(score, -np.inf)
    share = {}
    for k, recall in ((10, 0.3), (10, 0.96), (150, 0.01)):
        found = {}
        for r in vector_tree.nearest_vectors(vectors, "vec_id % 20 = 0", k, recall=recall).collect():
            found.setdefault(r.query_id, set()).add(r.vec_id)
        assert len(found) == 75 and all(len(ids) == k for ids in found.values())
        share[k, recall] = np.mean([len(ids & set(np.argsort(-score[i])[:k])) / k for i, ids in found.items()])
    assert 0.3 <= share[10, 0.3] < 0.9 and 0.96 <= share[10, 0.96]


def test_archives_give_back_every_page(spark):
    noise = np.random.default_rng(5).integers(32, 127, 17_000_000).astype(np.uint8).tobytes().decode()
    html = {1: "<p>é</p>", 5: None, 6: "", 7: "<p>é</p>", 8: "a\r\n\r\nb\x00", 9: "<p>é</p>", 12: "<p>only</p>\r\n\r\n", 20: noise}
    urls = {5: None, 6: "", 7: "https://é.example/a b\r\nX: y"}
    pages = spark.createDataFrame([(i, urls.get(i, f"https://example.org/{i}"), t, "z") for i, t in html.items()],
                                  "page_id long, url string, html string, sha1 string").repartition(3)
    folder = new_work_folder(spark, "archives")
    warc.write_archives(pages, folder, max_file_bytes=8000)
    payload = {i: (t or "").encode() for i, t in html.items()}
    stored = {p: max(i for i, q in payload.items() if q == p) for p in payload.values()}
    back = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert back.keys() == payload.keys()
    for i, p in payload.items():
        keeps = stored[p] == i
        assert (back[i].payload_bytes, back[i].payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (back[i].record_type, back[i].refers_to) == (("response", None) if keeps else ("revisit", stored[p]))
        assert back[i].payload == (p if keeps else None)
    # Any reader of gzip files can read them, and the same pages give the same files.
    files = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").collect()}
    assert len(files) == 2 and sum(gzip.decompress(c).count(b"WARC/1.1\r\n") for c in files.values()) == len(html)
    again = new_work_folder(spark, "archives")
    warc.write_archives(pages.repartition(5), again, max_file_bytes=8000)
    assert files == {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in spark.read.format("binaryFile").load(f"{again}/*.warc.gz").collect()}
    empty = new_work_folder(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_archives_are_nearly_full_and_never_exceed_the_limit(spark):
    sizes = np.random.default_rng(3).integers(0, 900, 600)
    noise = np.random.default_rng(4).integers(32, 127, 20_000).astype(np.uint8).tobytes().decode()
    pages = spark.createDataFrame([(i, None, noise[i:i + int(n)] if i != 300 else noise[:12_000]) for i, n in enumerate(sizes)],
                                  "page_id long, url string, html string")
    folder = new_work_folder(spark, "archives")
    warc.write_archives(pages, folder, max_file_bytes=16_000)
    files = {r["file"]: r["bytes"] for r in spark.read.parquet(f"{folder}/manifest").collect()}
    assert "pages-large-300.warc.gz" in files and max(files.values()) <= 16_000
    shared = [n for name, n in sorted(files.items()) if "-large-" not in name]
    assert len(shared) > 10 and min(shared[:-1]) > 16_000 * 0.75
    assert warc.read_archives(spark, folder).count() == 600
