"""Equal and similar documents and vectors, compared with a look at every pair."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from pitstop.llm import buckets, minhash_dedup, queries
from pitstop.llm.components import connected_components
from pitstop.llm.embedding_dedup import link_similar_vectors
from pitstop.llm.exact_dedup import group_equal_texts
from pitstop.llm.minhash_dedup import link_similar_documents
from tests.llm.cases import documents, invented_texts, words_of


def least_reachable(ids, links) -> dict:
    root = {i: i for i in ids}
    for _ in root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def shingles(text: str | None, k: int) -> set[tuple[bytes, ...]]:
    words = [w.lower() for w in words_of(text)]
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.fixture(params=[400, 3])
def block_rows(request, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", request.param)


@pytest.mark.parametrize("k", [2, 5])
def test_similar_documents(spark, block_rows, k):
    docs = documents(spark, invented_texts(5))
    sets = {r.doc_id: shingles(r.text, k) for r in docs.select("doc_id", "text").collect()}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = least_reachable(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_similar_documents(docs, k, 80).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("columns", [7, 1 << 13])
def test_common_shingles(monkeypatch, columns):
    monkeypatch.setattr(minhash_dedup, "_COLUMNS", columns)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 60, n)).astype(np.uint64) for n in (0, 1, 5, 30, 30, 80, 200, 0, 40)]
    shingles, text = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for left, right in (([0, 1, 3, 6], [2, 4, 5, 7, 8]), (range(9), range(9)), ([], [1, 2]), ([0], [7])):
        found = minhash_dedup._common(shingles, text, np.array(left, dtype=int), np.array(right, dtype=int))
        for (i, a), (j, b) in product(enumerate(left), enumerate(right)):
            assert a == b or found[i, j] == len(np.intersect1d(sets[a], sets[b]))


def test_similar_vectors(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.22).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(5)] + [(300, [2 * x for x in rows[0][1]])]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    docs = spark.createDataFrame(rows + [(400 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.95]
    root, n = least_reachable([*unit, *range(400, 407)], links), defaultdict(int)
    for pair in links:
        for i in pair:
            n[i] += 1
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(docs, 0.95, recall=0.999999).collect()}
    assert found == {i: (n[i], r, r == i) for i, r in root.items()}


def test_pairs_right_at_the_threshold_are_all_linked(spark, scratch_dir):
    rng = np.random.default_rng(2)
    a, b = np.linalg.qr(rng.normal(size=(5000, 64, 2)))[0].transpose(2, 0, 1)
    near = 0.950001 * a + np.sqrt(1 - 0.950001**2) * b
    rows = [(i, v) for i, v in enumerate(np.concatenate([a, near]).tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = {r.vec_id: (r.n_links, r.component_id) for r in queries.similar_embeddings(spark, scratch_dir).collect()}
    assert found == {i: (1, i % 5000) for i in range(10_000)}


def test_equal_documents(spark):
    texts = invented_texts(6) + ["y" * 64, "y" * 64, "y" * 65, "z" * 1088, "z" * 1088, "z" * 20_000 + "a", "z" * 20_000 + "b"]
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        groups[r.text or ""].append(r.doc_id)
    found = {r.id: (r.keep_id, r.group_size, r.kept, r.carried.n) for r in group_equal_texts(docs, carry=("n",)).collect()}
    assert found == {i: (max(g), len(g), i == max(g), f"n{i}") for g in groups.values() for i in g}


def test_rows_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (4, None), (None, None)], "doc_id long, text string")
    equal = group_equal_texts(docs).collect()
    assert len(equal) == 5 and sum(r.kept for r in equal) == 2
    assert len(link_similar_documents(docs).collect()) == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert group_equal_texts(docs).count() == link_similar_documents(docs).count() == link_similar_vectors(vectors).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = np.random.default_rng(2).permutation(200).tolist()
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 200)} | {501: 500}
