"""Vector searches against brute force."""

import numpy as np
import pytest

from arbline.llm import bit_sliced, curve_search


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with many equal ones, a zero vector and one of another length."""
    random = np.random.default_rng(2)
    found = random.standard_normal((3000, 16)).astype(np.float32)
    found[1000:2000] = found[7]
    found[5] = 0
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (9000, [1.0, 2.0])], "vec_id bigint, embedding array<float>")


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_products_are_exact(table, vectors):
    found = by_query(bit_sliced.top_k_products(table, table.where("vec_id % 100 = 0")).collect())
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    for q in range(0, 3000, 100):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        assert found[q] == [(i, score[i]) for i in order]
    assert 9000 not in found


def test_a_repeated_query_is_answered_once(table):
    queries = table.where("vec_id % 1000 = 0")
    once, twice = (bit_sliced.top_k_products(table, q).orderBy("query_id", "rank").collect() for q in (queries, queries.union(queries)))
    assert once == twice and len({(r.query_id, r.vec_id) for r in twice}) == len(twice)


def test_neighbours_are_nearly_all_found(table, vectors):
    found = by_query(curve_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect())
    hit = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i not in (q, 5)][:10]
        hit += len({v for v, _ in found[q]} & set(order))
        assert all(s == pytest.approx(distance[v], rel=1e-12) for v, s in found[q])
    assert hit >= 0.9 * 300


def test_empty_tables(table):
    none = table.limit(0)
    assert bit_sliced.top_k_products(none, none).count() == 0
    assert bit_sliced.top_k_products(table, none).count() == 0
    assert curve_search.nearest_neighbours(none, none).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = curve_search.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()
