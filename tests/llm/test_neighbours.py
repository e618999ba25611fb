import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sponsorlens.llm import bit_codes, jobs
from sponsorlens.llm.cells import Search, make_cells
from sponsorlens.llm.neighbours import CONFIDENCE, build_index
from tests.llm.support import create_df

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def brute_force_neighbours(rows, query_stride):
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (((query_id, vec_id), distance) for distance, vec_id in nearest[:10])


def assert_high_recall(result, rows, query_stride):
    expected = dict(brute_force_neighbours(rows, query_stride))
    actual = sorted(result.collect())
    matches = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(matches) >= 0.99 * len(expected)
    assert [row.score for row in matches] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in matches], 1e-12
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )


def test_distance_estimates_are_unbiased_and_bounds_prune_most_vectors():
    rng = np.random.default_rng(0)
    rotation = bit_codes.rotation(64, 256, 0)
    points = rng.normal(size=(3000, 64))
    queries = rng.normal(size=(20, 64))
    estimates, errors = bit_codes.estimate_squared_distances(
        bit_codes.encode(points, rotation), queries, rotation
    )
    exact = np.square(queries[:, None] - points).sum(axis=2)
    z_scores = (estimates - exact) / errors
    assert abs(z_scores.mean()) < 0.02 and 0.9 < z_scores.std() < 1.05
    assert (estimates - 3.5 * errors <= np.sort(exact)[:, 9:10]).mean() < 0.15


def test_recall_across_blocks_on_clusters_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = (
        100
        + 5 * rng.normal(size=(6, 20))[rng.integers(6, size=900)]
        + rng.normal(size=(900, 20))
    )
    points[::3] = points[0]
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors, shard_bytes=30_000, cell_rows=25)
    assert index.shard_count == 5
    assert_high_recall(
        index.search(vectors.filter("vec_id % 20 = 0"), block_bytes=2500), rows, 20
    )


def search_and_compare(points, query_stride):
    """Search a single shard and assert that the results match brute force."""
    ids = np.arange(len(points))
    rotation = bit_codes.rotation(points.shape[1], 256, 0)
    cells = list(make_cells(ids, points, 128, rotation))
    assert sorted(np.concatenate([cell.ids for cell in cells])) == ids.tolist()
    search = Search(
        ids[::query_stride], points[::query_stride], 10, CONFIDENCE, rotation
    )
    search.visit(cells)
    query_ids, vec_ids, _ = search.found()
    assert list(zip(query_ids, vec_ids)) == [
        pair
        for pair, _ in brute_force_neighbours(
            list(enumerate(points.tolist())), query_stride
        )
    ]
    return search


def test_search_skips_distant_cells_and_computes_few_exact_distances():
    rng = np.random.default_rng(2)
    search = search_and_compare(
        10 * rng.normal(size=(16, 32))[rng.integers(16, size=8000)]
        + rng.normal(size=(8000, 32)),
        200,
    )
    assert (
        search.estimated_pairs < 0.3 * 40 * 8000
        and search.measured_pairs < 0.02 * 40 * 8000
    )


def test_search_scans_only_first_copies_of_duplicate_vectors():
    search = search_and_compare(np.tile([[1.0, 2.0], [3.0, 4.0]], (3000, 1)), 301)
    assert search.estimated_pairs <= 20 * 22


def test_preserves_double_precision(spark):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    vectors = create_df(
        spark, [(0, [1.0]), (1, [1 + 2**-39]), (2, [1 + 2**-40])], schema
    )
    result = build_index(vectors).search(vectors.filter("vec_id = 0"))
    assert sorted(result.collect()) == [(0, 1, 2, 2**-40), (0, 2, 1, 2**-39)]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (2, [9, 9]),
        (1, [1, 1]),
    ]
    rows += [(4, [1, 1, 1]), (None, [1, 1])]
    rows += enumerate(
        [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]], start=10
    )
    vectors = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": lit("x"), "block": lit("y")}
    )
    result = build_index(vectors).search(vectors.filter("vec_id NOT IN (1, 2, 3)"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(result.collect()) == [(0, 1, 1, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert build_index(empty_df).search(empty_df).collect() == []


def test_job_has_high_recall(spark, large_sample):
    rows = (
        jobs.read_table(spark, large_sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_high_recall(jobs.nearest_neighbours(spark, large_sample), rows, 100)
