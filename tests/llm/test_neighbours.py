import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm.kd_tree import KdCells, KdTree
from tallylake.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from tallylake.llm.queries import embedding_neighbours
from tallylake.llm.tables import read_corpus
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import collect_by_id, create_df, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(np.array(vector))
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-math.fsum(unit_vectors[query_id] * vector), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    "degrees, share, tabled", [(1, 0.95, 3.841), (6, 0.5, 5.348), (12, 0.99, 26.217)]
)
def test_chi_square_quantiles_match_reference_values(degrees, share, tabled):
    assert chi_square_quantile(degrees, share) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("count", [1, 7, 1001])
def test_kd_tree_yields_each_point_once_in_distance_order(count):
    points = np.random.default_rng(count).integers(-4, 5, (count, 3)).astype(float)
    indices, distances = map(
        np.concatenate,
        zip(*KdTree(points, leaf_size=4).nearest_first(np.array([0.5, 1, -2]))),
    )
    assert sorted(indices) == list(range(count))
    assert (
        distances.tolist()
        == sorted(distances)
        == ((points[indices] - [0.5, 1, -2]) ** 2).sum(axis=1).tolist()
    )


def test_radius_search_covers_all_points_in_range_and_prunes_most_cells():
    points = np.random.default_rng(0).normal(size=(2000, 3))
    cells = KdCells(points[:500], depth=5)
    _, candidate_cells = cells.within(points[:1], np.array([0.2]))
    assert set(
        cells.home(points[((points - points[0]) ** 2).sum(axis=1) <= 0.2])
    ) <= set(candidate_cells)
    assert len(candidate_cells) < cells.count / 2


def test_embedding_neighbours_reaches_90_percent_recall_with_exact_scores(
    spark, large_dir
):
    vectors = collect_by_id(
        read_corpus(spark, large_dir, "embeddings"), "embedding", "vec_id"
    )
    neighbours_df = embedding_neighbours(spark, large_dir)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in neighbours_df.collect()
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-12)
        for pair in actual.keys() & expected.keys()
    )


@pytest.mark.parametrize("confidence", [0.98, 1.0])
def test_partitioned_search_preserves_recall_on_skewed_data(spark, confidence):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(12, 16))[rng.integers(12, size=600)]
        + rng.normal(size=(600, 16)) / 5
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = collect_tuples(
        nearest_neighbours(
            vectors_df,
            vectors_df.filter("vec_id < 200"),
            SearchConfig(confidence=confidence, part_rows=40),
        )
    )
    expected = brute_force_neighbours(vectors, range(200), 5)
    if confidence == 1:
        assert_same_rows(actual, expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)
    assert [row[2] for row in actual if row[0] == 6] == [0, 3, 9, 12, 15]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, 1e300]),
        (4, [-1.0, 0.0]),
        (5, [1.0] * 3),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [-math.inf, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        create_df(
            spark, [*valid_rows, *invalid_rows, (None, [1.0, 0.0])], VECTORS_SCHEMA
        )
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter(~F.col("vec_id").isin(2, 3, 4))
    )
    assert collect_tuples(neighbours_df) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(
        create_df(spark, [], VECTORS_SCHEMA),
        create_df(spark, [(1, [1.0])], VECTORS_SCHEMA),
    ).isEmpty()
