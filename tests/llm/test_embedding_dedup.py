"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from gaugewell.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    estimate_num_passes,
)
from tests.llm.texts import find_connected_components, make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    directions = rng.standard_normal(vectors.shape)
    directions = unit(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions


def find_duplicates_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    cluster_ids = [
        min(members)
        for members in find_connected_components(
            len(vectors), zip(*np.nonzero(adjacency))
        )
    ]
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in range(len(vectors))
    ]


def find_duplicates_with_spark(spark, vectors: np.ndarray, **options) -> list[tuple]:
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    return sorted(
        map(tuple, find_near_duplicate_vectors(vectors_df, **options).collect())
    )


def test_matches_brute_force_for_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.standard_normal((200, 24)))
    tight_cluster = rotate_vectors(centres[[0] * 300], 0.995, rng)
    loose_cluster = rotate_vectors(
        centres[[1] * 200], rng.uniform(0.94, 0.99, (200, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                tight_cluster,
                loose_cluster,
                loose_cluster[:20],
                centres[[2] * 50],
                3 * centres[:9],
            ]
        )
    )
    assert find_duplicates_with_spark(
        spark, vectors, window=64, block_vectors=40
    ) == find_duplicates_brute_force(vectors)


def test_meets_recall_at_threshold_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    centres = unit(rng.standard_normal((600, 48)))
    vectors = np.vstack(
        [
            centres,
            rotate_vectors(centres[:400], 0.9001, rng),
            rotate_vectors(centres[400:], 0.8999, rng),
        ]
    )
    approximate = find_duplicates_with_spark(spark, vectors, window=64, recall=0.9)
    exact = find_duplicates_brute_force(vectors)
    assert all(
        approximate_row[1] <= exact_row[1]
        for approximate_row, exact_row in zip(approximate, exact)
    )
    assert sum(row[1] for row in approximate) >= 0.9 * sum(row[1] for row in exact)

    many_partitions_session = spark.newSession()
    many_partitions_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    many_partitions_session.conf.set("spark.sql.shuffle.partitions", 23)
    assert find_duplicates_with_spark(
        many_partitions_session, vectors, window=64, recall=0.5
    ) == find_duplicates_with_spark(spark, vectors, window=64, recall=0.5)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300, 0.0]),
        (None, [1.0, -0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (14, [0.0, 1.0]),
        (14, [0.0, 1.0]),
        (15, [1.0]),
        *enumerate(invalid_vectors),
    ]
    actual = find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA)).collect()
    expected = [
        (10, 3, 10, True),
        (11, 3, 10, False),
        (12, 3, 10, False),
        (None, 3, 10, False),
        (13, 0, 13, True),
    ]
    expected += [(14, 1, 14, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 15)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_num_passes_grows_with_vector_count():
    assert [
        estimate_num_passes(count, 0.9, 256, 0.9) for count in (0, 256, 10**6, 10**9)
    ] == [1, 1, 14, 68]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()
