"""Tests for cover trees and the bit-sliced index, using brute-force pairwise comparison as the reference."""

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import reference_components, run_sql, with_conflicting_columns
from tests.support import assert_same_table, to_sorted_rows
from timepoint.llm import bit_slices, queries, queries_sql
from timepoint.llm.cover_tree import (
    MAX_LEVEL,
    CoverTree,
    build_tree_layout,
    find_similar_ranges,
)
from timepoint.llm.embedding_dedup import near_duplicate_vectors
from timepoint.llm.vector_search import build_index, quantise, search
from timepoint.workspace import create_small_df

INVALID_VECTORS = [None, [1.0, None], [1.0, nan], [inf, 1.0]]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        ).coalesce(3)
    )


def make_clustered_vectors(seed, count, width):
    rng = np.random.default_rng(seed)
    noise_scales = rng.choice([0, 1e-5, 0.02, 0.3, 3], (count, 1))
    return rng.normal(size=(4, width))[
        rng.integers(4, size=count)
    ] + noise_scales * rng.normal(size=(count, width))


def pairwise_cosine_similarity(a, b):
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def grown(vectors):
    order, levels = build_tree_layout(vectors)
    return CoverTree(vectors[order], levels)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = grown(make_clustered_vectors(0, 400, 3))
    for level in range(1, MAX_LEVEL):
        assert set(tree.bounds[level - 1]) <= set(tree.bounds[level])
        assert tree.radii[level].max() <= 2 / 2**level + 1e-9
        for first_child, child_count in zip(
            *tree.children(np.arange(len(tree.radii[level - 1])), level - 1)
        ):
            centres = tree.centres(first_child + np.arange(child_count), level)
            assert (
                np.linalg.norm(centres - centres[:, None], axis=2)
                + 9 * np.eye(child_count)
                > 2 / 2**level
            ).all()


@pytest.mark.parametrize("width", [1, 2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.3, 0.93, 0.9999])
def test_traversal_yields_each_similar_pair_once(width, min_cosine):
    tree_a, tree_b = map(
        grown, np.split(make_clustered_vectors(width, 500, width), [200])
    )
    match_counts = np.zeros((200, 300), int)
    num_range_pairs = 0
    for ranges_a, ranges_b in find_similar_ranges(tree_a, tree_b, min_cosine):
        for row_range, column_range in zip(ranges_a.T, ranges_b.T):
            match_counts[slice(*row_range), slice(*column_range)] += 1
            num_range_pairs += 1
    assert np.array_equal(
        match_counts,
        pairwise_cosine_similarity(tree_a.vectors, tree_b.vectors) >= min_cosine,
    )
    assert num_range_pairs < match_counts.sum() / 2


def test_near_duplicate_groups_match_brute_force_across_cell_levels(spark):
    vectors = make_clustered_vectors(1, 700, 6)
    labels = np.arange(700) % 7 // 6
    adjacency = (pairwise_cosine_similarity(vectors, vectors) >= 0.93) & (
        labels == labels[:, None]
    )
    roots = reference_components(range(700), zip(*np.nonzero(adjacency)))
    result = near_duplicate_vectors(
        embeddings(spark, list(zip(range(700), vectors.tolist(), labels))), cell_size=40
    )
    assert to_sorted_rows(result) == [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(700)
    ]


def test_near_duplicates_handle_edge_case_vectors_and_duplicate_rows(spark):
    singletons = [
        (n, vector, 1)
        for n, vector in enumerate(
            [*INVALID_VECTORS, [], [0.0, -0.0]] * 2 + [[1.0, 1.0, 0.0]], 10
        )
    ]
    singletons += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0], 2)]
    duplicates = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (4, [1e-310, 1e-310], 1),
    ]
    result = to_sorted_rows(
        near_duplicate_vectors(
            embeddings(spark, [*singletons, *duplicates, (None, [1.0, 1.0], 1)])
        )
    )
    assert result[:4] == [
        (2, 3, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, False),
        (4, 3, 2, False),
    ]
    assert result[4:] == [(n, 0, n, True) for n, _, _ in singletons] + [
        (None, 0, None, True)
    ]


@settings(deadline=None, max_examples=50)
@given(
    st.integers(0, 999),
    st.integers(1, 140),
    st.integers(1, 7),
    st.integers(0, 25),
    st.integers(1, 12),
)
def test_bit_sliced_weighted_sums_and_top_k_match_numpy(
    seed, num_rows, width, num_bits, k
):
    rng = np.random.default_rng(seed)
    columns = rng.integers(2**num_bits, size=(width, num_rows))
    weights = rng.integers(2**num_bits, size=(3, width))
    candidate_mask = rng.random((3, num_rows)) < 0.9
    sums = bit_slices.weighted_sums(bit_slices.to_bit_slices(columns), weights)
    query_indices, row_indices = bit_slices.top_k_rows(
        sums, bit_slices.pack_bits(candidate_mask), k
    )
    assert np.array_equal(
        bit_slices.gather_values(sums, query_indices, row_indices),
        (weights @ columns)[query_indices, row_indices],
    )
    for query, scores in enumerate(weights @ columns):
        assert set(row_indices[query_indices == query]) == set(
            sorted(np.flatnonzero(candidate_mask[query]), key=lambda n: -scores[n])[:k]
        )


@pytest.mark.parametrize("k", [10, 500])
def test_search_handles_ties_extreme_values_and_invalid_rows(spark, k):
    vectors = (np.random.default_rng(0).integers(-3, 3, (150, 3)) / 2000).tolist()
    vectors += [[], [-0.3], [0.0] * 3, [2e6, -2e6, 0.1], [-2e6, 2e6, 0.5, 7.0]]
    valid_rows = [
        (n, vector, None) for n, vector in [*enumerate(vectors), (153, vectors[153])]
    ]
    invalid_rows = [
        (n, vector, 1) for n, vector in enumerate([*INVALID_VECTORS, [1e30, 0.0]], 200)
    ] + [(None, [9.0], 1)]
    quantised_df = quantise(embeddings(spark, valid_rows[::-1] + invalid_rows))
    result = search(
        build_index(quantised_df, block_rows=70),
        quantised_df.filter("vec_id >= 140"),
        k,
        block_queries=6,
    )
    int_vectors = [
        (n, [int(x * 1024 // 1) for x in vector]) for n, vector, _ in valid_rows
    ]
    expected = []
    for query_id, weights in int_vectors[140:-1]:
        ranked = sorted(
            (-sum(x * w for x, w in zip(vector, weights)), n)
            for n, vector in int_vectors
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    assert to_sorted_rows(result) == expected


@pytest.mark.parametrize("block_rows", [1, 4])
def test_search_includes_large_magnitude_vectors_and_ranks_exactly(spark, block_rows):
    vectors = [
        [1.0, 0.5],
        [1e7, 0.0],
        [-1e7, 3.0],
        [9e15, 1.0],
        [-9e15, -9e15],
        [9e15, 2.0],
        [9e15, 9e15],
        [0.0, -1.0],
    ]
    quantised_df = quantise(
        embeddings(
            spark, [(n, vector, 1) for n, vector in enumerate(vectors)]
        ).coalesce(1)
    )
    int_vectors = [[int(x * 1024) for x in vector] for vector in vectors]
    expected = []
    for query_id, (a, b) in enumerate(int_vectors):
        ranked = sorted(
            (-a * x - b * y, n) for n, (x, y) in enumerate(int_vectors) if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score if abs(neg_score) < 2**63 else None)
            for rank, (neg_score, n) in enumerate(ranked[:6], 1)
        ]
    assert (0, 4, 1, 1024 * 1024 * 10**7) in expected and (6, 1, 5, None) in expected
    assert (
        to_sorted_rows(search(build_index(quantised_df, block_rows), quantised_df, k=6))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_vectors, queries_sql.NEAR_DUPLICATE_VECTORS),
        (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS),
    ],
    ids=["groups", "search"],
)
def test_queries_match_reference_sql_on_sample_vectors(spark, sample_dir, query, sql):
    assert_same_table(
        query(spark, sample_dir),
        run_sql(sql, embeddings=queries.read(spark, sample_dir, "embeddings")),
    )
