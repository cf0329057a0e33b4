"""Tests for the Hamming join and near-duplicate clustering against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, measure_max_shuffle_rows, to_sorted_rows
from timepoint.llm import queries, queries_sql
from timepoint.llm.hamming_join import (
    MultiIndex,
    find_close_pairs,
    build_shared_postings,
)
from timepoint.llm.minhash import SYMBOL_DTYPE, may_be_similar, parities, sketch
from timepoint.llm.near_duplicates import drop_near_duplicates, near_duplicates
from timepoint.workspace import create_small_df


def make_numbered_words(prefix, start, num_shingles):
    return " ".join(f"{prefix}{n}" for n in range(start, start + num_shingles + 4))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1), MultiIndex(7, 5, 2)], ids=["one error", "two errors"]
)
def test_hamming_join_returns_exactly_the_pairs_within_max_distance(spark, index):
    symbols = (
        np.random.default_rng(0)
        .integers(4, size=(90, index.length))
        .astype(SYMBOL_DTYPE)
    )
    groups = [0 if n % 3 else n for n in range(len(symbols))]
    rows = list(zip(range(len(symbols)), groups, map(bytes, symbols)))
    signatures = create_small_df(
        spark, rows, "id bigint, group bigint, signature binary"
    ).coalesce(2)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if groups[a] != groups[b]
    ]
    distances = {(a, b): (symbols[a] != symbols[b]).sum() for a, b in pairs}
    assert {index.max_distance, index.max_distance + 1} <= set(distances.values())
    actual = find_close_pairs(
        signatures, build_shared_postings(signatures, index), index, block_rows=2
    ).collect()
    assert sorted(tuple(sorted(pair)) for pair in actual) == [
        p for p, d in distances.items() if d <= index.max_distance
    ]


def make_ungrouped_signatures(spark, symbols):
    rows = [
        (n, n, bytes(signature))
        for n, signature in enumerate(symbols.astype(SYMBOL_DTYPE))
    ]
    return create_small_df(
        spark, rows, "id bigint, group bigint, signature binary"
    ).coalesce(2)


def test_similar_signatures_are_not_shuffled_once_per_shared_key(spark):
    index, count = MultiIndex(), 12
    signatures = make_ungrouped_signatures(spark, np.eye(count, index.length))
    pairs = find_close_pairs(
        signatures, build_shared_postings(signatures, index), index
    )
    assert measure_max_shuffle_rows(pairs) < 10 * count
    assert sorted(pairs.collect()) == list(combinations(range(count), 2))


def test_large_buckets_sharing_only_min_id_are_not_merged(spark):
    index = MultiIndex(8, 1, 0)
    symbols = np.arange(49 * 8).reshape(49, 8)
    buckets = [[0, *range(1 + chunk, 49, 8)] for chunk in range(8)]
    for chunk, bucket in enumerate(buckets):
        symbols[bucket, chunk] = symbols[0, chunk]
    signatures = make_ungrouped_signatures(spark, symbols)
    pairs = find_close_pairs(
        signatures, build_shared_postings(signatures, index), index, block_rows=2
    )
    # Each bucket is split into four blocks. Merging all buckets would produce 25.
    assert measure_max_shuffle_rows(pairs) <= 4 * sum(map(len, buckets))
    assert sorted(pairs.collect()) == sorted(
        pair for bucket in buckets for pair in combinations(bucket, 2)
    )


def test_signature_distances_have_binomial_mean_and_variance():
    index = MultiIndex()
    texts = pa.array(
        [
            make_numbered_words(f"{pair}.", start, 70)
            for pair in range(1500)
            for start in (0, 10)
        ]
    )
    symbols = index.matrix(sketch(texts, 5, index.length)["signature"])
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (160 * 0.25, 160 * 0.25 * 0.75), rel=0.1
    )
    assert distances.max() <= index.max_distance


@pytest.mark.parametrize("size", [7, 70, 700])
def test_parity_filter_rejects_dissimilar_sets_and_keeps_true_matches(size):
    texts = pa.array(
        [
            make_numbered_words("w", start, size)
            for start in (0, size // 7, size // 7 + size // 50 + 1)
        ]
    )
    is_candidate = may_be_similar(
        pa.record_batch(parities(texts, 5)), np.array([0, 0]), np.array([1, 2]), 75
    )
    assert list(is_candidate) == [True, False]


def test_clustering_handles_thresholds_chains_large_groups_and_edge_cases(spark):
    base_words = prose(1, 150).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_numbered_words("exact", start, 70) for start in (20, 0, 30, 10)),
        *(make_numbered_words("below", start, 69) for start in (0, 10)),
        *(
            "One  TWO\tthree",
            "one two three",
            "one two three four",
            "É b",
            "é b",
            "a " * 9,
            "a " * 5,
            "a " * 4,
        ),
        *(
            " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
            for n in range(140)
        ),
        *(" ".join(base_words[:60]) + " " + prose(n, 12) for n in range(2, 40)),
        *(prose(50, 3000) + suffix for suffix in ("", " and more")),
    ]
    docs = documents(spark, texts)
    expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS, documents=docs)
    assert expected.sort_by("doc_id")["component_id"].to_pylist()[16:22] == [
        16,
        16,
        16,
        16,
        20,
        21,
    ]
    assert_same_table(near_duplicates(with_conflicting_columns(docs)), expected)


def test_deduplicates_repeated_rows_and_ids(spark):
    text_a = prose(1, 40)
    text_b = prose(2, 40)
    long_text = prose(3, 200_000)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (None, text_a),
        (7, text_b),
        (7, long_text),
        (8, long_text + " end"),
        (9, None),
        (9, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "other") for doc_id in (5, 7, 9, None)
    ]


def test_handles_edge_case_rows_with_shared_boilerplate(spark):
    texts = [f"{prose(1, 70)} {prose(n, 20)}" for n in range(2, 10)]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, texts[5] + " end"),
        (None, texts[0]),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    components_df = near_duplicates(documents(spark, texts, ids)).select(
        "doc_id", "component_id"
    )
    assert to_sorted_rows(components_df) == [
        (n, 4 if n == 5 else n) for n in (0, 1, 2, 3, 3, 4, 4, 5, 6, 7, 8, 9, None)
    ]


def test_query_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_DOCUMENTS,
        documents=queries.read(spark, sample_dir, "documents"),
    )
    assert_same_table(queries.near_duplicate_documents(spark, sample_dir), expected)
