"""Tests for suffix sorting and repeated span removal against brute-force substring sorting and counting."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from timepoint.llm import queries, repeated_spans
from timepoint.llm.repeated_spans import remove_repeated_spans, strip_repeated_text
from timepoint.llm.suffix_sort import Suffixes


def brute_force_spans(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(docs, texts, length, **kwargs):
    actual = remove_repeated_spans(docs, length, **kwargs).collect()
    expected = dict(zip(texts, brute_force_spans(texts, length)))
    assert Counter(row.text for row in actual) == Counter(texts)
    for row in actual:
        assert (row.spans, row.kept_bytes) == expected[row.text]


def build_all_suffixes(data, groups):
    starts = np.arange(len(data))
    return Suffixes(np.frombuffer(data, np.uint8), starts, len(data) - starts, groups)


@settings(deadline=None, max_examples=60)
@given(st.text("ab\0", min_size=1, max_size=70), st.integers(1, 70))
def test_suffixes_are_sorted_within_groups(text, group_size):
    groups = np.arange(len(text)) // group_size
    order, lcp = build_all_suffixes(text.encode(), groups).sort()
    assert list(order) == sorted(range(len(text)), key=lambda i: (groups[i], text[i:]))
    expected_lcp = [
        len(os.path.commonprefix([text[order[i - 1] :], text[order[i] :]]))
        for i in range(len(text))
    ]
    assert list(lcp) == [
        length if i % group_size else -1 for i, length in enumerate(expected_lcp)
    ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so "ab" and "ba" collide.
    data = b"abbaabbabaab"
    suffixes = build_all_suffixes(data, np.zeros(len(data)))
    with pytest.raises(ValueError, match="collision"):
        suffixes.sort(bases=[1])
    assert list(suffixes.sort(bases=[1, 257])[0]) == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = prose(1, 200)
    split_passage = prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{n}{passage[:199]}{n}" for n in "12"),
        *(f"{n}{passage[300:500]}{n}" for n in "34"),
        f"{passage[600:800]}|{passage[600:800]}{passage[300:500]}",
        *(split_passage[:150], split_passage[150:300], split_passage[:300]),
        *("a" * 200, "b" * 201, "é" * 101, "word " * 300),
        *[prose(3, 70)] * 3,
        prose(4, 60_000) + passage[850:],
        "5" + passage[850:],
    ]
    ids = [None, 7, 7, -1] * len(texts)
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, texts, ids)), texts, 200
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_anchor_groups_are_split_without_losing_matches(spark):
    passage = prose(5, 45)
    texts = [
        f"{prose(n, 30)}{passage[n % 7 : 150 + 2 * n]}{prose(-n - 99, 30)}"
        for n in range(10, 70)
    ]
    assert_matches_brute_force(documents(spark, texts), texts, 200, max_group=3)


@pytest.mark.parametrize("length", [1, 11])
def test_handles_dense_repeats_in_chunked_texts(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_spans, "BYTES_AT_ONCE", 160)
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(20)] + [
        "abc"
    ]
    assert_matches_brute_force(documents(spark, texts), texts, length)


def test_stripping_preserves_utf8_boundaries_and_other_columns(spark):
    # The accented letters on each side share one of their two UTF-8 bytes.
    passage = prose(6, 50)
    docs = with_conflicting_columns(
        documents(
            spark, [f"aé{passage}éb", f"cũ{passage}èd", passage, None, "", "clean"]
        )
    )
    stripped_df = strip_repeated_text(docs)
    assert stripped_df.columns == docs.columns
    assert to_sorted_rows(stripped_df.select("doc_id", "text")) == [
        (0, "ab"),
        (1, "cd"),
        (3, None),
        (4, ""),
        (5, "clean"),
    ]


def test_handles_long_text_with_thousands_of_spans(spark):
    passage = prose(7, 45)
    unique_parts = [
        f"{chr(0x100 + n % 1500)}{n:08x}{n * 7919:016x}" for n in range(20_000)
    ]
    text = "".join(f"{part}{'=' * 50}{part[::-1]}|{passage}|" for part in unique_parts)
    (result,) = (
        remove_repeated_spans(documents(spark, [text]))
        .select("spans", "kept_bytes")
        .collect()
    )
    assert (
        len(result.spans) == len(unique_parts) == result.kept_bytes.count(b"=" * 50)
        and b"|" not in result.kept_bytes
    )


def test_query_matches_brute_force_on_sample_corpus(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids, texts = zip(
        *to_sorted_rows(
            queries.read(spark, sf_dir, "documents").select("doc_id", "text")
        )
    )
    assert to_sorted_rows(queries.repeated_passages(spark, sf_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_spans(texts, 200)
        )
    ]
