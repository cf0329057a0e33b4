"""Tests for token encoding, counting and packing, using tiktoken and tokenizers as references."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, to_sorted_rows
from timepoint.llm import queries
from timepoint.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    MergeEncoder,
    decode_tokens,
    encode_texts,
    round_trip,
    resolve_tokenizer_path,
)
from timepoint.llm.packing import pack_sequences, write_length_buckets
from timepoint.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    line_sections,
)
from timepoint.llm.word_tokenizer import WordTokenizer
from timepoint.workspace import create_small_df


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, min_size=4),
    *[st.text("ab", max_size=25)] * 3,
)
def test_join_is_associative_and_matches_full_merge_for_any_ranks(
    merged_tokens, x, y, z
):
    encoder = MergeEncoder(
        {token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])}
    )
    a, b, c = (encoder.reduce(part.encode()) for part in (x, y, z))
    expected = encoder.merge((x + y + z).encode())
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text(" \n\t\x1c\x85\xa0'stlé1=."))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, text):
    assert unpack_token_ids(codec.encode(text)) == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_dataframe_round_trip_handles_edge_case_and_long_texts(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 80_000),
        prose(2, 3000).replace(" ", ""),
        "=" * 20_001,
        " " * 5000 + "a" * 9999,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    two_step_df = decode_tokens(encode_texts(docs, codec), codec)
    round_trip_df = round_trip(docs, codec)
    assert_same_table(round_trip_df, two_step_df.select(round_trip_df.columns))
    for row, text in zip(round_trip_df.collect(), texts, strict=True):
        ids = library.encode_ordinary(text or "")
        assert (unpack_token_ids(row.token_ids), row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            (text or "").encode(),
        )


def test_invalid_ids_decode_to_null(codec):
    assert [codec.decode(ids) for ids in (None, b"\1", b"\xff" * 4, b"")] == [
        None,
        None,
        None,
        b"",
    ]


def test_round_trip_query_encodes_once_without_shuffle(spark, sample_dir, capsys):
    queries.token_round_trip(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("converted("), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_token_counts_match_tokenizer_offsets(spark, codec, rule):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(0)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(n, 30, "the of 日é🙂") for n in range(20)),
        "information " * 30,
    ]
    rows = [
        (n, text, [("s", rng.randrange(9)) for _ in range(25)])
        for n, text in enumerate(texts)
    ]
    docs = create_small_df(
        spark,
        rows,
        "doc_id long, text string, parts array<struct<name: string, length: int>>",
    )
    result = count_tokens(docs.coalesce(2), codec, F.col("parts"), rule).collect()
    for doc_id, text in enumerate(texts):
        sections = sorted(row for row in result if row.doc_id == doc_id)
        assert [row.start for row in sections] + [len(text or "")] == [0] + [
            row.stop for row in sections
        ]
        spans, (counts, crossing_counts) = tokenizer.encode(
            text or ""
        ).offsets, np.zeros((2, len(sections)))
        for start, stop in spans:
            overlaps = np.array(
                [
                    max(min(stop, row.stop) - max(start, row.start), 0)
                    for row in sections
                ]
            )
            section_index = np.argmax(overlaps if rule == "majority" else overlaps > 0)
            counts += (
                overlaps / overlaps.sum()
                if rule == "proportional"
                else np.arange(len(sections)) == section_index
            )
            crossing_counts += (overlaps > 0) & (overlaps < stop - start)
        assert [row.n_tokens for row in sections] == pytest.approx(counts)
        assert [(row.n_crossing, row.doc_tokens) for row in sections] == [
            (count, len(spans)) for count in crossing_counts
        ]


def test_count_tokens_handles_field_line_and_invalid_sections(spark, codec):
    def collect_section_counts(docs, sections):
        result = count_tokens(
            with_conflicting_columns(docs).coalesce(1), codec, sections
        )
        return [
            (row.section, row.stop, row.n_tokens, row.n_crossing)
            for row in result.collect()
        ]

    fields_df = spark.sql(
        "SELECT NULL AS doc_id, 'Hello' AS title, 'world again' AS body, NULL AS note"
    )
    concatenated_df = concat_fields(fields_df, ["title", "body", "note"], separator=" ")
    assert collect_section_counts(concatenated_df, F.col("sections")) == [
        ("title", 6, 1, 1),
        ("body", 18, 3, 1),
        ("note", 18, 0, 0),
    ]
    expected_lines = [("opening", 4, 2, 0), ("blank", 5, 1, 0), ("body", 8, 1, 0)]
    assert collect_section_counts(
        documents(spark, ["one\n\ntwo", None]), line_sections()
    ) == [*expected_lines, (None, 0, 0, 0)]
    invalid_sections = F.expr("array(NULL, named_struct('name', 'n', 'length', -4))")
    assert collect_section_counts(documents(spark, ["one"]), invalid_sections) == [
        (None, 0, 0, 0),
        ("n", 0, 0, 0),
        (None, 3, 1, 0),
    ]


def test_cached_word_encoding_matches_full_text_encoding():
    path = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    rng = random.Random(0)
    fragments = [
        *"asTİΣé日1'.,!#|< \n\x0b\x1c\x85\xa0\u0301",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    tokenizer = WordTokenizer(path)
    reference_tokenizer = Tokenizer.from_file(path)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ]
        ids, end_offsets = tokenizer.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, end_offsets[:-1])
        ] == expected


@pytest.mark.parametrize(
    ("name", "max_length"),
    [(queries.WORD_TOKENIZER_FILE, 2048), ("byte_bpe_50k.json", 16)],
)
def test_packing_splits_documents_into_power_of_two_sequences(
    spark, tmp_path, name, max_length
):
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ e ́x",
        prose(1, 9000),
        *("a " * count for count in (2046, 2047, 2048)),
        "x",
    ]
    doc_ids = [*range(len(texts) - 2), None, 3]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        tokens = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        start = 0
        while remaining := len(tokens) - start:
            length = min(1 << remaining.bit_length() - 1, max_length)
            expected[
                doc_id, start, length, tokens[start : start + length], len(tokens)
            ] += 1
            start += length
    packed_df = pack_sequences(
        with_conflicting_columns(documents(spark, texts, doc_ids)),
        WordTokenizer(resolve_tokenizer_path(name)),
        max_length,
    )
    rows = packed_df.orderBy("sequence_id").collect()
    assert (
        Counter(
            (
                r.doc_id,
                r.start,
                r.length,
                tuple(unpack_token_ids(r.token_ids)),
                r.doc_tokens,
            )
            for r in rows
        )
        == expected
    )
    assert [(row.sequence_id, row.length) for row in rows] == list(
        enumerate(sorted(row.length for row in rows))
    )
    write_length_buckets(packed_df, str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={row.length}" for row in rows
    }


def test_packing_query_computes_sequence_checksums(spark, tmp_path):
    documents(spark, [None]).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_sorted_rows(queries.training_sequences(spark, str(tmp_path))) == [
        (0, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)
    ]
