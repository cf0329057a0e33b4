"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately would miscount, because tokens can cross section boundaries. Instead, each token
is mapped to its character span, and the spans are joined to the sections. Both are sorted within a document,
so this interval join runs as a merge inside the task and no tokens are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.bpe import BytePairCodec
from timepoint.llm.spread import broadcast_with_code
from timepoint.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    expand_counts,
    flatten_strings,
    lengths_to_offsets,
    run_starts,
)

ALLOCATION_RULES = ("majority", "first", "proportional")
BYTES_AT_ONCE = 1 << 19

_COUNTS_SCHEMA = (
    "doc_id long, section_no long, section string, start long, stop long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)


def line_sections(text_col: str = "text") -> Column:
    """Return one section per line, including its line break: ``opening`` first, then ``body`` or ``blank``."""

    def to_section(line: Column, line_no: Column) -> Column:
        name = (
            F.when(line_no == 0, "opening")
            .when(line.rlike(r"\S"), "body")
            .otherwise("blank")
        )
        return F.struct(name.alias("name"), (F.length(line) + 1).alias("length"))

    return F.transform(F.split(F.make_valid_utf8(text_col), "\n"), to_section)


def concat_fields(
    df: DataFrame, fields: list[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into a ``text`` column and add its ``sections``. Null fields are treated as empty."""
    values = [
        F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))
        for name in fields
    ]
    lengths = [F.length(value) + len(separator) for value in values]
    sections = [
        F.struct(F.lit(name).alias("name"), length.alias("length"))
        for name, length in zip(fields, lengths)
    ]
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )


def _token_char_tables(codec: BytePairCodec) -> tuple[np.ndarray, np.ndarray]:
    """Return, per token ID, the number of characters starting in the token and whether it starts mid-character."""
    data, offsets = flatten_strings(codec.vocabulary)
    is_char_start = data & 0xC0 != 0x80
    return (
        np.diff(lengths_to_offsets(is_char_start)[offsets]),
        ~is_char_start[offsets[:-1]],
    )


def _normalize_sections(
    sections: pa.ListArray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Adjust sections to cover each text exactly, and return their document index, number, name and length."""
    counts = sections.value_lengths().fill_null(0).to_numpy()
    flat_sections = sections.flatten()
    doc_idx, section_no = expand_counts(counts + 1)
    is_remainder = section_no == counts[doc_idx]
    text_lengths = np.diff(text_bounds)[doc_idx]
    lengths = text_lengths.copy()
    lengths[~is_remainder] = np.clip(
        flat_sections.field("length").fill_null(0).to_numpy(),
        0,
        text_lengths[~is_remainder],
    )
    offsets = lengths_to_offsets(lengths)
    doc_starts = offsets[np.arange(len(section_no)) - section_no]
    lengths = np.minimum(offsets[1:] - doc_starts, text_lengths) - np.minimum(
        offsets[:-1] - doc_starts, text_lengths
    )
    names = flat_sections.field("name").take(
        pa.array(np.cumsum(~is_remainder) - 1, mask=is_remainder)
    )
    keep_mask = ~is_remainder | (lengths > 0) | (section_no == 0)
    return (
        doc_idx[keep_mask],
        section_no[keep_mask],
        names.filter(keep_mask),
        lengths[keep_mask],
    )


def _allocate_tokens(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each section delimited by ``bounds``."""
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, stops) - 1
    counts = np.bincount(first[first == last], minlength=len(bounds) - 1).astype(float)
    crossing = np.flatnonzero(first < last)
    token, section_offset = expand_counts(last[crossing] - first[crossing] + 1)
    token, section = crossing[token], first[crossing[token]] + section_offset
    overlap = np.minimum(stops[token], bounds[section + 1]) - np.maximum(
        starts[token], bounds[section]
    )
    if rule == "proportional":
        np.add.at(counts, section, overlap / (stops[token] - starts[token]))
    else:
        priority_order = np.lexsort(
            (-overlap if rule == "majority" else section_offset, token)
        )
        np.add.at(counts, section[priority_order[run_starts(token)]], 1)
    return counts, np.bincount(section[overlap > 0], minlength=len(counts))


def _count_section_tokens(
    docs: pa.RecordBatch, codec: BytePairCodec, char_tables: tuple, rule: str
) -> pa.RecordBatch:
    encoded = [codec.encode(text) for text in docs["text"].to_pylist()]
    ids = np.frombuffer(b"".join(encoded), "<u4")
    doc_tokens = np.array([len(packed) // 4 for packed in encoded])
    char_counts, starts_mid_char = char_tables
    char_offsets = lengths_to_offsets(char_counts[ids])
    text_bounds = char_offsets[lengths_to_offsets(doc_tokens)]
    doc_idx, section_no, names, lengths = _normalize_sections(
        docs["sections"], text_bounds
    )
    bounds = lengths_to_offsets(lengths)
    n_tokens, n_crossing = _allocate_tokens(
        char_offsets[:-1] - starts_mid_char[ids], char_offsets[1:], bounds, rule
    )
    start = bounds[:-1] - text_bounds[doc_idx]
    columns = [
        docs["doc_id"].take(doc_idx),
        section_no,
        names,
        start,
        start + lengths,
        n_tokens,
        n_crossing,
        doc_tokens[doc_idx],
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _COUNTS_SCHEMA.split(",")]
    )


def count_tokens(
    docs: DataFrame, codec: BytePairCodec, sections: Column, rule: str = "majority"
) -> DataFrame:
    """Return one row per section, with its ``start`` and ``stop`` character offsets and its token count.

    ``sections`` is an array of consecutive sections, as structs of ``name`` and ``length`` in characters. Sections
    are clipped to the text, null or negative lengths count as 0, and any remaining text becomes an unnamed section.
    As a result, ``n_tokens`` always sums to ``doc_tokens``, and even a null or empty text produces a row. Every
    input row is counted in full, including duplicates and rows with a null ID. Other columns are ignored, and
    empty input returns no rows.

    A token that spans multiple sections counts toward ``n_crossing`` in each, and is allocated according to ``rule``:

    - ``majority``: to the section containing most of its characters, with ties going to the earliest;
    - ``first``: to the section containing its first character;
    - ``proportional``: to all of them, in proportion to the overlap.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    broadcast_codec = broadcast_with_code(docs.sparkSession, codec)

    def count_partition(batches: Batches) -> Batches:
        char_tables = _token_char_tables(broadcast_codec.value)
        for batch in split_batches_by_bytes(batches, "text", BYTES_AT_ONCE):
            yield _count_section_tokens(batch, broadcast_codec.value, char_tables, rule)

    def cast_section(section: Column) -> Column:
        return F.struct(
            section["name"].cast("string").alias("name"),
            section["length"].cast("bigint").alias("length"),
        )

    text = F.make_valid_utf8("text").alias("text")
    sections = F.transform(sections, cast_section).alias("sections")
    return docs.select(F.col("doc_id").cast("bigint"), text, sections).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
