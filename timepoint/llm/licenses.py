"""Licence notice detection using an exact set-similarity join (PPJoin; Xiao et al., 2008) in pure Spark SQL.

Texts are split into overlapping blocks of words, so notices are found even if wrapped, reordered or lightly
reworded. A block matches a template if it contains enough of the template's distinct words. Words are ordered by
block frequency across the corpus, rarest first. A matching block and template must then share a word in their
prefixes, so prefix filtering leaves few candidate pairs to verify.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.license_notices import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from timepoint.llm.spread import checkpoint_step
from timepoint.workspace import create_small_df

MIN_CONTAINMENT_PERCENT = 80
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def tokenize_words(text: str) -> list[str]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing ASCII letters only."""
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


def block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the stride in words. Blocks are two strides long, so any passage up to one stride fits in a block."""
    return max(len(tokenize_words(template.notice)) for template in templates) * 3 // 2


def _phrase_positions(words: Column, phrase: str) -> Column:
    """Return the zero-based word positions at which the phrase occurs."""
    phrase_words = tokenize_words(phrase)
    starts = F.sequence(F.lit(0), F.size(words) - 1)
    positions = F.filter(
        starts,
        lambda start: reduce(
            and_,
            (F.get(words, start + i) == word for i, word in enumerate(phrase_words)),
        ),
    )
    return F.when(F.array_contains(words, phrase_words[0]), positions).otherwise(
        F.array().cast("array<int>")
    )


def _blocks(words: Column, templates: Sequence[LicenseTemplate]) -> Column:
    """Split words into blocks, preserving order and keeping only template words, since no others affect overlap."""
    stride = block_stride(templates)
    vocabulary = sorted(
        {word for template in templates for word in tokenize_words(template.notice)}
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - stride, F.lit(1)), F.lit(stride)
    )
    return F.transform(
        starts,
        lambda start: F.filter(
            F.slice(words, start, 2 * stride), lambda word: word.isin(vocabulary)
        ),
    )


def _build_prefix_index(
    blocks: DataFrame, templates: Sequence[LicenseTemplate], min_percent: int
) -> tuple[list[str], list[tuple]]:
    """Return the template vocabulary by descending frequency, and an index row per token in each template's prefix."""
    word_counts = dict(
        blocks.select(F.explode(F.array_distinct("words")))
        .groupBy("col")
        .count()
        .collect()
    )
    word_sets = [set(tokenize_words(template.notice)) for template in templates]
    vocabulary = sorted(
        set().union(*word_sets), key=lambda word: (-word_counts.get(word, 0), word)
    )
    index_rows = []
    for template_id, words in enumerate(word_sets):
        tokens = sorted((vocabulary.index(word) + 1 for word in words), reverse=True)
        required_overlap = -(-len(tokens) * min_percent // 100)
        prefix = tokens[: len(tokens) - required_overlap + 1]
        index_rows += [
            (token, len(tokens) - pos, template_id, tokens, required_overlap)
            for pos, token in enumerate(prefix)
        ]
    return vocabulary, index_rows


def containment_join(
    blocks: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return one row per block and ``template`` index whose word ``containment`` meets ``min_percent``.

    Only template words are counted and collected to the driver, and only template prefixes are broadcast.
    """
    vocabulary, index_rows = _build_prefix_index(blocks, templates, min_percent)
    prefix_index = create_small_df(
        blocks.sparkSession,
        index_rows,
        "token long, room int, template int, wanted array<long>, needed int",
    )
    min_overlap = min(row[-1] for row in index_rows)
    # A token is the word's frequency rank, so the largest token is the rarest word.
    tokens = F.transform(
        F.array_distinct("words"),
        lambda word: F.array_position(F.lit(vocabulary), word),
    )
    probes = blocks.filter(F.size("words") >= min_overlap).withColumn(
        "tokens", F.sort_array(tokens, asc=False)
    )
    num_tokens = F.size("tokens")
    required_overlap = F.col("needed")
    prefix = F.slice("tokens", 1, F.greatest(num_tokens - min_overlap + 1, F.lit(0)))
    probes = probes.select("*", F.posexplode(prefix).alias("at", "token"))
    length_filter = num_tokens >= required_overlap
    positional_filter = F.least(num_tokens - F.col("at"), "room") >= required_overlap
    candidates = probes.join(F.broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )
    # Deduplicate pairs by keeping only the row for their rarest shared token.
    shared_tokens = F.array_intersect("tokens", "wanted")
    matches = candidates.filter(
        (F.size(shared_tokens) >= required_overlap)
        & (F.array_max(shared_tokens) == F.col("token"))
    )
    return matches.select(
        *blocks.columns,
        "template",
        (F.size(shared_tokens) / F.size("wanted")).alias("containment"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return the licences mentioned anywhere in ``text``, with one row per input row, including duplicates.

    ``n_base`` counts exact phrase matches, ``first_word`` and ``last_word`` are the positions of the first and last
    match (null if there are none), and ``base_labels`` lists their labels. ``labels`` also includes each template
    matched by a block that contains its marker phrase. Both lists are sorted and comma-separated. ``score`` is the
    highest containment: 1 for a phrase match and 0 for no match. Null text is treated as empty, and ``doc_id`` may
    be null. Other columns are ignored, and empty input returns no rows.
    """
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0).alias("words"),
    )
    words = F.col("words")
    positions_by_phrase = F.array(
        *(_phrase_positions(words, phrase) for phrase in phrases.values())
    )
    scanned = checkpoint_step(
        tokenized.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size(words).cast("bigint").alias("n_words"),
            positions_by_phrase.cast("array<array<bigint>>").alias("places"),
            _blocks(words, templates).alias("blocks"),
        )
    )
    matches = containment_join(
        scanned.select("row", F.explode("blocks").alias("words")),
        templates,
        min_percent,
    )
    marker = F.lit(
        [f" {' '.join(tokenize_words(template.mark))} " for template in templates]
    )[F.col("template")]
    label = F.lit([template.label for template in templates])[F.col("template")]
    confirmed_matches = matches.filter(
        F.concat_ws(" ", F.lit(""), "words", F.lit("")).contains(marker)
    )
    matches_by_row = confirmed_matches.groupBy("row").agg(
        F.collect_set(label).alias("found"), F.max("containment").alias("best")
    )

    positions = F.flatten("places")
    base_labels = F.filter(
        F.lit(list(phrases)).cast("array<string>"),
        lambda _, i: F.size(F.col("places")[i]) > 0,
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(positions).cast("bigint").alias("n_base"),
        F.array_min(positions).alias("first_word"),
        F.array_max(positions).alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_labels, F.coalesce("found", base_labels))),
            ",",
        ).alias("labels"),
        F.when(F.size(positions) > 0, 1.0)
        .otherwise(F.coalesce("best", F.lit(0.0)))
        .alias("score"),
    )
