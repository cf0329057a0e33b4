"""Tests for the licence scan against brute-force block-template matching. The notices in these texts are synthetic."""

import random

import pytest

from tests.llm.samples import documents, prose, with_conflicting_columns
from tests.support import to_sorted_rows
from timepoint.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate
from timepoint.llm.licenses import (
    block_stride,
    containment_join,
    scan_licenses,
    tokenize_words,
)
from timepoint.workspace import create_small_df


@pytest.mark.parametrize("percent", [35, 80, 100])
def test_containment_join_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(16)]
    word_sets = [set(rng.sample(vocabulary, size)) for size in (3, 5, 5, 8, 10, 16)]
    blocks = [
        rng.choices(vocabulary, range(1, 17), k=rng.randrange(40)) for _ in range(300)
    ]
    templates = [
        LicenseTemplate("", "", " ".join(template_words))
        for template_words in word_sets
    ]
    blocks_df = create_small_df(
        spark, list(enumerate(blocks)), "n int, words array<string>"
    )
    matches_df = containment_join(blocks_df, templates, percent)
    assert to_sorted_rows(matches_df.drop("words")) == [
        (block_id, template_id, len(template_words & set(block)) / len(template_words))
        for block_id, block in enumerate(blocks)
        for template_id, template_words in enumerate(word_sets)
        if 100 * len(template_words & set(block)) >= percent * len(template_words)
    ]


def test_scan_handles_phrases_notices_and_edge_case_rows(spark):
    no_match = (0, None, None, "", "", 0)
    cases = [
        (None, (0, *no_match)),
        (" ...", (0, *no_match)),
        ("cc bye acc by écc by cc", (7, *no_match)),
        (
            "CC-BY cc cc_by. ALL\nrights, reserved",
            (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1),
        ),
        ("Licensed under CC BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1)),
        ("the General Public License", (4, 1, 1, 1, "gpl", "gpl", 1)),
        ("Distributed under the\nMIT license", (5, 0, None, None, "", "mit", 0.8)),
        ("Released under the Artistic License", (5, *no_match)),
        ("a MIT license", (3, *no_match)),
        (
            prose(1, 100_000) + " All rights reserved",
            (100_003, 1, 100_000, 100_000, "reserved", "reserved", 1),
        ),
    ]
    ids = [*range(len(cases) - 1), None]
    docs = with_conflicting_columns(documents(spark, [text for text, _ in cases], ids))
    result_df = scan_licenses(docs.union(docs))
    assert to_sorted_rows(result_df) == [
        (doc_id, *row) for doc_id, (_, row) in zip(ids, cases) for _ in range(2)
    ]


def test_detects_every_notice_at_any_offset(spark):
    cases = [
        (template, offset)
        for template in LICENSE_TEMPLATES
        for offset in range(0, 3 * block_stride(LICENSE_TEMPLATES), 5)
    ]
    texts = [
        "zz " * offset
        + "\n".join(tokenize_words(template.notice))
        + " zz" * (offset % 4 * 20)
        for template, offset in cases
    ]
    results = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    for row, (template, _) in zip(results, cases, strict=True):
        assert template.label in row.labels.split(",") and row.score == 1
