"""Tests for the quality and language classifiers on held-out documents."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows
from timepoint.llm import language, quality, queries
from timepoint.llm.byte_network import ByteNetwork, train_network
from timepoint.llm.text_signals import SIGNALS, compute_signals
from timepoint.workspace import create_small_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_signals_match_hand_computed_values():
    null_signals, actual = (
        dict(zip(SIGNALS, row**2))
        for row in compute_signals(pa.array([None, "Go go go go, now!!\n12"]))
    )
    expected = {
        "capitals": 1 / 21,
        "digits": 2 / 21,
        "spaces": 4 / 21,
        "exclamations": 2 / 21,
        "short_words": 5 / 6,
    }
    expected |= {
        "repeated_words": 2 / 6,
        "top_word": 2 / 6,
        "stutters": 2 / 6,
        "repeated_triples": 0,
        "brevity": 1 / 6,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert null_signals == dict.fromkeys(SIGNALS, 0) | {"brevity": 1}


def test_quality_classifier_is_accurate_on_held_out_labels(spark, large_sample_dir):
    docs, labels = (
        queries.read(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.co_train(docs, labels.where("doc_id % 3 = 0"))
    scored = (
        quality.score_quality(docs, model)
        .join(labels.where("doc_id % 3 != 0"), "doc_id")
        .toPandas()
    )
    assert (
        scored.kept[scored.quality == 1].mean() > 0.99
        and scored.kept[scored.quality == 0].mean() < 0.03
    )
    assert ((scored.score - scored.quality) ** 2).mean() < 0.01
    assert scored.metadata_score.std() < 0.05


def test_co_training_propagates_pseudo_labels_between_views(spark):
    # Synthetic junk: only all-caps text from the source "spam" is labelled, but it also has symbol-heavy text.
    def make_text(kind, seed):
        return {
            "prose": prose(seed, 60),
            "shouting": prose(seed, 60).upper(),
            "signs": prose(seed, 60).replace("e", "#"),
        }[kind]

    doc_specs = (
        [("prose", "press")] * 300
        + [("shouting", "spam")] * 300
        + [("signs", "spam"), ("shouting", "new")] * 100
    )
    rows = [
        (n, make_text(kind, n), source) for n, (kind, source) in enumerate(doc_specs)
    ]
    docs = create_small_df(
        spark, rows, "doc_id long, text string, source string"
    ).coalesce(2)
    labels = create_small_df(
        spark, [(n, int(n < 300)) for n in range(600)], LABELS_SCHEMA
    )
    test_df = create_small_df(
        spark,
        [(make_text("signs", -1), None), (None, "new")],
        "text string, source string",
    ).coalesce(1)
    for rounds, should_propagate in ((0, False), (2, True)):
        model = quality.co_train(
            docs,
            labels,
            settings=quality.CoTrainingConfig(rounds=rounds, confidence=0.9),
        )
        symbols_row, new_source_row = quality.score_quality(test_df, model).collect()
        assert (symbols_row.text_score < 0.2, new_source_row.metadata_score < 0.2) == (
            should_propagate,
            should_propagate,
        )
        assert all(model.received.values()) == should_propagate


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([(3, 0), (3, 1), (4, None), (None, 0)], 0.5, 0.5),
        ([(3, 1), (3, 1), (3, 0), (4, 1)], 0.9, 1),
    ],
    ids=["no usable label", "one class"],
)
def test_quality_classifier_handles_edge_case_rows(spark, labels, low, high):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "x"]
    docs = documents(spark, texts, [*range(8), None, 3]).withColumn(
        "source", F.lit(None).cast("string")
    )
    model = quality.co_train(
        docs := with_conflicting_columns(docs),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == len(texts) and all(low <= row.score <= high for row in scored)
    assert all(row.kept == bool((row.text or "").strip()) for row in scored)
    assert quality.filter_by_quality(docs, model).collect() == docs.collect()[3:]


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=shape) for shape in [(256, 2), (6, 4), 4, (4, 3), 3])
    )
    windows = rng.integers(7, size=(5, 9), dtype=np.uint8)
    classes = np.array([0, 1, 2, 0, 1])
    for name, grad in vars(network.gradient(windows, classes)).items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        perturbed = [
            replace(network, **{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            -net.log_probabilities(windows)[np.arange(5), classes].mean()
            for net in perturbed
        )
        assert (grad * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        )


def test_wide_conv_filters_learn_byte_order():
    windows = np.array([list(b"abc" * 8), list(b"cba" * 8)], np.uint8)
    assert list(
        train_network(windows, np.arange(2), steps=60)
        .log_probabilities(windows)
        .argmax(axis=1)
    ) == [0, 1]


def test_language_id_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read(spark, sample_dir, "documents")
    corrupted_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert 0.2 < predictions.held_out.mean() < 0.3 and "xx" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98 and predictions.score.between(0, 1).all()


def test_sampling_deduplicates_and_caps_windows_per_language(spark):
    rows = [(prose(n, 90), "common") for n in range(600)] + [
        (prose(-n, 90), "copied") for n in (1, 2)
    ] * 20
    sample = language._sample_windows(
        create_small_df(spark, rows, "text string, lang string"),
        per_language=64,
        max_windows=1000,
    )
    assert Counter(sample["lang"].to_pylist()) == {"common": 64, "copied": 8}


def test_language_id_uses_full_text_and_is_undetermined_without_letters(spark):
    alphabets = {"low": "abcdef", "high": "uvwxyz", "greek": "αβγδε", None: "abcdef"}
    doc_counts = dict.fromkeys(alphabets, 40) | {"greek": 2}
    rows = [
        (prose(n, 40, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(doc_counts[lang])
    ]
    model = language.train_language_model(
        with_conflicting_columns(
            create_small_df(spark, rows, "text string, lang string")
        ),
        steps=80,
    )
    assert model.languages == ["greek", "high", "low"]
    mixed_text = prose(1, 30_000, "abcdef") + prose(2, 90_000, "uvwxyz")
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 ?! 🙂", mixed_text, prose(9, 30, "αβγδε")])
    )
    predictions = to_sorted_rows(
        language.identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert predictions[:3] == [(n, "und", 0) for n in range(3)]
    assert predictions[3:] == [
        (3, "high", pytest.approx(0.75, abs=0.02)),
        (4, "greek", pytest.approx(1, abs=0.05)),
    ]
    assert to_sorted_rows(
        language.filter_by_language(docs, model, min_score=0.8).select(
            "doc_id", "score"
        )
    ) == [(4, "other")]
    assert to_sorted_rows(
        language.filter_by_language(docs, model, languages=["high"]).select("doc_id")
    ) == [(3,)]
