"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.byte_network import PAD_BYTE, ByteNetwork, train_network
from timepoint.llm.spread import checkpoint_step
from timepoint.llm.tasks import expand_counts, flatten_strings
from timepoint.operators.columns import broadcast_if_small

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOW_BATCH_SIZE = 4096
WINDOWS_PER_PART = 16


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels in class order. Empty if there was no labelled training data."""

    languages: list[str]
    network: ByteNetwork | None


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract padded byte windows at the given start offsets, which must be in ascending order."""
    data = np.pad(data[starts[0] : starts[-1] + WINDOW_BYTES], (0, WINDOW_BYTES))
    windows = sliding_window_view(data, WINDOW_BYTES)[starts - starts[0]]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PAD_BYTE
    return windows


def _sample_windows(docs: DataFrame, per_language: int, max_windows: int) -> pa.Table:
    """Sample byte windows round-robin by ``lang``. Documents are downsampled before any windows are shuffled."""
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang")
    )
    lang_counts = checkpoint_step(labelled.groupBy("lang").count())
    sampled_docs = labelled.join(broadcast_if_small(lang_counts), "lang").withColumn(
        "seed", F.xxhash64("text")
    )
    sampled_docs = sampled_docs.filter(
        (F.col("seed") / 2.0**64 + 0.5 <= per_language / F.col("count")) & _has_letter()
    )
    text_bytes = F.col("text").cast("binary")
    sample_ids = F.sequence(
        F.lit(1), F.least(F.ceil(F.length(text_bytes) / WINDOW_BYTES), F.lit(4))
    )
    windows = sampled_docs.withColumn("draw", F.explode(sample_ids)).withColumn(
        "draw", F.xxhash64("seed", "draw")
    )
    start = F.pmod(
        "draw", F.greatest(F.length(text_bytes) - WINDOW_BYTES + 1, F.lit(1))
    ).cast("int")
    windows = windows.select(
        "lang", "draw", F.substring(text_bytes, start + 1, WINDOW_BYTES).alias("bytes")
    ).distinct()
    # Salt the window partition key so that no single task has to rank an entire language.
    num_salts = max(per_language // WINDOWS_PER_PART, 1)
    window_spec = Window.partitionBy(
        "lang", F.pmod(F.hash("draw"), F.lit(num_salts))
    ).orderBy("draw")
    ranked = windows.withColumn("turn", F.row_number().over(window_spec)).filter(
        F.col("turn") * num_salts <= per_language
    )
    return ranked.orderBy("turn", "draw", "lang").limit(max_windows).toArrow()


def train_language_model(
    docs: DataFrame,
    windows_per_language: int = 8000,
    max_windows: int = 200_000,
    steps: int = 600,
) -> LanguageModel:
    """Train the network on windows of ``text`` labelled by ``lang``. Rows with no label or no letters are skipped.

    The sample is capped at four windows per distinct text, ``windows_per_language`` per language and
    ``max_windows`` in total. The result does not depend on row order.
    """
    sample = _sample_windows(docs, windows_per_language, max_windows)
    if not len(sample):
        return LanguageModel([], None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_strings(sample["bytes"].combine_chunks())
    # Truncate every third window to mimic the partial window at the end of a text.
    indices = np.arange(len(sample))
    lengths = np.minimum(
        np.diff(offsets),
        np.where(indices % 3 == 2, 8 + indices % (WINDOW_BYTES - 7), WINDOW_BYTES),
    )
    return LanguageModel(
        languages.tolist(),
        train_network(_extract_windows(data, offsets[:-1], lengths), classes, steps),
    )


def _classify_texts(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    data, offsets = flatten_strings(texts)
    text_idx, window_idx = expand_counts(-(-np.diff(offsets) // WINDOW_BYTES))
    starts = offsets[text_idx] + window_idx * WINDOW_BYTES
    lengths = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)
    weighted_sums = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(0, len(starts), WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + WINDOW_BATCH_SIZE)
        probabilities = np.exp(
            model.network.log_probabilities(
                _extract_windows(data, starts[batch], lengths[batch])
            )
        )
        np.add.at(weighted_sums, text_idx[batch], probabilities * lengths[batch, None])
    scores = np.minimum(weighted_sums.max(axis=1) / np.maximum(np.diff(offsets), 1), 1)
    languages = pa.array(model.languages).take(weighted_sums.argmax(axis=1))
    return pa.StructArray.from_arrays([languages, scores], ["lang", "score"])


def _predict_language(model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        return _classify_texts(texts, model)

    return F.when(_has_letter(), classify("text")).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from ``text`` alone and without a shuffle.

    The full text is split into windows and their probabilities are averaged, weighted by length, so the score
    approximates the fraction of the text in the predicted language. Ties go to the language code that sorts first.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get the same prediction. Existing ``lang_pred`` and ``score`` columns are overwritten, other
    columns are preserved, and empty input returns no rows.
    """
    prediction = _predict_language(model)
    return docs.withColumns({"lang_pred": prediction.lang, "score": prediction.score})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all model languages) with a score of at least ``min_score``.

    A model with no languages cannot classify anything, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = _predict_language(model)
    return docs.filter(
        prediction.lang.isin(*languages or model.languages)
        & (prediction.score >= min_score)
    )
