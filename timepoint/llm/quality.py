"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

One logistic model uses only a document's text, the other only its metadata. In each round, both score all
unlabelled documents and pass their most confident predictions to the other as pseudo-labels. Both are then
calibrated on held-out labels and their log-odds are combined, so an uninformative view does not affect the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.spread import self_contained, checkpoint_step
from timepoint.llm.text_signals import SIGNALS, text_signals
from timepoint.operators.joins import salted_join
from timepoint.workspace import release_materialized

METADATA_COLUMNS = ("source", "lang", "n_chars")
MAX_CATEGORY_LEVELS = 128
# If either class has fewer held-out labels than this, the full sample is used for both training and calibration.
MIN_CALIBRATION_SAMPLES = 10


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. A model is fitted on at most ``max_labelled`` labels plus ``2 * rounds * per_round`` pseudo-labels."""

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95


@dataclass(frozen=True)
class ViewClassifier:
    """A linear model of the log-odds of good quality, over text signals or one-hot encoded metadata ``levels``."""

    weights: np.ndarray
    intercept: float
    levels: list[str] | None = None

    def log_odds(self, features: Column) -> Column:
        """Return a column expression that computes the log-odds from this view's features."""
        if self.levels is None:
            terms = F.zip_with(
                features, F.lit(self.weights), lambda value, weight: value * weight
            )
        else:
            weights = F.map_from_arrays(
                F.lit(self.levels).cast("array<string>"), F.lit(self.weights)
            )
            terms = F.transform(
                features,
                lambda level: F.coalesce(F.try_element_at(weights, level), F.lit(0.0)),
            )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)


@dataclass(frozen=True)
class QualityModel:
    """Both calibrated view classifiers, the prior log-odds, and the number of pseudo-labels each view received."""

    text: ViewClassifier
    metadata: ViewClassifier
    prior: float
    columns: Sequence[str]
    received: dict[str, int]


def _encode_metadata_levels(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Encode each metadata value as ``name=value``, bucketing numbers by log2. Null is its own category."""
    dtypes = dict(docs.dtypes)

    def encode_level(name: str) -> Column:
        is_numeric = dtypes[name] in ("int", "bigint", "float", "double")
        value = (
            F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if is_numeric
            else F.col(name)
        )
        return F.concat_ws("=", F.lit(name), value.cast("string"))

    return F.array(*map(encode_level, columns)).cast("array<string>")


def _build_feature_matrix(samples: pa.Table, levels: list[str] | None) -> np.ndarray:
    if levels is None:
        return (
            pc.list_flatten(samples["text"])
            .to_numpy()
            .reshape(len(samples), len(SIGNALS))
            .astype(float)
        )
    level_lists = samples["metadata"].combine_chunks()
    level_indices = pc.index_in(
        level_lists.flatten(), pa.array(levels, pa.string())
    ).fill_null(len(levels))
    matrix = np.zeros((len(samples), len(levels) + 1))
    matrix[level_lists.value_parent_indices().to_numpy(), level_indices.to_numpy()] = 1
    return matrix[:, :-1]


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression by Newton's method with step halving. Return weights and intercept."""
    design = np.column_stack([features, np.ones(len(targets))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-3)
    coefs = np.zeros(design.shape[1])

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(targets, -1, 1) * (design @ params)).sum()
            + ridge @ params**2 / 2
        )

    while True:
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (probs - targets) + ridge * coefs)
        prev_loss = loss(coefs)
        while (new_loss := loss(coefs - step)) > prev_loss:
            step /= 2
        coefs -= step
        if prev_loss - new_loss < 1e-8:
            return coefs[:-1], float(coefs[-1])


def _fit_view(view_name: str, samples: pa.Table) -> ViewClassifier:
    targets = samples["good"].to_numpy()
    if view_name == "text":
        return ViewClassifier(
            *fit_logistic(_build_feature_matrix(samples, None), targets, penalty=0.01)
        )
    counts = pc.value_counts(pc.list_flatten(samples["metadata"])).to_pylist()
    levels = [
        level["values"]
        for level in sorted(counts, key=lambda c: (-c["counts"], c["values"]))[
            :MAX_CATEGORY_LEVELS
        ]
    ]
    return ViewClassifier(
        *fit_logistic(_build_feature_matrix(samples, levels), targets, penalty=5.0),
        levels,
    )


def _calibrate_view(view: ViewClassifier, samples: pa.Table) -> ViewClassifier:
    """Apply Platt scaling. A view that does no better than chance gets a zero slope rather than being inverted."""
    logits = (
        _build_feature_matrix(samples, view.levels) @ view.weights + view.intercept
    )[:, None]
    (slope,), bias = fit_logistic(logits, samples["good"].to_numpy(), penalty=5.0)
    if slope < 0:
        (slope,), bias = fit_logistic(
            0 * logits, samples["good"].to_numpy(), penalty=5.0
        )
    return ViewClassifier(
        view.weights * slope, float(view.intercept * slope + bias), view.levels
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    views: dict[str, ViewClassifier],
    pseudo_labels: pa.Table,
    settings: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident new predictions per class. ``pupil`` names the view that will train on them."""
    predictions = [
        F.struct(
            F.lit(student).alias("pupil"),
            views[teacher].log_odds(F.col(teacher)).alias("odds"),
        )
        for teacher, student in (("text", "metadata"), ("metadata", "text"))
    ]
    scored = unlabelled.select(
        "key", "text", "metadata", F.inline(F.array(*predictions))
    )
    scored = scored.filter(
        F.abs("odds") >= log(settings.confidence / (1 - settings.confidence))
    )
    if len(pseudo_labels):
        already_selected = unlabelled.sparkSession.createDataFrame(
            pseudo_labels.select(["key", "pupil"])
        )
        scored = scored.join(F.broadcast(already_selected), ["key", "pupil"], "anti")
    # Each task shuffles only its local top rows for this ranking.
    rank = F.row_number().over(
        Window.partitionBy("pupil", "good").orderBy(F.abs("odds").desc(), "key")
    )
    ranked = scored.withColumn("good", F.col("odds") > 0).withColumn("turn", rank)
    return (
        ranked.filter(F.col("turn") <= settings.per_round)
        .drop("odds")
        .toArrow()
        .sort_by("key")
    )


@self_contained
def _extract_features(
    docs: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each document's hash ``key``, the features of both views, and its label ``good`` (null if unlabelled)."""
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("vote"))
        .filter("vote != 0.5")
    )
    features = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text", *columns).alias("key"),
        text_signals("text").alias("text"),
        _encode_metadata_levels(docs, columns).alias("metadata"),
    )
    labelled = salted_join(checkpoint_step(features), votes, "doc_id", "key", "left")
    return labelled.select(
        "key", "text", "metadata", (F.col("vote") > 0.5).alias("good")
    )


def _sample_by_key(df: DataFrame, size: int) -> pa.Table:
    """Collect the ``size`` rows with the smallest keys, pre-filtering by key so that few rows reach a single task."""
    fraction = 4 * size / max(df.count(), 1)
    return (
        df.filter(F.col("key") / 2.0**64 + 0.5 <= fraction)
        .orderBy("key")
        .limit(size)
        .toArrow()
    )


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, and ``quality`` as 1 for good or 0 for bad) and all unlabelled documents.

    Null labels are ignored. Multiple labels for a document are resolved by majority vote, and a tie leaves it
    unlabelled. Metadata columns missing from ``docs`` are skipped. With no labels, every document scores 0.5.
    """
    columns = [name for name in metadata_cols if name in docs.columns]
    features = _extract_features(docs, labels, columns)
    sample = _sample_by_key(features.filter(F.isnotnull("good")), settings.max_labelled)
    held_out = sample["key"].to_numpy() % 4 == 0
    training, calibration = sample.filter(~held_out), sample.filter(held_out)
    if (
        np.bincount(calibration["good"].to_numpy(), minlength=2).min()
        < MIN_CALIBRATION_SAMPLES
    ):
        training = calibration = sample
    positive_rate = (calibration["good"].to_numpy().sum() + 0.5) / (
        len(calibration) + 1
    )

    views = {name: _fit_view(name, training) for name in ("text", "metadata")}
    pseudo_labels = training.slice(0, 0).append_column(
        "pupil", pa.array([], pa.string())
    )
    for _ in range(settings.rounds):
        new_labels = _select_pseudo_labels(
            features.filter(F.isnull("good")), views, pseudo_labels, settings
        )
        # Preserve the class balance of the true labels, and cap each round so it cannot outweigh them.
        quota = min(settings.per_round, len(training)) * np.where(
            new_labels["good"].to_numpy(), positive_rate, 1 - positive_rate
        )
        new_labels = new_labels.filter(
            new_labels["turn"].to_numpy() <= np.ceil(quota)
        ).select(pseudo_labels.column_names)
        if not len(new_labels):
            break
        pseudo_labels = pa.concat_tables(
            [pseudo_labels, new_labels.cast(pseudo_labels.schema)]
        )
        for name in views:
            view_labels = pseudo_labels.filter(pc.field("pupil") == name).drop_columns(
                "pupil"
            )
            views[name] = _fit_view(name, pa.concat_tables([training, view_labels]))
    release_materialized(features)

    _, prior = fit_logistic(
        np.empty((len(calibration), 0)), calibration["good"].to_numpy(), penalty=0
    )
    pseudo_label_counts = {
        name: len(pseudo_labels.filter(pc.field("pupil") == name)) for name in views
    }
    return QualityModel(
        *(_calibrate_view(view, calibration) for view in views.values()),
        prior,
        columns,
        pseudo_label_counts,
    )


def _score_columns(docs: DataFrame, model: QualityModel) -> dict[str, Column]:
    text_logit = model.text.log_odds(text_signals("text"))
    metadata_logit = model.metadata.log_odds(
        _encode_metadata_levels(docs, model.columns)
    )
    logits = {
        "text_score": text_logit,
        "metadata_score": metadata_logit,
        "score": text_logit + metadata_logit - model.prior,
    }
    return {name: 1 / (1 + F.exp(-logit)) for name, logit in logits.items()}


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add the probability of good quality per view (``text_score``, ``metadata_score``) and combined (``score``).

    ``kept`` flags rows that reach ``min_score`` and have non-blank text: null, empty and blank texts are scored but
    never kept. Texts are not truncated, null metadata is its own category, and duplicate rows get the same score.
    Existing columns with these four names are overwritten and all others are preserved. Empty input returns no
    rows, and no shuffle is needed.
    """
    return docs.withColumns(_score_columns(docs, model)).withColumn(
        "kept", _passes_quality_threshold(F.col("score"), min_score)
    )


def _passes_quality_threshold(score: Column, min_score: float) -> Column:
    return F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)) & (score >= min_score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as kept, with their columns unchanged."""
    return docs.filter(
        _passes_quality_threshold(_score_columns(docs, model)["score"], min_score)
    )
