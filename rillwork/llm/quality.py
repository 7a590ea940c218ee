"""Semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One logistic regression model uses document content and another uses page metadata. In each round, both
score all unlabelled documents, and each model's most confident predictions become pseudo-labels for the
other. Finally, each view is calibrated on held-out labels and the two are combined.

Models are fitted on the driver from a bounded number of rows. Scoring always covers the full corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rillwork.llm.arrays import (
    iter_chunks,
    list_array,
    binary_to_matrix,
    matrix_to_binary,
)
from rillwork.llm.corpus import select_texts
from rillwork.llm.layout import stored
from rillwork.llm.ngrams import NgramStats, fit_ngram_stats, one_hot_classes
from rillwork.llm.views import QUANTIZATION_LEVELS, content_view, metadata_view
from rillwork.plans.search import is_in_sql

VIEWS = ("content", "metadata")

# Maps each label column to the value a document needs in order to be kept.
CLEAN_LABELS = {"quality": 1, "toxic": 0}

_HOLDOUT_MODULUS = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_ROWS_PER_BLOCK = 512
_UNKNOWN_CLASS = -1
# Each example has one array column per view, holding that view's target class for each label.
_VIEW_CLASS_COLUMNS = {view: f"{view}_classes" for view in VIEWS}


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. At most ``max_labelled + rounds * 4 * nominations`` rows per label are collected to the driver.

    ``max_labelled`` caps the labelled sample, which is selected by a hash of the id. In each of the
    ``rounds``, each view pseudo-labels up to ``nominations`` documents per class whose predicted
    probability is at least ``confidence``. ``metadata`` lists the input columns of the metadata view.
    """

    max_labelled: int = 20_000
    rounds: int = 2
    nominations: int = 250
    confidence: float = 0.95
    metadata: Sequence[str] = ("source", "lang", "url", "n_chars")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_feature_blocks(features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield blocks of rows as floats, with an intercept column last. Quantized features use 8x less memory."""
    for start in range(0, len(features), _ROWS_PER_BLOCK):
        rows = slice(start, start + _ROWS_PER_BLOCK)
        block = features[rows] / (
            QUANTIZATION_LEVELS if features.dtype == np.uint8 else 1
        )
        yield rows, np.column_stack([block, np.ones(len(block))])


def _logits(model: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0), *(block @ model for _, block in _iter_feature_blocks(features))]
    )


def _fit_logistic_regression(
    features: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, L2-regularized towards ``prior``. The intercept comes last."""
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior

    def loss(model: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * classes) * _logits(model, features))
        return weights @ log_losses + np.sum((model - prior) ** 2) / 2

    model = prior
    for _ in range(25):
        gradient = model - prior
        hessian = np.eye(len(model))
        for rows, block in _iter_feature_blocks(features):
            probs = _sigmoid(block @ model)
            gradient = gradient + block.T @ (weights[rows] * (probs - classes[rows]))
            block *= np.sqrt(weights[rows] * probs * (1 - probs))[:, None]
            hessian += block.T @ block
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(model)
        if gradient @ step < 1e-8:
            break
        while loss(model - step) > current_loss:
            step /= 2
        model = model - step
    return model


def _fit_calibrated(
    features: np.ndarray,
    classes: np.ndarray,
    weights: np.ndarray,
    is_holdout: np.ndarray,
) -> np.ndarray:
    """Fit one view's model for one label, with Platt scaling on the holdout set. Class 1 means keep the document."""
    train_mask = (classes != _UNKNOWN_CLASS) & ~is_holdout
    holdout_mask = (classes != _UNKNOWN_CLASS) & is_holdout
    model = _fit_logistic_regression(
        features[train_mask], classes[train_mask], weights[train_mask]
    )
    scale, shift = _fit_logistic_regression(
        _logits(model, features[holdout_mask])[:, None],
        classes[holdout_mask],
        weights[holdout_mask],
        np.array([1.0, 0.0]),
    )
    return np.append(scale * model[:-1], scale * model[-1] + shift)


def _logits_per_view(
    models: dict[str, np.ndarray], features: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack([_logits(models[view], features[view]) for view in VIEWS])


def _metadata_tags(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Tokenize the metadata columns present in ``docs`` into ``column=token`` tags. Numbers are bucketed by log2."""

    def tokenize_column(name: str) -> Column:
        value = (
            F.floor(F.log2(name))
            if isinstance(docs.schema[name].dataType, NumericType)
            else F.col(name)
        )
        tokens = F.regexp_extract_all(
            F.coalesce(value.cast("string"), F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}="), token))

    tag_arrays = [tokenize_column(name) for name in metadata if name in docs.columns]
    return F.concat(F.array().cast("array<string>"), *tag_arrays).alias("tags")


def _extract_features(
    chunk: pa.RecordBatch, evidence: NgramStats, own_classes: np.ndarray | None = None
) -> dict[str, np.ndarray]:
    return dict(
        zip(
            VIEWS,
            (
                content_view(chunk["text"], evidence, own_classes),
                metadata_view(chunk["tags"]),
            ),
        )
    )


def _featurize_batches(
    evidence: NgramStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        featurized = chunk.drop_columns(["text", "tags"])
        for view, matrix in _extract_features(
            chunk, evidence, one_hot_classes(chunk[_VIEW_CLASS_COLUMNS["content"]])
        ).items():
            featurized = featurized.append_column(view, matrix_to_binary(matrix))
        yield featurized


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models for each label, and the ensemble weights that combine them."""

    evidence: NgramStats
    metadata: Sequence[str]
    models: dict[str, dict[str, np.ndarray]]
    combinations: dict[str, np.ndarray]
    n_pseudo_labels: int

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``kept`` and, for each label, the probability that the row has the target value.

        ``<label>_ok`` is the combined probability; a document is kept if all of them are at least ``threshold``.
        """
        return self._scored(
            select_texts(docs, _metadata_tags(docs, self.metadata)), threshold
        ).drop("text", "tags")

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter ``docs`` to the rows that meet ``threshold``, preserving all columns and avoiding a shuffle."""
        passthrough = F.struct(
            *[docs[f"`{name}`"] for name in docs.columns if name != "text"]
        ).alias("others")
        tagged_df = select_texts(
            docs,
            _metadata_tags(docs, self.metadata),
            passthrough,
            F.col("text").isNull().alias("was_null"),
        )
        original_text = F.when(~F.col("was_null"), F.col("text")).alias("text")
        accepted_df = self._scored(tagged_df, threshold).filter("kept")
        return accepted_df.select(
            *[
                (
                    original_text
                    if name == "text"
                    else accepted_df["others"][name].alias(name)
                )
                for name in docs.columns
            ]
        )

    def _scored(self, tagged_df: DataFrame, threshold: float) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                features, scores = _extract_features(chunk, self.evidence), []
                for label, view_models in self.models.items():
                    scores.append(
                        _sigmoid(
                            _logits(
                                self.combinations[label],
                                _logits_per_view(view_models, features),
                            )
                        )
                    )
                keep_mask = np.logical_and.reduce(
                    [
                        np.ones(len(chunk), bool),
                        *(score >= threshold for score in scores),
                    ]
                )
                yield pa.record_batch(
                    [*chunk.columns, keep_mask, *scores], schema.names
                )

        score_cols = [
            F.lit(True).alias("kept"),
            *[F.lit(0.0).alias(f"{label}_ok") for label in self.models],
        ]
        schema = tagged_df.select("*", *score_cols).schema
        return tagged_df.mapInArrow(score_batches, schema)


def _to_feature_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        binary_to_matrix(column.combine_chunks(), np.uint8)
        if len(column)
        else np.zeros((0, width), np.uint8)
    )


def _fit_quality_model(
    examples: DataFrame,
    labels: Sequence[str],
    metadata: Sequence[str],
    evidence: NgramStats,
) -> QualityModel:
    """Fit, calibrate and combine both views. If the holdout set is empty, only the content view is used."""
    schema = (
        examples.drop("text", "tags")
        .withColumns({view: F.lit(b"") for view in VIEWS})
        .schema.toNullable()
    )
    table = (
        examples.mapInArrow(partial(_featurize_batches, evidence), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    dummy_features = _extract_features(
        pa.record_batch({"text": [""], "tags": pa.array([[]], pa.list_(pa.string()))}),
        evidence,
    )
    features = {
        view: _to_feature_matrix(table[view], dummy_features[view].shape[1])
        for view in VIEWS
    }
    targets = {
        view: np.reshape(
            table[_VIEW_CLASS_COLUMNS[view]].to_pylist(), (-1, len(labels))
        )
        for view in VIEWS
    }
    is_ground_truth = table["is_given"].to_numpy()
    is_holdout = is_ground_truth & (
        table["text_hash"].to_numpy() % _HOLDOUT_MODULUS == 0
    )
    weights = np.where(is_ground_truth, 1, _PSEUDO_LABEL_WEIGHT)
    models = {}
    ensemble_weights = {}
    for label_index, label in enumerate(labels):
        classes = {view: targets[view][:, label_index] for view in VIEWS}
        models[label] = {
            view: _fit_calibrated(features[view], classes[view], weights, is_holdout)
            for view in VIEWS
        }
        holdout_mask = is_holdout & (classes["content"] != _UNKNOWN_CLASS)
        logits = _logits_per_view(models[label], features)[holdout_mask]
        ensemble_weights[label] = _fit_logistic_regression(
            logits,
            classes["content"][holdout_mask],
            weights[holdout_mask],
            np.array([1.0, 0.0, 0.0]),
        )
    n_pseudo_labels = sum(
        int(np.sum(classes[~is_ground_truth] != _UNKNOWN_CLASS))
        for classes in targets.values()
    )
    return QualityModel(evidence, metadata, models, ensemble_weights, n_pseudo_labels)


def _predict_view_logits(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features = _extract_features(chunk, model.evidence)
        logits = np.column_stack(
            [
                _logits_per_view(view_models, features)
                for view_models in model.models.values()
            ]
        ).round(6)
        logit_lists = list_array(
            logits.ravel(), np.arange(len(chunk) + 1) * logits.shape[1]
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "logits": logit_lists})


def _select_pseudo_labels(
    predictions: DataFrame, n_labels: int, training: TrainingConfig
) -> dict[int, dict[str, list[int]]]:
    """Return each view's most confident predictions per label and class, as pseudo-labels for the other view.

    Ranking runs on salted keys first, so that no single task receives the top rows of every partition.
    """
    candidates = predictions.select(
        "doc_id", F.posexplode("logits").alias("place", "logit")
    )
    candidates = candidates.select(
        "doc_id",
        "place",
        F.expr("int(logit > 0) AS value"),
        F.abs("logit").alias("margin"),
    )
    candidates = candidates.filter(
        0.5 + 0.5 * F.tanh(F.col("margin") / 2) >= training.confidence
    )
    for partition_keys in (
        ["place", "value", F.pmod(F.xxhash64("doc_id"), 64)],
        ["place", "value"],
    ):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(F.desc("margin"), "doc_id")
        )
        candidates = candidates.withColumn("rank", rank).filter(
            F.col("rank") <= training.nominations
        )
    pseudo_labels = {}
    for doc_id, pos, predicted_class in sorted(
        candidates.select("doc_id", "place", "value").collect()
    ):
        label_index, view_index = divmod(pos, len(VIEWS))
        pseudo_labels.setdefault(
            doc_id, {view: [_UNKNOWN_CLASS] * n_labels for view in VIEWS}
        )[VIEWS[1 - view_index]][label_index] = predicted_class
    return pseudo_labels


def _select_examples(
    tagged_df: DataFrame, targets_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Join documents to ``targets_df``, deduplicate by text and id, and append new texts to ``existing_df`` if given.

    ``TrainingConfig`` bounds the size of ``targets_df``, so it is safe to broadcast.
    """
    examples = tagged_df.join(F.broadcast(targets_df), "doc_id")
    examples = examples.withColumns(
        {"text_hash": F.xxhash64("text"), "is_given": F.lit(existing_df is None)}
    )
    if existing_df is not None:
        examples = examples.join(
            F.broadcast(existing_df.select("text_hash")), "text_hash", "anti"
        )
    for dedup_key, tiebreaker in (("text_hash", "doc_id"), ("doc_id", "text_hash")):
        rank = F.row_number().over(
            Window.partitionBy(dedup_key).orderBy(tiebreaker, "tags")
        )
        examples = examples.withColumn("rank", rank).filter("rank = 1").drop("rank")
    examples = stored(examples, "examples")
    return examples if existing_df is None else existing_df.unionByName(examples)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    target_values: Mapping[str, int] = CLEAN_LABELS,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Co-train a pair of classifiers for each column of ``labels`` listed in ``target_values``.

    Null text is treated as empty and null metadata produces no tag; such rows are scored normally. A
    label is unknown if it is null or its duplicate rows conflict. Duplicate texts count once, so they
    cannot leak across the holdout split. Rows with a null id are dropped. With no labels, every
    probability is 0.5, so all documents are kept. Very long texts are not truncated, and other
    columns are ignored. Scoring empty input returns no rows.
    """
    label_cols = [f"label_{i}" for i in range(len(target_values))]
    match_rates = [
        F.avg((F.col(label).cast("int") == value).cast("double"))
        for label, value in target_values.items()
    ]
    known_labels = labels.groupBy("doc_id").agg(
        *[
            F.when(rate.isin(0, 1), rate).alias(name)
            for rate, name in zip(match_rates, label_cols)
        ]
    )
    known_labels = known_labels.dropna(subset="doc_id").dropna(
        how="all", subset=label_cols
    )
    sample = known_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        training.max_labelled
    )
    sample = stored(
        sample.withColumn("doc_id", F.col("doc_id").cast("long")), "label-sample"
    )

    def compute_ngram_stats(examples: DataFrame) -> NgramStats:
        return fit_ngram_stats(
            examples.select(
                "text", F.col(_VIEW_CLASS_COLUMNS["content"]).alias("classes")
            ),
            len(target_values),
        )

    tagged_df = select_texts(docs, _metadata_tags(docs, training.metadata))
    true_classes = F.array(
        *[
            F.coalesce(F.col(name).cast("int"), F.lit(_UNKNOWN_CLASS))
            for name in label_cols
        ]
    )
    sample = sample.select(
        "doc_id", *[true_classes.alias(name) for name in _VIEW_CLASS_COLUMNS.values()]
    )
    examples, pseudo_labelled_ids = _select_examples(tagged_df, sample), []
    model = _fit_quality_model(
        examples, list(target_values), training.metadata, compute_ngram_stats(examples)
    )
    for _ in range(training.rounds):
        predictions = tagged_df.mapInArrow(
            partial(_predict_view_logits, model), "doc_id BIGINT, logits ARRAY<DOUBLE>"
        )
        predictions = predictions.join(known_labels, "doc_id", "anti").filter(
            f"NOT {is_in_sql('doc_id', pseudo_labelled_ids)}"
        )
        if not (
            pseudo_labels := _select_pseudo_labels(
                predictions, len(target_values), training
            )
        ):
            break
        pseudo_label_rows = [
            (doc_id, *view_classes.values())
            for doc_id, view_classes in pseudo_labels.items()
        ]
        examples = _select_examples(
            tagged_df,
            docs.sparkSession.createDataFrame(pseudo_label_rows, sample.schema),
            examples,
        )
        has_new_content_labels = any(
            max(view_classes["content"]) != _UNKNOWN_CLASS
            for view_classes in pseudo_labels.values()
        )
        evidence = (
            compute_ngram_stats(examples) if has_new_content_labels else model.evidence
        )
        model = _fit_quality_model(
            examples, list(target_values), training.metadata, evidence
        )
        pseudo_labelled_ids = [*pseudo_labelled_ids, *pseudo_labels]
    return model
