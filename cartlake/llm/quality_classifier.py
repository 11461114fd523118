"""A quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by
its log-count ratio between high- and low-quality texts, and a linear model with hinge loss is
fitted on the result by dual coordinate descent (Hsieh et al., ICML 2008). Platt scaling on
cross-validated margins converts the margin to a probability.

The labelled sample is hash-partitioned into shards that each fit in one task, and their models are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, xxhash64

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.sampling import bounded_sample
from cartlake.sources.scratch import materialize_with_metrics

# Feature index layout: word n-grams, then shape n-grams, then the bias term.
_WORD_BITS, _SHAPE_BITS = 18, 16
_SHAPE_OFFSET = 1 << _WORD_BITS
_BIAS_INDEX = _SHAPE_OFFSET + (1 << _SHAPE_BITS)
NUM_FEATURES = _BIAS_INDEX + 1

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_NUM_FOLDS = 3
_TOLERANCE = 0.1
_MAX_EPOCHS = 100

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose ``weights``, of length ``NUM_FEATURES``, hold each feature's log-odds contribution."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_labels: int = 10_000,
        cost: float = 1.0,
        shard_features: int = 2_000_000,
    ) -> QualityModel:
        """Train on a deterministic sample of at most ``max_labels`` rows of ``labels`` (``doc_id``, ``label``).

        Labels other than 0 and 1, null or unmatched ids, duplicate labels and all other columns are
        ignored. With fewer than two classes, every text is scored with the smoothed class
        prior. ``cost`` is the penalty for a margin violation.
        """
        valid = labels.select("doc_id", col("label").cast("int")).filter(
            "label IN (0, 1) AND doc_id IS NOT NULL"
        )
        sample = bounded_sample(valid, max_labels, "doc_id", "label").distinct()
        labelled = docs.select("doc_id", text_or_empty()).join(
            broadcast(sample), "doc_id"
        )
        examples, metrics = materialize_with_metrics(
            labelled.select(xxhash64("text").alias("draw"), "label", "text").mapInArrow(
                _featurize, "draw long, label int, features array<int>"
            ),
            features=F.sum(size("features")),
        )
        shard_id = pmod(
            "draw", lit(math.ceil((metrics["features"] or 1) / shard_features))
        )
        shards = examples.withColumn("shard", shard_id).groupBy("shard")
        total_rows = metrics["row_count"]
        fitted = shards.applyInArrow(
            lambda shard: _fit_shard(cost, total_rows, shard),
            "feature int, weight double",
        )
        averaged = (
            fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
        )
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
        return cls(weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 based only on its full text.

        Null text is treated as empty and scored by the bias term alone. Null ids and duplicate rows are
        preserved, empty input produces empty output, and other columns are ignored.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        return texts.mapInArrow(
            partial(_score_batches, weights), "doc_id long, score double"
        )


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array with per-text offsets.

    Features are word unigrams and bigrams, and shape unigrams and trigrams. A shape encodes the classes of a
    word's first, second and last characters, whether it ends a line, and whether it repeats the previous word.
    """
    data, text_offsets = arrays.space_terminated_bytes(texts)
    starts, ends = arrays.word_spans(data)
    text_ids = arrays.segment_ids(np.searchsorted(starts, text_offsets)).astype(
        np.uint64
    )
    words = arrays.hash_spans(data, starts, ends)
    shapes = (~arrays.run_start_mask(words + text_ids)).astype(np.uint64) * 2 + (
        data[ends] == ord("\n")
    )
    for positions in (starts, starts + 1, ends - 1):
        shapes = shapes * 256 + _BYTE_CLASSES[data[positions]]
    shift = np.uint64(NUM_FEATURES.bit_length())
    keys = [np.arange(len(texts), dtype=np.uint64) << shift | _BIAS_INDEX]
    feature_groups = (
        (words, 2, _WORD_BITS, 0),
        (arrays.mix64(shapes), 3, _SHAPE_BITS, _SHAPE_OFFSET),
    )
    for hashes, ngram_size, bits, group_offset in feature_groups:
        ngrams = hashes
        base = (text_ids << shift) + group_offset
        for length in range(1, ngram_size):
            ngrams = ngrams[:-1] * arrays.HASH_MULTIPLIER + hashes[length:]
        in_same_text = text_ids[: len(ngrams)] == text_ids[ngram_size - 1 :]
        keys += [
            base + (hashes >> 64 - bits),
            (base[: len(ngrams)] + (ngrams >> 64 - bits))[in_same_text],
        ]
    unique_keys = arrays.distinct(np.concatenate(keys))
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint64) << shift
    )
    return (unique_keys & (1 << shift) - 1).astype(np.int32), offsets


def log_count_ratios(examples: Sequence[Example], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = np.zeros((2, NUM_FEATURES))
    for (features, _), label in zip(examples, labels, strict=True):
        counts[int(label > 0), features] += 1
    observed = counts.any(0)
    ratios = np.zeros(NUM_FEATURES)
    negative, positive = counts[:, observed] + 1
    ratios[observed] = np.log(positive / positive.sum()) - np.log(
        negative / negative.sum()
    )
    ratios[_BIAS_INDEX] = 1
    return ratios


def dual_coordinate_descent(
    examples: Sequence[Example], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights that minimise half their squared norm plus ``cost`` times the hinge loss on -1/+1 labels."""
    weights = np.zeros(NUM_FEATURES)
    duals = np.zeros(len(examples))
    squared_norms = [float(values @ values) for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)):
            features, values = examples[row]
            gradient = labels[row] * (weights.take(features) @ values) - 1
            step = (
                min(max(duals[row] - gradient / squared_norms[row], 0), cost)
                - duals[row]
            )
            if step:
                weights[features] += step * labels[row] * values
                duals[row] += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def _normalized_feature_values(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """L2-normalize word, shape and bias features separately, so word features do not dominate in long texts."""
    group_ids = (
        3 * arrays.segment_ids(offsets)
        + (features >= _SHAPE_OFFSET)
        + (features == _BIAS_INDEX)
    )
    counts = np.bincount(group_ids)
    return np.repeat(np.maximum(counts, 1).astype(np.float32) ** -0.5, counts)


def _featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "features", arrays.to_list_array(*text_features(batch["text"]))
        )


def _fit_shard(cost: float, total_rows: int, shard: pa.Table) -> pa.Table:
    """Fit one shard and return its calibrated weights, scaled by its fraction of ``total_rows``."""
    shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
    features, offsets = arrays.from_list_array(shard["features"])
    values = _normalized_feature_values(features, offsets)
    labels = 2.0 * shard["label"].to_numpy() - 1
    examples = list(
        zip(
            np.split(features, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            strict=True,
        )
    )

    def train(rows: np.ndarray) -> np.ndarray:
        subset = [examples[row] for row in rows]
        ratios = log_count_ratios(subset, labels[rows])
        return ratios * dual_coordinate_descent(
            [(idx, ratios[idx] * value) for idx, value in subset], labels[rows], cost
        )

    weights = np.zeros(NUM_FEATURES)
    margins = np.zeros(len(labels))
    if labels.min() < labels.max():
        weights = train(np.arange(len(labels)))
        fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        can_cross_validate = min((labels > 0).sum(), (labels < 0).sum()) >= _NUM_FOLDS
        for held_out in range(_NUM_FOLDS):
            fold_weights = (
                train(np.flatnonzero(fold_ids != held_out))
                if can_cross_validate
                else weights
            )
            for row in np.flatnonzero(fold_ids == held_out):
                margins[row] = fold_weights[examples[row][0]] @ examples[row][1]
    slope, intercept = _fit_sigmoid(margins, labels > 0)
    weights *= slope
    weights[_BIAS_INDEX] += intercept
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": nonzero.astype(np.int32),
            "weight": weights[nonzero] * len(labels) / total_rows,
        }
    )


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Each step minimises a quadratic loss bound to avoid overshooting."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    scaled_pinv = 4 * np.linalg.pinv(design)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += scaled_pinv @ (targets - _sigmoid(design @ coefficients))
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_batches(
    weights: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        features, offsets = text_features(batch["text"])
        terms = weights.value.take(features) * _normalized_feature_values(
            features, offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(np.add.reduceat(terms, offsets[:-1], dtype=float)),
            }
        )
