from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm.quality_classifier import (
    QualityModel,
    dual_coordinate_descent,
    log_count_ratios,
    text_features,
)
from cartlake.llm.queries import quality_scores, read_table
from tests.helpers import create_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def create_labels_df(spark, *rows):
    return create_df(spark, "doc_id long, label int", *rows)


def test_log_count_ratios_use_smoothed_per_class_frequencies():
    examples = [(np.array(features), None) for features in ([0, 1], [0], [1, 2])]
    ratios = log_count_ratios(examples, np.array([1, 1, -1]))
    assert np.exp(ratios[:4]) == pytest.approx(
        [(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5), 1]
    )


def test_coordinate_descent_matches_grid_search_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    labels = np.sign(points @ [2, -1] + rng.normal(size=60))
    fitted_weights = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels, cost=1
    )[:2]
    grid = np.mgrid[-3:3:0.02, -3:3:0.02].reshape(2, -1)
    weights = np.column_stack([fitted_weights, grid])
    loss = (weights**2).sum(0) / 2 + np.maximum(
        0, 1 - labels[:, None] * (points @ weights)
    ).sum(0)
    assert loss[0] <= 1.01 * loss[1:].min()


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["a a", "a", "", "a b c", generate_text(1, 50), ""]
    features, offsets = text_features(pa.array(texts))
    batched_features = [
        doc_features.tolist() for doc_features in np.split(features, offsets[1:-1])
    ]
    assert batched_features == [
        text_features(pa.array([text]))[0].tolist() for text in texts
    ]


def test_shard_averaged_model_learns_phrase_and_scores_edge_case_rows(spark):
    # Both classes use the same words, so only word order distinguishes them.
    rows = [
        (n, f"{generate_text(n, 8)} {'peer reviewed' if n % 3 else 'reviewed peer'}")
        for n in range(600)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)], 1000),
        (None, "no id"),
        rows[599],
    ]
    docs = documents(spark, [*rows, *edge_case_rows], "label score features draw")
    train_labels = [(n, int(n % 3 > 0)) for n in range(450)]
    labels_df = create_labels_df(
        spark,
        *train_labels,
        train_labels[0],
        (None, 1),
        (451, None),
        (452, 7),
        (1000, 0),
        (5000, 1),
    )
    scores = values(
        QualityModel.fit(docs, labels_df, max_labels=400, shard_features=6000).score(
            docs
        )
    )
    assert len(scores) == len(rows) + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == (n % 3 > 0)
                for n, score in scores
                if n in range(450, 600)
            ]
        )
        > 0.97
    )


def test_empty_or_single_class_labels_give_constant_score(spark):
    docs = documents(spark, [(1, "a"), (2, "b c"), (3, None)])
    assert (
        values(QualityModel.fit(docs, create_labels_df(spark)).score(docs), "score")
        == [(0.5,)] * 3
    )
    model = QualityModel.fit(docs, create_labels_df(spark, (1, 1), (2, 1)))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.75] * 3
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, data_dir, tmp_path
):
    dataset_dir = str(data_dir / "sf0.01")
    scores = values(quality_scores(spark, dataset_dir))
    labels = dict(values(read_table(spark, dataset_dir, "labels").drop("toxic")))
    held_out_ids = {
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert all(
        is_held_out == (doc_id in held_out_ids) and predicted == (score >= 0.7)
        for doc_id, is_held_out, score, predicted in scores
    )
    assert (
        np.mean(
            [
                row[3] == labels[row[0]]
                for row in scores
                if row[0] in held_out_ids & labels.keys()
            ]
        )
        > 0.95
    )
    (tmp_path / "documents.parquet").symlink_to(f"{dataset_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    create_df(spark, "doc_id long, quality int", *flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert values(quality_scores(spark, str(tmp_path))) == scores
