"""Test rule statistics against a pure-Python reference, and the isolation forest on held-out accuracy."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import make_df
from wagemill.llm import queries
from wagemill.llm.isolation_forest import IsolationForest, average_path_length
from wagemill.llm.quality import (
    STATISTICS,
    QualitySettings,
    calibrate_threshold,
    evaluate_quality,
)

BASE_COLUMNS = ("doc_id", *STATISTICS[:5], "base_failed")


def expected_statistics(rows):
    row_stats = [brute_force.rule_statistics(row["text"]) for row in rows]
    return [
        (row["doc_id"], *stats, stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        for row, stats in zip(rows, row_stats)
    ]


def test_outliers_score_higher_than_inliers():
    forest = IsolationForest(
        np.random.default_rng(0).normal(size=(2000, 3)), 100, 256, seed=1
    )
    inlier_score, borderline_score, outlier_score = forest.scores(
        np.array([[0.0, 0, 0], [3, 0, 0], [5, -5, 5]])
    )
    assert inlier_score < 0.45 < borderline_score < 0.7 < outlier_score < 1
    assert [average_path_length(n_rows) for n_rows in (0, 1, 2, 3)] == pytest.approx(
        [0, 0, 1, 5 / 3]
    )
    assert IsolationForest(np.ones((9, 2)), 3, 256, seed=1).scores(
        np.zeros((1, 2))
    ) == pytest.approx([0.5])


def test_calibrated_threshold_minimizes_classification_errors(spark):
    def calibrate(*labeled_scores):
        rows = [
            {"anomaly_score": score, "good": is_good}
            for score, is_good in labeled_scores
        ]
        return calibrate_threshold(
            make_df(spark, {"anomaly_score": "double", "good": "boolean"}, rows), 0.9
        )

    assert calibrate((0.25, False), (0.375, True), (0.5, True), (0.75, False)) == 0.625
    assert calibrate((0.5, True)) == 0.9


def test_edge_case_rows_and_labels(spark):
    labels = [(6, 1), (6, None), (None, 0), (999, 0)]
    labels = make_df(
        spark, LABELS_SCHEMA, [dict(zip(LABELS_SCHEMA, label)) for label in labels]
    )
    scored_df = evaluate_quality(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)),
        with_conflicting_columns(labels),
    )
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS).collect(), expected_statistics(EDGE_CASE_ROWS)
    )
    for row in scored_df.collect():
        assert (
            row.threshold == QualitySettings.default_threshold
            and 0 < row.anomaly_score < 1
        )
        assert row.kept == (not row.base_failed and row.anomaly_score <= row.threshold)
    assert (
        evaluate_quality(table(spark, []), make_df(spark, LABELS_SCHEMA, [])).collect()
        == []
    )


def test_drops_unlabeled_low_quality_text_and_keeps_clean_text_regardless_of_partitioning(
    spark,
):
    # Transformations that deliberately corrupt text to produce low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text + "\nbuy" * 20,
    ]
    texts = [generate_text(i, 80 + i) for i in range(300)]
    is_good = [i % 10 != 0 for i in range(300)]
    docs = table(
        spark,
        make_documents(
            text if is_good[i] else corruptions[i % 3](text)
            for i, text in enumerate(texts)
        ),
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [{"doc_id": i, "quality": int(is_good[i])} for i in range(150)],
    )
    scored_rows = sorted(evaluate_quality(docs, labels).collect())
    assert not any(row.base_failed for row in scored_rows)
    assert sum(row.kept for row in scored_rows[150:] if is_good[row.doc_id]) >= 133
    assert sum(row.kept for row in scored_rows[150:] if not is_good[row.doc_id]) <= 1
    assert (
        sorted(evaluate_quality(docs.repartition(5), labels).collect()) == scored_rows
    )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    scored_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS).collect(),
        expected_statistics(read_sample_rows(sample_dir)),
    )
    predictions = dict(
        scored_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample_dir, "labels")
    is_correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
