"""Test forward-backward against exhaustive enumeration, and language identification on held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    document,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import write_parquet
from wagemill.llm import queries
from wagemill.llm.crf import PackedSequences
from wagemill.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        document(i, generate_text(i, 100, lang), lang)
        for i in range(1000, 1020)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, examples + EDGE_CASE_ROWS)), max_runs=300
    )


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 3])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    pair_counts = np.zeros_like(transitions)
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for pair in pairwise(path):
                pair_counts[pair] += probability
    actual = PackedSequences(lengths).forward_backward(scores, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        pair_counts
    )


def test_detects_language_switches_at_word_boundaries(model):
    segments = [
        (generate_text(1, 30, "north"), "north"),
        (generate_text(2, 8, "south").upper(), "south"),
        (generate_text(3, 2, "east"), "east"),
    ]
    text = ", 12 ".join(segment for segment, _ in segments)
    [prediction] = model.predict([text]).to_pylist()
    assert [
        (text[span["start"] : span["stop"]], span["lang"])
        for span in prediction["lang_spans"]
    ] == segments
    assert (prediction["lang_pred"], prediction["score"]) == (
        "north",
        pytest.approx(30 / 40, abs=0.02),
    )
    assert (model.field.transitions.argmax(axis=1) == range(3)).all()


def test_batch_predictions_match_individual_predictions(model):
    texts = ["ø", "\u0301", generate_text(4, 700, "east"), "", generate_text(5, 9)]
    assert model.predict(texts).to_pylist() == [
        model.predict([text])[0].as_py() for text in texts
    ]
    assert model.predict(texts).field("lang_pred").to_pylist() == [
        "north",
        "und",
        "east",
        "und",
        "south",
    ]


def test_edge_case_rows_and_empty_table(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0 < row.score <= 1)
            if has_letter
            else row[-3:] == ("und", 0, [])
        )
    assert {row.lang_pred for row in predictions if row.doc_id == 7} == {"east"}
    assert identify_languages(table(spark, []), model).collect() == []


def test_filter_keeps_only_texts_mostly_in_an_allowed_language(spark, model):
    multilingual_text = " ".join(generate_text(1, 20, lang) for lang in SYLLABLES)
    docs = table(
        spark,
        [
            document(i, text)
            for i, text in enumerate(
                [
                    generate_text(1, 9),
                    generate_text(1, 9, "east"),
                    multilingual_text,
                    None,
                ]
            )
        ],
    )
    assert sorted(row.doc_id for row in filter_by_language(docs, model).collect()) == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["east"]).collect()
    ] == [1]


def test_predicts_undetermined_without_labels_and_rejects_too_many_languages(spark):
    docs = table(spark, [document(1, "some words", None), document(2, "123", "south")])
    empty_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.doc_id for row in filter_by_language(docs, empty_model).collect()] == [
        1
    ]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(table(spark, EDGE_CASE_ROWS), max_languages=2)


def test_held_out_accuracy_with_masked_labels(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir)
    held_out = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, masked_rows)
    predictions = (
        queries.document_languages(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == set(held_out)
    assert sum(
        row.lang_pred == held_out[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)
