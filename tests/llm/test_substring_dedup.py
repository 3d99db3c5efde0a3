"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    make_documents,
    table,
    with_conflicting_columns,
)
from wagemill.llm import queries, queries_sql
from wagemill.llm.substring_dedup import difference_cover, remove_repeated_passages


def run_substring_dedup(docs, **settings):
    deduped_rows = remove_repeated_passages(docs, **settings).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, brute_force.split_words(row.kept_text))
        for row in deduped_rows
    ]


def test_difference_cover_generates_all_residues():
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert [len(difference_cover(period)) for period in (7, 13, 21)] == [3, 4, 5]


def test_removes_full_window_at_every_alignment_and_keeps_shorter_matches(spark):
    texts = []
    for pair in range(49):
        for length in (13, 12):
            passage = [f"p{pair}.{length}.{i}" for i in range(length)]
            for offset in divmod(pair, 7):
                texts.append(
                    " ".join([f"f{len(texts)}.{i}" for i in range(offset)] + passage)
                )
    assert [
        n_removed
        for _, _, n_removed, _ in sorted(
            run_substring_dedup(table(spark, make_documents(texts)))
        )
    ] == [0, 13, 0, 0] * 49


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("window", "period"), [(13, 7), (9, 9)])
def test_two_word_vocabulary_with_many_duplicates_matches_brute_force(
    spark, window, period
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(100)]
    rows = [
        document(rng.randrange(90), text) for text in texts + [max(texts, key=len)] * 50
    ]
    actual = run_substring_dedup(table(spark, rows), window=window, period=period)
    assert_same_rows(actual, brute_force.without_repeated_passages(rows, window))


def test_edge_case_rows_and_empty_table(spark):
    actual = run_substring_dedup(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    assert_same_rows(actual, brute_force.without_repeated_passages(EDGE_CASE_ROWS))
    assert run_substring_dedup(table(spark, [])) == []
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(table(spark, []), window=5)


def test_preserves_whitespace_with_custom_column_names(spark):
    docs = table(spark, make_documents(["b c d", " a\n\nb  c\td e\r\nf "]))
    docs = docs.selectExpr("doc_id AS no", "text AS body", "1 AS text")
    deduped_rows = (
        remove_repeated_passages(docs, 3, 2, id_column="no", text_column="body")
        .orderBy("no")
        .collect()
    )
    assert [(row.kept_text, row.text) for row in deduped_rows] == [
        ("b c d", 1),
        (" a\n\ne\r\nf ", 1),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(
        result_df, connect(sample_dir), queries_sql.WORDS_IN_REPEATED_PASSAGES
    )
