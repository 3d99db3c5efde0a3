"""Test line deduplication against a brute-force comparison of each line with every earlier line."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from wagemill.llm import queries
from wagemill.llm.edit_distance import is_within_edit_distance
from wagemill.llm.line_dedup import get_probe_positions, remove_repeated_lines


def run_line_dedup(docs, **settings):
    return (
        remove_repeated_lines(docs, **settings)
        .select("doc_id", "n_lines", "n_removed", "kept_text")
        .collect()
    )


def apply_random_edits(text, n_edits, rng, alphabet="abš🚀"):
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def test_banded_edit_distance_matches_brute_force():
    rng = random.Random(1)
    for _ in range(3000):
        original = "".join(rng.choices("ab🚀", k=rng.choice([0, 1, 3, 8, 20, 80])))
        edited = apply_random_edits(original, rng.randint(0, 6), rng)
        distance = brute_force.edit_distance(original, edited)
        assert [
            is_within_edit_distance(original, edited, limit) for limit in range(6)
        ] == [distance <= limit for limit in range(6)]


def test_probe_position_counts():
    assert [len(get_probe_positions(max_edits)) for max_edits in range(4)] == [
        1,
        4,
        12,
        26,
    ]


def test_removes_exact_and_near_duplicate_lines(spark):
    footer = "Printed on page 10 of the report"
    texts = [
        f"{footer}\nshort 1\n\nshort 1",
        f"short 2\n\n{footer.replace('10', '27')}\n{footer.replace('10', '2700')}\n{footer.replace('10', '888')}\n",
    ]
    assert sorted(run_line_dedup(table(spark, make_documents(texts)))) == [
        (0, 4, 1, f"{footer}\nshort 1\n"),
        (1, 6, 2, f"short 2\n\n{footer.replace('10', '888')}\n"),
    ]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("max_edits", "min_chars"), [(2, 20), (3, 10)])
def test_near_duplicate_lines_with_skewed_segment_match_brute_force(
    spark, max_edits, min_chars
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abcdš ", k=rng.randint(8, 45))) for _ in range(200)
    ]
    base_lines += ["the same long opening on a great many lines"] * 50
    lines = [
        apply_random_edits(base_line, rng.randint(0, 4), rng)
        for base_line in base_lines
        for _ in range(3)
    ]
    rng.shuffle(lines)
    rows = make_documents(
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    )
    actual = run_line_dedup(
        table(spark, rows), max_edits=max_edits, min_chars=min_chars, slice_rows=8
    )
    assert_same_rows(
        actual, brute_force.without_repeated_lines(rows, max_edits, min_chars)
    )


def test_edge_case_rows_and_empty_table(spark):
    actual = run_line_dedup(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    assert_same_rows(actual, brute_force.without_repeated_lines(EDGE_CASE_ROWS))
    assert run_line_dedup(table(spark, [])) == []
    with pytest.raises(ValueError, match="max_edits"):
        remove_repeated_lines(table(spark, []), max_edits=7)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.without_repeated_lines(read_sample_rows(sample_dir))
    assert_same_rows(queries.repeated_lines(spark, sample_dir).collect(), expected)
