"""Test benchmark decontamination against a brute-force comparison of every document with every item."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.rows import make_df
from wagemill.llm import decontamination, queries
from wagemill.llm.decontamination import (
    ContainmentSettings,
    contained_items,
    drop_contaminated,
    expand_with_unique_lines,
)

pytestmark = pytest.mark.usefixtures("sql_functions_only")

PASSAGE = " ".join(SHARED_TEXT.split()[10:30])
EDGE_CASE_ITEMS = [
    {"item_id": item_id, "text": text}
    for item_id, text in [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE.upper()),
        (3, None),
        (4, " ?! "),
        (None, "34, 46"),
    ]
]


def test_signature_fraction_decreases_with_item_size():
    fractions = [
        ContainmentSettings().signature_share(partition) for partition in (0, 3, 6, 9)
    ]
    assert (
        fractions == sorted(fractions, reverse=True)
        and fractions[0] > 0.99
        and fractions[-1] < 0.05
    )
    assert ContainmentSettings(miss_rate=0).signature_share(9) == 1
    with pytest.raises(ValueError, match="out of range"):
        ContainmentSettings(min_containment=0)


@pytest.mark.usefixtures("as_at_scale")
def test_containment_threshold_across_item_and_document_sizes(spark):
    rng, items, texts = random.Random(1), [], []
    for item_id, n_shingles in enumerate([5, 10, 15, 35, 70, 300, 1000] * 3):
        words = [f"w{item_id}x{i}" for i in range(n_shingles + 4)]
        items.append({"item_id": item_id, "text": " ".join(words)})
        min_words, midpoint = n_shingles * 4 // 5 + 4, len(words) // 2
        filler = generate_text(item_id, rng.choice([0, 50, 4000]))
        texts += [
            " ".join([filler, *words[:length]]) for length in (min_words, min_words - 1)
        ]
        texts.append(" ".join([*words[midpoint:], filler, "gap", *words[:midpoint]]))
    rows = make_documents(texts)
    actual = sorted(
        contained_items(
            table(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items)
        ).collect()
    )
    assert all(row.contaminated for row in actual[::3]) and not any(
        row.contaminated for row in actual[1::3]
    )
    assert_same_rows(actual, brute_force.find_contained_items(rows, items))


def test_instruction_shared_by_all_items_generates_no_candidates(spark, monkeypatch):
    instruction = generate_text("instruction", 14)
    items = [
        {"item_id": i, "text": f"{instruction} question{i} {generate_text(i, 9)}"}
        for i in range(60)
    ]
    rows = make_documents(
        [f"{generate_text(i, 30, 'north')} {instruction}" for i in range(50)]
        + [items[7]["text"]]
    )
    original_verify = decontamination._verified
    candidate_counts = []

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    for benchmark in (items, [*items, {"item_id": 99, "text": f"{instruction} only"}]):
        actual = contained_items(
            table(spark, rows), make_df(spark, BENCHMARK_SCHEMA, benchmark)
        ).collect()
        assert_same_rows(actual, brute_force.find_contained_items(rows, benchmark))
    assert candidate_counts == [1, 52]


def test_edge_case_rows_and_items(spark):
    docs, items = map(
        with_conflicting_columns,
        (
            table(spark, EDGE_CASE_ROWS),
            make_df(spark, BENCHMARK_SCHEMA, EDGE_CASE_ITEMS),
        ),
    )
    expected = brute_force.find_contained_items(EDGE_CASE_ROWS, EDGE_CASE_ITEMS)
    assert (4, True, [], 1.0) in expected and (9, True, [1, 2], 1.0) in expected
    assert_same_rows(contained_items(docs, items).collect(), expected)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id").collect(), [row[:1] for row in expected if not row[1]]
    )


def test_expansion_adds_only_long_lines_unique_to_one_item(spark):
    instruction = generate_text("instruction", 12)
    unique_line = generate_text("own", 10)
    texts = [
        f"{instruction}\n{unique_line}\n{generate_text(1, 9)}",
        f"{instruction}\nshort",
        "",
    ]
    items = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [{"item_id": i, "text": text or None} for i, text in enumerate(texts)],
    )
    assert_same_rows(
        expand_with_unique_lines(with_conflicting_columns(items)).collect(),
        [*enumerate(texts), (0, unique_line)],
    )


def test_empty_tables(spark):
    assert (
        contained_items(
            table(spark, []), make_df(spark, BENCHMARK_SCHEMA, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
    assert contained_items(
        table(spark, EDGE_CASE_ROWS[:1]), make_df(spark, BENCHMARK_SCHEMA, [])
    ).collect() == [(-5, False, [], 0)]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.find_contained_items(
        read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
    )
    assert any(contaminated for _, contaminated, _, _ in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).collect(), expected
    )
