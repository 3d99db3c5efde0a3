"""Test SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from wagemill.llm import queries
from wagemill.llm.simhash import (
    SimHashSettings,
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def collect_unsigned_groups(groups_df):
    return [
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in groups_df.collect()
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10])
def test_similar_fingerprints_share_a_bucket_across_corpus_sizes(n_fingerprints):
    masks = build_bucket_masks(n_fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert all(n_fingerprints <= 64 << mask.bit_count() for mask in masks)


def test_edge_case_rows_and_empty_table(spark):
    rows = [*EDGE_CASE_ROWS, document(None, "Only Three words")]
    groups_df = find_near_duplicate_groups(with_conflicting_columns(table(spark, rows)))
    assert_same_rows(
        collect_unsigned_groups(groups_df), brute_force.simhash_groups(rows)
    )
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


@pytest.mark.usefixtures("as_at_scale")
def test_groups_transitive_matches_with_many_exact_duplicates(spark):
    words = generate_text(1, 400).split()
    rng = random.Random(2)
    texts = []
    for step in range(80):
        words[rng.randrange(400)] = f"edit{step}"
        texts.append(" ".join(words))
    texts += [texts[40]] * 60 + [generate_text(i, 30) for i in range(40)]
    rng.shuffle(texts)
    rows = make_documents(texts)
    expected = brute_force.simhash_groups(rows)
    assert any(
        (a ^ b).bit_count() > 4 and group_a == group_b
        for _, a, group_a in expected
        for _, b, group_b in expected
    )
    assert_same_rows(
        collect_unsigned_groups(
            find_near_duplicate_groups(
                table(spark, rows), SimHashSettings(slice_rows=4)
            )
        ),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        (simhash, doc_id)
        for doc_id, simhash, min_doc_id in brute_force.simhash_groups(EDGE_CASE_ROWS)
        if doc_id == min_doc_id
    }
    assert_same_rows(
        [
            (brute_force.fingerprint(row.text), row.doc_id)
            for row in deduped_df.collect()
        ],
        expected,
    )


def test_query_matches_brute_force(spark, sample_dir):
    groups = brute_force.simhash_groups(read_sample_rows(sample_dir))
    expected = [
        (doc_id, f"{simhash:016x}", min_doc_id)
        for doc_id, simhash, min_doc_id in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir).collect(), expected)
