"""Test byte-level deduplication against brute force, and the Burrows-Wheeler steps against sorted rotations."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from wagemill.llm import queries
from wagemill.llm.burrows_wheeler import build_bounded_lcp_array, build_suffix_array
from wagemill.llm.suffix_dedup import remove_repeated_bytes


def run_suffix_dedup(docs, **settings):
    deduped_rows = remove_repeated_bytes(docs, **settings).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in deduped_rows
    ]


def test_lcp_array_is_exact_up_to_limit():
    rng = random.Random(1)
    for _ in range(500):
        pattern = bytes(
            rng.choices([0, 1, 255][: rng.randint(1, 3)], k=rng.randint(1, 30))
        )
        text, limit = pattern * rng.randint(1, 3) + pattern[
            : rng.randint(0, 9)
        ], rng.randint(1, 20)
        data = np.frombuffer(text, np.uint8)
        suffix_array = build_suffix_array(data, limit)
        rotations = [
            (text * (limit + 1))[start : start + limit] for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(len(text))) and rotations == sorted(
            rotations
        )
        expected = [0] + [len(commonprefix(pair)) for pair in pairwise(rotations)]
        assert (
            build_bounded_lcp_array(data[suffix_array - 1], limit).tolist() == expected
        )


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = generate_text(1, 200).replace("ñ", "n")
    texts = [
        text[:150],
        text[150:300],
        "#" + text[:99] + "#",
        "#" + text[20:120] + "#",
        text[100:200],
        "ab" * 60,
    ]
    removed_counts = [
        n_removed
        for _, _, n_removed, _, _ in sorted(
            run_suffix_dedup(table(spark, make_documents(texts)))
        )
    ]
    assert removed_counts == [0, 0, 0, 100, 0, 118]


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(12, 1 << 18), (30, 60)])
def test_splitting_skewed_keys_preserves_all_matches(spark, min_bytes, shard_bytes):
    rng = random.Random(min_bytes)

    def generate_noise(max_length):
        return "".join(rng.choices("aé", k=rng.randint(0, max_length)))

    rows = make_documents(
        [
            f"{generate_noise(12)}a footer on every page{generate_noise(40)}"
            for _ in range(100)
        ]
        + [generate_text(1, 9)] * 50
    )
    actual = run_suffix_dedup(
        table(spark, rows), min_bytes=min_bytes, shard_bytes=shard_bytes
    )
    assert_same_rows(actual, brute_force.without_repeated_bytes(rows, min_bytes))


def test_edge_case_rows_and_empty_table(spark):
    actual = run_suffix_dedup(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    assert_same_rows(actual, brute_force.without_repeated_bytes(EDGE_CASE_ROWS))
    assert run_suffix_dedup(table(spark, [])) == []


def test_query_matches_brute_force(spark, sample_dir):
    deduped_rows = brute_force.without_repeated_bytes(read_sample_rows(sample_dir))
    expected = [
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in deduped_rows
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir).collect(), expected)
