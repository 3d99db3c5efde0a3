"""Tests for URL allow/block rules and vocabulary matching, using synthetic URLs."""

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, connect
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, write_parquet
from wagemill.llm import queries, queries_sql
from wagemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    UrlVocabulary,
    filter_urls,
)

PAGES_SCHEMA = {"page_id": "bigint", "url": "string"}
EXPECTED_VERDICTS = {
    "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "HTTP://A.WWW.Example.COM/en/?q=1": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://awww.example.com/en/#top": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    "https://example.com/EN/casino": ("example.com", "/EN/casino", "com/", ALLOW),
    "https://example.com?next=/en/": ("example.com", "", None, ALLOW),
    "https://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
    "https://É.example.net/fr/a://b\n": (
        "É.example.net",
        "/fr/a://b\n",
        "net/fr/",
        BLOCK,
    ),
    "https://example.org/%43asino7": ("example.org", "/%43asino7", None, BLOCK),
    "https://casinos.example.org/specialist": (
        "casinos.example.org",
        "/specialist",
        None,
        ALLOW,
    ),
    "https://example.org/poker/poker/poker": (
        "example.org",
        "/poker/poker/poker",
        None,
        ALLOW,
    ),
    "https://poker.example.org/?bet=1": ("poker.example.org", "/", None, BLOCK),
    "https://example.org/free-bonus": ("example.org", "/free-bonus", None, ALLOW),
    "https://example.org/"
    + "a" * 50_000: ("example.org", "/" + "a" * 50_000, None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "casino": ("", "", None, BLOCK),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_filter_urls_handles_duplicate_rows_and_conflicting_columns(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [{"page_id": None, "url": url} for url in EXPECTED_VERDICTS] * 2,
    )
    result_df = filter_urls(with_conflicting_columns(pages_df), queries.URL_RULES)
    expected = [(url, *verdict) for url, verdict in EXPECTED_VERDICTS.items()] * 2
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect(), expected
    )
    assert filter_urls(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_vocabulary_matches_are_counted_and_weighted():
    classifier = UrlClassifier(
        [],
        UrlVocabulary(["red flag"], {"Big": 0.25, "big-win": 1, "win": 0.5}, 3, 1.75),
    )
    assert classifier.judge("x://h/big-win/win")[3:] == (BLOCK, 0, 3, 1.75)
    assert classifier.judge("x://h/big/win")[3:] == (ALLOW, 0, 2, 0.75)
    assert classifier.judge("x://h/red%20flag/red flag")[3:] == (BLOCK, 2, 0, 0)
    assert UrlClassifier([], UrlVocabulary([], {})).judge("x://h/casino")[3] == ALLOW


def test_block_takes_precedence_for_equal_length_rules():
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "TEST", "/b/")]
    for ordered_rules in (rules, rules[::-1]):
        assert UrlClassifier(ordered_rules, UrlVocabulary()).judge("x://a.test/b/")[
            2:4
        ] == ("test/b/", BLOCK)
    with pytest.raises(ValueError, match="allow or block"):
        UrlClassifier([Rule("maybe", "test")], UrlVocabulary())


def test_url_verdicts_query_matches_sql(spark, sample_dir, tmp_path):
    pages = [
        {"page_id": page_id, "url": url}
        for page_id, url in enumerate(EXPECTED_VERDICTS)
    ]
    write_parquet(tmp_path / "pages.parquet", PAGES_SCHEMA, pages)
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            queries.url_verdicts(spark, data_dir),
            connect(data_dir),
            queries_sql.URL_VERDICTS,
        )
