"""Filter URLs by allow and block rules, falling back to weighted terms matched in a single Aho-Corasick pass."""

import re
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wagemill.llm import batches
from wagemill.llm.cluster import ship_library
from wagemill.llm.documents import with_result_columns

ALLOW, BLOCK = "allow", "block"

# Terms that are enough on their own to flag adult, gambling, pharma spam and piracy sites.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)
# Weighted terms that are common on such sites and on link farms, but also appear on legitimate sites.
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.0,
    "bet": 1.0,
    "betting": 1.0,
    "bonus": 0.5,
    "cams": 1.0,
    "cheap": 0.5,
    "click": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "jackpot": 1.5,
    "loans": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "pills": 1.5,
    "poker": 1.5,
    "sex": 1.5,
    "slots": 1.0,
    "spam": 1.5,
    "torrent": 1.5,
    "track": 1.0,
    "win": 0.5,
}

_HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VERDICT_TYPE = pa.struct(
    [(name, pa.string()) for name in ("host", "path", "rule", "verdict")]
    + [
        ("n_strict_hits", pa.int64()),
        ("n_soft_terms", pa.int64()),
        ("soft_weight", pa.float64()),
    ]
)


class Rule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Iterable[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


class UrlClassifier:
    """Classifies URLs using rules indexed by host and an Aho-Corasick automaton built from the vocabulary."""

    def __init__(self, rules: Iterable[Rule], vocabulary: UrlVocabulary):
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule must allow or block: {rule}")
            host = rule.host.translate(_ASCII_LOWER)
            self._rules.setdefault(host, []).append(rule._replace(host=host))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._rules), default=0
        )
        self._vocabulary = vocabulary
        self._strict = {term.lower() for term in vocabulary.strict}
        self._weights = {
            term.lower(): weight for term, weight in vocabulary.soft.items()
        }
        self._automaton = ahocorasick.Automaton()
        for term in self._strict | self._weights.keys():
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def judge(self, url: str) -> tuple:
        """Classify a URL and return the values of the columns added by :func:`filter_urls`."""
        url_match = _HOST_AND_PATH_PATTERN.search(url)
        host, path = (
            (url_match[1].translate(_ASCII_LOWER), url_match[2])
            if url_match
            else ("", "")
        )
        hits = list(self._hits(unquote(url).lower()))
        n_strict = sum(term in self._strict for term in hits)
        soft_terms = sorted(set(hits) - self._strict)
        weight = float(sum(self._weights[term] for term in soft_terms))
        if rule := self._longest_rule(host, path):
            return (
                host,
                path,
                rule.host + rule.path,
                rule.verdict,
                n_strict,
                len(soft_terms),
                weight,
            )
        meets_soft_threshold = (
            len(soft_terms) >= self._vocabulary.min_soft_terms
            and weight >= self._vocabulary.min_soft_weight
        )
        return (
            host,
            path,
            None,
            BLOCK if n_strict or meets_soft_threshold else ALLOW,
            n_strict,
            len(soft_terms),
            weight,
        )

    def _hits(self, url: str) -> Iterator[str]:
        """Yield term matches with no adjacent letter: 'bet' matches 'bet-now' and 'bet365', but not 'tibet'."""
        for end_idx, term in self._automaton.iter(url) if len(self._automaton) else ():
            start = end_idx + 1 - len(term)
            if not (
                url[max(start - 1, 0) : start].isalpha()
                or url[end_idx + 1 : end_idx + 2].isalpha()
            ):
                yield term

    def _longest_rule(self, host: str, path: str) -> Rule | None:
        labels = host.split(".")
        domains = (
            ".".join(labels[-n:])
            for n in range(1, min(len(labels), self._most_labels) + 1)
        )
        matching_rules = (
            rule
            for domain in domains
            for rule in self._rules.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK, rule),
            default=None,
        )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``n_strict_hits``, ``n_soft_terms`` and ``soft_weight``.

    The longest matching rule determines the verdict, and block rules take precedence on ties. If no rule matches,
    ``rule`` is null and the verdict comes from the vocabulary, which is matched case-insensitively against the
    full percent-decoded URL, regardless of length.

    A URL that is null or has no ``://`` gets an empty host and path. Duplicate rows are classified independently,
    and empty input produces empty output. Existing columns with the same names as the result columns are
    overwritten. No shuffle is required.
    """
    ship_library(pages.sparkSession)
    classifier = UrlClassifier(rules, vocabulary)

    @arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def classify_urls_udf(urls: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.judge(url) for url in batches.decode_texts(urls)], _VERDICT_TYPE
        )

    return with_result_columns(pages, url_column, classify_urls_udf("text"))
