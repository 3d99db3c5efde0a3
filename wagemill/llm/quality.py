"""Quality filtering: two hard limits, then an isolation forest on text statistics, calibrated on labelled rows."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wagemill.llm import batches
from wagemill.llm.cluster import temporary_checkpoints, materialize, ship_library
from wagemill.llm.documents import Documents, quoted_col
from wagemill.llm.isolation_forest import IsolationForest
from wagemill.operators.distributions import Distribution
from wagemill.operators.joins import lookup_join

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_top_word",
)
_STATISTICS_TYPE = pa.struct([(name, pa.int64()) for name in STATISTICS])
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_SCORE_HISTOGRAM_BINS = 10_000
# Use only ratios as features: long documents are outliers, but not low quality.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "top_word_share": ("n_top_word", "n_words"),
}


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter settings.

    The forest is trained on at most ``n_trees * rows_per_tree`` sampled documents; no other step uses sampling.
    Each ratio's normal range excludes the ``unusual_share`` fraction of good documents from each tail. If the labels
    do not include both good and bad rows, no ranges are used and ``default_threshold`` is the highest score kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 100
    rows_per_tree: int = 256
    unusual_share: float = 0.002
    default_threshold: float = 0.65
    seed: int = 42


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` values for a UTF-8 text. Words are split on ASCII whitespace.

    Blank lines are not counted. A word counts as repeated if it is part of a word trigram that occurs more than once.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
        max(Counter(words).values(), default=0),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    first_index_by_trigram: dict[tuple, int] = {}
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(
        map(first_index_by_trigram.setdefault, trigrams, range(len(words))), np.intp
    )
    if len(first_index_by_trigram) == len(first_indices):
        return 0
    return int(
        np.count_nonzero(
            np.convolve(np.bincount(first_indices)[first_indices] > 1, [1, 1, 1])
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each row's ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept``, ``anomaly_score`` and ``threshold``.

    A text fails the base rules if it is null, empty, too short or too repetitive. For the remaining texts, the
    forest's features measure how far each ratio lies outside the normal range of documents labelled good (1). Texts
    are kept up to the anomaly score that misclassifies the fewest documents labelled good or bad (0).

    Null labels and labels with no matching document are ignored. If a document has several labels, the worst is
    used. Rows with null or duplicate ids are scored separately, and texts are never truncated. Empty input returns
    no rows. Other input columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    corpus = Documents(docs, id_column, text_column)
    too_short = col("n_words") < settings.min_words
    too_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    with temporary_checkpoints(spark) as checkpoint:
        statistics = arrow_udf(
            _compute_batch_statistics, from_arrow_type(_STATISTICS_TYPE)
        )(corpus.text)
        doc_stats = docs.select(corpus.id.alias("doc_id"), inline(array(statistics)))
        extra_columns = {
            "base_failed": too_short | too_repetitive,
            "row_no": monotonically_increasing_id(),
        }
        doc_stats = materialize(doc_stats.withColumns(extra_columns))
        passing_docs = doc_stats.filter(~col("base_failed"))
        doc_labels = labels.select(
            corpus.id.alias("doc_id"),
            (quoted_col(label_column).cast("int") > 0).alias("good"),
        )
        doc_labels = checkpoint(
            doc_labels.dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
        )
        labelled = checkpoint(
            lookup_join(passing_docs, doc_labels, ["doc_id"], ["row_no"], "inner")
        )
        features = _build_features(labelled, settings.unusual_share)
        forest = _fit_forest(passing_docs, features, settings)

        @arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                forest.scores(
                    np.column_stack([values.to_numpy() for values in columns])
                )
            )

        anomaly_score = score(*features).alias("anomaly_score")
        threshold = calibrate_threshold(
            labelled.select("good", anomaly_score), settings.default_threshold
        )
    is_kept = ~col("base_failed") & (col("anomaly_score") <= threshold)
    return doc_stats.select("*", anomaly_score).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        "anomaly_score",
        lit(threshold).alias("threshold"),
    )


def calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the ``anomaly_score`` threshold with the fewest errors against ``good``, taking the median on ties.

    All labelled rows are aggregated into a fixed-size histogram, and only that is collected to the driver.
    """
    score_bin = ceil(col("anomaly_score") * _SCORE_HISTOGRAM_BINS).alias("step")
    good_counts, bad_counts = np.zeros((2, _SCORE_HISTOGRAM_BINS + 1), np.int64)
    for bin_index, n_good, n_rows in (
        labelled.groupBy(score_bin).agg(count_if("good"), count("*")).collect()
    ):
        good_counts[bin_index], bad_counts[bin_index] = n_good, n_rows - n_good
    if not (good_counts.any() and bad_counts.any()):
        return default
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_HISTOGRAM_BINS)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    chunks = (
        batches.to_utf8_bytes(texts[start:stop])
        for start, stop in batches.text_chunk_ranges(texts)
    )
    return pa.array(
        [compute_text_statistics(text) for chunk in chunks for text in chunk],
        _STATISTICS_TYPE,
    )


def _build_features(labelled: DataFrame, unusual_share: float) -> list[Column]:
    """Build the ratio features, as deviations from the normal range when the labels include both classes.

    Random splits isolate any rare value, however small the deviation, so harmless variation must map to zero.
    """
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    if labelled.agg(F.min("good") != F.max("good")).first()[0]:
        quantiles = {"low": unusual_share, "high": 1 - unusual_share}
        normal_ranges = (
            Distribution.of(labelled.filter("good"), ratios)
            .summary(quantiles)
            .select("column_name", *quantiles)
        )
        for name, low, high in normal_ranges.collect():
            ratios[name] -= least(greatest(ratios[name], lit(low)), lit(high))
    return [ratio.alias(name) for name, ratio in ratios.items()]


def _fit_forest(
    doc_stats: DataFrame, features: list[Column], settings: QualitySettings
) -> IsolationForest:
    """Fit the forest on a sample of distinct statistics, so heavily duplicated low-quality text does not look normal."""
    sample_size = settings.n_trees * settings.rows_per_tree
    draws = doc_stats.select(
        *features,
        (xxhash64(lit(settings.seed), *STATISTICS) / 2.0**64 + 0.5).alias("draw"),
    )
    n_distinct = draws.agg(approx_count_distinct("draw")).first()[0]
    candidates = draws.filter(col("draw") * n_distinct <= 2 * sample_size).distinct()
    sample = candidates.orderBy("draw").limit(sample_size).drop("draw").collect()
    feature_matrix = np.array(sample, float).reshape(-1, len(features))
    return IsolationForest(
        feature_matrix, settings.n_trees, settings.rows_per_tree, settings.seed
    )
