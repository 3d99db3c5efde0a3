"""Queries that run each corpus operator with standard parameters on a full table from a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from wagemill.llm.decontamination import contained_items
from wagemill.llm.documents import WORD_PATTERN
from wagemill.llm.language_id import fit_language_model, identify_languages
from wagemill.llm.line_dedup import remove_repeated_lines
from wagemill.llm.mixing import MixPlan, MixSettings, cyclic_weights
from wagemill.llm.quality import evaluate_quality
from wagemill.llm.simhash import find_near_duplicate_groups
from wagemill.llm.substring_dedup import remove_repeated_passages
from wagemill.llm.suffix_dedup import remove_repeated_bytes
from wagemill.llm.token_counts import count_tokens
from wagemill.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from wagemill.session import repartition_to_all_cores
from wagemill.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = cyclic_weights([3, 1, 2])
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, requiring at least 80% of an item's five-word shingles to match."""
    return contained_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base rules and the isolation forest."""
    scored = evaluate_quality(
        _read_repartitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "labels"),
    )
    return scored.drop("n_lines", "n_capitals", "n_top_word")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, linking pairs within Hamming distance 4."""
    groups = find_near_duplicate_groups(_read_repartitioned_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens using the vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocabulary_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
    counts = count_tokens(
        _read_repartitioned_documents(spark, data_dir), vocabulary_path
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule and term counts."""
    return filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept_words = array_join(regexp_extract_all("kept_text", lit(WORD_PATTERN), 0), " ")
    return deduplicated.select("doc_id", "n_words", "n_removed", _digest(kept_words))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    usage = MixPlan(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SETTINGS
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return byte and span counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _digest(col("kept_bytes"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of documents marked ``held_out`` from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions = identify_languages(
        repartition_to_all_cores(docs),
        fit_language_model(docs.filter(~col("held_out"))),
    )
    n_spans = size("lang_spans").cast("bigint").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "kept_text")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_all_cores(read_table(spark, data_dir, "documents"))


def _digest(content: Column) -> Column:
    return sha2(content, 256).alias("kept_sha256")
