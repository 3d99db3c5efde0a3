"""Build a training mix from raw documents: language ID, line dedup, near-dedup, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns. Empty input produces empty
output; each operator documents how it handles nulls, ties and duplicate rows.

Run ``python corpus_pipeline.py TABLES OUTPUT`` to write the mix to a new Parquet directory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wagemill.llm.cluster import temporary_checkpoints, materialize
from wagemill.llm.decontamination import drop_contaminated, expand_with_unique_lines
from wagemill.llm.documents import WORD_PATTERN, quoted_col
from wagemill.llm.language_id import fit_language_model, filter_by_language
from wagemill.llm.line_dedup import remove_repeated_lines
from wagemill.llm.mixing import MixPlan
from wagemill.llm.queries import MIX_SETTINGS, SOURCE_WEIGHTS
from wagemill.llm.simhash import drop_near_duplicates
from wagemill.session import build_session
from wagemill.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least 50% in one language. Texts that are null or have no letters are dropped."""
    return filter_by_language(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``, dropping documents that lose all their words.

    Documents without duplicate lines pass through unchanged.
    """
    other_columns = struct(
        *[quoted_col(name).alias(name) for name in docs.columns if name != "text"]
    )
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", other_columns.alias("others"))
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("others")[name] for name in docs.columns}
    columns["text"] = when(is_modified, col("kept_text")).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("kept_text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | col("kept_text").rlike(WORD_PATTERN))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long line from one. Null and empty texts are kept."""
    return drop_contaminated(
        docs, expand_with_unique_lines(read_table(spark, sf_dir, "benchmark"))
    )


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into 2,048-word blocks, to be read in ``slot``, ``position`` order. Texts with no words are skipped."""
    return MixPlan(docs, SOURCE_WEIGHTS, MIX_SETTINGS).texts()


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_checkpoints(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Write the mix so that reading the files in name order yields the blocks in training order."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).orderBy("slot", "position").write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
