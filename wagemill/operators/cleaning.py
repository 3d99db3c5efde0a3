"""Cleaning and data quality checks for postings: duplicates, incomplete rows and invalid dates."""

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from wagemill.functions.numbers import nan_to_null, total
from wagemill.functions.times import parse_date, utc_now
from wagemill.operators.ordering import first_per_key
from wagemill.schema import TARGET
from wagemill.session import materialize_as_parquet

# The model requires non-null critical columns. Unused columns are dropped before modelling.
CRITICAL_COLUMNS = (TARGET, "experience_level", "employment_type")
UNUSED_COLUMNS = (
    "job_id",
    "job_description_length",
    "company_name",
    "batch_id",
    "ingested_at",
)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case the column names, and replace spaces with underscores."""
    return df.toDF(*[name.strip().lower().replace(" ", "_") for name in df.columns])


def add_batch_metadata(
    df: DataFrame, batch_id: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Add constant ``batch_id`` (a new UUID by default) and ``ingested_at`` (UTC ISO string) columns."""
    return df.withColumns(
        {
            "batch_id": lit(batch_id or str(uuid.uuid4())),
            "ingested_at": lit((now or utc_now()).isoformat()),
        }
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_to_null(col(name)) for name in float_columns})


def is_complete(columns: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def deduplicate(
    df: DataFrame, key: str = "job_id", order_by: str = "row_no"
) -> DataFrame:
    """Keep the first row per key. If the key column is absent, deduplicate on all columns except ``order_by``."""
    return first_per_key(df, _get_dedup_columns(df, key, order_by), order_by)


def clean_postings(postings: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Deduplicate postings by job, then drop incomplete rows and the columns that the model doesn't use.

    Deduplication runs first, so a job whose first row is incomplete is dropped even if a later row is complete.
    """
    return (
        _deduplicate_jobs(postings, order_by)
        .filter("_complete")
        .drop("_copies", "_complete")
    )


def cleaning_summary(postings: DataFrame, order_by: str = "row_no") -> DataFrame:
    """Return one row with the input, duplicate, incomplete and output row counts of :func:`clean_postings`."""
    grouped = nans_to_nulls(postings).groupBy(
        *_get_dedup_columns(postings, "job_id", order_by)
    )
    first_row_complete = min_by(is_complete(), order_by).alias("_complete")
    return _count_removed_rows(
        grouped.agg(count("*").alias("_copies"), first_row_complete)
    )


def clean_and_count(
    postings: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    order_by: str = "row_no",
) -> tuple[DataFrame, Row]:
    """Return the materialized :func:`clean_postings` result and the :func:`cleaning_summary` row.

    Both come from one scan and one shuffle. ``transform`` can add columns before the rows are materialized.
    """
    deduped_df = materialize_as_parquet(
        transform(_deduplicate_jobs(postings, order_by))
    )
    return (
        deduped_df.filter("_complete").drop("_copies", "_complete"),
        _count_removed_rows(deduped_df).first(),
    )


def _deduplicate_jobs(postings: DataFrame, order_by: str) -> DataFrame:
    pruned_df = postings.drop(*[name for name in UNUSED_COLUMNS if name != "job_id"])
    df = nans_to_nulls(pruned_df if "job_id" in pruned_df.columns else postings)
    deduped_df = first_per_key(
        df, _get_dedup_columns(df, "job_id", order_by), order_by, _copies=count("*")
    )
    return deduped_df.withColumn("_complete", is_complete()).drop(*UNUSED_COLUMNS)


def _count_removed_rows(deduped_df: DataFrame) -> DataFrame:
    return deduped_df.agg(
        total(col("_copies")).alias("n_rows"),
        total(col("_copies") - 1).alias("repeats_removed"),
        count_if(~col("_complete")).alias("incomplete_removed"),
        count_if("_complete").alias("rows_kept"),
    )


def _get_dedup_columns(df: DataFrame, key: str, order_by: str) -> list[str]:
    return (
        [key]
        if key in df.columns
        else [name for name in df.columns if name != order_by]
    )


def count_row_occurrences(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and the count ``n_copies`` for each distinct row. NaN and null compare as equal.

    Rows are compared by a 128-bit hash, so only 16 bytes are shuffled instead of the full row. The probability
    of any hash collision among a trillion rows is about 1e-15.
    """
    # xxhash64 skips nulls, so hash a null flag for each column as well.
    hash_inputs = [expr for name in df.columns for expr in (isnull(name), col(name))]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    return (
        nans_to_nulls(df)
        .groupBy(*keep_cols, *hashes)
        .agg(count("*").alias("n_copies"))
        .select(*keep_cols, "n_copies")
    )


def count_duplicate_rows(df: DataFrame) -> int:
    """Count exact duplicate rows, excluding the first occurrence of each."""
    return count_row_occurrences(df).agg(total(col("n_copies") - 1)).first()[0]


def duplicate_summary(df: DataFrame, key: str = "job_id") -> DataFrame:
    """Return one row with counts of exact duplicates, duplicate keys, and keys with conflicting rows."""
    key_counts = (
        count_row_occurrences(df, key)
        .groupBy(key)
        .agg(F.sum("n_copies").alias("rows"), count("*").alias("versions"))
    )
    n_rows = col("rows")
    n_versions = col("versions")
    return key_counts.agg(
        total(n_rows).alias("n_rows"),
        total(n_rows - n_versions).alias("duplicate_rows"),
        count_if(n_rows > 1).alias("repeated_ids"),
        total(n_rows, n_rows > 1).alias("rows_with_repeated_id"),
        count_if(n_versions > 1).alias("conflicting_ids"),
    )


def find_invalid_date_ranges(
    df: DataFrame,
    start_col: str = "posting_date",
    end_col: str = "application_deadline",
) -> DataFrame:
    """Return the rows with an invalid date range, adding ``problem`` and ``days_open`` columns.

    ``problem`` is 'unreadable', 'same_day' or 'reversed'. A null date is not considered invalid.
    """
    start_text = col(start_col)
    end_text = col(end_col)
    start_date = parse_date(start_text)
    end_date = parse_date(end_text)
    is_unparseable = (start_text.isNotNull() & start_date.isNull()) | (
        end_text.isNotNull() & end_date.isNull()
    )
    days = datediff(end_date, start_date).cast("bigint")
    problem = (
        when(is_unparseable, "unreadable")
        .when(days == 0, "same_day")
        .when(days < 0, "reversed")
    )
    # Nearly all rows short-circuit on the first condition, which parses each date only once.
    invalid_df = df.filter(when(days > 0, False).otherwise(problem.isNotNull()))
    return invalid_df.withColumns({"problem": problem, "days_open": days})
