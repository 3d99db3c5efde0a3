"""Approximate statistics from mergeable sketches, in a single pass with a shuffle size independent of cardinality."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from wagemill.functions.numbers import iqr_bounds, finite_or_null, total
from wagemill.operators.cleaning import nans_to_nulls
from wagemill.operators.counts import aggregate_columns
from wagemill.operators.distributions import IQR_MULTIPLIER, QUARTILES
from wagemill.session import create_small_df

# Two-level merge: per-task sketches are merged into this many groups, then the groups are merged.
_MERGE_GROUPS = 256


def approx_quartile_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return ``n_values``, approximate quartiles (within ``rank_error``) and outlier fences for each column."""
    # Summarize each group as evenly spaced quantiles. The spacing uses half the error budget, and the sketch less.
    n_points = math.ceil(1 / rank_error)
    probabilities = expr(
        f"array({', '.join(f'{(point + 0.5) / n_points}D' for point in range(n_points))})"
    )
    partial_sketches = _build_partial_sketches(
        df.select(*[finite_or_null(col(name)).alias(name) for name in columns]),
        lambda values: percentile_approx(values, probabilities, 4 * n_points),
    )
    points = partial_sketches.select(
        "column_name", "n_values", posexplode_outer("sketch").alias("point_no", "value")
    )
    merged = points.groupBy("column_name").agg(
        total(col("n_values"), col("point_no") == 0).alias("n_values"),
        percentile("value", list(QUARTILES.values()), col("n_values")).alias(
            "quartiles"
        ),
    )
    quartiles = {
        name: get("quartiles", position) for position, name in enumerate(QUARTILES)
    }
    lower, upper = iqr_bounds(quartiles["q1"], quartiles["q3"], IQR_MULTIPLIER)
    return merged.withColumns(
        {**quartiles, "lower_fence": lower, "upper_fence": upper}
    ).drop("quartiles")


def approx_distinct_counts(df: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Return ``n_values`` and ``approx_distinct`` for each column, with a default standard error of 0.8 percent.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimate.
    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    partial_sketches = _build_partial_sketches(
        nans_to_nulls(df),
        lambda values: theta_sketch_agg(
            when(values.isNotNull(), xxhash64(values)), log2_entries
        ),
    )
    return _merge_sketches(
        partial_sketches,
        theta_sketch_estimate(theta_union_agg("sketch", log2_entries)).alias(
            "approx_distinct"
        ),
    )


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.01,
    count_error: float = 0.001,
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of a column's non-null rows, with ``approx_count``.

    Counts are accurate to within ``count_error`` as a fraction of the rows. False positives are limited to
    values within that margin of ``min_share``.
    """
    max_items = math.ceil(1 / (min_share - count_error))
    # A frequent-items sketch has an error below 3.5 / capacity, so this uses less than half the error budget.
    capacity = math.ceil(8 / count_error)
    partial_sketches = _build_partial_sketches(
        df.select(*columns),
        lambda values: call_function("approx_top_k_accumulate", values, lit(capacity)),
    )
    combined_sketch = call_function("approx_top_k_combine", "sketch", lit(capacity))
    top_items = call_function(
        "approx_top_k_estimate", combined_sketch, lit(max_items + 1)
    ).alias("frequent")
    merged = _merge_sketches(partial_sketches.filter(col("n_values") > 0), top_items)
    candidates = merged.select(
        "column_name",
        "n_values",
        inline("frequent").alias("value_text", "approx_count"),
    )
    is_frequent = col("approx_count") >= col("n_values") * (min_share - count_error / 2)
    return candidates.filter(col("value_text").isNotNull() & is_frequent).select(
        "column_name", "value_text", "n_values", "approx_count"
    )


def approx_median_by(
    df: DataFrame, group_col: str, value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Return the exact ``n_values`` and ``mean_value``, and the ``approx_median``, for each non-null group."""
    return (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col)
        .agg(
            count("*").alias("n_values"),
            avg(value_col).alias("mean_value"),
            percentile_approx(
                col(value_col).cast("double"), 0.5, math.ceil(1 / rank_error)
            ).alias("approx_median"),
        )
    )


def _build_partial_sketches(
    df: DataFrame, sketch_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return a ``sketch`` and ``n_values`` per column and merge group, plus a null-sketch placeholder per column.

    The input is not repartitioned. Each task merges only a small share of the per-partition sketches, or one
    sketch from each group.
    """
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
    sketches = aggregate_columns(grouped, "_group", n_values=count, sketch=sketch_fn)
    placeholders = create_small_df(
        df.sparkSession,
        [(name, 0) for name in df.columns],
        "column_name string, n_values bigint",
    )
    return sketches.unionByName(placeholders, allowMissingColumns=True)


def _merge_sketches(partial_sketches: DataFrame, estimate: Column) -> DataFrame:
    return partial_sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"), estimate
    )
