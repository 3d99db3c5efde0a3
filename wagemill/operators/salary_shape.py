"""Statistics for the salary charts: histograms, outliers, box plots and the kernel density estimate.

Each report scans the salary column once and computes its result from the value counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from wagemill.functions.jobs import log_salary
from wagemill.functions.numbers import iqr_bounds, finite_or_null, percent, total
from wagemill.operators.counts import as_double_columns, count_values, join_column_stats
from wagemill.operators.distributions import IQR_MULTIPLIER, Distribution, histograms
from wagemill.schema import TARGET
from wagemill.session import materialize

LOG_MEASURE = "log_salary"

# Silverman's rule of thumb for the bandwidth of a Gaussian kernel.
_BANDWIDTH_FACTOR = 1.059
_IQR_PER_STDDEV = 1.349
# Beyond this many bandwidths the kernel is below 1e-36 of its peak, which is negligible in a double-precision sum.
_KERNEL_CUTOFF = 13
_MIN_DENSITY = 1e-15


def salary_histograms(
    postings: DataFrame, bin_counts: Sequence[int] = (10, 30, 50)
) -> DataFrame:
    """Compute equal-width histograms of salary and log salary for each bin count."""
    counts = materialize(
        _count_raw_and_log_salaries(postings).filter(
            finite_or_null(col("value")).isNotNull()
        )
    )
    return histograms(counts, bin_counts).withColumnsRenamed(
        {"column_name": "measure", "n": "n_postings"}
    )


def salary_box_stats(postings: DataFrame) -> DataFrame:
    """Compute the quartiles, whiskers, mean and population standard deviation of salary and log salary."""
    return _compute_box_plot_stats(postings).select(
        "measure",
        "n_values",
        "q1",
        "q2",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "mean_value",
        col("population_std").alias("std_value"),
    )


def salary_outliers(postings: DataFrame) -> DataFrame:
    """Count salaries strictly outside the IQR fences on each scale, and the reduction from the log transform."""
    box_stats = _compute_box_plot_stats(postings).select(
        "measure", "lower_fence", "upper_fence", "n_outliers", "n_rows"
    )
    is_log_scale = col("measure") == LOG_MEASURE
    n_outliers = col("n_outliers")
    combined_stats = box_stats.agg(
        collect_list(struct("*")).alias("boxes"),
        total(n_outliers, ~is_log_scale).alias("raw_outliers"),
    )
    reduction = when(is_log_scale, col("raw_outliers") - n_outliers)
    return combined_stats.select(inline("boxes"), "raw_outliers").select(
        "measure",
        "lower_fence",
        "upper_fence",
        when(is_log_scale, expm1("lower_fence"))
        .otherwise(col("lower_fence"))
        .alias("lower_usd"),
        when(is_log_scale, expm1("upper_fence"))
        .otherwise(col("upper_fence"))
        .alias("upper_usd"),
        "n_outliers",
        percent(n_outliers, col("n_rows")).alias("outlier_percent"),
        reduction.alias("reduction"),
        percent(reduction, col("raw_outliers")).alias("reduction_percent"),
    )


def salary_density(postings: DataFrame, n_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE of all salaries on an evenly spaced grid. Return no rows if salary is constant."""
    distribution = Distribution.of(postings, as_double_columns([TARGET]))
    iqr = col("q3") - col("q1")
    stddev = col("std_value")
    bandwidth = col("bandwidth")
    spread = when(iqr > 0, least(stddev, iqr / _IQR_PER_STDDEV)).otherwise(stddev)
    grid = materialize(
        distribution.describe()
        .filter(col("n_distinct") > 1)
        .withColumn("bandwidth", _BANDWIDTH_FACTOR * spread * F.pow("n_values", -0.2))
        .select(
            "column_name",
            "n_values",
            "bandwidth",
            (col("min_value") - 2 * bandwidth).alias("start"),
            (
                (col("max_value") - col("min_value") + 4 * bandwidth) / (n_points - 1)
            ).alias("step"),
        )
    )
    center = (col("value") - col("start")) / col("step")
    radius = _KERNEL_CUTOFF * bandwidth / col("step")
    first_point = lit(0)
    last_point = lit(n_points - 1)
    nearby_points = sequence(
        greatest(floor(center - radius), first_point).cast("int"),
        least(ceil(center + radius), last_point).cast("int"),
    )
    salary = col("start") + col("step") * col("point_no")
    kernel = exp(-F.pow((salary - col("value")) / bandwidth, 2) / 2)
    kernel_sums = (
        join_column_stats(distribution.finite_counts, grid)
        .withColumn("point_no", explode(nearby_points))
        .groupBy("point_no")
        .agg(F.sum(col("n") * kernel).alias("kernel_sum"))
    )
    density = col("kernel_sum") / (col("n_values") * bandwidth * math.sqrt(2 * math.pi))
    points = grid.withColumn("point_no", explode(sequence(first_point, last_point)))
    return points.join(kernel_sums, "point_no", "left").select(
        "point_no",
        salary.alias("salary"),
        "bandwidth",
        when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _count_raw_and_log_salaries(postings: DataFrame) -> DataFrame:
    salary = col("value")
    stacked_scales = stack(
        lit(2), lit(TARGET), salary, lit(LOG_MEASURE), log_salary(salary)
    )
    counts = count_values(postings, as_double_columns([TARGET]))
    return counts.select(
        stacked_scales.alias("column_name", "scaled"), "n"
    ).withColumnRenamed("scaled", "value")


def _compute_box_plot_stats(postings: DataFrame) -> DataFrame:
    """Return one row per non-empty scale, with its summary statistics, fences, whiskers and outlier count."""
    distribution = Distribution(_count_raw_and_log_salaries(postings))
    lower, upper = iqr_bounds(col("q1"), col("q3"), IQR_MULTIPLIER)
    summary = distribution.describe().select(
        "column_name",
        "n_rows",
        "n_values",
        "q1",
        "q2",
        "q3",
        "mean_value",
        "population_std",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )
    value = col("value")
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    return (
        join_column_stats(distribution.finite_counts, summary)
        .groupBy(*summary.columns)
        .agg(
            F.min(when(is_inlier, value)).alias("lower_whisker"),
            F.max(when(is_inlier, value)).alias("upper_whisker"),
            total(col("n"), ~is_inlier).alias("n_outliers"),
        )
        .withColumnRenamed("column_name", "measure")
    )
