"""Exact quantiles, moments and histograms of numeric columns of any size.

Spark's ``percentile`` collects all distinct values of a group into one buffer. This module keeps the value
counts distributed and finds each quantile as the value at which the cumulative count exceeds its rank.
"""

from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from wagemill.functions.numbers import finite_or_null, is_infinite, total
from wagemill.operators.counts import count_column_values, join_column_stats
from wagemill.operators.ordering import RangePartitionedTable
from wagemill.session import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


class Distribution:
    """A sorted count table of doubles. The source data is scanned on construction; queries never rescan it."""

    def __init__(self, counts: DataFrame, by: Sequence[str] = ()):
        self._keys = [*by, "column_name"]
        value = finite_or_null(col("value"))
        weighted_counts = counts.withColumns(
            {
                "weight": when(value.isNotNull(), col("n")).otherwise(0),
                "mass": value * col("n"),
            }
        )
        self._ranges = RangePartitionedTable(weighted_counts, self._keys, ["value"])

    @classmethod
    def of(cls, df: DataFrame, columns: Mapping[str, Column]) -> Self:
        """Build the ungrouped distributions of ``columns``, a mapping of names to double expressions."""
        return cls(count_column_values(df, columns))

    @property
    def counts(self) -> DataFrame:
        """The count table, including nulls and infinities."""
        return self._ranges.rows.select(*self._keys, "value", "n")

    @property
    def finite_counts(self) -> DataFrame:
        """The count table, restricted to finite values."""
        return self._ranges.rows.filter(col("weight") > 0).select(
            *self._keys, "value", "n"
        )

    def describe(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return summary statistics per group and column. Spark prunes any statistics that are not selected.

        ``n_rows``, ``n_missing`` and ``n_infinite`` cover all rows. The rest cover only finite values:
        ``n_values``, ``n_distinct``, ``n_zeros``, ``n_negative``, ``min_value``, ``max_value``,
        ``mean_value``, ``std_value`` (sample), ``population_std``, the bias-adjusted ``skew`` and
        ``excess_kurtosis``, and the named ``quantiles``, linearly interpolated. Undefined statistics are null.
        """
        raw_value = col("value")
        n = col("n")
        weight = col("weight")
        value = when(weight > 0, raw_value)
        deviation = value - try_divide("mass_total", "weight_total")
        stats_df = (
            self._ranges.running_totals("weight", "mass")
            .groupBy(*self._keys)
            .agg(
                total(n).alias("n_rows"),
                total(n, raw_value.isNull()).alias("n_missing"),
                total(n, is_infinite(raw_value)).alias("n_infinite"),
                total(weight).alias("n_values"),
                count(value).alias("n_distinct"),
                total(weight, raw_value == 0).alias("n_zeros"),
                total(weight, raw_value < 0).alias("n_negative"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.sum("mass").alias("_sum"),
                *[
                    F.sum(weight * F.pow(deviation, power)).alias(f"_m{power}")
                    for power in (2, 3, 4)
                ],
                *[
                    _quantile(value, fraction).alias(name)
                    for name, fraction in quantiles.items()
                ],
            )
        )
        return stats_df.withColumns(_moments()).drop("_sum", "_m2", "_m3", "_m4")

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Materialize the result of :meth:`describe`, for callers that use it more than once."""
        return materialize(self.describe(quantiles))

    def median_absolute_deviation(self, medians: DataFrame) -> DataFrame:
        """Compute each column's median absolute deviation, ``mad``, from its ``median`` in ``medians``."""
        abs_deviations = join_column_stats(self.finite_counts, medians).select(
            "column_name", F.abs(col("value") - col("median")).alias("value"), "n"
        )
        return (
            Distribution(abs_deviations)
            .describe({"mad": 0.5})
            .select("column_name", "mad")
        )


def _quantile(value: Column, fraction: float) -> Column:
    position = (col("weight_total") - 1) * fraction
    lower = F.min(when(col("weight_upto") > floor(position), value))
    upper = F.min(when(col("weight_upto") > ceil(position), value))
    return lower + (upper - lower) * F.max(position - floor(position))


def _moments() -> dict[str, Column]:
    """Derive statistics from the central moment sums. Detect constant columns by min == max to avoid rounding error."""
    n = col("n_values").cast("double")
    is_constant = col("min_value") == col("max_value")
    m2 = when(is_constant, 0.0).otherwise(col("_m2"))
    skew = n * sqrt(n - 1) / (n - 2) * try_divide("_m3", F.pow(m2, 1.5))
    kurtosis = (
        (n - 1)
        / ((n - 2) * (n - 3))
        * (n * (n + 1) * try_divide("_m4", m2 * m2) - 3 * (n - 1))
    )
    return {
        "mean_value": when(is_constant, col("min_value")).otherwise(
            try_divide("_sum", n)
        ),
        "std_value": when(n > 1, sqrt(m2 / (n - 1))),
        "population_std": sqrt(try_divide(m2, n)),
        "skew": when(n > 2, when(is_constant, 0.0).otherwise(skew)),
        "excess_kurtosis": when(n > 3, when(is_constant, 0.0).otherwise(kurtosis)),
    }


def histograms(counts: DataFrame, bin_counts: Sequence[int]) -> DataFrame:
    """Compute equal-width histograms from a count table of finite values, one per column and number of bins.

    Bins are half-open, ``[start, end)``, except for the last, which includes the maximum. Empty bins are kept.
    The range of a constant column is widened by 0.5 on each side.
    """
    low, high = F.min("value"), F.max("value")
    margin = when(low == high, 0.5).otherwise(0.0)
    bin_specs = (
        counts.groupBy("column_name")
        .agg((low - margin).alias("low"), (high + margin).alias("high"))
        .withColumn("n_bins", explode(lit(list(bin_counts))))
    )
    value = col("value")
    n_bins = col("n_bins")
    span = col("high") - col("low")

    def bin_edge(bin_no: Column) -> Column:
        return when(bin_no == n_bins, col("high")).otherwise(
            col("low") + span * bin_no / n_bins
        )

    # Floating-point division can be off by one bin near an edge, so correct the result against the reported edges.
    approx_bin = floor(try_divide((value - col("low")) * n_bins, span))
    corrected_bin = (
        when(value < bin_edge(approx_bin), approx_bin - 1)
        .when(value >= bin_edge(approx_bin + 1), approx_bin + 1)
        .otherwise(approx_bin)
    )
    binned_counts = join_column_stats(counts, bin_specs).select(
        *bin_specs.columns,
        least(corrected_bin, n_bins - 1).cast("int").alias("bin_no"),
        "n",
    )
    empty_bins = bin_specs.select(
        "*", explode(sequence(lit(0), n_bins - 1)).alias("bin_no"), lit(0).alias("n")
    )
    bins = (
        binned_counts.unionByName(empty_bins)
        .groupBy(*bin_specs.columns, "bin_no")
        .agg(F.sum("n").alias("n"))
    )
    return bins.select(
        "column_name",
        "n_bins",
        "bin_no",
        bin_edge(col("bin_no")).alias("bin_start"),
        bin_edge(col("bin_no") + 1).alias("bin_end"),
        "n",
    )
