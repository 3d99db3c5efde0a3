"""Exact drift tests for many windows against one baseline, without cross joining windows and baseline values.

The baseline's cumulative counts and quantile function integral are precomputed once. Each window processes only its
own values: their baseline ranks are looked up by value, and the integral is looked up by rank where the two
distributions cross. Baseline values that are absent from a window are accounted for through totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from wagemill.functions.numbers import finite_or_null, total
from wagemill.operators.counts import (
    as_double_columns,
    count_column_values,
    join_column_stats,
)
from wagemill.operators.drift import apply_fitting_tests
from wagemill.operators.drift_statistics import divergence_term, z_statistic
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import RangePartitionedTable, get_num_ranges
from wagemill.schema import MONITORED_COLUMNS, require_columns
from wagemill.session import materialize

_COMPARISON_KEYS = ["window", "column_name"]
_INTERVAL_ENDPOINTS = ("start", "end")


class Baseline:
    """Precomputed reference distributions of a table's columns, reusable across drift comparisons."""

    def __init__(self, df: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS):
        require_columns(df, columns, "the baseline")
        counts = materialize(count_column_values(df, as_double_columns(columns)))
        value = finite_or_null(col("value"))
        n = col("n")
        n_ref = total(n, value.isNotNull())
        column_stats = materialize(
            counts.groupBy("column_name").agg(
                total(n).alias("ref_rows"),
                n_ref.alias("n_ref"),
                count(value).alias("ref_distinct"),
                try_divide(F.sum(value * n), n_ref).alias("centre"),
                F.max(value).alias("ref_top"),
                max_by(n, value).alias("ref_at_top"),
            )
        )
        # Center values on the mean to limit precision loss when subtracting integrals.
        centered = join_column_stats(
            counts.filter(value.isNotNull()), column_stats
        ).select(
            "column_name",
            "value",
            n.alias("ref"),
            _centered_value().alias("height"),
            _rank_bucket_width().alias("width"),
        )
        self._n_values = column_stats.agg(total(col("ref_distinct"))).first()[0]
        weighted = centered.withColumn("mass", col("height") * col("ref"))
        partitioned = RangePartitionedTable(
            weighted,
            ["column_name"],
            ["value"],
            get_num_ranges(df.sparkSession, self._n_values),
        )
        self._values = partitioned.rows.select("column_name", "value", "ref", "mass")
        stddevs = partitioned.rows.groupBy("column_name").agg(
            sqrt(F.sum(col("mass") * col("height")) / F.sum("ref")).alias(
                "ref_deviation"
            )
        )
        self._facts = materialize(join_column_stats(column_stats, stddevs, "left"))
        first_rank = col("ref_upto") - col("ref") + 1
        last_rank = col("ref_upto")
        bucket_width = col("width")
        self._steps = materialize(
            partitioned.running_totals("ref", "mass").select(
                "column_name",
                explode(
                    sequence(
                        floor(first_rank / bucket_width),
                        floor(last_rank / bucket_width),
                    )
                ).alias("cell"),
                first_rank.alias("first_rank"),
                last_rank.alias("last_rank"),
                "height",
                col("mass_upto").alias("integral_upto"),
            )
        )

    def drift_by_window(
        self, current_counts: DataFrame, windows: Sequence[date]
    ) -> DataFrame:
        """Compute the ``drift_by_column`` result for each of the ``windows``, which are identified by date.

        ``current_counts`` holds value counts, with an array column ``windows`` listing the windows each count
        belongs to. Windows that were not requested are ignored.
        """
        requested_windows = array_intersect(
            "windows", lit([day.isoformat() for day in windows]).cast("array<date>")
        )
        counts = current_counts.select(
            "column_name", "value", requested_windows.alias("window"), "n"
        )
        n_counts, max_windows = counts.agg(count("*"), F.max(size("window"))).first()
        with_baseline = self._placed(counts, n_counts)
        prepared = with_baseline.withColumn(
            "cur", when(finite_or_null(col("value")).isNotNull(), col("n")).otherwise(0)
        )
        prepared = prepared.withColumn(
            "reached", _when_in_current(col("ref_upto"))
        ).drop("ref_upto")
        max_exploded_rows = n_counts * (max_windows or 0)
        partitioned = RangePartitionedTable(
            prepared,
            ["column_name"],
            ["value"],
            get_num_ranges(current_counts.sparkSession, max_exploded_rows),
        )
        cumulative = partitioned.running_totals(
            "cur", "n", within_each="window", neighbours=["reached"]
        )
        endpoint_cols = _integral_endpoints()
        intervals = join_column_stats(cumulative, self._facts).withColumns(
            endpoint_cols
        )
        partials = materialize(
            intervals.groupBy(*_COMPARISON_KEYS, *endpoint_cols).agg(
                *_partial_aggregates()
            )
        )
        terms = partials.unionByName(
            self._integrals(partials), allowMissingColumns=True
        )
        totals = join_column_stats(
            terms.groupBy(*_COMPARISON_KEYS).agg(*_merge_aggregates()), self._facts
        )
        return apply_fitting_tests(totals.withColumns(_drift_statistics()), ["window"])

    def _placed(self, counts: DataFrame, n_counts: int) -> DataFrame:
        """Add each value's baseline count ``ref`` and the baseline running totals ``ref_upto`` and ``mass_upto``."""
        combined = counts.unionByName(self._values, allowMissingColumns=True).fillna(
            {"ref": 0, "mass": 0}
        )
        baseline_first_order = ["value", col("window").isNotNull()]
        n_ranges = get_num_ranges(counts.sparkSession, n_counts + self._n_values)
        totals = RangePartitionedTable(
            combined, ["column_name"], baseline_first_order, n_ranges
        ).running_totals("ref", "mass")
        current_counts = totals.filter(col("window").isNotNull()).select(
            *counts.columns, "ref_upto", "mass_upto"
        )
        baseline_counts = self._values.drop("mass")
        join_keys = ["column_name", "value"]
        if n_ranges:
            current_counts = current_counts.repartition(n_ranges, *join_keys)
            baseline_counts = baseline_counts.repartition(n_ranges, *join_keys)
        return materialize(
            current_counts.join(baseline_counts, join_keys, "left").fillna({"ref": 0})
        )

    def _integrals(self, partials: DataFrame) -> DataFrame:
        """Return the signed baseline integral up to each of the :func:`_integral_endpoints`, as ``area``."""
        endpoint_structs = [
            struct(
                col(f"{endpoint}_rank").alias("rank"),
                col(f"{endpoint}_adds").alias("adds"),
            )
            for endpoint in _INTERVAL_ENDPOINTS
        ]
        endpoints = partials.select(
            *_COMPARISON_KEYS, inline(array(*endpoint_structs))
        ).dropna(subset=["rank"])
        rank = col("rank")
        integer_rank = least(greatest(ceil(rank), lit(1)), "n_ref")
        endpoints = join_column_stats(endpoints, self._facts).withColumn(
            "cell", floor(try_divide(integer_rank, _rank_bucket_width()))
        )
        candidate_steps = lookup_join(
            endpoints, self._steps, ["column_name", "cell"], ["window", "rank"], "inner"
        )
        matched_steps = candidate_steps.filter(
            integer_rank.between(col("first_rank"), col("last_rank"))
        )
        integral = col("integral_upto") - col("height") * (col("last_rank") - rank)
        return matched_steps.select(
            *_COMPARISON_KEYS,
            when(col("adds"), integral).otherwise(-integral).alias("area"),
        )


def _centered_value() -> Column:
    return finite_or_null(col("value")) - col("centre")


def _rank_bucket_width() -> Column:
    """Return the width that gives one rank bucket per distinct baseline value, so a bucket spans two on average."""
    return ceil(try_divide("n_ref", "ref_distinct"))


def _rank_interval_start() -> Column:
    return try_divide(col("cur_upto") - col("cur"), "cur_total") * col("n_ref")


def _rank_interval_end() -> Column:
    return try_divide("cur_upto", "cur_total") * col("n_ref")


def _when_in_current(term: Column) -> Column:
    return when(col("cur") > 0, term)


def _integral_endpoints() -> dict[str, Column]:
    """Return the endpoints of a value's rank interval that need the baseline integral, and the sign of each term.

    Adjacent intervals share an endpoint. Unless the distributions cross there, one adds the integral and the
    other subtracts it, so the terms cancel and no lookup is needed.
    """
    baseline_rank = col("reached")
    start = _rank_interval_start()
    end = _rank_interval_end()
    endpoint_specs = [
        (start, baseline_rank > start, col("reached_before") < start),
        (end, baseline_rank < end, col("reached_after") > end),
    ]
    endpoint_cols = {}
    for name, (rank, is_added, is_added_by_neighbour) in zip(
        _INTERVAL_ENDPOINTS, endpoint_specs, strict=True
    ):
        needs_integral = is_added == coalesce(is_added_by_neighbour, is_added)
        endpoint_cols |= {
            f"{name}_rank": when(needs_integral, rank),
            f"{name}_adds": when(needs_integral, is_added),
        }
    return endpoint_cols


def _partial_aggregates() -> list[Column]:
    """Return partial aggregates of a window's values. ``area`` excludes the terms at :func:`_integral_endpoints`.

    The area between two CDFs equals the area between their quantile functions. Within the rank interval of a
    single window value, the baseline is below that value up to rank ``reached`` and above it afterwards.
    """
    ref_count = col("ref")
    cur_count = col("cur")
    baseline_rank = col("reached")
    start = _rank_interval_start()
    end = _rank_interval_end()
    has_crossing = (start < baseline_rank) & (baseline_rank < end)
    value_term = _centered_value() * (
        2 * least(greatest(baseline_rank, start), end) - start - end
    )
    crossing_term = when(has_crossing, 2 * col("mass_upto")).otherwise(0.0)
    p = try_divide(ref_count, "n_ref")
    q = try_divide(cur_count, "cur_total")
    expected_count = p * col("cur_total")
    return [
        total(col("n")).alias("cur_rows"),
        total(col("n"), col("value").isNull()).alias("cur_missing"),
        total(_when_in_current(cur_count)).alias("n_cur"),
        total(_when_in_current(ref_count)).alias("ref_met"),
        count_if(_when_in_current(ref_count == 0)).alias("n_unseen"),
        F.sum(_when_in_current(value_term - crossing_term)).alias("area"),
        F.max(
            _when_in_current(
                greatest(
                    F.abs(baseline_rank - end), F.abs(baseline_rank - ref_count - start)
                )
            )
        ).alias("rank_gap"),
        F.sum(_when_in_current(divergence_term(p, q))).alias("divergence"),
        F.sum(
            _when_in_current(
                try_divide(F.pow(cur_count - expected_count, 2), expected_count)
            )
        ).alias("squares"),
        F.max(_when_in_current(col("value"))).alias("cur_top"),
        max_by(cur_count, _when_in_current(col("value"))).alias("cur_at_top"),
    ]


def _merge_aggregates() -> list[Column]:
    """Return the expressions that merge :func:`_partial_aggregates` into one result per window and column."""
    additive_cols = (
        "cur_rows",
        "cur_missing",
        "n_cur",
        "ref_met",
        "n_unseen",
        "area",
        "divergence",
        "squares",
    )
    return [
        *[F.sum(name).alias(name) for name in additive_cols],
        max_by("cur_at_top", "cur_top").alias("cur_at_top"),
        *[F.max(name).alias(name) for name in ("rank_gap", "cur_top")],
    ]


def _drift_statistics() -> dict[str, Column]:
    n_ref, n_cur = col("n_ref"), col("n_cur")
    unmatched_ref_share = try_divide(n_ref - col("ref_met"), n_ref)
    max_value = greatest("ref_top", "cur_top")
    counts_at_max = [
        when(col(f"{side}_top") == max_value, col(f"{side}_at_top")).otherwise(0)
        for side in ("ref", "cur")
    ]
    return {
        "n_distinct": col("ref_distinct") + col("n_unseen"),
        "distance": F.abs(try_divide("area", n_ref)),
        "largest_gap": try_divide("rank_gap", n_ref),
        "js_distance": sqrt(
            greatest(
                (col("divergence") + divergence_term(unmatched_ref_share, lit(0))) / 2,
                lit(0.0),
            )
        ),
        "chi_square": when(
            col("n_unseen") == 0, col("squares") + unmatched_ref_share * n_cur
        ),
        "z": z_statistic(*counts_at_max, n_ref, n_cur),
    }
