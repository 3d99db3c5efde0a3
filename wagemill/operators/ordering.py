"""Ranks, running totals and top-k rows for groups that are too large for a single task."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from wagemill.session import materialize

RANGE_ROWS_SETTING = "spark.wagemill.rowsPerRange"
_DEFAULT_RANGE_ROWS = 250_000
# Approximate compressed shuffle size of a row with a few numeric columns.
_SHUFFLED_ROW_BYTES = 16
_RANGE_COLUMN = "_range"
_IS_DATA_COLUMN = "_is_data"
_GLOBAL_GROUP_COLUMN = "_whole_table"


def get_num_ranges(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of range partitions needed to bound the rows per task, or None if ``n_rows`` fit in one."""
    n_ranges = math.ceil(n_rows / _get_rows_per_range(spark))
    return (
        max(n_ranges, spark.sparkContext.defaultParallelism) if n_ranges > 1 else None
    )


@contextmanager
def scoped_shuffle_partitions(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size shuffles of up to ``n_rows`` narrow rows so that each task gets about one range of rows.

    Unlike a repartition, this preserves map-side partial aggregation. It modifies the session config within the
    block, so use it only on a session that is not shared between jobs, such as that of a micro-batch.
    """
    n_ranges = get_num_ranges(spark, n_rows)
    range_bytes = _get_rows_per_range(spark) * _SHUFFLED_ROW_BYTES
    overrides = {
        "spark.sql.shuffle.partitions": n_ranges,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": range_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": range_bytes // 4,
    }
    original_conf = (
        {name: spark.conf.get(name, None) for name in overrides} if n_ranges else {}
    )
    try:
        for name in original_conf:
            spark.conf.set(name, overrides[name])
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _get_rows_per_range(spark: SparkSession) -> int:
    return int(spark.conf.get(RANGE_ROWS_SETTING, str(_DEFAULT_RANGE_ROWS)))


class RangePartitionedTable:
    """A table split into balanced range partitions by a sort order.

    A window function sends an entire group to one task. Here a large group spans many ranges, and each range is
    accumulated by its own task, offset by the totals of the preceding ranges. The ranges are checkpointed because
    their boundaries are sampled and every consumer must see the same ones. Unless ``n_ranges`` is given, Spark
    chooses the number of partitions from the size of the table.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column | str],
        n_ranges: int | None = None,
    ):
        self._by = list(by) or [_GLOBAL_GROUP_COLUMN]
        self._order = list(order)
        partitioned = (
            df.repartitionByRange(n_ranges, *by, *order)
            if n_ranges
            else df.repartitionByRange(*by, *order)
        )
        self._rows = materialize(
            partitioned.withColumns(
                {_RANGE_COLUMN: spark_partition_id(), _GLOBAL_GROUP_COLUMN: lit(0)}
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The table's rows, read from the checkpoint."""
        return self._rows.drop(_RANGE_COLUMN, _GLOBAL_GROUP_COLUMN)

    def running_totals(
        self,
        *weights: str,
        within_each: str | None = None,
        neighbours: Sequence[str] = (),
    ) -> DataFrame:
        """Add the inclusive running total ``w_upto`` and the group total ``w_total`` for each weight column ``w``.

        ``within_each`` optionally names an array column of overlapping subgroups, such as sliding windows. Totals
        are then computed per subgroup, and rows of a subgroup that differ only in their weights are summed into
        one. The array is exploded after the last shuffle, so the exploded rows are never shuffled. Spark also
        cannot account for them when it sizes the ranges, so ``n_ranges`` should allow for them.

        For each column ``c`` in ``neighbours``, ``c_before`` and ``c_after`` hold its lag and lead within the
        group. They are null at range boundaries.
        """
        group_cols = [within_each, *self._by] if within_each else self._by
        offsets = self._openings(group_cols, weights, within_each).withColumn(
            _IS_DATA_COLUMN, lit(False)
        )
        df = self._rows.withColumn(_IS_DATA_COLUMN, lit(True)).unionByName(
            offsets, allowMissingColumns=True
        )
        df = df.repartitionById(self._n_ranges(), _RANGE_COLUMN)
        if within_each:
            exploded = df.withColumn(within_each, explode(within_each))
            df = exploded.groupBy(*exploded.drop(*weights).columns).agg(
                *[F.sum(w).alias(w) for w in weights]
            )
        window_spec = Window.partitionBy(*group_cols, _RANGE_COLUMN).orderBy(
            _IS_DATA_COLUMN, *self._order
        )
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_cols = {f"{w}_upto": F.sum(w).over(running_frame) for w in weights}
        window_cols |= {
            f"{w}_total": F.max(f"{w}_total").over(running_frame) for w in weights
        }
        window_cols |= {f"{c}_before": lag(c).over(window_spec) for c in neighbours}
        window_cols |= {f"{c}_after": lead(c).over(window_spec) for c in neighbours}
        return (
            df.withColumns(window_cols)
            .filter(_IS_DATA_COLUMN)
            .drop(_RANGE_COLUMN, _IS_DATA_COLUMN, _GLOBAL_GROUP_COLUMN)
        )

    def _n_ranges(self) -> int:
        """Return the number of ranges from the last row's partition ID, scanning only that row's partition."""
        return 1 + max(
            (row[_RANGE_COLUMN] for row in self._rows.select(_RANGE_COLUMN).tail(1)),
            default=0,
        )

    def _openings(
        self, group_cols: Sequence[str], weights: Sequence[str], within_each: str | None
    ) -> DataFrame:
        """Return one offset row per group and range, with the sums of the preceding ranges and the group totals."""
        df = (
            self._rows.withColumn(within_each, explode(within_each))
            if within_each
            else self._rows
        )
        # These windows run over one aggregated row per range, not over the full table.
        window_spec = Window.partitionBy(*group_cols).orderBy(_RANGE_COLUMN)
        preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        range_sums = df.groupBy(*group_cols, _RANGE_COLUMN).agg(
            *[F.sum(w).alias(w) for w in weights]
        )
        offsets = range_sums.select(
            *group_cols,
            _RANGE_COLUMN,
            *[F.sum(w).over(preceding_frame).alias(w) for w in weights],
            *[F.sum(w).over(full_frame).alias(f"{w}_total") for w in weights],
        )
        return (
            offsets.withColumn(within_each, array(within_each))
            if within_each
            else offsets
        )


def with_rank(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number within each group. Scales to groups of any size."""
    numbered = RangePartitionedTable(
        df.withColumn("_row", lit(1)), by, order
    ).running_totals("_row")
    return numbered.select(*df.columns, col("_row_upto").alias("rank_no"))


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank_no``.

    For a small ``k``, Spark applies a window group limit before the shuffle, so skewed groups cost no more than
    others. Above that optimization's threshold, the groups are ranked using range partitioning.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, order, by).filter(col("rank_no") <= k)
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col("rank_no") <= k).withColumn(
        "rank_no", col("rank_no").cast("bigint")
    )


def top_rows(df: DataFrame, sort_cols: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` rows with the largest values in ``sort_cols``, with their ``rank_no``."""
    other_cols = [name for name in df.columns if name not in sort_cols]
    top_k = df.orderBy(*[desc(name) for name in sort_cols]).limit(k)
    sorted_rows = top_k.agg(
        sort_array(collect_list(struct(*sort_cols, *other_cols)), asc=False).alias(
            "rows"
        )
    )
    return sorted_rows.select(posexplode("rows").alias("position", "row")).select(
        *[col("row")[name].alias(name) for name in df.columns],
        (col("position") + 1).cast("bigint").alias("rank_no"),
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` and adding any ``aggregates``.

    Null keys are grouped together. This is an aggregation, so each task shuffles only one row per key, regardless
    of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    first_row = min_by(struct(*value_cols), order_by).alias("_first")
    deduplicated = df.groupBy(*key_cols).agg(
        first_row, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return deduplicated.select(*key_cols, "_first.*", *aggregates).select(
        *df.columns, *aggregates
    )
