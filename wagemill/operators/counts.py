"""Single-pass value counts, used as the input to profiling, transform fitting and drift tests.

A count table has the columns ``column_name``, ``value`` and ``n``. Rows are pre-aggregated before the shuffle,
so its size scales with the number of distinct values and a heavily skewed value takes just one row.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from wagemill.functions.numbers import nan_to_null


def as_double_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to its column cast to double, for use with :func:`count_values`."""
    return {name: col(name).cast("double") for name in names}


def as_string_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to its column cast to string, for use with :func:`count_values`."""
    return {name: col(name).cast("string") for name in names}


def aggregate_cells(
    df: DataFrame,
    columns: Mapping[str, Column],
    by: Sequence[Column | str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Unpivot columns of the same type and aggregate them in a single pass, grouped by ``column_name`` and ``by``.

    Both ``by`` and ``aggregates`` can reference the unpivoted ``value`` (with NaN replaced by null), its
    column index ``column_no``, and the other columns of the source row.
    """
    unpivoted_df = (
        df.withColumn("_cells", array(*columns.values()))
        .drop("column_no", "value")
        .select("*", posexplode("_cells").alias("column_no", "value"))
    )
    if dict(unpivoted_df.dtypes)["value"] == "double":
        unpivoted_df = unpivoted_df.withColumn("value", nan_to_null(col("value")))
    # Group by column index, which is cheaper to hash and shuffle than the name, and restore the names afterwards.
    result = unpivoted_df.groupBy("column_no", *by).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return result.select(
        get(lit(list(columns)), "column_no").alias("column_name"), *result.columns[1:]
    )


def count_values(
    df: DataFrame, columns: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value in each column, grouped by ``by``. NaN is counted as null."""
    return aggregate_cells(df, columns, [*by, "value"], {"n": count("*")})


def pad_missing_columns(counts: DataFrame, names: Iterable[str]) -> DataFrame:
    """Append a null-valued, zero-count row for each column, so that columns without rows are still reported."""
    count_columns = [
        name for name in counts.columns if name not in ("column_name", "value")
    ]
    placeholders = counts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(names))).alias("column_name"),
        lit(None).alias("value"),
        *[lit(0).cast("bigint").alias(name) for name in count_columns],
    )
    return counts.unionByName(placeholders)


def count_column_values(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Build an ungrouped count table that includes every column, even if ``df`` is empty."""
    return pad_missing_columns(count_values(df, columns), columns)


def join_column_stats(
    df: DataFrame, stats_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``stats_df`` on ``column_name``. It has one row per column, so the schema bounds its size."""
    return df.join(broadcast(stats_df), "column_name", how)


def most_frequent_value() -> Column:
    """Return an aggregate expression for the non-null mode of a count table. Ties go to the smallest value."""
    return F.min(when(col("value").isNotNull(), struct(-col("n"), "value")))["value"]


def aggregate_columns(
    df: DataFrame, *by: str, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Apply each aggregate to every non-grouping column of any type, returning one row per group and column."""
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            *[
                aggregate(col(column)).alias(name)
                for name, aggregate in aggregates.items()
            ],
        )
        for column in df.drop(*by).columns
    ]
    return (
        df.groupBy(*by).agg(array(*column_structs).alias("rows")).select(inline("rows"))
    )
