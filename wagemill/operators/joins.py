"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wagemill.functions.numbers import total

BROADCAST_LIMIT_SETTING = "spark.wagemill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 24
_NUM_SALT_BUCKETS = 2048
_SALT_COLUMN = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` when broadcast, erring on the high side."""
    size = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            size += 4 * coalesce(octet_length(col(name).cast("string")), lit(0))
    return size


def fits_broadcast(table: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether the table is small enough to broadcast. Scans it unless ``size_bytes`` is given."""
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    if size_bytes is None:
        size_bytes = table.agg(total(estimate_row_bytes(table))).first()[0]
    return size_bytes <= limit


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``on`` columns using null-safe equality, keeping only the left side's join key columns."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt_bucket(*spread_by: str) -> Column:
    """Return a hash-based salt that splits a key's rows into buckets and is deterministic across task retries."""
    return pmod(xxhash64(*spread_by), lit(_NUM_SALT_BUCKETS))


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    size_bytes: int | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique keys, using a broadcast join if it fits and a salted join otherwise.

    Rows are salted by the hash of ``spread_by``. Each lookup row is replicated only for the salts that occur with
    its key, so a hot key is spread over many tasks while a rare key needs a single copy.

    The table is read once to estimate its size and again for the join, so it should be persisted or checkpointed.
    """
    join_fn = join_null_safe if nulls_match else _join_preserving_column_order
    if fits_broadcast(table, size_bytes):
        return join_fn(df, broadcast(table), on, how)
    salted_df = df.withColumn(_SALT_COLUMN, salt_bucket(*spread_by))
    replicated_table = join_fn(
        salted_df.select(*on, _SALT_COLUMN).distinct(), table, on, "inner"
    )
    return join_fn(salted_df, replicated_table, [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _join_preserving_column_order(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    joined = left.join(right, list(on), how)
    return joined.select(*left.columns, *joined.columns[len(left.columns) :])
