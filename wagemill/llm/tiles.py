"""Tiled all-pairs comparison within groups of any size.

A large group is hash-partitioned into slices, and each pair of slices forms one tile. Tiles have a bounded size and
are distributed across the cluster. Pairs are only materialized inside a task, as bounded batches of index arrays.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from wagemill.llm import batches
from wagemill.llm.cluster import CheckpointFn
from wagemill.operators.joins import lookup_join

TILE_KEY = ["key", "low", "high"]
_PAIR_BATCH_SIZE = 1 << 17


def assign_tiles(
    members: DataFrame, id_column: str, rows_per_slice: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Replicate each row to its tiles within the group ``key``, then repartition and sort by tile."""
    slice_counts = members.groupBy("key").agg(
        ceil(count("*") / rows_per_slice).cast("int").alias("n_slices")
    )
    joined = lookup_join(
        members,
        checkpoint(slice_counts.filter(col("n_slices") > 1)),
        ["key"],
        [id_column],
    )
    n_slices = coalesce("n_slices", lit(1))
    replicated = joined.select(
        *members.columns,
        pmod(F.hash(id_column), n_slices).alias("slice"),
        explode(sequence(lit(0), n_slices - 1)).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    )
    return (
        tiles.drop("partner")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "slice", id_column)
    )


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs for a batch of complete tiles. Each pair in a group comes from exactly one tile."""
    key, low, high, slice_id = batches.to_numpy_columns(tiles, *TILE_KEY, "slice")
    tile_end = _find_run_ends(key, low, high)
    slice_end = _find_run_ends(key, low, high, slice_id)
    first_partner = np.where(low == high, np.arange(len(key)) + 1, slice_end)
    n_partners = tile_end - first_partner
    for start, stop in batches.chunk_ranges(n_partners, _PAIR_BATCH_SIZE):
        sizes = n_partners[start:stop]
        yield start + batches.owners(sizes), batches.concat_ranges(
            first_partner[start:stop], sizes
        )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    bounds = np.append(batches.find_run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))
