"""Duplicate key detection in a single shuffle that hot keys cannot skew."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from wagemill.llm import batches

COMBINE_BATCH_ROWS = 1 << 18


def find_duplicate_keys(
    source: DataFrame,
    sort_columns: Sequence[str],
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``generate_rows`` to the batches of ``source`` and return the output rows whose ``key`` is not unique.

    Each task first detects duplicates map-side, ``COMBINE_BATCH_ROWS`` rows at a time. Only the first row per key
    is shuffled to that key's partition. The rest are known duplicates and are salted to spread them evenly. Sorting
    each task's input by ``sort_columns`` keeps the partition assignment deterministic across task retries.

    Keys are 64-bit hashes, so treat the result as candidates: it has no false negatives but may have false positives.
    """

    def add_shuffle_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.coalesce_batches(generate_rows(rows), COMBINE_BATCH_ROWS):
            keys = batch["key"].to_numpy()
            key_indices = batch["key"].dictionary_encode().indices.to_numpy()
            is_first = np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0
            salted_keys = batches.mix64(keys + np.arange(len(keys))).view(np.int64)
            batch = batch.append_column(
                "route", pa.array(np.where(is_first, keys, salted_keys))
            )
            yield batch.append_column(
                "known", pa.array(np.bincount(key_indices)[key_indices] > 1)
            )

    keyed_rows = source.sortWithinPartitions(*sort_columns).mapInArrow(
        add_shuffle_keys, f"{schema}, route bigint, known boolean"
    )
    counted_rows = keyed_rows.withColumn(
        "n_met", count("*").over(Window.partitionBy("route"))
    )
    return counted_rows.filter(col("known") | (col("n_met") > 1)).drop(
        "route", "known", "n_met"
    )
