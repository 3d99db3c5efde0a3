"""SimHash near-duplicate detection using tables of Hamming distances to pivot fingerprints.

By the triangle inequality, two fingerprints at distance d have distances to any pivot that differ by at most d.
The largest difference between their pivot distances is therefore a lower bound, and only the pairs it does not
prune are verified.

To avoid an all-pairs comparison, distinct fingerprints are first bucketed by subsets of their bits, chosen so that
every near-duplicate pair shares at least one bucket. Neither step drops a matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wagemill.llm import batches
from wagemill.llm.cluster import (
    CheckpointFn,
    temporary_checkpoints,
    materialize,
    ship_library,
)
from wagemill.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from wagemill.llm.documents import DOCUMENT_KEY, Documents
from wagemill.llm.tiles import TILE_KEY, iter_tile_pairs, assign_tiles
from wagemill.operators.joins import lookup_join

_FINGERPRINT_BITS = 64
_MEAN_BUCKET_ROWS = 64
_MAX_BUCKETS_PER_FINGERPRINT = 256


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``n_pivots`` and ``slice_rows`` (the slice size for skewed buckets) only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    n_pivots: int = 32
    slice_rows: int = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Only A-Z is lowercased. All shingles are used regardless of text length; a text shorter than one shingle is
    treated as a single shingle.

    Null and empty texts have fingerprint 0, which is matched like any other. Rows with null or duplicate ids each
    get a result; a group with only null ids has a null ``component_id``. Empty input returns no rows. Other input
    columns are not read.
    """
    return _assign_components(Documents(docs, id_column, text_column), settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`find_near_duplicate_groups` group, with all its columns."""
    corpus = Documents(docs, id_column, text_column)
    return corpus.one_row_of_each(
        _assign_components(corpus, settings).filter("is_first").select(*DOCUMENT_KEY)
    )


def compute_fingerprints(texts: list[bytes], settings: SimHashSettings) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles."""
    words = batches.WordBuffer(text.lower() for text in texts)
    shingle_width = np.minimum(words.counts, settings.shingle_words)
    n_shingles = np.where(shingle_width > 0, words.counts - shingle_width + 1, 0)
    text_indices = batches.owners(n_shingles)
    shingles = words.runs(
        text_indices, batches.concat_ranges(0, n_shingles), shingle_width[text_indices]
    )
    hashes = batches.hash_slices(*shingles, xxhash.xxh64_intdigest, settings.seed)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
    offsets = batches.sizes_to_offsets(n_shingles).tolist()
    bit_counts = np.array(
        [
            bits[start:stop].sum(axis=0, dtype=np.uint32)
            for start, stop in pairwise(offsets)
        ]
    )
    return np.packbits(bit_counts > n_shingles[:, None] // 2).view(np.int64)


def build_bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two near-duplicate fingerprints are equal under at least one mask.

    Bits are assigned round-robin to blocks. Near-duplicates differ in at most ``max_distance`` blocks, and there is
    one mask per combination of the remaining blocks. Larger inputs use more blocks to keep the buckets small.
    """
    for n_blocks in range(max_distance + 1, _FINGERPRINT_BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(first_bit, _FINGERPRINT_BITS, n_blocks))
            for first_bit in range(n_blocks)
        ]
        masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        n_buckets = 2 ** min(mask.bit_count() for mask in masks)
        if (
            n_fingerprints <= _MEAN_BUCKET_ROWS * n_buckets
            or len(masks) > _MAX_BUCKETS_PER_FINGERPRINT
        ):
            return masks
    return [0]


def _assign_components(corpus: Documents, settings: SimHashSettings) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint``, ``component_id`` and whether it ``is_first`` in its group."""
    spark = corpus.rows.sparkSession
    ship_library(spark)

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = (
            batches.to_utf8_bytes(texts[start:stop])
            for start, stop in batches.text_chunk_ranges(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(compute_fingerprints(chunk, settings) for chunk in chunks),
                ]
            )
        )

    rows = corpus.rows.select(
        *corpus.key,
        corpus.id.alias("doc_id"),
        fingerprint(corpus.text).alias("fingerprint")
    )
    rows = materialize(rows.withColumn("row_no", monotonically_increasing_id()))
    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    with temporary_checkpoints(spark) as checkpoint:
        fingerprints = checkpoint(
            rows.groupBy("fingerprint").agg(
                F.min(doc_key).alias("first"), count("*").alias("n_rows")
            )
        )
        roots = connected_components(
            _build_edges(fingerprints.select("fingerprint"), settings, checkpoint),
            checkpoint,
        )
        with_roots = fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("parent", "fingerprint"))
        groups = with_roots.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("n_rows").alias("n_members")
        )
        representatives = checkpoint(
            groups.filter(col("n_members") > 1).select("root", "leader")
        )
        representative_lookup = materialize(
            lookup_join(
                with_roots, representatives, ["root"], ["fingerprint"], "inner"
            ).select("fingerprint", "leader")
        )
    representative = coalesce("leader", doc_key)
    grouped = lookup_join(rows, representative_lookup, ["fingerprint"], ["row_no"])
    return grouped.withColumns(
        {
            "component_id": representative["doc_id"],
            "is_first": representative == doc_key,
        }
    )


def _build_edges(
    fingerprints: DataFrame, settings: SimHashSettings, checkpoint: CheckpointFn
) -> DataFrame:
    """Build edges between distinct fingerprints, with the same connected components as the near-duplicate pairs."""
    masks = (
        np.array(
            build_bucket_masks(fingerprints.count(), settings.max_distance), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        xxhash64(lit(index), col("fingerprint").bitwiseAND(mask))
        for index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.withColumn("key", explode(array(*bucket_keys)))
    find_pairs = partial(_find_near_pairs, settings=settings)
    tiles = assign_tiles(bucketed, "fingerprint", settings.slice_rows, checkpoint)
    return tiles.mapInArrow(lambda rows: contract_edges(find_pairs(rows)), EDGE_SCHEMA)


def _find_near_pairs(
    rows: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(settings.seed).integers(
        2**_FINGERPRINT_BITS, size=(settings.n_pivots, 1), dtype=np.uint64
    )
    for tiles in batches.rebatch_by_group(rows, TILE_KEY):
        signed_fingerprints = tiles["fingerprint"].to_numpy()
        fingerprints = signed_fingerprints.view(np.uint64)
        pivot_table = np.bitwise_count(pivots ^ fingerprints).view(np.int8)
        for left, right in iter_tile_pairs(tiles):
            # Filter a few pivots at a time: the first ones prune most pairs, leaving little work for the rest.
            for start in range(0, settings.n_pivots, 4):
                distances = pivot_table[start : start + 4]
                lower_bound = np.abs(
                    distances.take(left, axis=1) - distances.take(right, axis=1)
                ).max(axis=0)
                candidates = np.flatnonzero(lower_bound <= settings.max_distance)
                left, right = left[candidates], right[candidates]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= settings.max_distance
            )
            yield pa.record_batch(
                {
                    "node": signed_fingerprints[left[is_match]],
                    "parent": signed_fingerprints[right[is_match]],
                }
            )
