"""Exact and near-duplicate line removal using a partition-based edit-distance join (Li, Deng, Wang and Feng, 2011).

Each line is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one segment unchanged,
at a similar offset. Segments are indexed by line length and segment number. Each line probes the indexes for its
own length and slightly shorter ones, using the few substrings that could match a segment.

Templated lines can skew an index bucket. Skewed buckets are split again by character class rather than position,
and any that remain large are compared in tiles. Neither step drops a matching pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wagemill.llm import batches
from wagemill.llm.cluster import (
    CheckpointFn,
    temporary_checkpoints,
    materialize,
    ship_library,
)
from wagemill.llm.documents import DOCUMENT_KEY, WORD_PATTERN, Documents
from wagemill.llm.edit_distance import is_within_edit_distance
from wagemill.llm.repeats import find_duplicate_keys
from wagemill.llm.tiles import TILE_KEY, iter_tile_pairs, assign_tiles
from wagemill.operators.joins import lookup_join

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
# A single edit removes at most two character bigrams and adds at most two.
_BIGRAMS_CHANGED_PER_EDIT = 4


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    slice_rows: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_removed`` and ``kept_text`` to every row.

    Texts are split on line feeds. A line is removed if it equals an earlier line (in a document with a smaller id,
    or earlier in the same document), or if both have at least ``min_chars`` characters and are within ``max_edits``
    edits. Blank lines are always kept. ``slice_rows`` limits how many lines of one index bucket a task handles and
    does not affect the result.

    A null text is treated as one empty line, and lines are never truncated for comparison. Rows with the same id
    and text count as one document; other ties are broken by a hash of the text, and null ids sort last. Empty input
    returns empty output. Input columns with the same names as the output columns are overwritten.
    """
    if not 0 <= max_edits < min_chars / 3:
        raise ValueError(
            "max_edits must be at least 0, and less than a third of min_chars"
        )
    ship_library(docs.sparkSession)
    corpus = Documents(docs, id_column, text_column)
    lines = corpus.keyed().select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "text")
    )
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        first_occurrences = (
            lines.filter(col("text").rlike(WORD_PATTERN))
            .groupBy("text")
            .agg(F.min(struct(*_LINE_KEY)).alias("first"))
        )
        distinct_lines = checkpoint(
            first_occurrences.select(
                "text", "first.*", monotonically_increasing_id().alias("line_id")
            )
        )
        near_duplicates = _find_near_duplicate_lines(
            distinct_lines.filter(F.length("text") >= min_chars),
            max_edits,
            slice_rows,
            checkpoint,
        )
        retained_lines = distinct_lines.join(near_duplicates, "line_id", "left_anti")
        retained_by_doc = materialize(
            retained_lines.groupBy(*DOCUMENT_KEY).agg(
                collect_list("line_no").alias("original_lines")
            )
        )
    # Transforming a single-element array binds the split text to a lambda variable, so the split runs only once.
    return corpus.with_findings(
        retained_by_doc, transform(array(split("text", "\n")), _build_dedup_result)[0]
    )


def _build_dedup_result(lines: Column) -> Column:
    blank_indices = array_compact(
        transform(lines, lambda line, index: when(~line.rlike(WORD_PATTERN), index))
    )
    retained_indices = concat(coalesce("original_lines", array()), blank_indices)
    return struct(
        size(lines).cast("bigint").alias("n_lines"),
        (size(lines) - size(retained_indices)).cast("bigint").alias("n_removed"),
        array_join(
            transform(sort_array(retained_indices), lambda index: lines[index]), "\n"
        ).alias("kept_text"),
    )


def get_probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the probes as (how much shorter the indexed line is, its segment number, shift in the probing line).

    At least one unchanged segment is preceded by no more edits than segments, and followed by no more edits than
    segments, which bounds its shift from both ends. A probe with zero length difference and zero shift is the
    line's own segment.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, slice_rows: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return the ``line_id`` of each distinct line that is within ``max_edits`` edits of an earlier line."""
    generate_entries = partial(_generate_segments_and_probes, max_edits=max_edits)
    schema = "key bigint, line_id bigint, is_segment boolean"
    collisions = checkpoint(
        find_duplicate_keys(
            lines.select("line_id", "text"), ["line_id"], generate_entries, schema
        )
    )
    is_skewed = (count("*") > slice_rows).alias("crowded")
    key_stats = collisions.groupBy("key").agg(
        F.max("is_segment").alias("indexed"), is_skewed
    )
    hits = lookup_join(
        collisions,
        checkpoint(key_stats.filter("indexed").drop("indexed")),
        ["key"],
        ["line_id"],
        "inner",
    )
    hits = hits.groupBy("line_id").agg(
        collect_list(struct("key", "is_segment", "crowded")).alias("hits")
    )

    @arrow_udf("array<bigint>")
    def hash_char_classes(texts: pa.Array) -> pa.Array:
        chunks = (
            batches.decode_texts(texts[start:stop])
            for start, stop in batches.text_chunk_ranges(texts)
        )
        return pa.array(
            [row for chunk in chunks for row in _char_class_hashes(chunk, max_edits)],
            pa.list_(pa.int64()),
        )

    candidates = checkpoint(
        lines.join(hits, "line_id").withColumn("classes", hash_char_classes("text"))
    ).select("*", inline("hits"))
    sub_keys = transform("classes", lambda class_hash: xxhash64("key", class_hash))
    keys = when(col("crowded"), sub_keys).otherwise(array("key"))
    tiles = assign_tiles(
        candidates.select(*lines.columns, "is_segment", explode(keys).alias("key")),
        "line_id",
        slice_rows,
        checkpoint,
    )
    return tiles.mapInArrow(partial(_verified, max_edits=max_edits), "line_id bigint")


def _generate_segments_and_probes(
    rows: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    length_diff, segment, shift = np.array(get_probe_positions(max_edits)).T
    n_segments = max_edits + 1
    for batch in batches.iter_text_blocks(rows):
        code_points, offsets = _to_code_points_and_offsets(
            batches.decode_texts(batch["text"])
        )
        length = np.diff(offsets)[:, None] - length_diff
        origin = offsets[:-1, None] + shift
        starts = origin + length * segment // n_segments
        stops = origin + length * (segment + 1) // n_segments
        # Hashing only the low byte of each code point is sufficient because every candidate is verified later.
        substring_hashes = batches.hash_slices(
            code_points.astype(np.uint8).tobytes(), starts.ravel(), stops.ravel()
        )
        yield pa.record_batch(
            {
                "key": substring_hashes
                ^ batches.mix64(length * n_segments + segment).view(np.int64).ravel(),
                "line_id": np.repeat(batch["line_id"].to_numpy(), len(shift)),
                "is_segment": np.tile((length_diff == 0) & (shift == 0), len(batch)),
            }
        )


def _verified(
    rows: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for tiles in batches.rebatch_by_group(rows, TILE_KEY):
        lines = batches.decode_texts(tiles["text"])
        line_id, is_segment = batches.to_numpy_columns(tiles, "line_id", "is_segment")
        rank = np.argsort(
            np.lexsort(batches.to_numpy_columns(tiles, *reversed(_LINE_KEY)))
        )
        parities = np.concatenate(
            [
                _bigram_parity_bits(lines[start:stop])
                for start, stop in batches.text_chunk_ranges(tiles["text"])
            ]
        )
        duplicate_ids: set[int] = set()
        for left, right in iter_tile_pairs(tiles):
            is_candidate = (
                np.bitwise_count(parities[left] ^ parities[right])
                <= _BIGRAMS_CHANGED_PER_EDIT * max_edits
            )
            is_candidate &= (is_segment[left] | is_segment[right]) & (
                line_id[left] != line_id[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            later_ids = line_id[np.where(rank[left] > rank[right], left, right)]
            for left_idx, right_idx, later_id in zip(
                left.tolist(), right.tolist(), later_ids.tolist()
            ):
                if later_id not in duplicate_ids and is_within_edit_distance(
                    lines[left_idx], lines[right_idx], max_edits
                ):
                    duplicate_ids.add(later_id)
        yield pa.record_batch({"line_id": pa.array(sorted(duplicate_ids), pa.int64())})


def _to_code_points_and_offsets(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return batches.to_code_points("".join(lines)), batches.sizes_to_offsets(
        [len(line) for line in lines]
    )


def _char_class_hashes(lines: list[str], max_edits: int) -> np.ndarray:
    """Partition characters into classes and hash each line's subsequence of characters in each class.

    An edit affects at most two classes, so with ``2 * max_edits + 1`` classes near-duplicates share at least one hash.
    """
    code_points, offsets = _to_code_points_and_offsets(lines)
    n_classes, hashes = 2 * max_edits + 1, []
    for class_no in range(n_classes):
        positions = np.flatnonzero(code_points % n_classes == class_no)
        byte_offsets = code_points.itemsize * np.searchsorted(positions, offsets)
        hashes.append(
            batches.hash_slices(
                code_points[positions].tobytes(),
                byte_offsets[:-1],
                byte_offsets[1:],
                seed=class_no,
            )
        )
    return np.column_stack(hashes)


def _bigram_parity_bits(lines: list[str]) -> np.ndarray:
    """Return a 64-bit signature per line in which each bigram flips one bit. Near-duplicates differ in few bits."""
    code_points, offsets = _to_code_points_and_offsets(lines)
    next_code_points = np.roll(code_points, -1)
    next_code_points[offsets[1:] - 1] = 0
    bit_index = (
        (code_points * np.uint32(0x9E3779B1) + next_code_points) * np.uint32(0x85EBCA6B)
    ) >> 26
    return np.bitwise_xor.reduceat(
        np.uint64(1) << bit_index.astype(np.uint64), offsets[:-1]
    )
