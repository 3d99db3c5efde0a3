"""Deduplicate byte strings using suffix arrays built over shards of the corpus.

The corpus is too large for one suffix array, so it is sharded by content to co-locate identical strings:

1. Every string of the minimum length (a *window*) has a *minimizer*: its short substring with the smallest hash.
   Consecutive windows with the same minimizer form a *segment*. Identical windows have identical minimizers, so a
   segment with a unique minimizer contains no duplicates.
2. Identical segments are deduplicated to their first occurrence.
3. Distinct segments that share a minimizer go to the same shard. Skewed groups are split by the minimizer's offset
   within the window, which gives longer shared substrings to key on and smaller groups.
4. The Burrows-Wheeler transform of each shard identifies its identical windows (see ``burrows_wheeler``).

Only positions and hashes are shuffled before step 3.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wagemill.llm import batches
from wagemill.llm.burrows_wheeler import find_repeat_positions
from wagemill.llm.cluster import (
    CheckpointFn,
    temporary_checkpoints,
    materialize,
    ship_library,
)
from wagemill.llm.documents import DOCUMENT_KEY, Documents
from wagemill.llm.repeats import find_duplicate_keys
from wagemill.operators.joins import lookup_join

# A segment covers ``n_windows`` windows from byte ``start``. Its minimizer is at offset ``lead`` and hashes to ``key``.
_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "n_windows"]
_RUN_SCHEMA = "doc bigint, version bigint, start int, n_windows int"
_SEGMENT_COLUMNS = [*_RUN_COLUMNS, "lead", "key"]
_SEGMENT_SCHEMA = f"{_RUN_SCHEMA}, lead int, key bigint"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
        "kept_bytes": pa.binary(),
    }
)
_WINDOW_BATCH_SIZE = 1 << 15
_NARROWING_FACTOR = 8


@dataclass(frozen=True)
class _WindowSettings:
    length: int

    @property
    def core_length(self) -> int:
        """Minimizer length: the largest power of two that is at most a third of the window length."""
        return 1 << (max(self.length // 3, 1).bit_length() - 1)

    @property
    def n_core_places(self) -> int:
        return self.length - self.core_length + 1


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate byte strings, adding ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``.

    A byte is removed if it is part of ``min_bytes`` consecutive bytes that also occur at an earlier position, either
    in a document with a smaller id or in the same document. Overlapping occurrences count, and all strings are
    evaluated against the original input. ``removed_spans`` holds zero-based byte offsets. A span can split a
    multi-byte character, so ``kept_bytes`` is binary. ``shard_bytes`` limits the work per suffix array and does not
    affect the result.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is never truncated.
    Rows with the same id and text count as one document. Other id ties are broken by a hash of the text, and null
    ids sort last. Empty input produces empty output. Existing columns with the same names as the result columns
    are overwritten.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    ship_library(docs.sparkSession)
    corpus = Documents(docs, id_column, text_column)
    windows = _WindowSettings(min_bytes)
    texts = corpus.keyed()
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        extract_segments = partial(_pieces, windows=windows)
        segments = checkpoint(
            find_duplicate_keys(
                texts,
                ["version"],
                extract_segments,
                f"{_SEGMENT_SCHEMA}, digest bigint",
            )
        )
        originals, duplicates = _split_originals_and_duplicates(segments, checkpoint)
        candidates = find_duplicate_keys(
            originals.select(*_SEGMENT_COLUMNS),
            ["version", "start"],
            iter,
            _SEGMENT_SCHEMA,
        )
        candidates = checkpoint(_with_content(candidates, texts, windows))
        groups, band_duplicates = _split_skewed_groups(
            candidates, windows, max(shard_bytes // min_bytes, 1), checkpoint
        )
        shards = (
            groups.select(*_RUN_COLUMNS, "key", "content")
            .repartition("key")
            .sortWithinPartitions("key")
        )
        shard_duplicates = shards.mapInArrow(
            partial(_find_repeated_windows, windows=windows, shard_bytes=shard_bytes),
            _RUN_SCHEMA,
        )
        runs = reduce(
            DataFrame.unionByName, [shard_duplicates, duplicates, *band_duplicates]
        )
        removals = materialize(
            runs.groupBy(*DOCUMENT_KEY).agg(
                collect_set(struct("start", "n_windows")).alias("runs")
            )
        )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_windows_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        blocks = (
            zip(batches.to_utf8_bytes(texts[a:b]), runs[a:b])
            for a, b in batches.text_chunk_ranges(texts)
        )
        results = (
            pa.array(
                [
                    _remove_windows(text, doc_runs.values, windows)
                    for text, doc_runs in block
                ],
                _RESULT_TYPE,
            )
            for block in blocks
        )
        return pa.concat_arrays([pa.array([], _RESULT_TYPE), *results])

    return corpus.with_findings(removals, remove_windows_udf("text", "runs"))


def _pieces(
    rows: Iterator[pa.RecordBatch], windows: _WindowSettings
) -> Iterator[pa.RecordBatch]:
    for block in batches.iter_text_blocks(rows):
        texts = batches.to_utf8_bytes(block["text"])
        data = b"".join(texts)
        text_offsets = batches.sizes_to_offsets([len(text) for text in texts])
        if len(data) < windows.length:
            continue
        minimizer_positions = _minimizer_positions(
            np.frombuffer(data, np.uint8), windows
        )
        # A segment ends when the minimizer changes, after the last window of a text, or at the start of the next text.
        window_ends = np.maximum(
            text_offsets[1:] - windows.length + 1, text_offsets[:-1]
        )
        boundaries = np.sort(
            np.concatenate(
                [
                    batches.find_run_starts(minimizer_positions),
                    text_offsets,
                    window_ends,
                ]
            )
        )
        boundaries = boundaries[batches.find_run_starts(boundaries)]
        text_idx = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < window_ends[text_idx]
        starts, stops, text_idx = (
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds],
            text_idx[in_bounds],
        )
        minimizer_starts = minimizer_positions[starts]
        yield pa.record_batch(
            {
                **{name: block[name].take(text_idx) for name in DOCUMENT_KEY},
                "start": (starts - text_offsets[text_idx]).astype(np.int32),
                "n_windows": (stops - starts).astype(np.int32),
                "lead": (minimizer_starts - starts).astype(np.int32),
                "key": batches.hash_slices(
                    data, minimizer_starts, minimizer_starts + windows.core_length
                ),
                "digest": batches.hash_slices(data, starts, stops + windows.length - 1),
            }
        )


def _minimizer_positions(data: np.ndarray, windows: _WindowSettings) -> np.ndarray:
    """Return the start position of each window's minimizer, choosing the leftmost on ties."""
    positions = np.empty(len(data) - windows.length + 1, np.int32)
    for batch_start in range(0, len(positions), _WINDOW_BATCH_SIZE):
        hashes = data[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + windows.length - 1
        ].astype(np.uint32)
        for level in range(windows.core_length.bit_length() - 1):
            hashes = (
                hashes[: -(1 << level)] * np.uint32(0x9E3779B1) + hashes[1 << level :]
            ) * np.uint32(0x85EBCA6B)
            hashes ^= hashes >> 15
        minima = hashes.astype(np.int64) << 31 | np.arange(
            batch_start, batch_start + len(hashes)
        )
        n_covered = 1
        while step := min(n_covered, windows.n_core_places - n_covered):
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered += step
        positions[batch_start : batch_start + len(minima)] = minima & (2**31 - 1)
    return positions


def _split_originals_and_duplicates(
    segments: DataFrame, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each segment and the window runs of all later occurrences."""
    other_columns = [
        name
        for name in segments.columns
        if name not in (*_RUN_COLUMNS, "key", "digest")
    ]
    first_occurrences = segments.groupBy("key", "digest").agg(
        F.min(struct(*_RUN_COLUMNS, *other_columns)).alias("first")
    )
    originals = checkpoint(first_occurrences.select("first.*", "key"))
    return originals, segments.select(*_RUN_COLUMNS).join(
        originals, ["version", "doc", "start"], "left_anti"
    )


def _with_content(
    segments: DataFrame, texts: DataFrame, windows: _WindowSettings
) -> DataFrame:
    fields = [name for name in _SEGMENT_COLUMNS if name not in DOCUMENT_KEY]

    def extract_content(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches.iter_text_blocks(rows):
            block_texts = batches.to_utf8_bytes(block["text"])
            text_idx = batches.owners(block["wanted"].value_lengths().to_numpy())
            block_segments = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            start, n_windows = batches.to_numpy_columns(
                block_segments, "start", "n_windows"
            )
            start = (
                start
                + batches.sizes_to_offsets([len(text) for text in block_texts])[
                    text_idx
                ]
            )
            content = list(
                batches.iter_slices(
                    b"".join(block_texts), start, start + n_windows + windows.length - 1
                )
            )
            columns = [
                *block.select(DOCUMENT_KEY).take(text_idx).columns,
                *block_segments.columns,
            ]
            yield pa.record_batch(
                [*columns, pa.array(content, pa.binary())],
                [*_SEGMENT_COLUMNS, "content"],
            )

    segments_by_doc = segments.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    distinct_docs = texts.join(segments_by_doc, DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    return distinct_docs.mapInArrow(
        extract_content, f"{_SEGMENT_SCHEMA}, content binary"
    )


def _split_skewed_groups(
    segments: DataFrame,
    windows: _WindowSettings,
    max_segments: int,
    checkpoint: CheckpointFn,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return distinct segments with at most ``max_segments`` per key, and the duplicates found while splitting.

    In the worst case, splitting stops when a key covers a whole window, since each key then has one distinct segment.
    """
    bounded_groups = []
    duplicates = []
    width = windows.n_core_places
    while width > 1:
        skewed_keys = checkpoint(
            segments.groupBy("key").count().filter(col("count") > max_segments)
        )
        if skewed_keys.isEmpty():
            break
        flagged = lookup_join(segments, skewed_keys, ["key"], ["version", "start"])
        bounded_groups.append(flagged.filter(col("count").isNull()).drop("count"))
        width = width // _NARROWING_FACTOR or 1
        bands = _split_into_bands(
            flagged.filter(col("count").isNotNull()), windows, width
        )
        segments, band_duplicates = _split_originals_and_duplicates(bands, checkpoint)
        duplicates.append(band_duplicates)
    return reduce(DataFrame.unionByName, [*bounded_groups, segments]), duplicates


def _split_into_bands(
    segments: DataFrame, windows: _WindowSettings, width: int
) -> DataFrame:
    """Split segments into bands of ``width`` minimizer offsets, each keyed by all the bytes its windows share."""
    lead, band = col("lead"), col("band")
    last_lead = lead - col("n_windows") + 1
    bands = segments.withColumn(
        "band", explode(sequence(last_lead - last_lead % width, lead, lit(width)))
    )
    max_lead = least(lead, band + width - 1)
    min_lead = greatest(last_lead, band)
    content = substring(
        "content", lead - max_lead + 1, max_lead - min_lead + windows.length
    )
    shared_bytes = substring("content", lead - band + 1, windows.length - width + 1)
    return bands.select(
        *DOCUMENT_KEY,
        (col("start") + lead - max_lead).alias("start"),
        (max_lead - min_lead + 1).alias("n_windows"),
        max_lead.alias("lead"),
        xxhash64("key", band, shared_bytes).alias("key"),
        content.alias("content"),
        xxhash64(content).alias("digest"),
    )


def _find_repeated_windows(
    rows: Iterator[pa.RecordBatch], windows: _WindowSettings, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for groups in batches.rebatch_by_group(rows, ["key"]):
        key, n_windows = batches.to_numpy_columns(groups, "key", "n_windows")
        group_starts = batches.find_run_starts(key)
        bounds = np.append(group_starts, len(key))
        for start, stop in batches.chunk_ranges(
            np.add.reduceat(n_windows + windows.length - 1, group_starts), shard_bytes
        ):
            yield _search_shard(
                groups.slice(bounds[start], bounds[stop] - bounds[start]), windows
            )


def _search_shard(segments: pa.RecordBatch, windows: _WindowSettings) -> pa.RecordBatch:
    """Return the runs of windows that duplicate an earlier window. Segments are concatenated in corpus order."""
    segments = segments.sort_by([(name, "ascending") for name in _RUN_COLUMNS])
    doc, version, start, n_windows = batches.to_numpy_columns(segments, *_RUN_COLUMNS)
    sizes = n_windows + windows.length - 1
    segment_idx = batches.owners(sizes)
    offset = batches.concat_ranges(0, sizes)
    data = np.frombuffer(b"".join(batches.to_utf8_bytes(segments["content"])), np.uint8)
    repeat_positions = find_repeat_positions(
        data, offset < n_windows[segment_idx], windows.length
    )
    run_bounds = batches.find_run_starts(
        repeat_positions - np.arange(len(repeat_positions)),
        segment_idx[repeat_positions],
    )
    run_segment = segment_idx[repeat_positions[run_bounds]]
    run_start = start[run_segment] + offset[repeat_positions[run_bounds]]
    run_size = np.diff(run_bounds, append=len(repeat_positions))
    return pa.record_batch(
        [
            doc[run_segment],
            version[run_segment],
            run_start.astype(np.int32),
            run_size.astype(np.int32),
        ],
        _RUN_COLUMNS,
    )


def _remove_windows(
    text: bytes, runs: pa.StructArray | None, windows: _WindowSettings
) -> tuple[int, int, list, bytes]:
    """Remove the given window runs and return (total bytes, removed bytes, merged spans, remaining text)."""
    if runs is None:
        return len(text), 0, [], text
    start, n_windows = (field.to_numpy() for field in runs.flatten())
    starts, stops = batches.merge_spans(start, start + n_windows + windows.length - 1)
    kept_slices = batches.iter_slices(
        text, np.append(0, stops), np.append(starts, len(text))
    )
    return (
        len(text),
        int((stops - starts).sum()),
        list(zip(starts.tolist(), stops.tolist())),
        b"".join(kept_slices),
    )
