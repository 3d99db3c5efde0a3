"""Deduplicate passages across documents, using anchors sampled at difference cover positions.

A difference cover is a small set of residues modulo a period, such that any two positions can be moved into the set
by the same shift of less than one period. An anchor is the sequence of ``window - period + 1`` words at a covered
position. Two identical windows therefore contain an identical anchor at the same offset, wherever they occur. Only
anchors are hashed across the whole corpus, and only duplicate anchors are extended to their surrounding windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, flatten, when
from pyspark.sql.pandas.types import from_arrow_type

from wagemill.llm import batches
from wagemill.llm.cluster import temporary_checkpoints, materialize, ship_library
from wagemill.llm.documents import DOCUMENT_KEY, Documents
from wagemill.llm.repeats import COMBINE_BATCH_ROWS, find_duplicate_keys

_MAX_SEARCH_PERIOD = 21
_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.binary())]
)


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a set of residues whose pairwise differences cover every residue modulo ``period``.

    The set is minimal for small periods and has about ``2 * sqrt(period)`` elements for large ones.
    """
    if period > _MAX_SEARCH_PERIOD:
        step = isqrt(period)
        return tuple(
            sorted(
                {
                    *range(step),
                    *(
                        multiple % period
                        for multiple in range(step, period + step, step)
                    ),
                }
            )
        )
    candidates = (
        cover for size in count(1) for cover in combinations(range(period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class _AnchorSettings:
    window: int
    period: int

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id.
    All windows are evaluated against the original input and compared by a 128-bit digest. Retained words keep their
    trailing whitespace. ``period`` only affects performance: a larger value produces fewer anchors, but they are
    shorter and match more often.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is never truncated. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Empty input produces empty
    output. Existing columns with the same names as the result columns are overwritten.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    ship_library(docs.sparkSession)
    corpus = Documents(docs, id_column, text_column)
    anchoring = _AnchorSettings(window, period)
    texts = corpus.keyed()
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        schema = "key bigint, version bigint, position int"
        anchors = find_duplicate_keys(
            texts, ["version"], partial(_extract_anchors, anchoring=anchoring), schema
        )
        anchors = checkpoint(
            anchors.groupBy("version").agg(collect_set("position").alias("anchors"))
        )
        schema = "doc bigint, version bigint, start int, text binary"
        passages = checkpoint(
            texts.join(anchors, "version").mapInArrow(
                partial(_extend_anchors, anchoring=anchoring), schema
            )
        )
        schema = "digest binary, doc bigint, version bigint, starts array<int>"
        windows = passages.mapInArrow(
            partial(_deduplicate_windows, window=window), schema
        )
        is_known_duplicate = col("digest").isNull()
        by_digest = Window.partitionBy(
            "digest", when(is_known_duplicate, col("version"))
        )
        duplicates = windows.withColumn("first_doc", F.min("doc").over(by_digest))
        duplicates = duplicates.filter(
            is_known_duplicate | (col("doc") > col("first_doc"))
        )
        removals = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                flatten(collect_set("starts")).alias("starts")
            )
        )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        blocks = (
            zip(batches.to_utf8_bytes(texts[a:b]), starts[a:b])
            for a, b in batches.text_chunk_ranges(texts)
        )
        results = (
            pa.array(
                [
                    _remove_windows(text, doc_starts.values, window)
                    for text, doc_starts in block
                ],
                _RESULT_TYPE,
            )
            for block in blocks
        )
        return pa.concat_arrays([pa.array([], _RESULT_TYPE), *results])

    result_schema = "struct<n_words: bigint, n_removed: bigint, kept_text: string>"
    return corpus.with_findings(
        removals, remove_windows_udf("text", "starts").cast(result_schema)
    )


def _extract_anchors(
    rows: Iterator[pa.RecordBatch], anchoring: _AnchorSettings
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(anchoring.period), difference_cover(anchoring.period))
    for block in batches.iter_text_blocks(rows):
        words = batches.WordBuffer(batches.to_utf8_bytes(block["text"]))
        n_positions = np.where(
            words.counts >= anchoring.window,
            words.counts - anchoring.anchor_words + 1,
            0,
        )
        text_idx = batches.owners(n_positions)
        position = batches.concat_ranges(0, n_positions)
        is_anchor = in_cover[position % anchoring.period]
        text_idx = text_idx[is_anchor]
        position = position[is_anchor]
        keys = batches.hash_slices(
            *words.runs(text_idx, position, anchoring.anchor_words)
        )
        columns = {
            "key": keys,
            "version": block["version"].take(text_idx),
            "position": position.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _extend_anchors(
    rows: Iterator[pa.RecordBatch], anchoring: _AnchorSettings
) -> Iterator[pa.RecordBatch]:
    """Extend each duplicate anchor to all windows that contain it, merging neighboring windows into one passage."""
    for block in batches.iter_text_blocks(rows):
        words = batches.WordBuffer(batches.to_utf8_bytes(block["text"]))
        text_idx = batches.owners(block["anchors"].value_lengths().to_numpy())
        anchors = block["anchors"].flatten().to_numpy()
        first_word = words.firsts[text_idx]
        starts = first_word + np.maximum(anchors - anchoring.period + 1, 0)
        stops = (
            first_word
            + np.minimum(anchors, words.counts[text_idx] - anchoring.window)
            + 1
        )
        starts, stops = batches.merge_spans(
            starts[starts < stops], stops[starts < stops]
        )
        text_idx = np.searchsorted(words.firsts, starts, side="right") - 1
        position = starts - words.firsts[text_idx]
        texts = list(
            batches.iter_slices(
                *words.runs(text_idx, position, stops - starts + anchoring.window - 1)
            )
        )
        passages = (
            block.select(DOCUMENT_KEY)
            .take(text_idx)
            .append_column("start", pa.array(position, pa.int32()))
        )
        yield passages.append_column("text", pa.array(texts, pa.binary()))


def _deduplicate_windows(
    passages: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the window start positions in the passages, grouped by digest and document.

    This acts as a map-side combine: a window that the task has also seen in an earlier document is a known
    duplicate and gets a null digest. A frequent window is therefore shuffled to its digest's partition once per few
    hundred thousand windows instead of once per occurrence.
    """
    window_batches = (
        _extract_windows(block, window) for block in batches.iter_text_blocks(passages)
    )
    for windows in batches.coalesce_batches(window_batches, COMBINE_BATCH_ROWS):
        doc, version = batches.to_numpy_columns(windows, *DOCUMENT_KEY)
        encoded = windows["digest"].dictionary_encode()
        digest_idx = encoded.indices.to_numpy()
        first_doc = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(first_doc, digest_idx, doc)
        digest_idx = np.where(doc > first_doc[digest_idx], -1, digest_idx)
        order = np.argsort(digest_idx, kind="stable")
        group_starts = batches.find_run_starts(
            digest_idx[order], doc[order], version[order]
        )
        first_rows = order[group_starts]
        digests = encoded.dictionary.take(
            pa.array(digest_idx[first_rows], mask=digest_idx[first_rows] < 0)
        )
        starts = pa.ListArray.from_arrays(
            np.append(group_starts, len(order)), windows["start"].take(order)
        )
        yield pa.record_batch(
            {
                "digest": digests,
                "doc": doc[first_rows],
                "version": version[first_rows],
                "starts": starts,
            }
        )


def _extract_windows(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = batches.WordBuffer(batches.to_utf8_bytes(passages["text"]))
    n_windows = words.counts - window + 1
    text_idx = batches.owners(n_windows)
    position = batches.concat_ranges(0, n_windows)
    digests = list(
        map(
            xxhash.xxh3_128_digest,
            batches.iter_slices(*words.runs(text_idx, position, window)),
        )
    )
    windows = (
        passages.select(DOCUMENT_KEY)
        .take(text_idx)
        .append_column("digest", pa.array(digests, pa.binary()))
    )
    return windows.append_column(
        "start", pa.array(passages["start"].to_numpy()[text_idx] + position, pa.int32())
    )


def _remove_windows(
    text: bytes, starts: pa.Array | None, window: int
) -> tuple[int, int, bytes]:
    """Remove the windows at ``starts`` and return (total word count, removed word count, remaining text)."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if starts is None:
        return len(word_starts), 0, text
    span_starts, span_stops = batches.merge_spans(
        starts.to_numpy(), starts.to_numpy() + window
    )
    word_offsets = np.append(word_starts, len(text))
    kept_slices = batches.iter_slices(
        text,
        np.append(0, word_offsets[span_stops]),
        np.append(word_offsets[span_starts], len(text)),
    )
    return (
        len(word_starts),
        int((span_stops - span_starts).sum()),
        b"".join(kept_slices),
    )
