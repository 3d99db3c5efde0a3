"""Arrow and NumPy helpers that run inside Spark tasks. They process data in blocks to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20


def chunk_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges whose sizes sum to at most ``limit``, excluding each one's last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)])
    )


def text_chunk_ranges(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> list[tuple[int, int]]:
    """Return index ranges of about ``limit`` bytes each, without splitting any text."""
    return chunk_ranges(pc.binary_length(texts).to_numpy().astype(np.int64) + 1, limit)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about 1 MiB in the ``text`` column."""
    for batch in batches:
        for start, stop in text_chunk_ranges(batch["text"]):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they have at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield combined
    if buffered_rows:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group_keys`` so that no group spans two batches. The caller must bound group sizes."""
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = int(
            find_run_starts(*to_numpy_columns(combined, *group_keys))[-1]
        )
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending_group = combined.slice(last_group_start)
    if pending_group is not None:
        yield pending_group


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must be numeric and non-null, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode each text to a Python string. Invalid UTF-8 bytes become replacement characters."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a concatenated array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent index of each element in a flattened array, given the size of each parent."""
    return np.repeat(np.arange(len(sizes)), sizes)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return their starts and stops in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [max_stops[gaps], max_stops[-1:]]
    )


def iter_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
    """Yield ``data[start:stop]`` for each (start, stop) pair."""
    return (data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))


def hash_slices(
    data: bytes,
    starts: np.ndarray,
    stops: np.ndarray,
    hash_func: Callable = xxhash.xxh3_64_intdigest,
    seed: int = 0,
) -> np.ndarray:
    """Return the 64-bit hash of each slice as a signed integer, matching Spark's bigint."""
    hashes = [
        hash_func(data[start:stop], seed)
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    # The shifts and multipliers come from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBuffer:
    """Stores the words of a block of texts in one buffer, each followed by a space, so any n-gram is a slice.

    Texts are tokenized on ASCII whitespace. Word ``i`` of the block begins at byte offset ``starts[i]``; text ``t``
    has ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: Iterable[bytes]):
        word_lists = [text.split() for text in texts]
        self.counts = np.array([len(words) for words in word_lists], np.int64)
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        self.data = b"".join(b" ".join(words) + b" " for words in word_lists if words)
        self.starts = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" ")) + 1]
        )

    def runs(
        self, text_indices: np.ndarray, positions: np.ndarray, n_words: np.ndarray | int
    ) -> tuple:
        """Return the buffer and the start and stop byte offsets of the n-grams at the given texts and word positions."""
        first_word_indices = self.firsts[text_indices] + positions
        return (
            self.data,
            self.starts[first_word_indices],
            self.starts[first_word_indices + n_words] - 1,
        )
