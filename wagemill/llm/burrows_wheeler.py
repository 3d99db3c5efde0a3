"""Find duplicate fixed-length substrings in a shard using its suffix array and Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed following Beller, Gog, Ohlebusch and Schnattinger (2013), but only
up to the match length. The shard is treated as a cyclic string, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from wagemill.llm import batches

_INITIAL_SORT_DEPTH = 4


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a cyclic suffix array by prefix doubling, sorting suffixes by at least their first ``depth`` bytes."""
    size = len(data)
    cyclic_data = np.resize(data, size + _INITIAL_SORT_DEPTH)
    keys = np.ndarray(size, ">u4", cyclic_data, strides=(1,)).astype(np.int64)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    sorted_depth = _INITIAL_SORT_DEPTH
    while True:
        keys, sort_indices = _sort_with_indices(keys)
        positions = suffix_array[tied_rows] = suffix_array[tied_rows[sort_indices]]
        group_starts = batches.find_run_starts(keys)
        if sorted_depth >= depth or len(group_starts) == len(keys):
            return suffix_array
        group_sizes = np.diff(group_starts, append=len(keys))
        group_ranks = rank[positions] = np.repeat(tied_rows[group_starts], group_sizes)
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied_rows = tied_rows[still_tied]
        keys = group_ranks[still_tied] * size + rank.take(
            positions[still_tied] + sorted_depth % size, mode="wrap"
        )
        sorted_depth *= 2


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    A value sort is much faster than argsort, so the index is packed into the low bits of each key when it fits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        sort_indices = np.argsort(keys)
        return keys[sort_indices], sort_indices
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each suffix array row with the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Iteration n uses backward search to prepend one byte to each prefix of
    n bytes. If the new interval ends at an unvisited boundary, the LCP there is n, and only those intervals are
    extended further. Boundaries still unvisited after ``max_lcp`` levels lie inside repeats.
    """
    size = len(bwt)
    sort_indices = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sort_indices] = np.arange(size)
    first_column = bwt[sort_indices]

    lcp = np.full(size + 1, max_lcp, np.int32)
    starts = batches.find_run_starts(first_column)
    stops = np.append(starts[1:], size)
    lcp[starts] = lcp[size] = 0
    for length in range(1, max_lcp):
        if not len(starts):
            break
        # The LF mapping sends the rows of an interval that have the same preceding byte to consecutive rows.
        widths = stops - starts
        packed = np.sort(
            lf_mapping[batches.concat_ranges(starts, widths)].astype(np.int64) << 32
            | batches.owners(widths)
        )
        rows = packed >> 32
        run_starts = batches.find_run_starts(
            packed.astype(np.int32), first_column[rows]
        )
        starts = rows[run_starts]
        stops = np.append(rows[run_starts[1:] - 1], rows[-1]) + 1
        unvisited = np.flatnonzero(lcp[stops] == max_lcp)
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp[:-1]


def find_repeat_positions(
    data: np.ndarray, candidate_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted candidate positions whose ``length``-byte substring also starts at an earlier candidate."""
    suffix_array = build_suffix_array(data, length)
    substring_ids = np.cumsum(
        build_bounded_lcp_array(data[suffix_array - 1], length) < length
    )
    rows = np.flatnonzero(candidate_mask[suffix_array])
    positions = suffix_array[rows]
    group_starts = batches.find_run_starts(substring_ids[rows])
    first_occurrences = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(rows)),
    )
    return np.sort(positions[positions > first_occurrences])
