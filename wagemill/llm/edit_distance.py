"""Bounded edit distance using a banded bit-parallel algorithm (based on Myers, 1999, and Hyyrö, 2003)."""

import numpy as np

from wagemill.llm.batches import to_code_points


def is_within_edit_distance(first: str, second: str, max_distance: int) -> bool:
    """Return whether the character-level Levenshtein distance between two texts is at most ``max_distance``."""
    if abs(len(first) - len(second)) > max_distance:
        return False
    source, target = _strip_common_prefix(to_code_points(first), to_code_points(second))
    source, target = _strip_common_prefix(source[::-1], target[::-1])
    return _is_within_banded_distance(source.tolist(), target.tolist(), max_distance)


def _strip_common_prefix(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    prefix_length = mismatches[0] if len(mismatches) else min_length
    return first[prefix_length:], second[prefix_length:]


def _is_within_banded_distance(
    source: list[int], target: list[int], max_distance: int
) -> bool:
    """Check the distance within a band of ``2 * max_distance + 1`` diagonals, one bit each, moving a row per column.

    The bit vectors encode the +1 and -1 deltas between adjacent cells of the distance matrix. The distance is tracked
    along the diagonal that ends in the last cell. It never decreases there, so exceeding the bound allows an early exit.
    """
    band_mask = (1 << (2 * max_distance + 1)) - 1
    bottom_row_bit = 1 << (2 * max_distance)
    final_diagonal_bit = 1 << (max_distance + len(source) - len(target))
    distance = abs(len(source) - len(target))
    vertical_neg = (1 << max_distance) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character to the column where it last entered the band, and its match bitmask at that column.
    match_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_distance, len(target)):
        if column + max_distance < len(source):
            last_column, mask = match_masks.get(
                source[column + max_distance], (column, 0)
            )
            match_masks[source[column + max_distance]] = (
                column,
                mask >> (column - last_column) | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, mask = match_masks.get(target[column], (column, 0))
        matches = mask >> (column - last_column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & final_diagonal_bit
        if distance > max_distance:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True
