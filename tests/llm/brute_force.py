"""Brute-force reference implementations of the operators, for rows given as dictionaries."""

import math
import re
from collections import Counter
from fractions import Fraction

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def doc_order_key(row):
    return math.inf if row["doc_id"] is None else row["doc_id"]


def sorted_distinct_docs(rows):
    """Return the distinct documents as sorted (order key, text) pairs."""
    return sorted({(doc_order_key(row), row["text"] or "") for row in rows})


def rule_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def fingerprint(text, size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, size) or ([words] if words else [])
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def simhash_groups(rows, max_distance=4, size=4):
    fingerprints = [fingerprint(row["text"], size) for row in rows]
    distinct = set(fingerprints)
    components = connected_components(
        distinct,
        [
            (a, b)
            for a in distinct
            for b in distinct
            if (a ^ b).bit_count() <= max_distance
        ],
    )
    docs_with_id = [
        (row["doc_id"], value)
        for row, value in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ]
    return [
        (
            row["doc_id"],
            simhash,
            min(
                (
                    doc_id
                    for doc_id, value in docs_with_id
                    if value in components[simhash]
                ),
                default=None,
            ),
        )
        for row, simhash in zip(rows, fingerprints)
    ]


def without_repeated_passages(rows, size=13):
    """Return (doc ID, word count, removed word count, kept words) for each row."""
    first_seen = {}
    for order_key, text in sorted_distinct_docs(rows):
        for window in sliding_windows(split_words(text), size):
            first_seen.setdefault(window, order_key)
    results = []
    for row in rows:
        words = split_words(row["text"])
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if first_seen[window] < doc_order_key(row)
        ]
        removed = {start + offset for start in starts for offset in range(size)}
        results.append(
            (
                row["doc_id"],
                len(words),
                len(removed),
                [w for i, w in enumerate(words) if i not in removed],
            )
        )
    return results


def without_repeated_bytes(rows, size=100):
    """Return (doc ID, byte count, removed byte count, removed span count, kept bytes) for each row."""
    seen, results = set(), {}
    for order_key, text in sorted_distinct_docs(rows):
        data, removed = text.encode(), set()
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                removed.update(range(start, start + size))
            seen.add(data[start : start + size])
        kept_bytes = bytes(byte for i, byte in enumerate(data) if i not in removed)
        results[order_key, text] = (
            len(data),
            len(removed),
            sum(i - 1 not in removed for i in removed),
            kept_bytes,
        )
    return [
        (row["doc_id"], *results[doc_order_key(row), row["text"] or ""]) for row in rows
    ]


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def is_within_edit_distance(left, right, limit):
    """Check the distance limit by recursively trying substitution, deletion and insertion at the first mismatch."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    if not (left and right and limit):
        return max(len(left), len(right)) <= limit
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    return any(is_within_edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def without_repeated_lines(rows, max_edits=2, min_chars=20):
    """Return (doc ID, line count, removed line count, kept text) for each row."""

    def is_duplicate(line, seen_line):
        comparable = (
            min(len(line), len(seen_line)) >= min_chars
            and abs(len(line) - len(seen_line)) <= max_edits
        )
        return (
            line == seen_line
            or comparable
            and is_within_edit_distance(line, seen_line, max_edits)
        )

    seen, results = set(), {}
    for order_key, text in sorted_distinct_docs(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ) or not split_words(line):
                kept_lines.append(line)
            if split_words(line):
                seen.add(line)
        results[order_key, text] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return [
        (row["doc_id"], *results[doc_order_key(row), row["text"] or ""]) for row in rows
    ]


def find_contained_items(rows, items, size=5, threshold=Fraction(4, 5)):
    """Return (doc ID, contamination flag, matched item IDs, max containment of the matches) for each row."""

    def tokenize(text):
        return re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())

    item_words = [
        (item["item_id"], words) for item in items if (words := tokenize(item["text"]))
    ]
    results = []
    for row in rows:
        doc_shingles = {
            window
            for width in range(1, size + 1)
            for window in sliding_windows(tokenize(row["text"]), width)
        }
        item_shingles = [
            (item_id, set(sliding_windows(words, min(size, len(words)))))
            for item_id, words in item_words
        ]
        scores = [
            (item_id, Fraction(len(shingles & doc_shingles), len(shingles)))
            for item_id, shingles in item_shingles
        ]
        matches = [(item_id, score) for item_id, score in scores if score >= threshold]
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        results.append(
            (
                row["doc_id"],
                bool(matches),
                item_ids,
                float(max((score for _, score in matches), default=0)),
            )
        )
    return results


def mix_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while uncapped := [
        source for source in sizes if source not in capped and weights[source]
    ]:
        per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_limit = [
            source
            for source in uncapped
            if per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_limit:
            return {source: per_weight * weights[source] for source in sizes} | capped
        capped |= {source: max_epochs * sizes[source] for source in over_limit}
    return dict.fromkeys(sizes, 0) | capped
