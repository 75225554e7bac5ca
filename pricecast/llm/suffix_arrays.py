"""Task-local segmentation and suffix array routines for :mod:`substring_dedup`.

A window is a substring of ``length`` bytes. Its anchor (minimizer) is the minimum hash of its
``ngram_size``-byte n-grams, so equal windows have equal anchors. A segment is the text covered by
consecutive windows with the same anchor.

See Roberts et al., "Reducing storage requirements for biological sequence comparison",
Bioinformatics 20(18), 2004, and Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays", Journal of Discrete Algorithms 2(1), 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricecast.llm.arrays import flatten_bytes, expand_ranges

# Number of windows hashed per block, sized to keep the working set in the CPU cache.
_BLOCK = 1 << 15
# 2 ** 64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15
_NO_BYTE = -1


class Segments(NamedTuple):
    """Runs of windows, each with its source ``row`` and window offset range ``[start, stop)``.

    ``twice`` flags segments in which the anchor recurs, a necessary condition for two of their
    windows to be equal.
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    twice: np.ndarray


class Occurrences(NamedTuple):
    """Repeat occurrences sorted by ``group``, each with a ``size``, ``segment`` and ``offset``."""

    group: np.ndarray
    size: np.ndarray
    segment: np.ndarray
    offset: np.ndarray


def split_segments(texts: pa.Array, length: int, ngram_size: int) -> Segments:
    """Split texts into segments, assigning every window to exactly one segment."""
    data, text_offsets = flatten_bytes(texts)
    n_windows = len(data) - length + 1
    ngrams_per_window = length - ngram_size + 1
    if n_windows <= 0:
        return Segments(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    change_points, anchors, recurrences = _find_anchors(data, length, ngram_size)

    edges = np.sort(
        np.concatenate([change_points, text_offsets, text_offsets - length + 1]).clip(
            0, n_windows
        )
    )
    start, stop = edges[:-1], edges[1:]
    row = np.searchsorted(text_offsets[:-1], start, "right") - 1
    is_valid = (start < stop) & (start + length <= text_offsets[row + 1])
    row = row[is_valid]
    start = start[is_valid]
    stop = stop[is_valid]
    anchor = anchors[np.searchsorted(change_points, start, "right") - 1]

    # Split runs with more windows than one anchor occurrence can cover. These arise only in
    # periodic text.
    run, chunk_idx = expand_ranges(
        np.zeros_like(start), -((start - stop) // ngrams_per_window)
    )
    begin = start[run] + chunk_idx * ngrams_per_window
    text_start = text_offsets[row[run]]
    end = np.minimum(begin + ngrams_per_window, stop[run])
    anchor_recurs = np.searchsorted(recurrences, begin) < np.searchsorted(
        recurrences, end - 1
    )
    return Segments(
        row[run], begin - text_start, end - text_start, anchor[run], anchor_recurs
    )


def find_maximal_repeats(
    segments: pa.Array,
    copies: np.ndarray,
    length: int,
    is_isolated: np.ndarray | bool = False,
    with_own_window: bool = False,
) -> Occurrences:
    """Find all occurrences of maximal repeats of at least ``length`` bytes in the segments.

    Segments must be distinct, with their occurrence counts in ``copies``. ``is_isolated`` flags
    segments known to share windows only with their own copies. These can repeat only as a whole,
    so their proper suffixes are not sorted.

    ``with_own_window`` keeps only repeats containing a window that occurs nowhere outside them.
    Every repeated window has such a repeat, and their total occurrence count is bounded by the
    number of windows. Without this filter, periodic text yields quadratically many occurrences.
    """
    data, segment_offsets = flatten_bytes(segments)
    sizes = np.diff(segment_offsets)
    n_suffixes = np.where(is_isolated, 1, sizes - length + 1)
    segment, offset = expand_ranges(np.zeros_like(sizes), n_suffixes)
    # Add a second full-length suffix for each duplicated segment so it is detected as a repeat.
    duplicate_idx = np.flatnonzero(copies > 1)
    is_duplicate = np.arange(len(segment) + len(duplicate_idx)) >= len(segment)
    segment = np.append(segment, duplicate_idx)
    offset = np.append(offset, np.zeros_like(duplicate_idx))

    order, lcp = _build_enhanced_suffix_array(data, sizes, segment, offset)
    segment = segment[order]
    offset = offset[order]
    is_duplicate = is_duplicate[order]
    prev_bytes = np.where(
        offset > 0, data[segment_offsets[segment] + offset - 1].astype(int), _NO_BYTE
    )
    intervals = _left_diverse_intervals(np.where(lcp >= length, lcp, 0), prev_bytes)
    size, low, high = np.array(list(intervals), np.int64).reshape(-1, 3).T
    if with_own_window:
        subtree = np.cumsum(lcp < length)
        cumulative_count = np.append(0, np.cumsum(~is_duplicate))
        frequency = np.empty(len(order))
        frequency[order] = np.bincount(subtree, ~is_duplicate)[subtree]
        n_windows = np.minimum(size - length + 1, n_suffixes[segment[low]])
        _, window = expand_ranges(order[low], n_windows)
        min_frequency = np.minimum.reduceat(
            frequency[window], np.cumsum(n_windows) - n_windows
        )
        keep_mask = min_frequency == cumulative_count[high] - cumulative_count[low]
        size = size[keep_mask]
        low = low[keep_mask]
        high = high[keep_mask]
    group, suffix = expand_ranges(low, high - low)
    group = group[~is_duplicate[suffix]]
    suffix = suffix[~is_duplicate[suffix]]
    return Occurrences(group, size[group], segment[suffix], offset[suffix])


def _build_enhanced_suffix_array(
    data: np.ndarray, sizes: np.ndarray, segment: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the given suffixes.

    Segments are short, so their suffixes are sorted as fixed-width, zero-padded strings.
    """
    width = int(sizes.max())
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = data
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[
        segment, offset
    ]
    suffix_sizes = sizes[segment] - offset
    order = np.lexsort((suffix_sizes, suffixes.view(f"S{width}").ravel()))
    suffixes = suffixes[order]
    suffix_sizes = suffix_sizes[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    padded_lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return order, np.append(
        0, np.minimum(padded_lcp, np.minimum(suffix_sizes[1:], suffix_sizes[:-1]))
    )


def _left_diverse_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding ``(depth, start, end)`` tuples.

    Every interval's common prefix is right-maximal. An interval is yielded only if it is also
    left-maximal, meaning its suffixes are not all preceded by the same byte.
    """
    left_mismatches = np.append(
        False, (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == _NO_BYTE)
    ) & (lcp > 0)
    subtree = np.cumsum(lcp == 0)
    lcp = np.append(
        np.where(np.bincount(subtree, left_mismatches)[subtree] > 0, lcp, 0), 0
    )
    cumulative_mismatches = np.cumsum(left_mismatches)
    change_points = np.flatnonzero(np.diff(lcp)) + 1
    stack = [(0, 0)]
    for end, depth in zip(
        change_points.tolist(), lcp[change_points].tolist(), strict=True
    ):
        start = end - 1
        while depth < stack[-1][0]:
            interval_depth, start = stack.pop()
            if cumulative_mismatches[end - 1] > cumulative_mismatches[start]:
                yield interval_depth, start, end
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _find_anchors(
    data: np.ndarray, length: int, ngram_size: int
) -> Iterator[np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and recurrence offsets.

    A recurrence is a window after which the anchor's n-gram slides out while another occurrence of
    it keeps the anchor unchanged.
    """
    change_points, anchors, recurrences = [], [], []
    for block_start in range(0, len(data) - length + 1, _BLOCK):
        min_hashes = hashes = _hash_ngrams(
            data[block_start : block_start + _BLOCK + length], ngram_size
        )
        for shift in _doubling_shifts(1, length - ngram_size + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        is_unchanged = min_hashes[1:] == min_hashes[:-1]
        change_idx = np.flatnonzero(np.append(block_start == 0, ~is_unchanged))
        change_points.append(block_start + change_idx)
        anchors.append(min_hashes[change_idx])
        recurrences.append(
            block_start
            + np.flatnonzero(
                is_unchanged & (hashes[: len(is_unchanged)] == min_hashes[:-1])
            )
        )
    return map(np.concatenate, (change_points, anchors, recurrences))


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram at each position by combining the hashes of shorter substrings."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * np.uint64(_MULTIPLIER)
        values ^= values >> np.uint64(29)
        return values

    word_size = 8 if ngram_size >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,))
    hashes = words.astype(np.uint64)
    for shift in _doubling_shifts(word_size, ngram_size):
        hashes = mix_bits(hashes[:-shift]) + hashes[shift:]
    return mix_bits(hashes).view(np.int64)


def _doubling_shifts(span: int, target_span: int) -> Iterator[int]:
    """Yield the shifts that grow ``span`` to exactly ``target_span`` by repeated doubling."""
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2
