"""Sort suffixes with a mergesort that uses a logarithmic number of hash lookups per comparison.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes,
and the next byte determines their order. A hash collision can only overestimate the LCP. Each
result is therefore verified against the bytes, and the sort is retried with a new base if wrong.
"""

from __future__ import annotations

import itertools
import random

import numpy as np

_HASH_MODULUS = 2**32 - 5


def sort_suffixes(
    suffixes: np.ndarray, group_bounds: np.ndarray, first_base: int = 1_540_483_477
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP array for each group of suffixes.

    ``suffixes`` holds one row of leading bytes per suffix, and ``group_bounds`` delimits the groups
    of rows that are sorted independently. Returns the sorted row indices and each sorted row's LCP
    length with the previous row, or -1 at the start of a group.
    """
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[group_bounds[:-1]] = True
    retry_bases = (
        random.Random(attempt).randrange(256, _HASH_MODULUS)
        for attempt in itertools.count()
    )
    for base in itertools.chain([first_base], retry_bases):
        order = _mergesort(suffixes, _prefix_hashes(suffixes, base), group_bounds)
        lcp, is_ordered = _compare_adjacent_rows(suffixes[order])
        if (is_ordered | is_group_start).all():
            return order, np.where(is_group_start, -1, lcp)


def _prefix_hashes(suffixes: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix whose column ``n`` holds the hash of each row's first ``n`` bytes."""
    max_length = suffixes.shape[1]
    powers = np.array(
        [pow(base, exponent, _HASH_MODULUS) for exponent in range(max_length)],
        np.uint32,
    )
    hashes = np.zeros((len(suffixes), max_length + 1), np.uint32)
    np.cumsum(suffixes * powers, axis=1, out=hashes[:, 1:])
    return hashes


def _common_prefix_lengths(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest prefix length with matching hashes for each pair of rows."""
    max_length = hashes.shape[1] - 1
    flat = hashes.ravel()
    left = left * (max_length + 1)
    right = right * (max_length + 1)
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(max_length.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), max_length)
        lcp = np.where(
            flat[left + candidate] == flat[right + candidate], candidate, lcp
        )
    return lcp


def _mergesort(
    suffixes: np.ndarray, hashes: np.ndarray, group_bounds: np.ndarray
) -> np.ndarray:
    """Mergesort all groups at once, bottom-up, placing rows by binary search in the other run."""
    sizes = np.diff(group_bounds)
    group_start = np.repeat(group_bounds[:-1], sizes)
    group_end = np.repeat(group_bounds[1:], sizes)
    order = np.arange(len(suffixes))
    width = 1
    while width < sizes.max():
        pos = np.flatnonzero(group_end - group_start > width)
        left = pos - (pos - group_start[pos]) % (2 * width)
        middle = np.minimum(left + width, group_end[pos])
        in_right = pos >= middle
        low = np.where(in_right, left, middle)
        high = np.where(in_right, middle, np.minimum(middle + width, group_end[pos]))
        rows = order[pos]
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) // 2
            active_rows = rows[active]
            probe_rows = order[probe]
            byte_idx = np.minimum(
                _common_prefix_lengths(hashes, active_rows, probe_rows),
                suffixes.shape[1] - 1,
            )
            active_bytes = suffixes[active_rows, byte_idx]
            probe_bytes = suffixes[probe_rows, byte_idx]
            sorts_after = (active_bytes > probe_bytes) | (
                (active_bytes == probe_bytes) & in_right[active]
            )
            low[active[sorts_after]] = probe[sorts_after] + 1
            high[active[~sorts_after]] = probe[~sorts_after]
        # Hash collisions can map two rows to one position; argsort keeps both for verification.
        order[pos] = rows[np.argsort(pos + low - middle, kind="stable")]
        width *= 2
    return order


def _compare_adjacent_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bytewise LCP with the previous row, and whether the two are in order."""
    previous = np.roll(rows, 1, axis=0)
    byte_idx = (rows != previous).argmax(axis=1)
    current_bytes, previous_bytes = (
        matrix[np.arange(len(rows)), byte_idx] for matrix in (rows, previous)
    )
    return (
        np.where(current_bytes == previous_bytes, rows.shape[1], byte_idx),
        current_bytes >= previous_bytes,
    )
