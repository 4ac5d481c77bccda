"""Suffix arrays by the difference-cover algorithm, to find strings that repeat in a buffer."""

from __future__ import annotations

import numpy as np

# Buffers up to this many symbols keep the packed triples of names within 63 bits.
MAX_SYMBOLS = 3_000_000


def _names(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 1 in the order of the triples, equal for equal triples; how many there are."""
    base = int(max(first.max(), second.max(), third.max())) + 1
    packed = (first * base + second) * base + third
    order = np.argsort(packed, kind="stable")
    ordered = packed[order]
    names = np.empty(len(packed), np.int64)
    names[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return names, int(names[order[-1]])


def _below(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys, side="left")


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of `symbols` (positive numbers), sorted by their first `depth` symbols.

    Suffixes that agree so far stand next to each other in any order.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate((symbols.astype(np.int64), np.zeros(6, np.int64)))

    # Sort the triples at the sampled positions (those that 3 does not divide) and name them.
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 2, 3)
    sampled = np.concatenate((ones, twos))
    names, distinct = _names(s[sampled], s[sampled + 1], s[sampled + 2])

    # Recurse on the names until they tell all sampled suffixes apart or reach far enough.
    rank = np.zeros(n + 6, np.int64)
    if depth <= 3 or distinct == len(names):
        rank[sampled[np.argsort(names, kind="stable")]] = np.arange(1, len(names) + 1)
    else:
        rank[sampled[suffix_order(names, -(-depth // 3) + 1)]] = np.arange(1, len(names) + 1)

    # Merge the remaining suffixes: a symbol or two, then the rank of the sampled suffix that follows.
    rest, width, base = np.arange(0, n, 3), len(sampled) + 1, int(s.max()) + 1
    after_one = s[:-2] * width + rank[1:-1]
    after_two = (s[:-2] * base + s[1:-1]) * width + rank[2:]
    rest = rest[np.argsort(after_one[rest], kind="stable")]
    place = np.zeros(n + 6, np.int64)
    place[rest] = np.arange(len(rest)) + _below(np.sort(after_one[ones]), after_one[rest]) + _below(np.sort(after_two[twos]), after_two[rest])
    place[ones] = rank[ones] - 1 + _below(after_one[rest], after_one[ones])
    place[twos] = rank[twos] - 1 + _below(np.sort(after_two[rest]), after_two[twos])
    return np.argsort(place[:n], kind="stable")


def repeated_starts(octets: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """For each position of `octets`, whether the string of `length` bytes from there also starts
    elsewhere. The buffer holds texts that end before each of `ends`; strings never cross an end."""
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(octets))
    repeated = np.zeros(len(octets), bool)
    if len(octets) < length:
        return repeated
    order = suffix_order(octets.astype(np.int64) + 1, length)
    order = order[room[order] >= length]
    # Compare the prefixes of neighbours, eight bytes at a time.
    padded = np.concatenate((octets, np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(octets)].copy().view(np.uint64).ravel()
    at = np.arange(len(order) - 1)
    for step in [*range(0, length - 7, 8), length - 8]:
        at = at[eight[order[at] + step] == eight[order[at + 1] + step]]
    repeated[order[at]] = True
    repeated[order[at + 1]] = True
    return repeated
