"""Runs: stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which words `period` apart are equal, which holds at least
`MIN_REPEATS` periods and cannot be made longer on either side. Lists printed twice, menus and
generated filler show up as runs.

Every word of a run occurs in it `MIN_REPEATS` times or more. So each text is first cut at words that
are rarer than that, again and again until nothing changes; what is left of ordinary prose is
next to nothing. The stretches left are read word by word into a suffix automaton.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MIN_REPEATS = 4
MIN_WORDS = 6
# Texts are searched together until they hold this many words.
GROUP_WORDS = 1 << 17

Run = tuple[int, int, int]  # start, length and period, in words
_RUN_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_RESULT_TYPE = T.StructType([T.StructField("runs", T.ArrayType(_RUN_TYPE)), T.StructField("collapsed", T.StringType())])


class _Occurrences:
    """A suffix automaton whose states know where their strings last ended.

    The suffix links form a tree, kept as link-cut paths: all states of a path last ended at the same
    place, which is stored once, at the root of the path's splay tree. Appending a word makes
    the states of all suffixes end here; the paths crossed on the way are the earlier ends.
    """

    def __init__(self, size: int):
        n = 2 * size + 2
        self.next: list[dict[int, int]] = [{} for _ in range(2)]
        self.link, self.longest = [0] * n, [0] * n  # state 1 is the start, 0 is none
        self.up, self.left, self.right, self.end = [0] * n, [0] * n, [0] * n, [-1] * n
        self.last = 1

    def _splay(self, x: int) -> None:
        up, left, right, end = self.up, self.left, self.right, self.end
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            for y in ((p if (left[g] == p) == (left[p] == x) else x), x) if inner else (x,):
                q = up[y]
                o = up[q]
                if left[q] == y:
                    b = left[q] = right[y]
                    right[y] = q
                else:
                    b = right[q] = left[y]
                    left[y] = q
                if b:
                    up[b] = q
                up[q], up[y] = y, o
                if o and left[o] == q:
                    left[o] = y
                elif o and right[o] == q:
                    right[o] = y
                else:
                    end[y] = end[q]

    def _split(self, state: int, length: int) -> int:
        """A new state for the suffixes of `state` up to `length` words, next above it on its path."""
        new = len(self.next)
        self.next.append(self.next[state].copy())
        self.link[new], self.longest[new], self.link[state] = self.link[state], length, new
        self._splay(state)
        above = self.left[state]
        self.left[new], self.left[state], self.up[new] = above, new, state
        if above:
            self.up[above] = new
        return new

    def append(self, word: int, at: int) -> Iterator[tuple[int, int]]:
        """Add the word at place `at`. Gives each place where a suffix of the text ended last before
        now, and the length of the longest suffix that did."""
        follow, link, longest = self.next, self.link, self.longest
        p, new = self.last, len(follow)
        follow.append({})
        longest[new] = longest[p] + 1
        while p and word not in follow[p]:
            follow[p][word] = new
            p = link[p]
        if not p:
            parent = 1
        else:
            parent = follow[p][word]
            if longest[parent] != longest[p] + 1:
                old, parent = parent, self._split(parent, longest[p] + 1)
                while p and follow[p].get(word) == old:
                    follow[p][word] = parent
                    p = link[p]
        link[new] = self.up[new] = parent
        self.last = new
        up, right, end = self.up, self.right, self.end
        below, x = new, parent
        while x:
            self._splay(x)
            if end[x] >= 0 and longest[x]:
                yield end[x], longest[x]
            cut = right[x]
            if cut:
                end[cut] = end[x]
            right[x] = below
            below, x = x, up[x]
        end[below] = at


def runs_of(words: list[int], min_repeats: int = MIN_REPEATS) -> list[Run]:
    """Every run of `words`, by start and period.

    When the longest suffix that ended `period` words ago is at least as long as the period, the text
    ends in a square. The square's start stays the same while the run goes on.
    """
    seen, last = _Occurrences(len(words)), {}
    for at, word in enumerate(words):
        for end, length in seen.append(word, at):
            period = at - end
            if length >= (min_repeats - 1) * period:
                last[end - length + 1, period] = at
    return sorted((start, at + 1 - start, period) for (start, period), at in last.items())


def stretches(words: np.ndarray, text: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[np.ndarray]:
    """The places of consecutive words of one text in which every word occurs `min_repeats` times."""
    places, part = np.arange(len(words)), text
    while len(places):
        _, which, n = np.unique(part * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        keep = n[which] >= min_repeats
        kept, of = places[keep], part[keep]
        cut = np.flatnonzero((np.diff(kept) > 1) | (np.diff(of) > 0)) + 1
        sizes = np.diff(np.concatenate([[0], cut, [len(kept)]]))
        long = np.repeat(sizes >= min_words, sizes)
        part, kept = np.repeat(np.arange(len(sizes)), sizes)[long], kept[long]
        if len(kept) == len(places):
            return np.split(places, cut)
        places = kept
    return []


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in texts for w in t], np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    of, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    found: list[list[Run]] = [[] for _ in texts]
    for places in stretches(words, of) if len(words) else []:
        text = of[places[0]]
        offset = int(places[0] - first[text])
        found[text] += [(start + offset, n, period) for start, n, period in runs_of(words[places].tolist()) if n >= MIN_WORDS]
    return found


def without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, with only the first period of each run, joined by blanks."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join(w for w, n in zip(words, np.cumsum(dropped).tolist(), strict=False) if not n)


def _groups(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode().split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    yield group


@pandas_udf(_RESULT_TYPE)
def _word_runs(texts: pd.Series) -> pd.DataFrame:
    runs, collapsed = [], []
    for group in _groups(texts):
        for words, found in zip(group, find_runs(group), strict=True):
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(without_repeats(words, found).decode())
    return pd.DataFrame({"runs": pd.Series(runs, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})


def word_runs(text: Column) -> Column:
    """A struct of all `runs` of a text (start, length and period in words, from 0; by start, then
    period) and of `collapsed`, the text with one period of each run and single blanks.

    Words are what stands between ASCII white space. NULL and empty texts have no runs and collapse to
    empty text. Each text is looked at alone, so equal rows have equal results.
    """
    return _word_runs(F.coalesce(text, F.lit("")))
