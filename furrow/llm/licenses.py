"""License notices in texts, found with a positional index of rare license words.

Each template notice is indexed by its words that are rarest in the corpus, as many as it takes that
no text can lack them all and still hold enough of the notice. A text that holds such a word suggests
where the whole notice would start, and the notice counts when enough of its words stand where they
should and its key phrase is there.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# How far the words of a template may shift, and the share that must fit.
SHIFT, MIN_SHARE = 2, 0.6

# Phrases that are labels by themselves, wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Template(NamedTuple):
    label: str
    notice: str
    key_phrase: str


# Usual short notices of common licenses.
TEMPLATES = (
    Template("mit", "released under the MIT License", "mit license"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted"),
    Template("apache", "licensed under the Apache License, Version 2.0", "apache license"),
    Template("gpl", "this work is licensed under the GNU General Public License, version 3", "general public license"),
    Template("lgpl", "licensed under the GNU Lesser General Public License", "lesser general public license"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source"),
    Template("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def places(words: list[str], phrase: list[str], seen: set[str]) -> list[int]:
    """Where the words of `phrase` stand together; `seen` is the set of `words`."""
    if not seen.issuperset(phrase):
        return []
    n, first = len(phrase), phrase[0]
    return [i for i, w in enumerate(words) if w == first and words[i : i + n] == phrase]


class NoticeIndex:
    """Template notices by their rarest words, given how many texts hold each word."""

    def __init__(self, texts_with: Mapping[str, int], n_texts: int, templates: tuple[Template, ...] = TEMPLATES):
        self.weight = {}
        self.notices = [(t.label, words_of(t.notice), words_of(t.key_phrase)) for t in templates]
        self.postings: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for _, notice, _ in self.notices:
            for w in notice:
                df = texts_with.get(w, 0)
                self.weight[w] = math.log(1 + (n_texts - df + 0.5) / (df + 0.5))
        for no, (_, notice, _) in enumerate(self.notices):
            # A text without any of these words has less than MIN_SHARE of the notice.
            spare = (1 - MIN_SHARE) * sum(self.weight[w] for w in notice) + 1e-9
            for w in sorted(set(notice), key=lambda w: (-self.weight[w], w)):
                if spare < 0:
                    break
                spare -= self.weight[w] * notice.count(w)
                self.postings[w] += [(no, at) for at, own in enumerate(notice) if own == w]

    def scan(self, words: list[str], seen: set[str]) -> tuple[set[str], float]:
        """Labels of the notices in `words`, and the largest share of a notice that was found."""
        hits = seen & self.postings.keys()
        if not hits:
            return set(), 0.0
        open_ = {no for no, (_, _, key) in enumerate(self.notices) if seen.issuperset(key)}
        if not open_:
            return set(), 0.0
        found = {(no, i - at) for i, w in enumerate(words) if w in hits for no, at in self.postings[w] if no in open_}
        labels, best = set(), 0.0
        # The word itself may have shifted.
        for no, start in {(no, start + by) for no, start in found for by in range(-SHIFT, SHIFT + 1)}:
            label, notice, key = self.notices[no]
            near = words[max(0, start - SHIFT) : max(0, start + len(notice) + SHIFT)]
            if not places(near, key, set(near)):
                continue
            fits = sum(self.weight[w] for at, w in enumerate(notice) if w in words[max(0, start + at - SHIFT) : max(0, start + at + SHIFT + 1)])
            share = min(1.0, fits / sum(self.weight[w] for w in notice))
            if share >= MIN_SHARE:
                labels.add(label)
                best = max(best, share)
        return labels, best


def texts_with_words(texts: DataFrame, text: str, templates: tuple[Template, ...]) -> tuple[dict[str, int], int]:
    """In how many of all texts each template word occurs (a bounded list), and the number of texts."""
    wanted = {w for t in templates for w in words_of(t.notice)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for rows in batches:
            for t in rows["text"]:
                total.update(wanted.intersection(words_of(t)))
            total[""] += len(rows)
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"]: r["n"] for r in found}
    return counts, counts.pop("", 0)


SCANNED = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_column(index: NoticeIndex, text: Column, phrases: Mapping[str, str] = PHRASES) -> Column:
    base = [(label, words_of(p)) for p, label in phrases.items()]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        seen = set(words)
        found = [(i, label) for label, p in base for i in places(words, p, seen)]
        labels, score = index.scan(words, seen)
        own, starts = {f[1] for f in found}, [f[0] for f in found]
        return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted(own)), ",".join(sorted(own | labels)), score)

    @pandas_udf(SCANNED)
    def of(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in SCANNED.split(", ")])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return of(text)


def scan_licenses(texts: DataFrame, text_id: str, text: str, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per row of `texts`: its id and what its text says about licenses.

    `n_words`; `n_base`, `first_word` and `last_word`: number, smallest and largest start of the
    places where a phrase of `PHRASES` stands (words count from 0; NULL where there is none);
    `base_labels`, and `labels` with those of whole notices too (distinct, sorted, joined by commas);
    `score`: the largest share of a notice found, by the weight of its words (0: none).

    A NULL text counts as empty and gives zeros and empty labels. Repeated rows and NULL ids are
    kept. Other columns are not read; an empty table gives an empty result.
    """
    index = NoticeIndex(*texts_with_words(texts, text, templates), templates)
    return texts.select(F.col(text_id), scan_column(index, F.col(text)).alias("found")).select(text_id, "found.*")
