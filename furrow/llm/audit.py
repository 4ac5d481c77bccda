"""How the filters of a corpus interact: what each removes, alone and after the others.

Which documents a filter removes depends on the filters before it, so its count in one fixed order
says little about its worth. What survives depends only on which filters were applied, though, not
on their order. One pass over the documents counts them by the set of filters they fail; then all sets
of filters are walked through, and every step of every order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives each set of filters. `cells[..., m, k]` holds sum k over the documents that fail
    exactly the filters whose bits are set in m; the result has the same shape, with sets for m.

    The sets are visited in Gray-code order, so each differs from the one before by one filter.
    A cell is out while at least one of the filters it fails is active.
    """
    n = cells.shape[-2]
    masks, active = np.arange(n), np.zeros(n, np.int64)
    states, now, current = np.empty_like(cells), cells.sum(axis=-2), 0
    states[..., 0, :] = now
    for i in range(1, n):
        following = i ^ (i >> 1)
        fails = masks & (following ^ current) > 0
        if following > current:
            now = now - cells[..., fails & (active == 0), :].sum(axis=-2)
            active += fails
        else:
            active -= fails
            now = now + cells[..., fails & (active == 0), :].sum(axis=-2)
        states[..., following, :], current = now, following
    return states


def without_earlier_copy(rows: DataFrame, doc_id: str, digest: str) -> DataFrame:
    """`rows` with a boolean `is_first`: whether no row with a smaller `doc_id` has the same `digest`.

    A row without an id comes neither before nor after any other, and is first. Each digest's
    smallest id is joined back by digest and id, so a text with very many copies stays spread out.
    """
    first = rows.where(F.col(doc_id).isNotNull()).groupBy(F.col(digest).alias("_digest")).agg(F.min(doc_id).alias("_first"))
    found = rows.join(first, (F.col(digest) == F.col("_digest")) & (F.col(doc_id) == F.col("_first")), "left")
    return found.withColumn("is_first", F.col("_first").isNotNull() | F.col(doc_id).isNull()).drop("_digest", "_first")


def _steps(filters: Sequence[str]) -> pd.DataFrame:
    """Each step of each order: the order, the step, its filter, and the sets before and of it."""
    return pd.DataFrame([
        ("".join(filters[i] for i in order), step + 1, which, sum(1 << i for i in order[:step]), 1 << which)
        for order in permutations(range(len(filters))) for step, which in enumerate(order)
    ], columns=["filter_order", "step", "filter", "before", "own"])


def filter_steps(rows: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter removes from every part, at each step of each order of the filters.

    `filters` names boolean columns that are true where a document fails (NULL: it passes); `marks`
    names boolean columns whose removed documents are counted apart. An order is named by the names
    of its filters; n filters give n! orders of n steps, so they should be few. `part` may be NULL,
    which is a part of its own. An empty table gives no rows. The columns are part, filter_order,
    step, kept, removed, redundant (failing, but removed earlier), unique_fails (failing no other
    filter), `<mark>_lost` and shapley (the filter's removed, summed over all orders).
    """
    mask = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    sums = ["_all", *(f"_{i}" for i in range(len(marks)))]
    counts = [F.count(F.lit(1)), *(F.count_if(m) for m in marks)]
    cells = rows.select(F.col(part).alias("part"), mask.alias("mask"), *marks).groupBy("part", "mask")
    # A part has at most one row per set of filters.
    parts = cells.agg(*(c.alias(n) for c, n in zip(counts, sums, strict=True))).groupBy("part").agg(
        *(F.collect_list(n).alias(n) for n in ("mask", *sums))
    )
    steps, everything = _steps(filters), (1 << len(filters)) - 1
    before, own, which = steps["before"].to_numpy(), steps["own"].to_numpy(), steps["filter"].to_numpy()
    lost = [f"{m}_lost" for m in marks]
    numbers = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                table = np.zeros((1 << len(filters), len(sums)), np.int64)
                table[row["mask"]] = np.stack([row[n] for n in sums], axis=-1)
                left = survivors(table)
                removed = left[before] - left[before + own]
                out = steps[["filter_order", "step"]].assign(part=row["part"], kept=left[before + own, 0], removed=removed[:, 0])
                out["redundant"] = left[0, 0] - left[own, 0] - removed[:, 0]
                out["unique_fails"] = left[everything - own, 0] - left[everything, 0]
                out[lost] = removed[:, 1:]
                out["shapley"] = np.bincount(which, removed[:, 0]).astype(np.int64)[which]
                yield out[["part", "filter_order", "step", *numbers]]

    kind = rows.schema[part].dataType.simpleString()
    return parts.mapInPandas(walk, f"part {kind}, filter_order string, step int, " + ", ".join(f"{n} long" for n in numbers))
