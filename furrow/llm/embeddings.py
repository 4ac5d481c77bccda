"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it when it points closely enough that way. Vectors with a
high cosine pass common filters, others hardly ever do. The directions form a product code: each is a
pair of codewords, one per half of the (rotated) space, so a vector finds all filters it passes from
two short score lists instead of millions of directions. Vectors that meet in a filter are compared
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from furrow.llm.components import connected_components
from furrow.llm.storage import materialize

MIN_COSINE = 0.9
CODES = 4  # with a rotation and codewords of their own
CODEWORDS = 4096  # per half; the number of filters of a code is its square
FILTERS_PASSED = 12  # of a code by a random vector, on average
LEAST_PASSED = 8  # of a code by any vector: its closest ones, where fewer pass
# Vectors of one filter are compared in blocks of this many, each pair of blocks by its own task.
BLOCK = 2048


@lru_cache(maxsize=4 * CODES)
def _code(dim: int, no: int, codewords: int, passed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Rotation, codewords of both halves and the score from which a filter is passed."""
    rng = np.random.default_rng((dim, no))
    turn = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
    halves = []
    for width in (dim - dim // 2, dim // 2):
        words = rng.standard_normal((codewords, max(width, 1)))
        halves.append(words / np.linalg.norm(words, axis=1, keepdims=True))
    # The threshold at which random directions pass `passed` filters on average.
    trial = rng.standard_normal((128, dim))
    trial = trial / np.linalg.norm(trial, axis=1, keepdims=True) @ turn
    a, b = _half_scores(trial, halves)
    a, b = (np.sort(x, axis=1)[:, ::-1][:, :256] for x in (a, b))
    best = [np.sort((x[:, None] + y[None, :]).ravel())[::-1][: passed * 8] for x, y in zip(a, b, strict=True)]
    pooled = np.sort(np.concatenate(best))[::-1]
    return turn, halves[0], halves[1], float(pooled[min(len(pooled) - 1, passed * len(trial))])


def _half_scores(turned: np.ndarray, halves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Products of both halves of each row with their codewords."""
    cut = turned.shape[1] - turned.shape[1] // 2
    right = turned[:, cut:] if turned.shape[1] > 1 else np.zeros((len(turned), 1))
    return turned[:, :cut] @ halves[0].T, right @ halves[1].T


def passed_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """Sorted numbers of the filters that each row passes."""
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out: list[list[np.ndarray]] = [[] for _ in vectors]
    for no in range(CODES):
        turn, first, second, least = _code(vectors.shape[1], no, CODEWORDS, FILTERS_PASSED)
        for found, x, y in zip(out, *_half_scores(vectors @ turn, [first, second]), strict=True):
            # The best LEAST_PASSED sums use no codeword beyond the best LEAST_PASSED of a half.
            top = [np.partition(z, -LEAST_PASSED)[-LEAST_PASSED:] for z in (x, y)]
            limit = min(least, np.partition(np.add.outer(*top).ravel(), -LEAST_PASSED)[-LEAST_PASSED])
            i, j = np.flatnonzero(x >= limit - y.max()), np.flatnonzero(y >= limit - x.max())
            p, q = np.nonzero(x[i][:, None] + y[j][None, :] >= limit)
            found.append((no * CODEWORDS + i[p]) * CODEWORDS + j[q])
    return [np.sort(np.concatenate(found)) for found in out]


@pandas_udf(ArrayType(LongType()))
def _filters(vectors: pd.Series) -> pd.Series:
    out = np.empty(len(vectors), object)
    dims = np.array([len(v) for v in vectors])
    for dim in np.unique(dims):
        at = np.flatnonzero(dims == dim)
        for part in np.array_split(at, -(-len(at) // 1024)):
            found = passed_filters(np.array([vectors.iloc[i] for i in part], np.float64))
            for i, f in zip(part, found, strict=True):
                # Vectors of different lengths never share a filter.
                out[i] = f * 65_536 + dim
    return pd.Series(out)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, root) that connect what the symmetric matrix connects."""
    left, pairs = linked.any(axis=1), []
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        front = np.array([root])
        while len(front):
            reached = linked[front].any(axis=0) & left
            left &= ~reached
            front = np.flatnonzero(reached)
            pairs += [(int(i), root) for i in front]
    return pairs


def compare_block(rows: pd.DataFrame, filter_no: int, min_cosine: float) -> pd.DataFrame:
    """Links among the vectors that meet in one filter (`side` 0 with 1, or all with each other).

    Two vectors can meet in several filters. Their link counts in the first one they share; for the
    components it may appear in each.
    """
    v = np.array(rows["vector"].tolist(), np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= min_cosine
    np.fill_diagonal(linked, False)
    side = rows["side"].to_numpy()
    if side.any():
        linked &= side[:, None] != side[None, :]
    near = np.flatnonzero(linked.any(axis=1))
    if not len(near):
        return pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")
    linked, ids, copies = linked[np.ix_(near, near)], rows["id"].to_numpy()[near], rows["copies"].to_numpy()[near]
    earlier = [np.asarray(f)[np.asarray(f) < filter_no] for f in rows["filters"].iloc[near]]
    numbers, where = np.unique(np.concatenate(earlier), return_inverse=True)
    passed = np.zeros((len(near), len(numbers)), np.float32)
    passed[np.repeat(np.arange(len(near)), [len(f) for f in earlier]), where] = 1
    counted = linked & (passed @ passed.T == 0)
    roots = _forest(linked)
    nodes = np.concatenate((ids, ids[[i for i, _ in roots]]))
    return pd.DataFrame({"node": nodes, "root": np.concatenate((ids, ids[[r for _, r in roots]])), "links": np.concatenate((counted @ copies, np.zeros(len(roots), np.int64)))})


def _compare(min_cosine: float):
    """Over rows sorted by filter and pair of blocks."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []
        for rows in batches:
            for own, part in rows.groupby(["filter", "i", "j"], sort=False):
                if own != key:
                    if held and sum(map(len, held)) > 1:
                        yield compare_block(pd.concat(held, ignore_index=True), key[0], min_cosine)
                    key, held = own, []
                held.append(part)
        if held and sum(map(len, held)) > 1:
            yield compare_block(pd.concat(held, ignore_index=True), key[0], min_cosine)

    return compare


def near_vectors(vectors: DataFrame, vec_id: str, embedding: str, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vectors`.

    Vectors link when their cosine, in double precision, is at least `min_cosine`. `n_links` counts
    the other rows linked directly; `component_id` is the smallest id reachable by links; `kept` says
    that it is the row's own. Filters find nearly all pairs (about one in two hundred is missed at
    the threshold, hardly any above it) and never report a wrong one.

    Vectors that are NULL, zero, or hold NULL or non-finite components, or differ in length, link
    with nothing. Equal vectors are compared once and count as often as they occur. Rows with a NULL
    id are returned unlinked. Other columns are not read; an empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(fine & F.col("vec_id").isNotNull(), F.lit(False))
    distinct = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    coded = materialize(distinct.withColumn("filters", _filters("vector")), "vector-filters")

    entries = coded.select("id", F.explode("filters").alias("filter"))
    sizes = entries.groupBy("filter").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = entries.join(sizes, "filter").withColumn("blocks", F.ceil(F.col("n") / block))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("id", "filter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    together = placed.join(coded, "id").repartition("filter", "i", "j").sortWithinPartitions("filter", "i", "j")
    found = materialize(together.mapInPandas(_compare(min_cosine), "node long, root long, links long"), "vector-links")

    joined = connected_components(found, "node", "root").withColumnRenamed("node", "id")
    counted = found.groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links"))
    of_vector = coded.select("id", "copies", "vector").join(counted, "id", "left").join(joined, "id", "left")
    of_vector = of_vector.select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(of_vector, usable & (F.col("vector") == F.col("same")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
