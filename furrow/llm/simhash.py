"""Near-duplicates by SimHash: fingerprints within a few bits of each other.

Candidate pairs come from covering locality-sensitive hashing. Every bit position of the 64-bit
fingerprint gets a non-zero vector of `radius + 1` bits; for each non-zero vector v of that length
one table keeps the positions whose vector has an odd number of common ones with v. For any set of
at most `radius` positions some v has an even number with all of them, so two fingerprints that
differ only there agree in that table: no pair within the radius is missed, with
2^(radius+1) - 1 tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from furrow.llm.components import connected_components
from furrow.llm.storage import materialize

BITS = 64
SEED = 42
# Distinct fingerprints of one table entry that are compared with each other directly.
DIRECT_LIMIT = 8192
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_AT_ONCE = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of one text; zero when it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(joined)]))
    n = max(1, len(words) - shingle + 1)
    lo, hi = starts[:n].tolist(), ends[len(ends) - n :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, n, _AT_ONCE):
        h = [digest(joined[a:b], SEED) for a, b in zip(lo[at : at + _AT_ONCE], hi[at : at + _AT_ONCE], strict=True)]
        octets = np.array(h, np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int) -> Column:
    """SimHash of `text` over its lower-cased word shingles, as a signed 64-bit integer."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks (signed) of which one at least spares any `radius` positions."""
    codes = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, codes + 1):
        m = sum(1 << i for i in range(BITS) if ((i % codes + 1) & v).bit_count() % 2)
        masks.append(m - (1 << BITS) if m >> (BITS - 1) else m)
    return masks


def _forest(members: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, root) that connect exactly what chains within `radius` connect."""
    left, nodes, roots = members, [], []
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(front), 256):
                far = np.bitwise_count((front[at : at + 256, None] ^ left[None, :]).view(np.uint64))
                near |= (far <= radius).any(axis=0)
            front, left = left[near], left[~near]
            nodes.append(front)
            roots.append(np.full(len(front), root))
    if not nodes:
        return members[:0], members[:0]
    return np.concatenate(nodes), np.concatenate(roots)


def _link_groups(radius: int, limit: int):
    """Over rows sorted by (entry, key): links within each group.

    `spared` is zero for links. Members of a group above `limit` pass through, with the bit
    positions in which the group can differ, for `_through_midpoints`.
    """

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, over = None, [], False

        def close(parts: list[np.ndarray]) -> pd.DataFrame:
            a, b = _forest(np.concatenate(parts), radius)
            return pd.DataFrame({"a": a, "b": b, "spared": np.zeros(len(a), np.int64)})

        def passed(members: np.ndarray, mask: int) -> pd.DataFrame:
            return pd.DataFrame({"a": members, "b": members, "spared": np.full(len(members), ~mask)})

        for rows in batches:
            if not len(rows):
                continue
            masks, keys, prints = (rows[c].to_numpy() for c in ("mask", "key", "print"))
            cuts = np.flatnonzero((masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(rows)]))
            last = len(starts) - 1
            # Groups of one row that lie inside the batch have no links.
            for g in np.flatnonzero((ends - starts > 1) | (np.arange(last + 1) == 0) | (np.arange(last + 1) == last)):
                s, e = starts[g], ends[g]
                if key != (masks[s], keys[s]):
                    if held and not over:
                        yield close(held)
                    key, held, over = (masks[s], keys[s]), [], False
                held.append(prints[s:e])
                if over or sum(map(len, held)) > limit:
                    for part in held:
                        yield passed(part, masks[s])
                    held, over = [], True
        if held and not over:
            yield close(held)

    return links


def _through_midpoints(members: DataFrame, radius: int) -> DataFrame:
    """Links among large groups, in rows proportional to their size.

    Two fingerprints are within `radius` exactly when some value is within half of it (rounded up
    and down) of them. Each is listed under all values that near; those that meet are linked to
    the smallest one listed there.
    """
    half = radius // 2
    bits = F.filter(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.getbit("spared", i) == 1)
    flips = F.array(F.lit(0).cast("long"))
    one = F.transform(bits, lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    reach, near = F.array_union(flips, one), [flips]
    for _ in range(radius - half):
        near.append(F.array_distinct(F.flatten(F.transform(near[-1], lambda x: F.transform(reach, lambda y: x.bitwiseXOR(y))))))
    far_side = members.select("a", F.explode(near[radius - half]).alias("f")).select("a", F.col("a").bitwiseXOR(F.col("f")).alias("mid"))
    if radius % 2 == 0:
        met = far_side.groupBy("mid").agg(F.min("a").alias("b"))
        return far_side.join(met, "mid").where(F.col("a") != F.col("b")).select("a", "b")
    near_side = members.select("a", F.explode(near[half]).alias("f")).select("a", F.col("a").bitwiseXOR(F.col("f")).alias("mid"))
    met = near_side.groupBy("mid").agg(F.min("a").alias("b"))
    return far_side.join(met, "mid").where(F.col("a") != F.col("b")).select("a", "b")


def fingerprint_links(prints: DataFrame, radius: int, direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """Links (`a`, `b`) whose chains are those of all pairs of distinct values of the column
    `print` with at most `radius` differing bits."""
    entries = F.explode(F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)]))
    keyed = (
        prints.select("print").distinct().select("print", entries.alias("mask"))
        .select("mask", F.col("mask").bitwiseAND(F.col("print")).alias("key"), "print")
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
    )
    found = materialize(keyed.mapInPandas(_link_groups(radius, direct_limit), "a long, b long, spared long"), "simhash-links")
    direct = found.where("spared = 0").select("a", "b")
    large = found.where("spared <> 0").select("a", "spared").distinct()
    return direct if large.isEmpty() else direct.unionByName(_through_midpoints(large, radius))


def near_duplicates(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int, direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id` of every row of `docs`.

    Documents link when their fingerprints differ in at most `radius` bits; `component_id` is the
    smallest id reachable by links. Copies share a fingerprint and are compared once. A text that
    is NULL or has no words has fingerprint zero and links like any other. A repeated id keeps all
    its rows; a NULL id stays NULL and gets the smallest other id of its component, if any. Other
    columns of `docs` are not read. An empty table gives an empty result.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle).alias("print")), "simhash")
    groups = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    joined = connected_components(fingerprint_links(groups, radius, direct_limit), "a", "b")
    rooted = groups.join(joined, groups["print"] == joined["node"], "left").select("print", "first_id", F.coalesce("component", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = rooted.join(smallest, "root").select("print", "component_id")
    return printed.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
