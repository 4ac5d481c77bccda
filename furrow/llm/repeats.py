"""Removing long strings that occur more than once in a corpus, with suffix arrays.

A string of `length` bytes repeats when it also starts elsewhere. One suffix array over all texts
would have to hold every byte, so the corpus is first cut along content: every such string is
assigned to the `ANCHOR`-byte piece in it with the smallest hash. Equal strings have equal anchors, so
they meet in the shard of that anchor, and an anchor that occurs once settles all its strings. The
neighbourhoods of the other anchors go, once each, into shards whose suffix arrays are built by the
difference-cover algorithm; strings that agree in `length` bytes are neighbours there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from furrow.llm.storage import materialize
from furrow.llm.suffixes import repeated_starts

LENGTH = 200
ANCHOR = 64
# Bytes hashed at once; longer texts are taken in overlapping parts.
PART_BYTES = 1 << 20
# Bytes of one suffix array, and of the neighbourhoods of one anchor that go into it together.
ARRAY_BYTES = 1 << 20
_POSITION = np.uint64((1 << 24) - 1)
_RANDOM = np.random.default_rng(20)
_OCTETS = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xD6E8FEB86659FD93)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _OTHER
    h = (h ^ (h >> np.uint64(29))) * _FACTOR
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))))


_UP = _powers(_FACTOR, PART_BYTES + LENGTH)
_DOWN = _powers(np.uint64(pow(int(_FACTOR), -1, 1 << 64)), PART_BYTES + LENGTH)


def anchors(octets: np.ndarray, ends: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor, in texts that end before `ends`.

    Returns first start, last start, the anchor's hash and the hash of all bytes that the run's
    strings cover.
    """
    n, width = len(octets), length - anchor + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none
    with np.errstate(over="ignore"):
        prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_OCTETS[octets] * _UP[:n])))
        hashed = _mixed((prefix[anchor:] - prefix[:-anchor]) * _DOWN[: n - anchor + 1])
        lowest = (hashed & ~_POSITION) | np.arange(len(hashed), dtype=np.uint64)
        reach = 1
        while reach * 2 <= width:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if reach < width:
            lowest = np.minimum(lowest[: len(lowest) - (width - reach)], lowest[width - reach :])
        begins = np.concatenate(([0], ends[:-1]))
        full = ends - begins >= length
        begins, stops = begins[full], ends[full] - length + 1
        if not len(begins):
            return none, none, none, none
        inside = np.zeros(n + 1, np.int8)
        inside[begins] += 1
        np.subtract.at(inside, stops, 1)
        starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        at = (lowest[starts] & _POSITION).astype(np.int64)
        new = np.concatenate(([True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
        first = starts[new]
        last = starts[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(starts) - 1]))]
        covered = _mixed((prefix[last + length] - prefix[first]) * _DOWN[first])
    return first, last, hashed[at[new]].view(np.int64), covered.view(np.int64)


def _parts(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Groups of texts (number, offset, bytes) of about PART_BYTES; long texts in several parts that
    share `length` - 1 bytes."""
    step = PART_BYTES - length
    group: tuple[list, list, list] = ([], [], [])
    size = 0
    for no, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), step):
            part = text[offset : offset + step + length - 1]
            if size + len(part) > PART_BYTES and size:
                yield group
                group, size = ([], [], []), 0
            for x, y in zip(group, (no, offset, part), strict=True):
                x.append(y)
            size += len(part)
    if size:
        yield group


def _anchor_rows(length: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, hashes = batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy()
            for numbers, offsets, parts in _parts(batch["text"].tolist(), length):
                ends = np.cumsum([len(p) for p in parts])
                first, last, anchor, covered = anchors(np.frombuffer(b"".join(parts), np.uint8), ends, length)
                of = np.searchsorted(ends, first, side="right")
                shift = np.array(offsets)[of] - (ends[of] - np.array([len(p) for p in parts])[of])
                no = np.array(numbers)[of]
                yield pd.DataFrame({"doc_id": ids[no], "text_hash": hashes[no], "first": first + shift, "last": last + shift, "anchor": anchor, "covered": covered})

    return rows


def _array_rows(length: int):
    """Suffix arrays over rows sorted by anchor. Each holds whole anchors' neighbourhoods."""

    def build(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        texts = rows["octets"].tolist()
        ends = np.cumsum([len(t) for t in texts])
        found = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), ends, length)
        starts = [np.flatnonzero(found[e - len(t) : e]) for t, e in zip(texts, ends, strict=True)]
        some = np.array([len(s) > 0 for s in starts])
        return pd.DataFrame({"anchor": rows["anchor"][some], "covered": rows["covered"][some], "starts": [s.tolist() for s in starts if len(s)]})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for anchor, part in batch.groupby("anchor", sort=False):
                if size > ARRAY_BYTES and anchor != last:
                    yield build(held)
                    held, size = [], 0
                held.append(part)
                size += int(part["octets"].map(len).sum())
                last = anchor
        if held:
            yield build(held)

    return rows


def repeated_spans(texts: DataFrame, length: int = LENGTH, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """`doc_id`, `text_hash` and `spans` of the repeated strings, for texts that have any: first
    byte and the byte after the last, span after span. Spans may overlap. `texts` has `doc_id`,
    `text_hash` and `octets`."""
    found = materialize(
        texts.where(F.octet_length("octets") >= length).select("doc_id", "text_hash", F.col("octets").alias("text")).mapInPandas(
            _anchor_rows(length), "doc_id long, text_hash long, first int, last int, anchor long, covered long"
        ),
        "anchors",
    )
    repeated = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("covered") != F.max("covered")).alias("differs"))
    near = materialize(found.join(repeated.where("n > 1").select("anchor", "differs"), "anchor"), "repeated-anchors")

    # One row per distinct neighbourhood; where it was seen first supplies its bytes.
    seen = near.groupBy("anchor", "covered").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "last")).alias("at"), F.first("differs").alias("differs")
    )
    seen = materialize(seen, "neighbourhoods")
    sizes = seen.where("differs").groupBy("anchor").agg(F.sum(F.col("at.last") - F.col("at.first") + length).alias("bytes"))
    # A common passage can stand in very many surroundings. Those beyond the size of one array are
    # told apart string by string, which needs no task to hold them all.
    wanted = seen.where("differs").join(sizes, "anchor").select("anchor", "covered", "at.*", (F.col("bytes") > array_bytes).alias("many"))
    wanted = wanted.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    by_text = wanted.groupBy("_id", "_hash").agg(F.collect_list(F.struct("anchor", "covered", "first", "last", "many")).alias("w"))
    cut = (
        texts.join(by_text, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .select("octets", F.explode("w").alias("w"))
        .select("w.*", F.expr(f"substring(octets, w.first + 1, w.last - w.first + {length})").alias("octets"))
    )
    cut = materialize(cut.select("anchor", "covered", "many", "octets"), "neighbourhood-bytes")
    arrays = cut.where("not many").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(_array_rows(length), "anchor long, covered long, starts array<int>")
    strings = cut.where("many").select("anchor", "covered", F.posexplode(F.expr(f"transform(sequence(1, octet_length(octets) - {length - 1}), i -> md5(substring(octets, i, {length})))")).alias("start", "digest"))
    twice = strings.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    singly = strings.join(twice, "digest").groupBy("anchor", "covered").agg(F.collect_list("start").alias("starts"))
    starts = materialize(arrays.unionByName(singly), "repeated-starts")

    span = lambda s: F.array(F.col("first") + s, F.col("first") + s + length)
    copies = seen.where("n > 1").select("anchor", "covered", F.lit(True).alias("copied"))
    settled = starts.join(copies, ["anchor", "covered"], "full")
    spans = near.join(settled, ["anchor", "covered"]).select(
        "doc_id", "text_hash",
        F.when(F.col("copied"), F.array(F.array(F.col("first"), F.col("last") + length))).otherwise(F.transform("starts", span)).alias("s"),
    )
    return spans.groupBy("doc_id", "text_hash").agg(F.flatten(F.flatten(F.collect_list("s"))).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The same bytes as `spans`, as runs that neither overlap nor touch."""
    runs: list[list[int]] = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    return runs


@pandas_udf(StructType().add("first", ArrayType(IntegerType())).add("after", ArrayType(IntegerType())).add("kept", BinaryType()))
def _cut(octets: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(octets, spans, strict=True):
        runs = merged(np.reshape(found, (-1, 2)).tolist()) if found is not None else []
        edges = [0, *(x for run in runs for x in run), len(text)]
        rows.append(([a for a, _ in runs], [b for _, b in runs], b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
    return pd.DataFrame(rows, columns=["first", "after", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str, text: str, length: int = LENGTH, result: str = "repeats") -> DataFrame:
    """All rows of `docs` with a column named `result`: `kept` (the bytes of the UTF-8 text that stay,
    joined), `first` and `after` (where each removed run starts and what follows it, in order).

    A byte is removed when a string of `length` bytes that covers it also starts anywhere else in the
    corpus, in the same text too; strings never cross texts and are judged on the input. All copies
    go, the first one included. A NULL text is empty; texts shorter than `length` stay whole. Repeated
    rows are texts of their own, and so remove each other. An empty table gives an empty result. Other
    columns stay as they are, but for one named `result`, which is replaced.
    """
    octets = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), octets.alias("octets"))
    spans = repeated_spans(plain, length).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    here = docs[doc_id].cast("long").eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text]) == spans["_hash"])
    octets = F.encode(F.coalesce(docs[text], F.lit("")), "UTF-8")
    others = [docs[c] for c in docs.columns if c.lower() != result.lower()]
    return docs.join(spans, here, "left").select(*others, _cut(octets, spans["_spans"]).alias(result))
