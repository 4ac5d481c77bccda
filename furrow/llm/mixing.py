"""Mixing document sources to target weights.

The words of each source are packed, document after document, into blocks of fixed length. The mix
is a sequence of slots in output shards. Per shard a multinomial draw says how many slots each
source fills; a source's slots walk through its blocks in pseudorandom order, epoch after epoch,
and slots meet blocks in a join on the block's index.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from furrow.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 512
SHARD_BLOCKS = 1024
# The draw plan has a row per shard and source; more data makes shards larger beyond this count.
MAX_SHARDS = 4096
# Documents of a source are laid out in this many runs whose lengths are summed up first.
_RUNS = 1024
_ROUNDS = 24
_WORDS = regex.compile(WORD)


def word_count(text: Column) -> Column:
    """Number of words of `text`; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: list[str | None], pattern: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights from `pattern` in turn, for sources in code-point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(pattern[i % len(pattern)]) for i, s in enumerate(ordered)}


def source_targets(sizes: Mapping, weights: Mapping, total: float, max_epochs: float) -> dict:
    """Words to take from each source: `total` shared by weight, at most `max_epochs` times a
    source's size; what a source cannot give goes to the others, by weight again."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = min(float(total), max_epochs * sum(sizes.values()))
    while open_:
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if weight <= 0 or left * weights[s] / weight >= max_epochs * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_}
        for s in full:
            targets[s] = float(max_epochs * sizes[s])
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def pack(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """Every row's place in its source: `doc_id`, `source`, `size`, `start`, `text_hash`.

    `start` counts the source's words before the row. The layout follows a hash of the id. It comes
    from sums over runs of documents, so one large source is laid out by many tasks.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), F.xxhash64(F.col(text)).alias("text_hash")
    ).withColumn("run", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_RUNS)))
    sized = materialize(sized, "mix-sizes")
    runs = sized.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    before = F.sum("run_size").over(Window.partitionBy("source").orderBy("run")) - F.col("run_size")
    runs = runs.select(F.col("source").alias("run_source"), F.col("run").alias("run_no"), before.alias("run_start"))
    inside = Window.partitionBy("source", "run").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    placed = placed.join(runs, F.col("source").eqNullSafe(F.col("run_source")) & (F.col("run") == F.col("run_no")))
    return materialize(placed.select("doc_id", "source", "size", (F.col("start") + F.col("run_start")).alias("start"), "text_hash"), "mix-packed")


@dataclass(frozen=True)
class _Source:
    name: str | None
    blocks: int  # in one epoch
    slots: int  # in the whole mix
    last_words: int  # of the last slot


def _slots(name: str | None, size: int, target: float, block_words: int) -> _Source:
    words = round(target)
    blocks = -(-size // block_words)
    epochs, rest = divmod(words, size) if size else (0, 0)
    part = -(-rest // block_words)
    return _Source(name, blocks, epochs * blocks + part, rest - (part - 1) * block_words if part else block_words)


def draw_shards(slots: list[int], shard_slots: int, seed: int) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows).

    Each shard is a multinomial draw with the shares that are still to be given out, so the shards
    vary as independent draws do while the totals come out as asked.
    """
    rng, left, rows = np.random.default_rng(seed), np.array(slots, np.int64), []
    while left.sum():
        room, row = min(shard_slots, int(left.sum())), np.zeros_like(left)
        while room:
            open_ = left - row
            drawn = np.minimum(rng.multinomial(room, open_ / open_.sum()), open_)
            row += drawn
            room -= int(drawn.sum())
        rows.append(row)
        left = left - row
    return np.array(rows, np.int64).reshape(len(rows), len(slots))


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 .. n-1 applied to `index`.

    A swap-or-not shuffle: each round pairs every index with another one and swaps the pair or not
    by a hash both share. It needs no table and works for any n.
    """

    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(seed, r, n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, other), r, seed) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def mix(packed: DataFrame, targets: Mapping, sizes: Mapping, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix, one row per piece of a document in a slot.

    Columns: `shard`, `slot` (counted per source), `epoch`, `source`, `block`, `start` (the
    document's place in its source, which identifies its row), `doc_id`, `text_hash`, `first_word`
    and `n_words` of the piece in the document. A source gives its target to the word: the blocks of
    an epoch are used once each, its short last block at the end, and the last slot is cut.
    `sizes` and `targets` have one entry per source, the level at which a mix is specified.
    """
    spark = packed.sparkSession
    plan = [_slots(s, sizes[s], targets[s], block_words) for s in sorted(sizes, key=lambda s: (s is None, s or ""))]
    total = sum(p.slots for p in plan)
    drawn = draw_shards([p.slots for p in plan], max(SHARD_BLOCKS, -(-total // MAX_SHARDS)), seed)
    first = np.cumsum(drawn, axis=0) - drawn
    rows = [
        (shard, p.name, no, int(first[shard, no]), int(drawn[shard, no]), p.blocks, p.slots, p.last_words)
        for shard in range(len(drawn)) for no, p in enumerate(plan) if drawn[shard, no]
    ]
    shape = "shard int, source string, source_no int, first_slot long, n_slots long, n_blocks long, all_slots long, last_words long"
    step = F.col("slot") % F.col("n_blocks")
    slots = (
        spark.createDataFrame(rows, shape).repartition(max(1, min(len(rows), 1024, total // 20_000)))
        .select("*", F.explode(F.expr("sequence(first_slot, first_slot + n_slots - 1)")).alias("slot"))
        .select(
            "shard", "slot", F.floor(F.col("slot") / F.col("n_blocks")).alias("epoch"), F.col("source").alias("slot_source"),
            F.when(step == F.col("n_blocks") - 1, step)
            .otherwise(permuted(step, F.greatest(F.col("n_blocks") - 1, F.lit(1)), F.xxhash64(F.lit(seed), "source_no", F.floor(F.col("slot") / F.col("n_blocks")))))
            .alias("slot_block"),
            F.when(F.col("slot") == F.col("all_slots") - 1, F.col("last_words")).otherwise(block_words).alias("limit"),
        )
    )
    end = F.col("start") + F.col("size")
    pieces = packed.where("size > 0").select(
        "*", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block")
    )
    from_word = F.greatest(F.col("start"), F.col("block") * block_words)
    to_word = F.least(end, F.col("block") * block_words + F.col("limit"))
    return (
        pieces.join(slots, F.col("source").eqNullSafe(F.col("slot_source")) & (F.col("block") == F.col("slot_block")))
        .select("shard", "slot", "epoch", "source", "block", "start", "doc_id", "text_hash", (from_word - F.col("start")).alias("first_word"), (to_word - from_word).alias("n_words"))
        .where("n_words > 0")
    )


def source_sizes(packed: DataFrame) -> dict[str | None, int]:
    """Words of each source. One number per source comes to the session, as the weights do."""
    return {r.source: r.size for r in packed.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def taken_texts(text: str, pieces: list[tuple[int, int]]) -> list[str]:
    """The parts of `text` that cover `pieces` (first word, number of words; in order); pieces
    that follow each other give one part."""
    runs: list[list[int]] = []
    for first, n in pieces:
        if runs and runs[-1][1] == first:
            runs[-1][1] += n
        else:
            runs.append([first, first + n])
    spans = [m.span() for m in _WORDS.finditer(text)]
    return [text if b - a == len(spans) else text[spans[a][0] : spans[b - 1][1]] for a, b in runs]


@pandas_udf(ArrayType(StringType()))
def _taken(text: pd.Series, first: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([taken_texts(t, list(zip(a, k, strict=True))) for t, a, k in zip(text, first, n, strict=True)], dtype=object)


def mixed_documents(docs: DataFrame, pieces: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The mixed texts, with the columns of `docs`.

    A document appears once per epoch and run of neighbouring words that the mix takes from it, with
    just those words; it appears unchanged where all of them are taken, and not at all where none
    are. Rows with the same id and text count as one row.
    """
    places = pieces.groupBy("doc_id", "text_hash", "start", "epoch").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("p"))
    places = places.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("p.first_word").alias("_first"), F.col("p.n_words").alias("_n"))
    rows = docs.withColumn("_text_hash", F.xxhash64(F.col(text))).dropDuplicates([doc_id, "_text_hash"])
    found = rows.join(places, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    return found.withColumn("_taken", F.explode(_taken(F.col(text), "_first", "_n"))).withColumn(text, F.col("_taken")).select(*docs.columns)
