"""Exact top-k BM25 search with whole texts as queries, shard by shard of the documents.

A query asks for every distinct word of its text, so nearly every document holds some of them. All
documents of a shard are scored: the words that most of them hold as one matrix product for many
queries at once, the others from their postings. Word statistics come from all documents, so scores
agree between shards and their best lists merge exactly.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.storage import materialize

K1, B = 1.2, 0.75
TOP_K = 10
# The most documents and distinct words of documents in a shard, and queries in a block.
SHARD_DOCS, SHARD_WORDS, QUERY_BLOCK = 8_192, 1 << 21, 512
# Groups into which the shards are dealt, and blocks that a task compares with the shards of one group.
SHARD_GROUPS, TASK_BLOCKS = 16, 32
# Words whose impacts are held for every document of a shard, and queries scored at once.
DENSE_WORDS, SCORED_QUERIES = 512, 128
# What adding up to `DENSE_WORDS` positive 32-bit floats can be off by, as a share of the sum.
ROUNDING = 1e-4
_WORD = re.compile(r"\w+")
_FLUSH_WORDS = 500_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Statistics(NamedTuple):
    n_docs: int
    mean_length: float


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def hashed(words: Iterable[str]) -> array:
    """What Spark's `xxhash64` gives for each word, as unsigned numbers."""
    return array("Q", [xxhash.xxh64_intdigest(w, 42) for w in words])


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word counts by task; the row of word '' has the documents and their length in words."""
    counts: Counter[str] = Counter()
    for rows in batches:
        length = 0
        for text in rows["text"]:
            words = words_of(text)
            length += len(words)
            counts.update(set(words))
        yield pd.DataFrame({"word": [""], "docs": [len(rows)], "length": [length]})
        if len(counts) > _FLUSH_WORDS:
            yield pd.DataFrame({"word": list(counts), "docs": list(counts.values()), "length": 0})
            counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "docs": list(counts.values()), "length": 0})


def statistics(docs: DataFrame) -> tuple[DataFrame, Statistics]:
    """`word` and `docs` (how many documents hold it), over all rows of `docs`; and the totals."""
    counts = docs.select("text").mapInPandas(_document_frequencies, "word string, docs long, length long")
    table = materialize(counts.groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("length").alias("length")), "word-counts")
    total = table.where("word = ''").first()
    n = total["docs"] if total else 0
    return table.where("word <> ''").select("word", "docs"), Statistics(n, total["length"] / n if n and total["length"] else 1.0)


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for query_id, text in zip(rows["query_id"], rows["text"], strict=True):
            words = set(words_of(text))
            if words:
                yield pd.DataFrame({"query_id": query_id, "word": list(words)})


def weighted_words(queries: DataFrame, frequencies: DataFrame, stats: Statistics) -> DataFrame:
    """All distinct words of each text with their rarity: `query_id`, `words` (64-bit hashes, which
    take far less room in a task than texts), `weights`. Rows whose id is NULL or whose text has no words
    ask nothing."""
    idf = F.log(1 + (stats.n_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    listed = queries.where("query_id is not null").mapInPandas(_distinct_words, "query_id long, word string").distinct()
    rated = listed.join(frequencies, "word").groupBy("query_id").agg(F.collect_list(F.struct(F.xxhash64("word").alias("word"), idf.alias("weight"))).alias("w"))
    return rated.select("query_id", F.col("w.word").alias("words"), F.col("w.weight").alias("weights"))


def _to_shards(shard_docs: int, shard_words: int):
    """Texts as shards, one row each: per document its id, length and number of distinct words; per
    distinct word of a document its place among all words of the shard and how often it occurs."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, sizes, words, counts = (array(kind) for kind in "qqqqq")
        numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))

        def shard() -> pd.DataFrame:
            # Every word of the shard is hashed once.
            vocabulary, place = np.unique(np.array(hashed(numbers)).view(np.int64), return_inverse=True)
            places = place[np.array(words)]
            order = np.argsort(np.repeat(np.arange(len(sizes)), sizes) * len(vocabulary) + places)
            row = {
                "doc_ids": ids, "lengths": lengths, "sizes": sizes, "vocabulary": vocabulary,
                "words": places[order].astype(np.int32), "counts": np.array(counts)[order].astype(np.int32),
            }
            return pd.DataFrame({name: [values.tobytes()] for name, values in row.items()})

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                found = words_of(text)
                own = Counter(found)
                if not own:
                    continue
                ids.append(doc_id)
                lengths.append(len(found))
                sizes.append(len(own))
                words.extend(map(numbers.__getitem__, own))
                counts.extend(own.values())
                if len(ids) >= shard_docs or len(words) >= shard_words:
                    yield shard()
                    numbers.clear()
                    for held in (ids, lengths, sizes, words, counts):
                        del held[:]
        if ids:
            yield shard()

    return pack


def _to_blocks(block_queries: int):
    """Queries as blocks, one row each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), block_queries):
                part = rows[i : i + block_queries]
                yield pd.DataFrame({
                    "query_ids": [part["query_id"].to_numpy(np.int64).tobytes()], "asked": [part["words"].map(len).to_numpy(np.int64).tobytes()],
                    "query_words": [np.concatenate(part["words"].tolist()).astype(np.int64).tobytes()],
                    "weights": [np.concatenate(part["weights"].tolist()).astype(np.float64).tobytes()],
                })

    return pack


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class ShardIndex:
    """Postings of one shard by document and by word, those of the most common words as a matrix. A
    word's number is its place in `vocabulary` (hashes in ascending order)."""

    def __init__(self, shard, mean_length: float):
        self.doc_ids, self.vocabulary = np.frombuffer(shard.doc_ids, np.int64), np.frombuffer(shard.vocabulary, np.int64)
        self.words, counts = np.frombuffer(shard.words, np.int32), np.frombuffer(shard.counts, np.int32)
        sizes = np.frombuffer(shard.sizes, np.int64)
        long = K1 * (1 - B + B * np.frombuffer(shard.lengths, np.int64) / mean_length)
        self.impacts = counts * (K1 + 1) / (counts + np.repeat(long, sizes))
        self.doc_starts = np.concatenate([[0], np.cumsum(sizes)])
        docs = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        common = np.argsort(-np.bincount(self.words, minlength=len(self.vocabulary)), kind="stable")[:DENSE_WORDS]
        self.row = np.full(len(self.vocabulary), -1)
        self.row[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(sizes)), np.float32)
        row = self.row[self.words]
        self.dense[row[row >= 0], docs[row >= 0]] = self.impacts[row >= 0]
        rare = np.flatnonzero(row < 0)
        rare = rare[np.argsort(self.words[rare], kind="stable")]
        self.rare_docs, self.rare_impacts = docs[rare], self.impacts[rare]
        self.rare_starts = np.searchsorted(self.words[rare], np.arange(len(self.vocabulary) + 1))
        self.weight = np.zeros(len(self.vocabulary))

    def known(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and weights of the words that the shard holds."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        held = self.vocabulary[at] == words
        return at[held], weights[held]

    def scores(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The score of every document (columns) for every query (rows), each given by the numbers
        and the weights of its words; as 32-bit floats, exact to `ROUNDING` of their value."""
        scores, dense = np.zeros((len(queries), len(self.doc_ids)), np.float32), np.zeros((len(queries), len(self.dense)), np.float32)
        for i, (words, weights) in enumerate(queries):
            row = self.row[words]
            dense[i, row[row >= 0]] = weights[row >= 0]
            words, weights = words[row < 0], weights[row < 0]
            sizes = self.rare_starts[words + 1] - self.rare_starts[words]
            at = _ranges(self.rare_starts[words], sizes)
            scores[i] = np.bincount(self.rare_docs[at], np.repeat(weights, sizes) * self.rare_impacts[at], len(self.doc_ids))
        scores += dense @ self.dense
        return scores

    def top(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best documents for each query, without those that score below its
        `least`; equal scores go by id."""
        for (words, weights), scores, enough in zip(queries, self.scores(queries), least, strict=True):
            docs = np.flatnonzero((scores >= enough * (1 - 2 * ROUNDING)) & (scores > 0))
            if len(docs) > k:
                docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k] * (1 - 2 * ROUNDING)]
            # Added up word by word in the same order everywhere, so that equal documents of any shard tie.
            sizes = self.doc_starts[docs + 1] - self.doc_starts[docs]
            at = _ranges(self.doc_starts[docs], sizes)
            self.weight[words] = weights
            exact = np.bincount(np.repeat(np.arange(len(docs)), sizes), self.weight[self.words[at]] * self.impacts[at], len(docs))
            self.weight[words] = 0
            best = np.lexsort((self.doc_ids[docs], -exact))[:k]
            yield self.doc_ids[docs[best]], exact[best]


class _Best:
    """The k best documents so far for each query of a block."""

    def __init__(self, block, k: int):
        self.query_ids, self.k = np.frombuffer(block.query_ids, np.int64), k
        self.of, self.doc_ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.zeros(len(self.query_ids))

    def add(self, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        of = np.concatenate([self.of, np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])])
        doc_ids = np.concatenate([self.doc_ids, *(ids for ids, _ in found)])
        scores = np.concatenate([self.scores, *(scores for _, scores in found)])
        order = np.lexsort((doc_ids, -scores, of))
        starts = np.searchsorted(of[order], np.arange(len(found)))
        rank = np.arange(len(order)) - starts[of[order]]
        self.least[of[order[rank == self.k - 1]]] = scores[order[rank == self.k - 1]]
        order = order[rank < self.k]
        self.of, self.doc_ids, self.scores = of[order], doc_ids[order], scores[order]

    def rows(self) -> pd.DataFrame:
        return pd.DataFrame({"query_id": self.query_ids[self.of], "doc_id": self.doc_ids, "score": self.scores})


def pair_up(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every shard with every block, all pairs of a shard in a row within a task. Only the first of them
    (`opens`) carries the shard's columns, which are far larger than a block's."""
    # The lower 33 bits count the rows of a partition.
    numbered = blocks.withColumn("opens", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0)
    pairs = shards.hint("shuffle_replicate_nl").crossJoin(numbered)
    return pairs.select("opens", *(F.when(F.col("opens"), F.col(c)).alias(c) for c in shards.columns), *blocks.columns)


def _search_pairs(mean_length: float, k: int):
    """Over what `pair_up` gives."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, best = None, {}
        for rows in batches:
            for pair in rows.itertuples(index=False):
                if pair.opens:
                    index = None  # frees the last one first
                    index = ShardIndex(pair, mean_length)
                if pair.block not in best:
                    best[pair.block] = _Best(pair, k)
                own = best[pair.block]
                ends = np.cumsum(np.frombuffer(pair.asked, np.int64))[:-1]
                words, weights = np.frombuffer(pair.query_words, np.int64), np.frombuffer(pair.weights, np.float64)
                queries = [index.known(*q) for q in zip(np.split(words, ends), np.split(weights, ends), strict=True)]
                found = []
                for i in range(0, len(queries), SCORED_QUERIES):
                    found += index.top(queries[i : i + SCORED_QUERIES], k, own.least[i : i + SCORED_QUERIES])
                own.add(found)
        for own in best.values():
            yield own.rows()

    return search


def search(docs: DataFrame, queries: DataFrame, doc_id: str, text: str, query_id: str, query_text: str, k: int = TOP_K) -> DataFrame:
    """The `k` best documents for every query: `query_id`, `rank`, `doc_id`, `score`.

    A query asks for all distinct words of its text. Documents that hold none of them are not
    listed, so a query can have fewer than `k` rows. Equal scores go by id. NULL texts are empty.
    Rows whose id is NULL are not listed, but count in the word statistics; repeated ids are listed as often as they occur. Other columns
    are not read.

    Documents and queries are stored once each, as shards and blocks of bounded size, and every task
    reads the ones it compares. A task holds one pair at a time and is handed each of its shards once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequencies, stats = statistics(texts)
    asked = weighted_words(queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).alias("text")), frequencies, stats)
    blocks = asked.mapInPandas(_to_blocks(QUERY_BLOCK), "query_ids binary, asked binary, query_words binary, weights binary")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "queries")
    shards = texts.where("doc_id is not null").mapInPandas(
        _to_shards(SHARD_DOCS, SHARD_WORDS), "doc_ids binary, lengths binary, sizes binary, vocabulary binary, words binary, counts binary"
    )
    shards = materialize(shards, "shards")
    # Each group of shards gives one list per query, so their number stays the same however many documents there are.
    pairs = pair_up(shards.coalesce(SHARD_GROUPS), blocks.coalesce(-(-blocks.count() // TASK_BLOCKS) or 1))
    found = pairs.mapInPandas(_search_pairs(stats.mean_length, k), "query_id long, doc_id long, score double")
    before = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, "1")  # a row is a whole pair
    try:
        found = materialize(found, "matches")
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
