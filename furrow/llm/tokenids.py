"""Token ids as compressed files, in the order of the documents.

A text is encoded word by word, and a word that was met before is looked up: white space always ends
a token, so the ids of a text are those of its words. The ids of all documents, in ascending order
of document, are then cut into blocks of about `BLOCK_IDS` ids, which `rangecoder` compresses.
The files are Parquet, one row per block, so that Spark can write them to any store and write them
again after an executor is lost. Each block can be decoded and checked without the others.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from furrow.llm.rangecoder import decode_block, encode_block

# A block ends with the first document that brings it to this many ids; a longer document is one block.
BLOCK_IDS = 1 << 22
# Words a worker remembers before it starts afresh.
KNOWN_WORDS = 1 << 20
_TEXTS_AT_ONCE = 1024
# Letters, then marks: the two pieces into which the tokenizer splits such a word. In Latin-1, every
# letter is in normal form.
_PLAIN_WORD = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _Numbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Token ids by a tokenizer that drops white space and lower-cases, with a memory of words."""

    def __init__(self, definition: str, known_words: int = KNOWN_WORDS):
        self.tokenizer, self.known_words = Tokenizer.from_str(definition), known_words
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How the model writes letters that are not ASCII.
        self.written = {ord(c): split(c.lower())[0][0] for c in map(chr, range(0xC0, 0x100)) if c.isalpha()}
        self.marks: dict[str, list[int]] = {"": []}
        # A text with one of these is encoded as a whole, since their case matters.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _word(self, word: str) -> list[int]:
        """The ids of a new word. A plain one needs neither the tokenizer's normal form nor its splitting."""
        plain = _PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, marks = plain.groups()
        if marks not in self.marks:
            if len(self.marks) > self.known_words:
                self.marks = {"": []}
            self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
        if not letters.isascii():
            letters = letters.translate(self.written)
        return [t.id for t in self.model.tokenize(letters)] + self.marks[marks]

    def _encode_new(self) -> None:
        words, self.numbers.new = self.numbers.new, []
        found = [self._word(w.decode()) for w in words]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in found], dtype=np.int64)])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        if len(self.numbers) > self.known_words:
            self._forget()
        whole = {i for i, text in enumerate(texts) if text and any(s in text for s in self.special)}
        plain = pa.array(["" if i in whole else text or "" for i, text in enumerate(texts)], pa.large_string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        # Every distinct word of these texts is looked up once.
        listed = words.flatten().dictionary_encode()
        distinct = listed.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))
        self._encode_new()
        ids, after = self._look_up(numbers[listed.indices.to_numpy()])
        ends = after[words.offsets.to_numpy()]
        return [self._whole(text) if i in whole else ids[ends[i] : ends[i + 1]] for i, text in enumerate(texts)]

    def _look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, and how many come before each word and after the last."""
        first = self.ends[numbers]
        n = self.ends[numbers + 1] - first
        after = np.concatenate([[0], np.cumsum(n)])
        return self.ids[np.repeat(first - after[:-1], n) + np.arange(after[-1])], after


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class WordTokenizer:
    """Encoding columns by a tokenizer file that drops white space and lower-cases.

    The file is read once, where the session runs, and broadcast; its size is the vocabulary's.
    """

    def __init__(self, spark: SparkSession, file: str | Path):
        self._definition: Broadcast = spark.sparkContext.broadcast(Path(file).read_text())

    def pack(self, texts: Sequence[str | None]) -> list[bytes]:
        """What `encode` gives for a column, for a list of texts inside a task."""
        encoder, out = _encoder(self._definition.value), []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            out += [ids.tobytes() for ids in encoder.encode(texts[i : i + _TEXTS_AT_ONCE])]
        return out

    def encode(self, text: Column) -> Column:
        """Packed ids of `text`, as unsigned 32-bit integers, without special tokens around them.
        NULL and empty texts give no ids."""
        pack = self.pack

        @pandas_udf("binary")
        def packed(texts: pd.Series) -> pd.Series:
            return pd.Series(pack(texts.tolist()), dtype=object)

        return packed(text)


def _encoded(frames: Iterator[pd.DataFrame], encode: Callable[[Sequence], list[bytes]]) -> Iterator[pd.DataFrame]:
    """The frames in small parts, so that few ids are held besides those of the open block."""
    for frame in frames:
        for i in range(0, len(frame), _TEXTS_AT_ONCE):
            part = frame[i : i + _TEXTS_AT_ONCE]
            yield part.assign(packed=pd.Series(encode(part["packed"].tolist()), part.index, dtype=object))


def _to_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first, docs, parts, size = 0, [], [], 0
    shard = 0

    def block() -> pd.DataFrame:
        ids = np.frombuffer(b"".join(parts), "<u4")
        row = {"shard": shard, "first": first, "n_ids": len(ids), "docs": list(docs), "lengths": [len(p) // 4 for p in parts], "block": encode_block(ids)}
        return pd.DataFrame({k: pd.Series([v], dtype=object) for k, v in row.items()})

    for frame in frames:
        for shard, doc, packed in zip(frame["shard"], frame["doc"], frame["packed"], strict=True):
            docs.append(None if pd.isna(doc) else doc)
            parts.append(packed or b"")
            size += len(parts[-1]) // 4
            if size >= BLOCK_IDS:
                yield block()
                first, docs, parts, size = first + size, [], [], 0
    if docs:
        yield block()


def write_ids(docs: DataFrame, path: str, doc_id: str = "doc_id", column: str = "ids", encode: Callable[[Sequence], list[bytes]] | None = None) -> None:
    """Write the packed ids of every row to the new folder `path`, in ascending order of `doc_id`.

    `column` holds the ids, or what `encode` makes them from, such as texts: it gets a list of values and
    returns their packed ids. The rows are put in order before they are encoded, so that only the texts
    are shuffled and each is encoded once, by the process that compresses its ids.
    Rows without a `doc_id` come first, the order of rows that share one follows from their `column`, and
    NULL ids are none. An empty table gives files without blocks. Other columns are not stored.
    """
    content = F.xxhash64(column)
    ordered = docs.repartitionByRange(F.col(doc_id), content).sortWithinPartitions(F.col(doc_id), content)
    placed = ordered.select(F.spark_partition_id().alias("shard"), F.col(doc_id).alias("doc"), F.col(column).alias("packed"))
    to_blocks = (lambda frames: _to_blocks(_encoded(frames, encode))) if encode else _to_blocks
    doc_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"shard int, first long, n_ids long, docs array<{doc_type}>, lengths array<long>, block binary"
    placed.mapInPandas(to_blocks, schema).write.parquet(path)


def _from_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids, after = decode_block(row.block), np.cumsum(row.lengths)
            before = after - row.lengths
            packed = [ids[a:b].tobytes() for a, b in zip(before, after, strict=True)]
            yield pd.DataFrame({"doc_id": pd.Series(list(row.docs), dtype=object), "start": row.first + before, "ids": packed})


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it) and packed `ids` of every row that
    `write_ids` wrote to `path`. A damaged block ends the job."""
    blocks = spark.read.parquet(path)
    doc_type = blocks.schema["docs"].dataType.elementType.simpleString()
    # One row of two numbers per file, however many documents it holds: small enough to broadcast.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    placed = blocks.join(F.broadcast(before), "shard").select((F.col("before") + F.col("first")).alias("first"), "docs", "lengths", "block")
    return placed.mapInPandas(_from_blocks, f"doc_id {doc_type}, start long, ids binary")
