"""Byte-level BPE: texts to token ids and back, with a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per text, a
quarter of the size of a Spark array of longs and what training readers map into memory.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# The split pattern of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
# No match of the pattern goes on from a visible character into a blank, so a text can be cut there.
_SAFE_CUT = re.compile(r"\S(?= )")
# Runs of blanks (Unicode's White_Space) on which the pattern, which looks back from their end, takes too much memory.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PART_CHARS)
ONE_PIECE = r"(?s).+"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """`text` cut only where no token can cross; the parts joined give the text."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size - 1)
        if not cut:
            break
        parts.append(text[start : cut.end()])
        start = cut.end()
    return [*parts, text[start:]]


def encode_text(text: str | None, ranks: bytes, part_chars: int = PART_CHARS) -> bytes:
    """Packed ids of `text`. Of a run of blanks, the pattern takes all but the last as one match, or all
    at the end of a text; very long runs are encoded as that match, without the pattern."""
    text, done, ids = text or "", 0, []
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += [_encoding(ranks).encode_ordinary(p) for p in safe_parts(text[done : run.start()], part_chars)]
        ids.append(_encoding(ranks, ONE_PIECE).encode_ordinary(text[run.start() : end]))
        done = end
    ids += [_encoding(ranks).encode_ordinary(p) for p in safe_parts(text[done:], part_chars)]
    return b"".join(np.asarray(i, dtype="<u4").tobytes() for i in ids)


class Codec:
    """Encoding and decoding columns for one rank file.

    The file is read once, where the session runs, and broadcast: its size is the vocabulary's
    (under 1 MB for 50,000 tokens), whatever the size of the tables.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        self._ranks: Broadcast = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    def encode(self, text: Column) -> Column:
        """Packed token ids of `text`; NULL and empty texts give no ids. Strings that look like
        special tokens are ordinary text."""
        ranks = self._ranks

        @pandas_udf("binary")
        def ids(texts: pd.Series) -> pd.Series:
            return pd.Series([encode_text(t, ranks.value) for t in texts], dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The raw bytes of packed token ids. A part of a text need not be valid UTF-8, so bytes
        are returned; NULL gives no bytes."""
        ranks = self._ranks

        @pandas_udf("binary")
        def octets(packed: pd.Series) -> pd.Series:
            encoding = _encoding(ranks.value)
            return pd.Series([encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)

        return octets(ids)


def token_count(ids: Column) -> Column:
    """Number of packed token ids."""
    return (F.octet_length(ids) / 4).cast("long")
