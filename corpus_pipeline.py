"""From raw documents to token ids: a training corpus in five stages.

Each stage is a function `(spark, docs, tables_dir) -> DataFrame`; all but the last return the columns
of the documents table. `run` applies them in order and writes every result before the next stage
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import bpe, jobs, mixing, repeats, simhash
from furrow.llm.storage import materialize


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` with `n_chars` (where the table has it) as the text now is."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    return docs.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= jobs.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, or any if none has one.
    Repeated rows and rows without an id are near-duplicates like any other."""
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = simhash.near_duplicates(numbered, "_row", "text", jobs.SIMHASH_SHINGLE, jobs.SIMHASH_RADIUS)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def _whole_characters(piece: Column) -> Column:
    """UTF-8 bytes, one character each, without those of characters cut at either end."""
    cut_end = r"(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    return F.regexp_replace(piece, rf"\A[\x80-\xBF]+|{cut_end}", "")


def _kept_text(text: Column, first: Column, after: Column) -> Column:
    """`text` without the bytes from each of `first` to before that of `after`, and without
    characters that these cuts divide."""
    octets = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    starts, ends = F.concat(F.array(F.lit(0)), after), F.concat(first, F.array(F.octet_length(text)))
    pieces = F.zip_with(starts, ends, lambda a, b: _whole_characters(F.substr(octets, (a + 1).cast("int"), (b - a).cast("int"))))
    return F.encode(F.array_join(pieces, ""), "ISO-8859-1").cast("string")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the long strings that occur elsewhere too. A character of which a cut
    leaves only some bytes goes with it."""
    name = "_repeats" + "_" * max(map(len, docs.columns))  # longer than any column's name
    cut = repeats.remove_repeats(docs, "doc_id", "text", result=name)
    rest = _kept_text(F.col("text"), F.col(f"{name}.first"), F.col(f"{name}.after"))
    return _sized(cut.withColumn("text", F.when(F.size(f"{name}.first") > 0, rest).otherwise(F.col("text"))), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts of a mix of all sources; a document comes as often, and as far, as the mix takes it."""
    _, pieces, _, _ = jobs.mix_sources(docs)
    return _sized(mixing.mixed_documents(docs, pieces, "doc_id", "text"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every text, and whether they decode to exactly that text."""
    codec = bpe.Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    encoded = docs.withColumn("ids", codec.encode(F.col("text")))
    exact = codec.decode(F.col("ids")) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", bpe.token_count(F.col("ids")).alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
