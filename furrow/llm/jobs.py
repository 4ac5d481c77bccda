"""Ready-made jobs over a folder of tables, each `(spark, tables_dir) -> DataFrame`.

They run an operator of this package over a whole table with production settings and derive
compact columns, such as digests, from what it returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import audit, bpe, chat, embeddings, licenses, mixing, quality, repeats, runs, search, simhash, tokenids, urls
from furrow.llm.storage import materialize
from furrow.session import run_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_FILE, END_ID = "word_bpe_49k.json", 1
MIX_SHARE, MIX_EPOCHS = 1.5, 2.0
GOOD_SCORE = 0.7
SIMHASH_SHINGLE, SIMHASH_RADIUS = 4, 4
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text) -> F.Column:
    return F.sha2(text, 256)


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame, dict, dict]:
    """The documents packed by source, the mix, and each source's size and target in words."""
    packed = mixing.pack(docs, "doc_id", "text", "source")
    sizes = mixing.source_sizes(packed)
    targets = mixing.source_targets(sizes, mixing.repeating_weights(list(sizes)), MIX_SHARE * sum(sizes.values()), MIX_EPOCHS)
    return packed, mixing.mix(packed, targets, sizes), sizes, targets


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    packed, pieces, sizes, targets = mix_sources(_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy(F.col("source").alias("of_source"), F.col("start").alias("of_start")).agg(F.sum("n_words").alias("taken"))
    of_source = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "of string, source_size long, target double")
    here = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("start") == F.col("of_start")) & (F.col("size") > 0)
    return (
        packed.join(taken, here, "left").join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash, with the component of each."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text", SIMHASH_SHINGLE, SIMHASH_RADIUS)


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded and decoded again, with digests of the ids and of the bytes."""
    codec = bpe.Codec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), _sha256("ids").alias("ids_sha256"), _sha256(codec.decode(F.col("ids"))).alias("decoded_sha256")
    )


def top_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match best, by BM25, what every twentieth document is about."""
    docs = _table(spark, tables_dir, "documents")
    return search.search(docs, docs.where("doc_id % 20 = 0"), "doc_id", "text", "doc_id", "text")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when strings that occur elsewhere too are removed."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.first").cast("long").alias("n_spans"), _sha256("repeats.kept").alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors, with the component of each and the one to keep."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of all documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.fit(docs.where(~held_out()), labels.where(~held_out()))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and phrases in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"), "doc_id", "text")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all turns and of all trained texts, read back from the formatted windows."""
    read = chat.read_back(chat.format_conversations(turns))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("targets", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(line, "")).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), _sha256(trained).alias("loss_sha256"), "formatted_chars",
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the rule list and the rules mined from it."""
    return urls.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text's token ids and an end id, written to compressed files and read back."""
    tokenizer = tokenids.WordTokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_FILE))
    path = run_folder(spark, "token-ids")
    end = END_ID.to_bytes(4, "little")
    tokenids.write_ids(_table(spark, tables_dir, "documents"), path, column="text", encode=lambda texts: [ids + end for ids in tokenizer.pack(texts)])
    stored = tokenids.read_ids(spark, path)
    return stored.select("doc_id", "start", bpe.token_count(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: their number, the one that repeats most often,
    and digests of all runs and of the text without the repeats."""
    found = docs.select("doc_id", runs.word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The greatest length / period; of equals the smallest start, then period. Products keep it exact.
    best = F.reduce(
        "runs", F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        _sha256(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")).alias("runs_sha256"),
        _sha256("collapsed").alias("collapsed_sha256"),
    )


def _failures(text: F.Column) -> dict[str, F.Column]:
    """Short, repetitive, shouted and marked-up texts."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes per language, in every order of the filters. The fifth, E,
    removes texts that a document with a smaller id has too."""
    text = F.coalesce("text", F.lit(""))
    checks = {name: fails.alias(name) for name, fails in _failures(text).items()}
    docs = _table(spark, tables_dir, "documents")
    checked = materialize(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.sha2(text, 256).alias("digest"), *checks.values()), "checked")
    labels = _table(spark, tables_dir, "labels").where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = audit.without_earlier_copy(checked, "doc_id", "digest").withColumn("E", ~F.col("is_first"))
    return audit.filter_steps(rows.join(labels, "doc_id", "left"), "lang", [*checks, "E"], ["good", "toxic"])
