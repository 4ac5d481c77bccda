"""Names that are spelt almost alike."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions import commodity_key

MIN_SIMILARITY = 0.5


def letter_pairs(name: Column) -> Column:
    """The distinct pairs of neighbouring characters of a name, in lower case and with a blank around it."""
    text = F.concat(F.lit(" "), F.lower(F.btrim(name, F.lit(" "))), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substr(text, i, F.lit(2))))


def similar_names(tables: list[DataFrame], counted: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Two commodity names under different keys whose letter pairs overlap by `min_similarity` or more
    (shared pairs divided by all pairs of either), with their rows in `counted`.

    Sets that overlap that much share at least one of their rarest pairs: of n pairs, all but
    `ceil(min_similarity * n) - 1`. So only names that meet in such a pair are compared.
    """
    column = "commodity_desc"
    names = reduce(DataFrame.unionByName, [t.select(column) for t in tables]).where(F.col(column).isNotNull()).distinct()
    paired = names.select(F.col(column).alias("name"), letter_pairs(F.col(column)).alias("pairs"))
    single = paired.select("name", F.explode("pairs").alias("pair"), F.size("pairs").alias("n"))
    seen = single.groupBy("pair").agg(F.count(F.lit(1)).alias("names"))
    rarest = Window.partitionBy("name").orderBy("names", "pair")
    # The small term keeps a product such as 0.7 * 10 from being rounded up past its whole number.
    needed = F.ceil(F.col("n") * min_similarity - 1e-9)
    telling = single.join(seen, "pair").withColumn("at", F.row_number().over(rarest)).where(F.col("at") <= F.col("n") - needed + 1)

    a, b = (telling.select("pair", F.col("name").alias(f"name_{s}")) for s in "ab")
    met = a.join(b, "pair").where("name_a < name_b").select("name_a", "name_b").distinct()
    counts = counted.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    known = paired.join(counts, F.col("name") == F.col(column), "left")
    for s in "ab":
        side = known.select(
            F.col("name").alias(f"name_{s}"), F.col("pairs").alias(f"pairs_{s}"), commodity_key("name").alias(f"key_{s}"),
            F.coalesce("rows", F.lit(0)).cast("long").alias(f"n_rows_{s}"),
        )
        met = met.join(side, f"name_{s}")
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    similarity = shared / (F.size("pairs_a") + F.size("pairs_b") - shared)
    return met.withColumn("similarity", similarity).where((F.col("key_a") != F.col("key_b")) & (F.col("similarity") >= min_similarity)).select(
        "name_a", "name_b", "key_a", "key_b", "similarity", "n_rows_a", "n_rows_b"
    )
