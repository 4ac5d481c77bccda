"""Which fields determine others, up to a share of exceptions.

The exceptions of a set of fields and a dependent are the rows to remove so that rows equal in the set
are equal in the dependent: all rows but those with the most common dependent value of their group.
They are counted for some sets at once, by an aggregation that starts in every task. What it shuffles is
removed before the next sets are counted, so the disk holds the groups of few sets, however many are tried.

Sets are tried by size. A set is not tried for a dependent that a smaller set in it determines, nor
where its exceptions must be too many: a further field C takes at most as many exceptions from A as A has
for C, because only those rows leave the largest part of their group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import is_placeholder
from furrow.schema import OBSERVATION_FIELDS
from furrow.session import run_folder

MAX_SHARE = 0.01
# Pairs of fields are first tried on one in so many of their groups. Exceptions only add up over groups,
# so a pair that has too many there has too many in all.
TRIALS = (32, 4)
# Sets counted at once, if all their groups are.
SETS_AT_ONCE = 32
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Fields are numbered in this many bits; the last number stands for no field.
_BITS = 6
_NONE = (1 << _BITS) - 1

# Two determining fields (`_NONE` where there are fewer) and the dependent.
Candidate = tuple[int, int, int]


def _exceptions(rows: DataFrame, candidates: Sequence[Candidate], one_in: int = 1) -> dict[Candidate, int]:
    """Exceptions of every candidate, over one in `one_in` of its groups. `rows` has `v`, the hashed
    values by field number. The driver gets one number per candidate."""
    at_once = SETS_AT_ONCE * one_in
    found: dict[Candidate, int] = {}
    for i in range(0, len(candidates), at_once):
        found |= _counted(rows, candidates[i : i + at_once], one_in)
    return found


def _counted(rows: DataFrame, candidates: Sequence[Candidate], one_in: int) -> dict[Candidate, int]:
    codes = {(a << 2 * _BITS) | (b << _BITS) | d: (a, b, d) for a, b, d in candidates}
    field = lambda shift: F.get("v", F.shiftright("c", shift).bitwiseAND(_NONE))
    tried = rows.select("v", F.explode(F.lit(list(codes))).alias("c")).select("c", field(2 * _BITS).alias("a"), field(_BITS).alias("b"), field(0).alias("d"))
    if one_in > 1:
        tried = tried.where(F.pmod(F.xxhash64("a", "b"), F.lit(one_in)) == 0)
    groups = tried.groupBy("c", "a", "b", "d").agg(F.count("*").alias("n")).groupBy("c", "a", "b").agg((F.sum("n") - F.max("n")).alias("n"))
    found = {codes[r["c"]]: r["n"] for r in groups.groupBy("c").agg(F.sum("n").alias("n")).collect()}
    return dict.fromkeys(candidates, 0) | found


def field_dependencies(staged: DataFrame, max_share: float = MAX_SHARE, fields: Sequence[str] = OBSERVATION_FIELDS) -> DataFrame:
    """`determinant` (names in alphabetical order, joined by ', '), `dependent` and `n_exceptions` of
    every smallest set of up to two fields with exceptions in at most `max_share` of the rows.

    Placeholder rows don't count. NULL is a value, texts are compared exactly (by 64-bit hashes). The
    empty set, '', determines a field that has nearly always the same value. An empty table has no rows.
    """
    spark = staged.sparkSession
    if len(fields) > _NONE:
        raise ValueError(f"at most {_NONE} fields can be compared")
    before = spark.conf.get(REMOVE_SHUFFLES)
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        named = _dependencies(staged, max_share, fields)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.createDataFrame(named, "determinant string, dependent string, n_exceptions long")


def _hashed(staged: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, int]:
    """The hashed values of all rows that count, and their number.

    They are written once, by column, which takes little more room than the table itself. Each row is
    counted for up to thousands of sets, so also a small table is kept in many files, for many tasks.
    """
    spark = staged.sparkSession
    rows = staged.where(~is_placeholder(fields))
    n_rows = rows.count()
    path = run_folder(spark, "field-values")
    in_file = n_rows // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1
    columns = [f"f{i}" for i in range(len(fields))]
    hashes = rows.select(*[F.xxhash64(f).alias(c) for f, c in zip(fields, columns)])
    hashes.write.option("maxRecordsPerFile", in_file).parquet(path)
    return spark.read.schema(hashes.schema).parquet(path).select(F.array(*columns).alias("v")), n_rows


def _dependencies(staged: DataFrame, max_share: float, fields: Sequence[str]) -> list[tuple[str, str, int]]:
    rows, n_rows = _hashed(staged, fields)
    limit = Fraction(str(max_share)) * n_rows
    numbers = range(len(fields))

    alone = {d: n for (_, _, d), n in _exceptions(rows, [(_NONE, _NONE, d) for d in numbers]).items()} if n_rows else {}
    found = [((), d, n) for d, n in alone.items() if n <= limit]
    varied = [d for d, n in alone.items() if n > limit]
    # A field without exceptions is the same in all rows and adds nothing to a set.
    useful = [a for a, n in alone.items() if n]

    # Lower and upper limits of what is not counted follow from what is.
    least = {(a, d): alone[d] - alone[a] for a in useful for d in varied if a != d}
    single = {(a, d): n for (a, _, d), n in _exceptions(rows, [(a, _NONE, d) for (a, d), n in least.items() if n <= limit]).items()}
    least |= single
    found += [((a,), d, n) for (a, d), n in single.items() if n <= limit]

    def possible(a: int, b: int, d: int) -> bool:
        return limit < least[a, d] <= limit + single.get((a, b), alone[b])

    pairs = [(a, b, d) for a, b in combinations(useful, 2) for d in varied if d not in (a, b) and possible(a, b, d) and possible(b, a, d)]
    for one_in in TRIALS:
        pairs = [c for c, n in _exceptions(rows, pairs, one_in).items() if n <= limit]
    found += [((a, b), d, n) for (a, b, d), n in _exceptions(rows, pairs).items() if n <= limit]

    return [(", ".join(sorted(fields[i] for i in own)), fields[d], n) for own, d, n in found]
