"""Ordered positions within groups that stay balanced when one group is huge.

A plain `row_number() OVER (PARTITION BY g ORDER BY o)` sends every row of a group to one task.
When one group holds a large share of the table (one commodity, one series, many identical
records) that task does most of the work. `rank_within` splits each group into buckets that are
contiguous in the sort order, numbers the rows inside each bucket, and adds the size of all
earlier buckets, which a table of the buckets supplies. The result equals the plain window,
row for row, while the largest task holds one bucket instead of one group.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.records import content_digest


# Parts into which a group of any size is split, and keys drawn to find their limits.
MAX_BUCKETS = 64
SAMPLE_ROWS = 8192


@dataclass(frozen=True)
class SortKey:
    """One ascending sort key; `nulls_first` places NULL before every value."""

    expr: Column
    nulls_first: bool = True

    def order(self) -> Column:
        return self.expr.asc_nulls_first() if self.nulls_first else self.expr.asc_nulls_last()

    def comparable(self) -> list[Column]:
        """Values whose natural ascending order (as struct fields) matches this key."""
        flag = self.expr.isNotNull() if self.nulls_first else self.expr.isNull()
        return [flag, self.expr]


def _sortable(keys: Sequence[SortKey]) -> list[Column]:
    return [c for k in keys for c in k.comparable()]


def order_buckets(df: DataFrame, keys: Sequence[SortKey], n: int = MAX_BUCKETS) -> Column:
    """An integer that grows with `keys` and gives every bucket about the same share of all rows.

    The limits are quantiles of a random sample of about `SAMPLE_ROWS` keys, which is drawn here, after
    counting the rows. Only the sample leaves the tasks, however many there are. A bucket holds about 1/`n` of the table, so no group can hold
    more than that in one bucket, however many of the rows are its own. The limits only say where
    rows are computed, never what is computed.
    """
    position = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(_sortable(keys))])
    n_rows = df.count()
    sample = df.select(position.alias("at"))
    if n_rows > SAMPLE_ROWS:
        sample = sample.sample(SAMPLE_ROWS / n_rows, seed=0)
    kind = sample.schema["at"].dataType
    drawn = sorted((r["at"] for r in sample.collect()), key=lambda r: tuple((v is not None, v) for v in r))
    limits = list(dict.fromkeys(drawn[i * len(drawn) // n] for i in range(1, n))) if len(drawn) >= 2 * n else []
    if not limits:
        return F.lit(0)

    def constant(some: list) -> Column:
        """Limits as one constant. Should a value lose digits on the way, all rows still meet the same limit."""
        return F.from_json(F.lit(json.dumps([r.asDict() for r in some], default=str)), f"array<{kind.simpleString()}>")

    def up_to(some: Column, at: Column) -> Column:
        return F.size(F.filter(some, lambda limit: limit <= at))

    # First among every eighth limit, then among the eight that follow; the lambdas name what is used twice.
    return F.transform(F.array(position), lambda at: F.transform(
        F.array(up_to(constant(limits[7::8]), at) * 8), lambda passed: passed + up_to(F.slice(constant(limits), passed + 1, 8), at))[0]
    )[0]


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    keys: Sequence[SortKey],
    buckets: Sequence[Column] | None = None,
    previous: Sequence[str] = (),
    rank_col: str = "_rank",
    prefix: str = "_prev_",
    group_is_key: bool = False,
) -> DataFrame:
    """Add `rank_col`, the 1-based position of each row in its group ordered by `keys`.

    `keys` must order the rows of a group totally. Without `buckets`, `order_buckets` takes them from
    the data. Given ones are never-NULL expressions whose ascending order agrees with `keys`: two rows in
    different buckets compare the same way on both, so every bucket is a run of consecutive rows.

    Groups compare NULL equal to NULL. Unless `group_is_key` says the single group column is
    never NULL, the group is carried as a digest of its columns, which keeps the shuffles narrow.

    For each column in `previous`, `prefix + column` holds its value on the preceding row of the
    group (NULL on the first row), as `lag` would give.
    """
    buckets = [order_buckets(df, keys)] if buckets is None else buckets
    bucket_names = [f"_bucket{i}" for i in range(len(buckets))]
    if group_is_key:
        (group_col,) = group
        keyed = df.select("*", *[b.alias(n) for b, n in zip(buckets, bucket_names)])
        gcols = [group_col]
    else:
        keyed = df.select(
            "*",
            content_digest(group).alias("_group"),
            *[b.alias(n) for b, n in zip(buckets, bucket_names)],
        )
        gcols = ["_group"]
    group_and_bucket = [*gcols, *bucket_names]

    # One row per (group, bucket): its size and, if needed, the payload of its last row.
    aggs = [F.count(F.lit(1)).alias("_n")]
    if previous:
        payload = F.struct(*[F.col(p).alias(p) for p in previous])
        aggs.append(F.max(F.struct(*_sortable(keys), payload.alias("_payload")))["_payload"].alias("_last"))
    per_bucket = keyed.groupBy(*group_and_bucket).agg(*aggs)

    # Offsets come from a window over the buckets of a group, never over its rows.
    w = Window.partitionBy(*gcols).orderBy(*[F.col(b).asc() for b in bucket_names])
    offsets = per_bucket.select(
        *group_and_bucket,
        (F.sum("_n").over(w) - F.col("_n")).alias("_offset"),
        *([F.lag("_last").over(w).alias("_before")] if previous else []),
    )
    # With small groups there are nearly as many buckets as rows, far more than a broadcast can hold.
    joined = keyed.join(offsets.hint("merge"), on=group_and_bucket, how="inner")

    inner = Window.partitionBy(*group_and_bucket).orderBy(*[k.order() for k in keys])
    out = joined.withColumn("_pos", F.row_number().over(inner))
    out = out.withColumn(rank_col, (F.col("_offset") + F.col("_pos")).cast("long"))
    for p in previous:
        out = out.withColumn(
            prefix + p,
            F.when(F.col("_pos") == 1, F.col("_before")[p]).otherwise(F.lag(p).over(inner)),
        )
    drop = ["_offset", "_pos", *bucket_names, *(["_before"] if previous else [])]
    if not group_is_key:
        drop.append("_group")
    return out.drop(*drop)


def last_before(df: DataFrame, keys: Sequence[SortKey], value: Column, name: str) -> DataFrame:
    """`df` with column `name`: the last non-NULL `value` on a row that comes before this one.

    `keys` must order all rows totally. The whole table is one sequence, so a plain window would gather it
    in one task; here each task has one bucket, and learns from a table of all buckets what came before.
    """
    placed = df.withColumn("_value", value).withColumn("_bucket", order_buckets(df, keys))
    latest = F.max(F.when(F.col("_value").isNotNull(), F.struct(*_sortable(keys), F.col("_value").alias("_value"))))["_value"]
    # At most MAX_BUCKETS rows, whatever the table holds.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_bucket").agg(latest.alias("_last")).select("_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    within = Window.partitionBy("_bucket").orderBy(*[k.order() for k in keys]).rowsBetween(Window.unboundedPreceding, -1)
    found = F.coalesce(F.last("_value", ignorenulls=True).over(within), F.col("_carried"))
    return placed.join(F.broadcast(carried), "_bucket").withColumn(name, found).drop("_value", "_bucket", "_carried")
