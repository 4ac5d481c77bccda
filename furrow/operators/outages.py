"""Outages of the service: stretches of time in which every request failed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.ranking import SortKey, last_before
from furrow.schema import SLICE_KEY

# Failed attempts further apart than this belong to different outages.
MAX_GAP_MINUTES = 30


def service_outages(responses: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Every longest run of failed attempts, whatever slice they asked for, with its recovery.

    An attempt fails when it is throttled (429), times out (NULL) or meets a server error (500 to 599).
    A run ends with an answered attempt, or when the next failure is more than `max_gap_minutes` away.

    The attempts form one sequence, which is split over the tasks. Failures are then counted per
    stretch of clock time as long as the gap, within which they always belong together, and only
    these counts are put in order.
    """
    attempts = responses.select(*SLICE_KEY, "response_id", "status", "fetched_at").dropDuplicates(["response_id"])
    status = F.col("status")
    failed = status.isNull() | (status == 429) | status.between(500, 599)
    keys = [SortKey(F.col("fetched_at")), SortKey(F.col("response_id"))]
    # `since` is the last answered attempt: a run of failures has it in common, and its recovery too.
    placed = last_before(attempts.withColumn("failed", failed), keys, F.when(~F.col("failed"), F.col("response_id")), "since")

    gap = max_gap_minutes * 60_000_000
    failures = placed.where("failed").withColumn("stretch", F.expr(f"unix_micros(fetched_at) div {gap}"))
    stretches = failures.groupBy("since", "stretch").agg(
        F.min(F.struct("fetched_at", "response_id")).alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("since").orderBy("stretch")
    wait = F.unix_micros("first.fetched_at") - F.unix_micros(F.lag("last").over(in_order))
    numbered = stretches.withColumn("opens", F.coalesce((wait > gap).cast("int"), F.lit(0))).withColumn("no", F.sum("opens").over(in_order))

    outages = numbered.groupBy("since", "no").agg(F.min("first").alias("first"), F.max("last").alias("ended_at"), F.sum("n").alias("n_attempts"))
    of_stretch = numbered.select(F.col("since").alias("_since"), F.col("stretch").alias("_stretch"), "no")
    asked = failures.select("since", "stretch", F.struct(*SLICE_KEY).alias("slice")).distinct()
    slices = (
        asked.join(of_stretch, F.col("since").eqNullSafe(F.col("_since")) & (F.col("stretch") == F.col("_stretch")))
        .groupBy(F.col("_since").alias("_of"), F.col("no").alias("_no")).agg(F.count_distinct("slice").alias("n_slices"))
    )
    recoveries = placed.where("not failed").select(F.col("since").alias("_after"), F.col("fetched_at").alias("recovered_at"))
    return (
        outages.join(slices, F.col("since").eqNullSafe(F.col("_of")) & (F.col("no") == F.col("_no")))
        .join(recoveries, F.col("since").eqNullSafe(F.col("_after")), "left")
        .select(F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"), "ended_at", "n_attempts", "n_slices", "recovered_at")
    )
