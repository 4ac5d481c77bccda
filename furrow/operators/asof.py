"""What was known at a given time: an as-of join that holds for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.loads import annual_measures

PRICE = "PRICE RECEIVED"


def known_before(events: DataFrame, facts: DataFrame, on: Sequence[str], time: str, latest: Mapping[str, Column]) -> DataFrame:
    """`events` with one column per entry of `latest`: its last non-NULL result over the `facts` that
    agree in the columns `on` and have an earlier `time`.

    `latest` names aggregates over the facts of one moment, NULL where none applies. Facts of the
    event's own moment are not known yet. An event with NULL in `on` or `time` keeps its row, with
    nothing known; such facts are never known.

    Both tables are first reduced to the moments that occur in them. Only this timeline is put in order,
    and the events look their moment up in it, so neither side's rows are gathered by group.
    """
    moment = [*on, time]
    filled = F.lit(True)
    for c in moment:
        filled &= F.col(c).isNotNull()
    learnt = facts.where(filled).groupBy(*moment).agg(*[c.alias(n) for n, c in latest.items()])
    asked = events.where(filled).select(*moment).distinct()
    timeline = asked.unionByName(learnt, allowMissingColumns=True).groupBy(*moment).agg(*[F.first(n, ignorenulls=True).alias(n) for n in latest])
    earlier = Window.partitionBy(*on).orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    known = timeline.select(*moment, *[F.last(n, ignorenulls=True).over(earlier).alias(n) for n in latest])
    return events.join(known, moment, "left")


def point_in_time_panel(landing: DataFrame) -> DataFrame:
    """Each published price with the area, production and yield figures loaded before it.

    Models that predict prices from such rows see no figure that came out later.
    """
    prices = landing.where((F.col("statisticcat_desc") == PRICE) & F.col("value").isNotNull())
    prices = prices.select("id", "commodity_desc", "year", "unit_desc", "load_time", F.col("value").alias("price"))
    facts, is_measure = annual_measures(landing)
    # Of the figures of one moment, the one with the greatest id counts.
    latest = {name: F.max(F.when(hit, F.struct("id", "value")))["value"] for name, hit in is_measure.items()}
    panel = known_before(prices, facts, ["commodity_desc", "year"], "load_time", latest)
    return panel.select("id", "commodity_desc", "year", "unit_desc", "load_time", "price", *latest)
