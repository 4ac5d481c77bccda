"""The staging table outlives the process that wrote it, and exclusion lists can be long."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from furrow.operators import cleaning, landing, profiling
from furrow.schema import LANDING_COLUMNS, OBSERVATION_FIELDS
from furrow.sources.tables import FeedTables


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_long_exclusion_lists_apply_everywhere(spark, data_root):
    t = FeedTables(spark, f"{data_root}/sf0.001")
    short = t.exclusions().select("commodity_key", "list_position")
    long = short.unionByName(spark.range(10_001).select(F.concat(F.lit("NONE"), "id").alias("commodity_key"), F.col("id").cast("int").alias("list_position")))
    staged, published = t.staged(), t.landing().select(*LANDING_COLUMNS)
    for job in (
        lambda x: cleaning.row_fate(staged, x), lambda x: cleaning.cleaning_funnel(staged, x), lambda x: profiling.commodity_key_map([staged], x),
        lambda x: landing.integrity_report(published, x), lambda x: cleaning.clean_staged(staged, x).select("id"),
        lambda x: profiling.exclusion_impact(staged, x).where("commodity_key not like 'NONE%'"),
    ):
        assert rows(job(long)) == rows(job(short))


@pytest.mark.parametrize("limit, left", [(4, 3), (3, 0)])
def test_slices_at_the_limit_are_dropped_whole(spark, limit, left):
    slices = [("CORN", "2020", "US")] * 3
    staged = spark.createDataFrame(slices + [(None, "2020", "US")] * 5, "commodity_desc string, year string, state_alpha string")
    kept = profiling.drop_oversize_slices(staged, limit)
    assert (kept.where("commodity_desc = 'CORN'").count(), kept.where("commodity_desc is null").count()) == (left, 5)


def test_every_field_is_estimated_on_any_table(spark, data_root):
    staged = FeedTables(spark, f"{data_root}/odd").staged()
    exact = staged.agg(*[F.count_distinct(c).alias(c) for c in OBSERVATION_FIELDS]).first().asDict()
    got = {r.field: r.approx_distinct for r in profiling.approx_distinct_values(staged).collect()}
    assert got.keys() == exact.keys() and all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())
    assert {tuple(r) for r in profiling.approx_distinct_values(staged.limit(0)).collect()} == {(c, 0) for c in OBSERVATION_FIELDS}
