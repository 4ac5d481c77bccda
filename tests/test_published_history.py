"""As-of values, value periods, totals and outages on rows invented to be awkward."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.operators import asof, series, totals
from furrow.operators.ids import assign_row_ids
from furrow.operators.outages import service_outages
from furrow.operators.ranking import SortKey, last_before, order_buckets, rank_within
from furrow.schema import RESPONSE_SCHEMA
from tests.rows import landing, same


# One group, whose ids all begin alike, as ids given out by one store in one hour do.
def test_a_large_group_is_spread_over_many_buckets(spark):
    rows = spark.range(40_000).select(F.concat(F.lit("65e0a1b2c3d4e5f6a7"), F.lpad(F.hex("id"), 6, "0")).alias("id"))
    sizes = [r["count"] for r in rows.groupBy(order_buckets(rows, [SortKey(F.col("id"))]).alias("bucket")).count().collect()]
    assert len(sizes) > 50 and max(sizes) < 2_000
    ranked = rank_within(rows.withColumn("g", F.lit("all")), ["g"], [SortKey(F.col("id"))], previous=["id"])
    wrong = ranked.where((F.conv(F.substring("id", 19, 6), 16, 10).cast("long") != F.col("_rank") - 1) | ((F.col("_rank") > 1) & (F.col("_prev_id") >= F.col("id"))))
    assert ranked.count() == 40_000 and wrong.isEmpty()


# There are as many buckets as groups at least, and groups may be as many as rows.
def test_the_table_of_buckets_is_never_broadcast(spark):
    rows = spark.range(100).select(F.col("id").cast("string").alias("doc_id"), F.col("id").alias("v"))
    plan = assign_row_ids(rows, ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("n", [0, 1, 5, 3_000])
def test_last_value_before_each_row_of_the_whole_table(spark, n):
    rng = random.Random(n)
    rows = [(rng.choice([None, *range(400)]), i, rng.choice([None, None, None, i])) for i in range(n)]
    got = last_before(spark.createDataFrame(rows, "t int, id int, v int"), [SortKey(F.col("t")), SortKey(F.col("id"))], F.col("v"), "before")
    want, last = [], None
    for t, i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        want.append((t, i, v, last))
        last = last if v is None else v
    same(got.select("t", "id", "v", "before"), want)


moments = st.sampled_from([None, "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"])
places = st.sampled_from(["a", "b", None])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(places, moments), max_size=12), st.lists(st.tuples(places, moments, st.sampled_from([None, 1, 2, 3])), max_size=15))
def test_known_before_equals_a_search_per_event(spark, events, facts):
    facts = [(*f, i) for i, f in enumerate(facts)]
    got = asof.known_before(
        spark.createDataFrame(events, "g string, t string"), spark.createDataFrame(facts, "g string, t string, v int, no int"),
        ["g"], "t", {"v": F.max(F.when(F.col("v").isNotNull(), F.struct("no", "v")))["v"]},
    )
    want = []
    for g, t in events:
        known = [(ft, no, v) for fg, ft, v, no in facts if None not in (g, t, ft, v) and fg == g and ft < t]
        want.append((g, t, max(known)[2] if known else None))
    same(got.select("g", "t", "v"), want)


def test_panel_ignores_figures_of_the_same_moment(spark):
    total = dict(commodity_desc="CORN", year=2020, source_desc="SURVEY", reference_period_desc="YEAR", domain_desc="TOTAL",
                 class_desc="ALL CLASSES", prodn_practice_desc="ALL PRODUCTION PRACTICES", util_practice_desc="ALL UTILIZATION PRACTICES")
    area = total | {"statisticcat_desc": "AREA PLANTED", "unit_desc": "ACRES"}
    price = {"commodity_desc": "CORN", "year": 2020, "statisticcat_desc": "PRICE RECEIVED", "unit_desc": "$ / BU"}
    rows = [
        area | {"id": "a", "load_time": "1", "value": 10.0}, area | {"id": "b", "load_time": "2", "value": 20.0},
        area | {"id": "c", "load_time": "2", "value": 21.0}, area | {"id": "d", "load_time": "3", "value": None},
        area | {"id": "e", "load_time": None, "value": 5.0},
        *(price | {"id": f"p{t}", "load_time": t, "value": 1.0} for t in ("1", "2", "3", None)), price | {"id": "px", "load_time": "9"},
    ]
    got = {r.id: r.area_planted for r in asof.point_in_time_panel(landing(spark, rows)).collect()}
    assert got == {"p1": None, "p2": 10.0, "p3": 21.0, "pNone": None}


def test_value_periods_reopen_and_join_without_gaps(spark):
    nan = float("nan")
    loads = [("1", 5.0), ("2", 5.0), ("3", None), ("4", None), ("5", 5.0), ("6", nan), ("7", nan), (None, 1.0)]
    rows = [{"id": f"x{t}", "short_desc": s, "year": 2020, "load_time": t, "value": v} for s in ("S", None) for t, v in loads]
    rows.append({"id": "a", "short_desc": "S", "year": 2020, "load_time": "1", "value": 9.0})  # the greater id counts
    got = series.value_history(landing(spark, rows)).select("short_desc", "value", "valid_from", "valid_to", "n_loads")
    periods = [(5.0, "1", "3", 2), (None, "3", "5", 2), (5.0, "5", "6", 1), (nan, "6", None, 2)]
    same(got, [(s, *p) for s in ("S", None) for p in periods])
    assert series.value_history(landing(spark, [])).isEmpty()


def test_totals_meet_only_their_own_parts(spark):
    base = {"short_desc": "CORN", "year": 2020, "unit_desc": "BU", "domain_desc": "TOTAL"}
    us, state = base | {"agg_level_desc": "NATIONAL", "location_desc": "US"}, base | {"agg_level_desc": "STATE"}
    size = us | {"domain_desc": "FARM SIZE"}
    rows = [
        us | {"id": "us", "value": 100.0, "load_time": "2"}, us | {"id": "old", "value": 1.0, "load_time": "1"}, us | {"id": "older", "value": 1.0},
        state | {"id": "ia", "location_desc": "IOWA", "value": 60.0}, state | {"id": "ne", "location_desc": "NEBRASKA", "value": 30.0},
        state | {"id": "il", "location_desc": "ILLINOIS", "value": float("inf")}, state | {"id": "in", "location_desc": "INDIANA", "value": 7.0, "year": 2019},
        size | {"id": "s1", "domaincat_desc": "SMALL", "value": 40.0}, size | {"id": "s2", "domaincat_desc": "LARGE", "value": 60.0},
        size | {"id": "s3", "domaincat_desc": "LARGE", "value": 60.0, "unit_desc": "BU / ACRE"},
        us | {"id": "zero", "short_desc": None, "value": 0.0}, state | {"id": "z", "short_desc": None, "value": 2.0},
    ]
    same(totals.totals_against_parts(landing(spark, rows)), [
        ("us", "STATE", 100.0, 2, 90.0, 0.9), ("us", "FARM SIZE", 100.0, 2, 100.0, 1.0), ("zero", "STATE", 0.0, 1, 2.0, None),
    ])
    assert totals.totals_against_parts(landing(spark, [])).isEmpty()


def plain_outages(rows, gap):
    """(first id, start, end, attempts, slices, recovery) of each run, attempt by attempt."""
    rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[7], r[0]))
    found, run = [], []
    for r in [*rows, None]:
        failed = r is not None and (r[5] is None or r[5] == 429 or 500 <= r[5] <= 599)
        if run and (not failed or r[7] - run[-1][7] > gap):
            answered = next((x[7] for x in rows[rows.index(run[-1]) + 1:] if x[5] is not None and x[5] != 429 and not 500 <= x[5] <= 599), None)
            found.append((run[0][0], run[0][7], run[-1][7], len(run), len({x[1:4] for x in run}), answered))
            run = []
        if failed:
            run.append(r)
    return found


@pytest.mark.parametrize("answers", [0.0, 0.02, 0.3, 1.0])
def test_outages_equal_a_walk_over_all_attempts(spark, answers):
    rng, start = random.Random(answers), dt.datetime(2026, 3, 2)
    rows, now = [], start
    for i in range(400):
        # Waits of exactly half an hour keep an outage together; a microsecond more parts it.
        now += rng.choice([dt.timedelta(0), dt.timedelta(minutes=3), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1)])
        status = 200 if rng.random() < answers else rng.choice([429, 500, 599, None])
        rows.append((rng.randrange(10**6), rng.choice(["CORN", "Corn"]), 2020, "US", 1, status, None, now))
    rows += rows[::40]
    rng.shuffle(rows)
    same(service_outages(spark.createDataFrame(rows, RESPONSE_SCHEMA)), plain_outages(rows, dt.timedelta(minutes=30)))


def test_no_attempts_no_outages(spark):
    assert service_outages(spark.createDataFrame([], RESPONSE_SCHEMA)).isEmpty()
