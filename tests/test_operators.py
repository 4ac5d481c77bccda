"""Operators checked against brute-force versions and exact round trips on invented rows."""

import json
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.operators import landing as merges
from furrow.operators.ids import assign_row_ids
from furrow.operators.ranking import SortKey, rank_within
from furrow.operators.slices import accepted_responses, ingest_records, record_schema_drift, slice_grid
from furrow.schema import RESPONSE_SCHEMA, STAGED_SCHEMA
from furrow.session import run_folder
from furrow.sources.live import FetchPolicy, fetch_with_retries
from furrow.sources.tables import read_responses
from furrow.profile import FeedProfile
from tests.rows import landing


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.sampled_from(["a", "b", "ab", None]), st.integers(0, 99)), min_size=1, max_size=40))
def test_rank_within_equals_plain_window(spark, rows):
    rows = [(g, t, f"id{i:03d}", v) for i, (g, t, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, t string, id string, v int")
    keys = [SortKey(F.col("t"), True), SortKey(F.col("id"), True)]
    got = rank_within(
        df, ["g"], keys,
        buckets=[F.col("t").isNotNull(), F.coalesce("t", F.lit("")), F.substring("id", 1, 4)],
        previous=["v"],
    )
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), F.col("id"))
    want = df.select("*", F.row_number().over(w).cast("long").alias("_rank"), F.lag("v").over(w).alias("_prev_v"))
    assert Counter(map(tuple, got.select("id", "_rank", "_prev_v").collect())) == Counter(
        map(tuple, want.select("id", "_rank", "_prev_v").collect())
    )


def test_row_ids_distinct_for_identical_records_and_stable(spark):
    # Invented records: three identical ones and one different.
    base = {f: None for f in STAGED_SCHEMA.fieldNames()}
    rows = []
    for doc_id, value in [("d3", "1"), ("d1", "1"), ("d2", "1"), ("d4", "2")]:
        r = dict(base, doc_id=doc_id, value_text=value, commodity_key="RICE")
        rows.append(tuple(r[f] for f in STAGED_SCHEMA.fieldNames()))
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    a = dict(assign_row_ids(df).collect())
    b = dict(assign_row_ids(df.repartition(3).orderBy(F.rand())).collect())
    assert a == b and len(set(a.values())) == 4
    assert all(len(v) == 24 and all(c in "0123456789abcdef" for c in v) for v in a.values())


def response(rid, name, year, status, body, minute, state="US", attempt=1):
    import datetime as dt
    return (rid, name, year, state, attempt, status, body, dt.datetime(2026, 3, 2, 0, minute))


def test_ingest_accepts_latest_decodable_and_rejects_with_reasons(spark):
    # Invented responses of four slices.
    rec = lambda v: {"Value": v, "CV (%)": "", "commodity_desc": "X", "year": 2020}
    rows = [
        response(1, "CORN", 2020, 200, json.dumps({"data": [rec("1")]}), 1),
        response(2, "CORN", 2020, 200, json.dumps({"data": [rec("2"), rec("3")]}), 5),
        response(3, "CORN", 2020, 200, '{"data": [', 9),  # cut off: not used
        response(4, "HAY & HAYLAGE", 2020, 400, "bad request", 1),
        response(5, "RICE", 2020, 200, json.dumps({"message": "none"}), 1),
        response(6, "OATS", 2020, 200, json.dumps({"data": [rec("1")] * 3}), 1),
        response(6, "OATS", 2020, 200, json.dumps({"data": [rec("1")] * 3}), 1),  # a copy
        response(7, "BEANS", 2020, 200, json.dumps({"data": []}), 1),
    ]
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    staged, rejects = ingest_records(df, FeedProfile(max_rows=3))
    got = Counter((r["commodity_key"], r["value_text"]) for r in staged.collect())
    assert got == Counter({("CORN", "2"): 1, ("CORN", "3"): 1})
    reasons = {r["commodity_desc"]: (r["reason"], r["n_attempts"]) for r in rejects.collect()}
    assert reasons == {"HAY & HAYLAGE": ("failed", 1), "RICE": ("undecodable", 1), "OATS": ("oversize", 1)}


def test_ingest_takes_copied_responses_once_and_skips_mixed_arrays(spark):
    # Invented responses; the latest OATS body holds a text that looks like a record.
    good = json.dumps({"data": [{"Value": 12345678.9}, {"Value": "(D)"}]})
    rows = [response(1, "OATS", 2020, 200, good, 1)] * 2
    rows += [response(2, "OATS", 2020, 200, json.dumps({"data": [{"Value": 1}, '{"Value": 2}']}), 5)]
    path = f"{run_folder(spark, 'copies-test')}/responses"
    spark.createDataFrame(rows, RESPONSE_SCHEMA).repartition(3).write.parquet(path)
    for with_row_ref in (False, True):
        staged, rejects = ingest_records(read_responses(spark, path, with_row_ref))
        assert sorted(r["value_text"] for r in staged.collect()) == ["(D)", "12345678.9"]
        assert rejects.count() == 0


def test_slice_grid_pairs_names_with_years_from_start(spark):
    rows = [("commodity_desc", json.dumps({"commodity_desc": ["A", "B", "A"]}), None),
            ("year", json.dumps({"year": ["2014", "2015", " 2026 ", "x", "2015"]}), None)]
    grid = slice_grid(spark.createDataFrame(rows, "field string, body string, fetched_at timestamp"), 2015)
    assert sorted(map(tuple, grid.collect())) == [("A", 2015), ("A", 2026), ("B", 2015), ("B", 2026)]


def test_fetch_retries_throttling_then_succeeds():
    answers = iter([(429, "slow down"), (None, None), (200, '{"data": []}')])
    seen = []
    slept = []

    def transport(params):
        seen.append(params)
        return next(answers)

    out = fetch_with_retries(transport, {"commodity_desc": "HAY & HAYLAGE"}, FetchPolicy(max_attempts=5, first_delay=1), slept.append)
    assert [a[1] for a in out] == [429, None, 200]
    assert slept == [1, 2]
    assert seen[0]["commodity_desc"] == "HAY & HAYLAGE"


def test_fetch_gives_up_after_max_attempts():
    out = fetch_with_retries(lambda p: (503, "down"), {}, FetchPolicy(max_attempts=3, first_delay=0), lambda s: None)
    assert [a[0] for a in out] == [1, 2, 3]


def test_elements_that_are_no_records_are_counted_but_not_loaded(spark):
    df = spark.createDataFrame([response(1, "S", 2020, 200, '{"data": [{"Value": "1"}, 7, null, "{}"]}', 1)], RESPONSE_SCHEMA)
    assert accepted_responses(df).first().n_records == 4
    assert [r.reason for r in ingest_records(df)[1].collect()] == ["undecodable"]
    assert {r.n_records for r in record_schema_drift(df).collect()} == {1}


def test_a_large_table_is_merged_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(merges, "MERGE_ROWS", 10)
    old = landing(spark, [{"id": f"i{i}", "year": 2015} for i in range(200)])
    new = landing(spark, [{"id": f"i{i}", "year": 2020} for i in range(150, 250)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # large tables are not broadcast
    try:
        merged = merges.upsert_by_id(old, new)
        assert {(r.id, r.year) for r in merged.collect()} == {(f"i{i}", 2015 if i < 150 else 2020) for i in range(250)}
        assert merged.rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set(threshold, before)
