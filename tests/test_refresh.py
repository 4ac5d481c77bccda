"""Refreshes: from the service to the landing table, slice by slice, and behind integrity checks."""

import json
from datetime import datetime

import pytest
from furrow.operators.landing import assert_integrity, integrity_report
from furrow.plans.service import COUNTS, FIELD_VALUES, refresh_from_answers, save_answers
from furrow.profile import FeedProfile
from furrow.schema import LANDING_SCHEMA
from furrow.session import run_folder
from furrow.sources.live import FetchPolicy


def landing(spark, rows):
    """Made-up landing rows from (id, commodity_desc, year, value)."""
    fields = LANDING_SCHEMA.fieldNames()
    full = [dict.fromkeys(fields) | dict(zip(("id", "commodity_desc", "year", "value"), r)) | {"state_alpha": "US"} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in full], LANDING_SCHEMA)


def record(name, year, value):
    return {"commodity_desc": name, "year": year, "state_alpha": "US", "Value": value, "CV (%)": "1.0"}


def small_service(endpoint):
    """A made-up service: three commodities, of which BIG is too large and LOST cannot be counted."""

    def send(params):
        if endpoint == FIELD_VALUES:
            return 200, json.dumps({params["param"]: {"commodity_desc": ["CORN", "BIG", "LOST"], "year": ["2014", "2020", "2021"]}[params["param"]]})
        name, year = params["commodity_desc"], int(params["year"])
        if endpoint == COUNTS:
            return (400, "bad request") if name == "LOST" else (200, json.dumps({"count": 9 if name == "BIG" else 2}))
        return 200, json.dumps({"data": [record(name, year, "5"), record(name, year, "(D)")]})

    return send


def test_service_answers_are_saved_staged_and_published(spark):
    folder = run_folder(spark, "service-test")
    profile = FeedProfile(max_rows=5)
    tables = save_answers(spark, small_service, f"{folder}/answers", profile, FetchPolicy(first_delay=0.01, tasks=2))
    assert tables.counts().count() == 6
    assert sorted((r.commodity_desc, r.year) for r in tables.responses().collect()) == [("CORN", 2020), ("CORN", 2021)]
    got = refresh_from_answers(tables, [], f"{folder}/state", f"{folder}/landing", profile)
    assert sorted((r.commodity_desc, r.year, r.value) for r in got.collect()) == [("CORN", 2020, 5.0), ("CORN", 2021, 5.0)]
    plan = {(r.commodity_desc, r.decision) for r in spark.read.parquet(f"{folder}/state/plan").collect()}
    assert plan == {("CORN", "fetch"), ("BIG", "oversize"), ("LOST", "uncounted")}
