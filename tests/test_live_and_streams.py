"""Fetched slices flow into staging; the monitor counts late attempts too."""

import http.client
import io
import json
import socket
import urllib.error
import urllib.request
from datetime import datetime, timedelta, timezone

import pytest

from furrow.operators.slices import ingest_records
from furrow.plans.service import record_requests, value_list_requests
from furrow.schema import RESPONSE_SCHEMA
from furrow.session import run_folder
from furrow.sources.live import FetchPolicy, fetch_by_terms, fetch_slices, fetch_with_retries, http_transport


def transport():
    """A made-up service: throttles the first try of 2020, cannot be reached for RICE."""
    tries = {}

    def send(params):
        name, year = params["commodity_desc"], params["year"]
        tries[name, year] = tries.get((name, year), 0) + 1
        if name == "RICE":
            raise ConnectionError("no route")
        if year == "2020" and tries[name, year] == 1:
            return 429, "slow down"
        return 200, json.dumps({"data": [{"commodity_desc": name, "year": int(year), "Value": "1,234"}]})

    return send


def test_fetched_slices_can_be_staged_in_any_time_zone(spark):
    grid = spark.createDataFrame([("CORN", 2020), ("CORN", 2021), ("RICE", 2020)], "commodity_desc string, year int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        out = f"{run_folder(spark, 'live-test')}/attempts"
        fetch_slices(grid, transport, FetchPolicy(first_delay=0.01, tasks=2)).write.parquet(out)
        attempts = spark.read.parquet(out)
        rows = attempts.selectExpr("*", "unix_seconds(fetched_at) AS at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.commodity_desc, r.year, r.attempt, r.status) for r in rows if r.status) == [("CORN", 2020, 1, 429), ("CORN", 2020, 2, 200), ("CORN", 2021, 1, 200)]
    assert [(r.attempt, r.status) for r in rows if r.commodity_desc == "RICE"] == [(1, None)]
    assert len({r.response_id for r in rows}) == len(rows)
    assert all(abs(r.at - datetime.now(timezone.utc).timestamp()) < 600 for r in rows)
    staged, rejects = ingest_records(attempts.select(*RESPONSE_SCHEMA.fieldNames()))
    assert sorted((r.commodity_desc, r.year, r.value_text) for r in staged.collect()) == [("CORN", "2020", "1,234"), ("CORN", "2021", "1,234")]
    assert [(r.commodity_desc, r.reason) for r in rejects.collect()] == [("RICE", "failed")]


def test_requests_by_any_terms(spark):
    def connect(endpoint):
        """A made-up service that repeats what it was asked."""
        return lambda params: (200, json.dumps([endpoint, params], sort_keys=True))

    choices = spark.createDataFrame([("HAY & HAYLAGE", 2020), ("CORN", None)], "commodity_desc string, year int")
    asked = value_list_requests(spark, ["Value", "zip_5"]).unionByName(record_requests(choices, state_alpha="IA"))
    rows = fetch_by_terms(asked, connect, FetchPolicy(tasks=2)).collect()
    assert sorted(r.body for r in rows) == sorted(json.dumps(x, sort_keys=True) for x in [
        ["get_param_values", {"param": "Value"}], ["get_param_values", {"param": "zip_5"}],
        ["api_GET", {"commodity_desc": "HAY & HAYLAGE", "year": "2020", "state_alpha": "IA"}], ["api_GET", {"commodity_desc": "CORN", "state_alpha": "IA"}],
    ])
    assert all((r.attempt, r.status) == (1, 200) and json.loads(r.body) == [r.endpoint, r.terms] for r in rows)
    with pytest.raises(ValueError):
        value_list_requests(spark, ["nothing"])


class Reply(io.BytesIO):
    """A made-up answer, which breaks off while it is read if `error` is given."""

    status = 200

    def __init__(self, error=None):
        super().__init__(b"{}")
        self.error = error

    def read(self, *size):
        if self.error:
            raise self.error
        return super().read(*size)


def attempts_with(monkeypatch, *outcomes):
    left = iter(outcomes)

    def urlopen(url, timeout):
        outcome = next(left)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    got = fetch_with_retries(http_transport("http://service.invalid", "none", 1), {}, FetchPolicy(), sleep=lambda s: None)
    return [status for _, status, _, _ in got]


def test_broken_off_requests_are_retried(monkeypatch):
    broken = [
        urllib.error.URLError(ConnectionResetError()), http.client.RemoteDisconnected(), TimeoutError(), Reply(ConnectionResetError()), Reply(http.client.IncompleteRead(b"{")),
        urllib.error.HTTPError("", 500, "", {}, Reply(ConnectionResetError())),
    ]
    assert attempts_with(monkeypatch, *broken, Reply()) == [None] * len(broken) + [200]


@pytest.mark.parametrize("reason", [ConnectionRefusedError(), socket.gaierror()])
def test_an_unreachable_service_is_asked_once(monkeypatch, reason):
    assert attempts_with(monkeypatch, urllib.error.URLError(reason), Reply()) == [None]


def attempts(spark, folder, rows):
    df = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)
    return folder
