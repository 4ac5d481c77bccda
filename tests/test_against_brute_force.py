"""Queries without reference SQL, checked against plain-Python versions over the tables."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from furrow.jobs import analytics
from furrow.schema import RECORD_MEMBERS

SCALES = ["sf0.001", "odd"]


def responses(tables_dir):
    rows = pq.read_table(f"{tables_dir}/feed_responses.parquet").to_pylist()
    return list({r["response_id"]: r for r in rows}.values())  # copies count once


def data_of(row):
    if row["status"] != 200 or row["body"] is None:
        return None
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return None
    return doc["data"]


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.mark.parametrize("scale", SCALES)
def test_unnest_envelope(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    for r in responses(d):
        data = data_of(r)
        for i, e in enumerate(data or []):
            if isinstance(e, dict):
                want[(r["response_id"], i, *[as_text(e.get(m)) for m in RECORD_MEMBERS])] += 1
    got = Counter(tuple(x) for x in analytics.unnest_envelope(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_record_schema_drift(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    want = Counter()
    for r in responses(d):
        for e in data_of(r) or []:
            if isinstance(e, dict):
                for m in RECORD_MEMBERS:
                    if m not in e:
                        want[(m, "missing")] += 1
                for k in e:
                    if k not in RECORD_MEMBERS:
                        want[(k, "extra")] += 1
    got = {(r["field"], r["kind"]): r["n_records"] for r in analytics.record_schema_drift(spark, d).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    groups = defaultdict(list)
    for r in pq.read_table(f"{d}/landing_observations.parquet", columns=["short_desc", "value"]).to_pylist():
        if r["value"] is not None:
            groups[r["short_desc"]].append(r["value"])
    got = {r["short_desc"]: r for r in analytics.approx_value_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n = len(values)
        row = got[key]
        assert row["n_values"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert v in values
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_row_ids(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    rows = pq.read_table(f"{d}/staged_observations.parquet").to_pylist()
    got = dict(analytics.assign_row_ids(spark, d).collect())
    assert len(got) == len(rows) and len(set(got.values())) == len(rows)
    # Every id is 24 lower-case hex digits, and a second run gives the same ids.
    assert all(len(v) == 24 and set(v) <= set("0123456789abcdef") for v in got.values())
    assert dict(analytics.assign_row_ids(spark, d).collect()) == got
