"""Fetching slices from the live statistics service, in parallel.

The fetch plan is a DataFrame of slices (see `slice_grid`). Its rows are spread over a bounded
number of tasks, and each task fetches its slices one after another with its own connection,
so the request rate is capped by the number of tasks. Every attempt becomes one row shaped like
`feed_responses` (status NULL for a timeout or connection failure), which callers should write
once and read back: the fetch is a side effect and must not run again for every action.

Parameters are URL-encoded per request ('&' in a commodity name stays part of the value), every
request has a timeout, and throttled (429), failed (5xx), timed-out or broken-off requests are
retried with a doubling delay, up to a fixed number of attempts. Only a refused connection or an
unknown host name ends a slice early.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# What one request returns: (HTTP status or None when none arrived, body text or None).
Transport = Callable[[dict[str, str]], tuple[int | None, str | None]]

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("commodity_desc", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("state_alpha", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


@dataclass(frozen=True)
class FetchPolicy:
    """How hard to try: attempts per slice, first retry delay (doubling), request timeout,
    pause after each success, and the number of tasks fetching at once."""

    max_attempts: int = 10
    first_delay: float = 1.0
    timeout: float = 60.0
    pause: float = 0.0
    tasks: int = 4


def http_transport(base_url: str, key: str, timeout: float) -> Transport:
    """A transport that sends GET `base_url?key=...&field=value...` with a timeout."""

    def send(params: dict[str, str]) -> tuple[int | None, str | None]:
        import http.client  # submodules are imported where the request runs
        import socket
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({"key": key, **params})
        try:
            try:
                with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as reply:
                    return reply.status, reply.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.IncompleteRead, http.client.BadStatusLine) as err:
            # URLError wraps what went wrong while connecting.
            if isinstance(getattr(err, "reason", err), (ConnectionRefusedError, socket.gaierror)):
                raise ConnectionError(str(err)) from err
            return None, None

    return send


def fetch_with_retries(
    transport: Transport, params: dict[str, str], policy: FetchPolicy, sleep=time.sleep
) -> list[tuple[int, int | None, str | None, dt.datetime]]:
    """Attempts for one slice: (attempt, status, body, fetched_at), stopping at the first
    answer that is not worth retrying."""
    out = []
    delay = policy.first_delay
    for attempt in range(1, policy.max_attempts + 1):
        fetched_at = dt.datetime.now(dt.timezone.utc)
        try:
            status, body = transport(params)
        except ConnectionError:  # not reachable at all: trying again at once is no use
            out.append((attempt, None, None, fetched_at))
            break
        out.append((attempt, status, body, fetched_at))
        if status is not None and status not in RETRY_STATUSES:
            if status == 200 and policy.pause:
                sleep(policy.pause)
            break
        if attempt < policy.max_attempts:
            sleep(delay)
            delay *= 2
    return out


def fetch_slices(
    grid: DataFrame,
    make_transport: Callable[[], Transport],
    policy: FetchPolicy = FetchPolicy(),
    state: str = "US",
) -> DataFrame:
    """One row per attempt for every (commodity_desc, year) of `grid`, restricted to `state`.

    `make_transport` runs once per task on the executors (so each task has its own session).
    """
    # Ship this module's functions with the task, so executors need not have it installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for batch in batches:
            for name, year in zip(batch["commodity_desc"], batch["year"], strict=True):
                params = {"state_alpha": state, "commodity_desc": name, "year": str(int(year))}
                # Each slice is passed on before the next is fetched: bodies can be large.
                for attempt, status, body, fetched_at in fetch_with_retries(transport, params, policy):
                    own = f"{name}\n{year}\n{state}\n{attempt}\n{fetched_at.isoformat()}".encode()
                    response_id = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "big") >> 1
                    row = (response_id, name, int(year), state, attempt, status, body, fetched_at)
                    yield pd.DataFrame([row], columns=FETCH_SCHEMA.fieldNames()).astype({"year": "int32", "attempt": "int32", "status": "Int32"})

    return (
        grid.select("commodity_desc", "year")
        .repartition(policy.tasks)
        .mapInPandas(run, FETCH_SCHEMA)
    )


TERMS_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("terms", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)


def fetch_by_terms(requests: DataFrame, connect: Callable[[str], Transport], policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """One row per attempt for every row of `requests`: an `endpoint` and a map of `terms`, which the
    service takes as field equals value. Terms without a value are left out; a request needs no terms.

    `connect` gives the transport of an endpoint and runs on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transports: dict[str, Transport] = {}
        for batch in batches:
            for endpoint, terms in zip(batch["endpoint"], batch["terms"], strict=True):
                if endpoint not in transports:
                    transports[endpoint] = connect(endpoint)
                params = {field: value for field, value in dict(terms or {}).items() if value is not None}
                for attempt in fetch_with_retries(transports[endpoint], params, policy):
                    yield pd.DataFrame([(endpoint, params, *attempt)], columns=TERMS_SCHEMA.fieldNames()).astype({"attempt": "int32", "status": "Int32"})

    return requests.select("endpoint", "terms").repartition(policy.tasks).mapInPandas(run, TERMS_SCHEMA)
