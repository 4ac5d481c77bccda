"""The whole job against the statistics service: list fields, plan slices, check their counts, fetch
the records, stage, clean and publish.

`save_answers` asks the live service and saves what it says in the form of the feed's tables;
`refresh_from_answers` runs the rest from such tables, whether saved just now or long ago.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.loads import TO_FETCH, precheck
from furrow.operators.slices import slice_grid
from furrow.plans.refresh import full_refresh
from furrow.profile import DEFAULT_PROFILE, FeedProfile
from furrow.schema import DOMAIN_SCHEMA, RECORD_MEMBERS
from furrow.sources.live import FetchPolicy, Transport, fetch_slices, fetch_with_retries, http_transport
from furrow.sources.tables import FeedTables

# Endpoints of the service: values of a field, number of records of a slice, the records.
FIELD_VALUES, COUNTS, RECORDS = "get_param_values", "get_counts", "api_GET"
PLANNED_FIELDS = ("commodity_desc", "year")

# Gives the transport of an endpoint.
Connect = Callable[[str], Transport]


def http_service(base_url: str, key: str, timeout: float = FetchPolicy.timeout) -> Connect:
    """The service at `base_url`, which has one folder for each endpoint."""
    return lambda endpoint: http_transport(f"{base_url}/{endpoint}/", key, timeout)


def field_lists(spark: SparkSession, connect: Connect, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """The service's lists of commodities and years: `field`, `body`, `fetched_at`."""
    rows = []
    for name in PLANNED_FIELDS:
        _, status, body, fetched_at = fetch_with_retries(connect(FIELD_VALUES), {"param": name}, policy)[-1]
        if status != 200:
            raise ConnectionError(f"the service did not list the values of {name} (status {status})")
        rows.append((name, body, fetched_at))
    return spark.createDataFrame(rows, DOMAIN_SCHEMA)


def value_list_requests(spark: SparkSession, fields: Sequence[str] = RECORD_MEMBERS) -> DataFrame:
    """Requests for the service's list of values of each field: `endpoint`, `terms`."""
    unknown = sorted(set(fields) - set(RECORD_MEMBERS))
    if unknown:
        raise ValueError(f"the service has no fields {unknown}")
    return spark.createDataFrame([(FIELD_VALUES, {"param": f}) for f in fields], "endpoint string, terms map<string,string>")


def record_requests(choices: DataFrame, **terms: str) -> DataFrame:
    """A request for the records of every row of `choices`, whose columns are named like fields of the
    service, with further `terms` that all requests share. NULL leaves a field open."""
    own = [x for c in choices.columns for x in (F.lit(c), F.col(c).cast("string"))]
    shared = [F.lit(x) for pair in terms.items() for x in pair]
    return choices.select(F.lit(RECORDS).alias("endpoint"), F.create_map(*own, *shared).alias("terms"))


def plan_slices(tables: FeedTables, profile: FeedProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every slice the service could have, with its count and whether to fetch it."""
    return precheck(slice_grid(tables.domains(), profile.start_year), tables.counts(), profile)


def save_answers(
    spark: SparkSession,
    connect: Connect,
    folder: str,
    profile: FeedProfile = DEFAULT_PROFILE,
    policy: FetchPolicy = FetchPolicy(),
) -> FeedTables:
    """Ask the service for field lists, counts and records, and save them as tables in `folder`.

    Records are requested only for slices that were counted below the size limit. Every step is
    written before the next reads it, so no request is repeated for a later step.
    """
    tables = FeedTables(spark, folder)

    def save(answers: DataFrame, name: str) -> None:
        answers.write.mode("errorifexists").parquet(tables.path(name))

    save(field_lists(spark, connect, policy), "param_domains")
    grid = slice_grid(tables.domains(), profile.start_year)
    counts = fetch_slices(grid, lambda: connect(COUNTS), policy, profile.state)
    save(counts.withColumnsRenamed({"response_id": "count_id", "fetched_at": "counted_at"}), "count_responses")
    wanted = plan_slices(tables, profile).where(F.col("decision") == TO_FETCH)
    save(fetch_slices(wanted, lambda: connect(RECORDS), policy, profile.state), "feed_responses")
    return tables


def refresh_from_answers(
    tables: FeedTables,
    exclusions: DataFrame | Sequence[str] | None,
    state_dir: str,
    target: str,
    profile: FeedProfile = DEFAULT_PROFILE,
    run_id: str = "",
) -> DataFrame:
    """Publish the records of every planned slice that was counted below the size limit.

    Responses of other slices are left out. In `state_dir`, `plan` says of every slice whether it was
    to be fetched, and `rejects` which of the fetched ones could not be used, and why.
    """
    spark = tables.spark
    plan_path = f"{state_dir}/plan"
    plan_slices(tables, profile).write.mode("overwrite").parquet(plan_path)
    wanted = spark.read.parquet(plan_path).where(F.col("decision") == TO_FETCH)
    responses = tables.responses(with_row_ref=True).join(wanted, ["commodity_desc", "year"], "left_semi")
    return full_refresh(spark, responses, exclusions, state_dir, target, profile, run_id=run_id)
