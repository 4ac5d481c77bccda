"""Slices: what one request to the service returns, and the choice of response for each.

A slice is a (commodity_desc, year, state_alpha) request. It may have been fetched several
times; the response a load uses is its latest successful one whose body decodes, judged by
`fetched_at` and then `response_id`, never by arrival order. The choice is an aggregation
(`max` over a struct that sorts by fetch time first), so it is partially computed in every task
and a slice's responses are never gathered and sorted in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions import commodity_key, short_digest, strip_blanks
from furrow.profile import DEFAULT_PROFILE, FeedProfile
from furrow.schema import DOC_ID, PARTITION_KEY, RECORD_MEMBERS, SLICE_KEY, STAGED_COLUMNS
from furrow.sources.responses import (
    data_array,
    drop_copies,
    element_count,
    if_ok,
    member_names,
    parse_record,
    record_count,
    record_fields,
)
from furrow.sources.tables import ROW_FILE, ROW_INDEX

# Why a slice is not loaded.
REJECT_FAILED = "failed"            # no status-200 response
REJECT_UNDECODABLE = "undecodable"  # status-200 responses, none with a decodable body
REJECT_OVERSIZE = "oversize"        # accepted response holds max_rows records or more


def _latest(cond: Column, *payload: Column) -> Column:
    """Among rows where `cond` holds, the struct (fetched_at, response_id, *payload) of the
    latest one; NULL when no row qualifies."""
    return F.max(F.when(cond, F.struct(F.col("fetched_at"), F.col("response_id"), *payload)))


def national_scope(responses: DataFrame, profile: FeedProfile = DEFAULT_PROFILE) -> DataFrame:
    """Responses of the profile's state from its start year on."""
    return responses.where(
        (F.col("state_alpha") == F.lit(profile.state)) & (F.col("year") >= F.lit(profile.start_year))
    )


def accepted_responses(responses: DataFrame, key: Sequence[str] = SLICE_KEY) -> DataFrame:
    """Per slice with a decodable status-200 response: the latest one's response_id,
    fetched_at, attempt and its number of records (`n_records`)."""
    parsed = responses.select(*key, "response_id", "fetched_at", "attempt", if_ok(element_count()).cast("long").alias("n_records"))
    best = parsed.groupBy(*key).agg(
        _latest(
            F.col("n_records").isNotNull(),
            F.col("attempt"),
            F.col("n_records"),
        ).alias("_best")
    )
    return best.where(F.col("_best").isNotNull()).select(
        *key,
        F.col("_best.response_id").alias("response_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        F.col("_best.attempt").alias("attempt"),
        F.col("_best.n_records").alias("n_records"),
    )


def slice_counts(responses: DataFrame) -> DataFrame:
    """Record count of each slice's accepted response: the figure the size limit is checked on."""
    return accepted_responses(responses).select(*SLICE_KEY, F.col("n_records").alias("n_rows"))


def judge_slices(scoped: DataFrame, profile: FeedProfile, n_records: Column) -> DataFrame:
    """Per slice: why it is rejected (`reason`, NULL when it is accepted), its attempts and last
    status, and the identity of its latest usable response (`_best`).

    `n_records` counts the records of a body, and is NULL where a load can't use it. Only this number
    and the narrow columns are shuffled, never a body.
    """
    narrow = ["commodity_desc", "year", "response_id", "fetched_at", "status"]
    row_ref = [c for c in (ROW_FILE, ROW_INDEX) if c in scoped.columns]
    light = scoped.select(*narrow, *row_ref, if_ok(n_records).alias("_n"))
    per_slice = light.groupBy("commodity_desc", "year").agg(
        F.count_distinct("response_id").alias("n_attempts"),
        F.max(F.col("status") == 200).alias("_has_ok"),
        _latest(F.lit(True), F.col("status").alias("status"))["status"].alias("last_status"),
        _latest(F.col("_n").isNotNull(), F.col("_n"), *[F.col(c) for c in row_ref]).alias("_best"),
    )
    reason = (
        F.when(~F.coalesce(F.col("_has_ok"), F.lit(False)), REJECT_FAILED)
        .when(F.col("_best").isNull(), REJECT_UNDECODABLE)
        .when(F.col("_best._n") >= profile.max_rows, REJECT_OVERSIZE)
    )
    return per_slice.select(
        "commodity_desc", "year", reason.alias("reason"), "n_attempts", "last_status", "_best"
    )


def slice_rejects(responses: DataFrame, profile: FeedProfile = DEFAULT_PROFILE) -> DataFrame:
    """Slices of the profile's scope that ingestion rejects, with reason, attempts and last status."""
    judged = judge_slices(national_scope(responses, profile), profile, element_count())
    return judged.where(F.col("reason").isNotNull()).drop("_best")


def chosen_responses(scoped: DataFrame, judged: DataFrame) -> DataFrame:
    """The row of `scoped` that each accepted slice of `judged` uses, once per slice.

    Rows with a file position are matched by it. Others are matched by slice, fetch time and id, and
    copies among them are dropped.
    """
    by_position = ROW_FILE in scoped.columns
    own = ["commodity_desc", "year"]
    chosen = [ROW_FILE, ROW_INDEX] if by_position else ["response_id", "fetched_at"]
    wanted = judged.where(F.col("reason").isNull()).select(
        *[F.col(c).alias(f"_want_{c}") for c in own],
        *[F.col("_best")[c].alias(f"_want_{c}") for c in chosen],
    )
    same = F.lit(True)
    for c in [*own, *chosen]:
        same = same & F.col(c).eqNullSafe(F.col(f"_want_{c}"))
    rows = scoped.join(wanted, same, "left_semi")
    return rows if by_position else rows.dropDuplicates([*own, *chosen])


def ingest_records(
    responses: DataFrame,
    profile: FeedProfile = DEFAULT_PROFILE,
    batch: str = "ingest",
) -> tuple[DataFrame, DataFrame]:
    """Staged rows from saved responses, and the slices rejected with their reasons.

    Per slice of the profile's scope, the accepted response is the latest status-200 one
    whose body is an object with a `data` array of objects. Slices without one, or whose
    array holds `max_rows` records or more, are rejected whole. Every record of the others
    becomes one staged row; `doc_id` is derived from `batch`, the response and the record's
    position, so the same input and batch give the same ids on every run.

    The choice needs only ids, times and record counts; the bodies of the chosen responses are
    then picked out with a semi join.
    """
    scoped = national_scope(responses, profile)
    judged = judge_slices(scoped, profile, record_count())
    elements = chosen_responses(scoped.where(F.col("status") == 200), judged).select(
        "commodity_desc", "response_id", F.posexplode(data_array()).alias("record_index", "_element")
    )
    parsed_records = elements.select(
        short_digest(F.lit(batch), F.col("response_id"), F.col("record_index")).alias(DOC_ID),
        parse_record(F.col("_element")).alias("_record"),
        commodity_key(F.col("commodity_desc")).alias(PARTITION_KEY),
    )
    staged = parsed_records.select(DOC_ID, *record_fields("_record"), PARTITION_KEY)
    return staged.select(*STAGED_COLUMNS), judged.where(F.col("reason").isNotNull()).drop("_best")


def fetch_retry_summary(responses: DataFrame) -> DataFrame:
    """Per slice: attempts, throttled, server errors, timeouts, time span, final status and
    whether any attempt succeeded. Copies of a row count once."""
    light = responses.select(*SLICE_KEY, "response_id", "status", "fetched_at").dropDuplicates(["response_id"])
    status = F.col("status")
    return light.groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(status == 429, True)).alias("n_throttled"),
        F.count(F.when(status.between(500, 599), True)).alias("n_server_errors"),
        F.count(F.when(status.isNull(), True)).alias("n_timeouts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        _latest(F.lit(True), status.alias("status"))["status"].alias("final_status"),
        F.coalesce(F.max(status == 200), F.lit(False)).alias("succeeded"),
    )


def domain_values(domains: DataFrame) -> DataFrame:
    """One row per field and distinct string listed in its saved domain response.

    A body is a JSON object whose member named after the row's field is an array of strings;
    other bodies give no rows.
    """
    members = F.from_json("body", T.MapType(T.StringType(), T.StringType()))
    listed = F.from_json(F.element_at(members, F.col("field")), T.ArrayType(T.StringType()))
    raw = F.element_at(members, F.col("field"))
    return (
        domains.select("field", raw.alias("_raw"), listed.alias("_values"))
        .where(F.col("_raw").startswith("["))
        .select("field", F.explode("_values").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def slice_grid(domains: DataFrame, start_year: int = 2015) -> DataFrame:
    """Every known commodity paired with every known year from `start_year` (no upper bound).

    Both lists come from the saved field domains, which list the service's values; the grid
    is their product, built by attaching the (short) year list to each commodity and
    exploding it.
    """
    values = domain_values(domains)
    names = values.where(F.col("field") == "commodity_desc").select(F.col("value").alias("commodity_desc"))
    year_text = strip_blanks("value")
    years = (
        values.where((F.col("field") == "year") & year_text.rlike(r"^[+-]?[0-9]+$"))
        .select(year_text.try_cast("int").alias("year"))
        .where(F.col("year") >= start_year)
        .agg(F.array_sort(F.collect_set("year")).alias("_years"))
    )
    return (
        names.join(F.broadcast(years), how="cross")
        .select("commodity_desc", F.explode("_years").alias("year"))
    )


def pending_slices(
    grid: DataFrame, responses: DataFrame, profile: FeedProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Grid slices that still lack a usable response, with their attempt count and last status."""
    scoped = responses.where(F.col("state_alpha") == F.lit(profile.state)).select(
        "commodity_desc", "year", "response_id", "fetched_at", "status", if_ok(element_count()).isNotNull().alias("_usable")
    )
    done = scoped.groupBy("commodity_desc", "year").agg(
        F.count_distinct("response_id").alias("n_attempts"),
        _latest(F.lit(True), F.col("status").alias("status"))["status"].alias("last_status"),
        F.max("_usable").alias("_done"),
    )
    joined = grid.join(done, ["commodity_desc", "year"], "left")
    return joined.where(~F.coalesce(F.col("_done"), F.lit(False))).select(
        "commodity_desc",
        "year",
        F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
        "last_status",
    )


def record_schema_drift(responses: DataFrame) -> DataFrame:
    """Per member name: records lacking a known member ('missing') or carrying an unknown
    one ('extra'), over every record object of decodable status-200 responses."""
    records = drop_copies(responses).select(F.explode(if_ok(member_names())).alias("_names"))
    known = F.array(*[F.lit(m) for m in RECORD_MEMBERS])
    per_record = records.where(F.col("_names").isNotNull()).select(
        F.array_except(known, F.col("_names")).alias("_missing"),
        F.array_except(F.col("_names"), known).alias("_extra"),
    )
    findings = per_record.select(
        F.explode(
            F.concat(
                F.transform("_missing", lambda m: F.struct(m.alias("field"), F.lit("missing").alias("kind"))),
                F.transform("_extra", lambda m: F.struct(m.alias("field"), F.lit("extra").alias("kind"))),
            )
        ).alias("_f")
    )
    return findings.groupBy("_f.field", "_f.kind").agg(F.count(F.lit(1)).alias("n_records"))
