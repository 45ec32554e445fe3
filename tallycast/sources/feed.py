"""Landed responses from the daily census service: one JSON line per request, with its payload."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallycast.columns import (
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    FEED_POSITION_COLUMNS,
    OBSERVATION_COLUMNS,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.dates import parse_instant, to_utc_date
from tallycast.functions.numbers import is_junk, parse_count
from tallycast.operators.latest import latest_per_key
from tallycast.sources.catalog import columns_ddl
from tallycast.sources.export import Site

ANSWER_SCHEMA = (
    f"fetch_id bigint, {SHELTER_ID} bigint, {CITY_ID} bigint, requested_date date, "
    "fetched_at timestamp_ntz, http_status int, payload string"
)
_CORRUPT_RECORD = "_corrupt_record"
LANDED_ANSWER_SCHEMA = f"{ANSWER_SCHEMA}, {_CORRUPT_RECORD} string"

# Possible outcomes for a request or record, ordered from worst to best.
FAILED, MALFORMED, NO_RECORDS, REJECTED, LOADED = OUTCOMES = (
    "failed",
    "malformed",
    "no_records",
    "rejected",
    "loaded",
)

_HTTP_OK = 200
_RECORD = f"struct<{columns_ddl((CENSUS_DATE, *COUNT_COLUMNS), 'string')}>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an unquoted numeric field value. A quote after a letter or digit always ends a string.
_BARE_NUMBER = (
    r'(\w"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def read_answers(spark: SparkSession, path: str, site: Site | None = None) -> DataFrame:
    """Recursively read landed responses from JSON files under ``path``; see ``load_answers``."""
    return load_answers(spark.read.option("recursiveFileLookup", True), path, site)


def load_answers(
    reader: DataFrameReader | DataStreamReader, path: str, site: Site | None
) -> DataFrame:
    """Load response envelopes from JSON Lines, or raw response bodies for a single ``site``.

    Each site file is one JSON array of records. If files cover the same day, the most recently
    modified one takes precedence.
    """
    if site is None:
        return _keep_corrupt_records(reader.json(str(path), LANDED_ANSWER_SCHEMA))
    return reader.text(str(path), wholetext=True).select(
        unix_micros("_metadata.file_modification_time").alias("fetch_id"),
        lit(site.shelter_id).cast("bigint").alias(SHELTER_ID),
        lit(site.city_id).cast("bigint").alias(CITY_ID),
        lit(None).cast("date").alias("requested_date"),
        lit(_HTTP_OK).alias("http_status"),
        col("value").alias("payload"),
    )


def _keep_corrupt_records(landed_df: DataFrame) -> DataFrame:
    """Convert corrupt lines to responses with a null shelter ID, so they are quarantined."""
    is_well_formed = isnull(_CORRUPT_RECORD)
    return landed_df.withColumns(
        {
            SHELTER_ID: when(is_well_formed, col(SHELTER_ID)),
            "payload": coalesce(_CORRUPT_RECORD, "payload"),
        }
    ).drop(_CORRUPT_RECORD)


def _end_sentinel(payload: Column) -> Column:
    """Return a sentinel the payload cannot spoof, as it would have to contain its own hash."""
    return xxhash64(payload).cast("string")


def _parse_payload(payload: Column) -> Column:
    """Parse ``{"parts":[<payload>,[<sentinel record>]]}`` for ``_extract_records``.

    ``from_json`` alone would accept a single object, ignore text after the array, tolerate some
    syntax errors, and reformat numbers (``1e3`` as ``1000.0``). Wrapping the payload exposes the
    first three, and quoting the numbers prevents the last.
    """
    quoted = regexp_replace(payload, _BARE_NUMBER, '$1"$2"')
    suffix = (lit(f',[{{"{CENSUS_DATE}":"'), _end_sentinel(payload), lit('"}]]}'))
    wrapped = concat(lit('{"parts":['), quoted, *suffix)
    schema = f"parts array<array<{_RECORD}>>, {_CORRUPT_RECORD} string"
    return from_json(wrapped, schema, _STRICT_JSON)


def _extract_records(parsed: Column, payload: Column) -> Column:
    """Return the records if the payload is exactly one array of objects, otherwise null."""
    records = get(parsed["parts"], 0)
    trailer = get(parsed["parts"], 1)
    is_well_formed = parsed[_CORRUPT_RECORD].isNull() & (
        get(trailer, 0)[CENSUS_DATE] == _end_sentinel(payload)
    )
    return when(is_well_formed & ~exists(records, isnull), records)


def parse_answers(responses_df: DataFrame) -> DataFrame:
    """Parse responses into one row per record, with typed fields and an ``outcome``.

    A response without records still yields one row. Only invalid rows keep their text in ``raw``,
    to keep payloads out of downstream shuffles.
    """
    has_source_ids = isnotnull("fetch_id") & isnotnull(SHELTER_ID)
    is_http_ok = col("http_status").eqNullSafe(_HTTP_OK)
    fetch_outcome = (
        when(has_source_ids & ~is_http_ok, FAILED)
        .when(isnull("records"), MALFORMED)
        .when(size("records") == 0, NO_RECORDS)
    )
    payload = when(has_source_ids & is_http_ok, col("payload"))
    records_df = (
        responses_df.withColumn("parsed", _parse_payload(payload))
        .withColumn("records", _extract_records(col("parsed"), col("payload")))
        .select("*", fetch_outcome.alias("fetch_outcome"))
        .select("*", posexplode_outer("records").alias("index", "record"))
        .withColumn("census_time", parse_instant(col(f"record.{CENSUS_DATE}")))
    )
    is_invalid = greatest(
        isnull("census_time"), *(is_junk(f"record.{c}") for c in COUNT_COLUMNS)
    )
    outcome = coalesce("fetch_outcome", when(is_invalid, REJECTED).otherwise(LOADED))
    raw = when(col("outcome") == MALFORMED, col("payload")).when(
        col("outcome") == REJECTED, to_json("record")
    )
    return records_df.withColumn("outcome", outcome).select(
        "fetch_id",
        (col("index") + 1).alias("record_no"),
        SHELTER_ID,
        CITY_ID,
        "requested_date",
        "census_time",
        to_utc_date("census_time").alias(CENSUS_DATE),
        *(parse_count(f"record.{c}").alias(c) for c in COUNT_COLUMNS),
        "outcome",
        raw.alias("raw"),
    )


def deduplicated_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_answers``, deduplicating redelivered responses."""
    columns = (
        *FEED_POSITION_COLUMNS,
        SHELTER_ID,
        CITY_ID,
        "census_time",
        CENSUS_DATE,
        *COUNT_COLUMNS,
    )
    return parsed_df.filter(col("outcome") == LOADED).select(*columns).distinct()


def valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_answers`` in the observations table schema."""
    return parsed_df.filter(col("outcome") == LOADED).select(
        *OBSERVATION_COLUMNS, *FEED_POSITION_COLUMNS
    )


def feed_days(parsed_df: DataFrame) -> DataFrame:
    """Return the latest of the ``valid_records`` for each shelter and day."""
    return latest_per_key(
        valid_records(parsed_df), SHELTER_DATE_KEY, FEED_POSITION_COLUMNS
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return malformed payloads and rejected records from ``parse_answers``, with raw text."""
    invalid_df = parsed_df.filter(col("outcome").isin(MALFORMED, REJECTED))
    return invalid_df.select(
        *FEED_POSITION_COLUMNS, SHELTER_ID, "requested_date", "outcome", "raw"
    )
