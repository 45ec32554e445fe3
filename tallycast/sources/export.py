"""The bulk census download: CSV lines whose date and counts are loosely formatted text."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from tallycast.columns import (
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    OBSERVATION_COLUMNS,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.dates import parse_day
from tallycast.functions.numbers import is_junk, parse_count
from tallycast.operators.latest import latest_per_key
from tallycast.sources.csv_files import RAGGED, read_csv, with_ragged_column

LINE = "line_id"
EXPORT_COLUMNS = {
    **dict.fromkeys((LINE, SHELTER_ID, CITY_ID), "bigint"),
    **dict.fromkeys((CENSUS_DATE, *COUNT_COLUMNS), "string"),
}


class Site(NamedTuple):
    """The IDs to assign to a single-series export that has no ID columns."""

    shelter_id: int
    city_id: int


def read_export(spark: SparkSession, path: str, site: Site | None = None) -> DataFrame:
    """Read the required export columns, leaving the date and counts as strings.

    With a ``site``, the ID columns are optional and rows are numbered in file order by default.
    """
    default_ids = site and {
        LINE: monotonically_increasing_id(),
        SHELTER_ID: lit(site.shelter_id),
        CITY_ID: lit(site.city_id),
    }
    return read_csv(spark, path, EXPORT_COLUMNS, default_ids, keep_ragged=True)


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse dates and counts and flag invalid rows. Only those keep their text in ``raw``."""
    parsed_cols = {
        CENSUS_DATE: parse_day(CENSUS_DATE),
        **{c: parse_count(c) for c in COUNT_COLUMNS},
    }
    raw_struct = struct(*EXPORT_COLUMNS, RAGGED)
    typed_df = with_ragged_column(raw_df).withColumns(
        {"raw": raw_struct, **parsed_cols}
    )
    has_invalid_count = greatest(
        *(isnull(c) & is_junk(f"raw.{c}") for c in COUNT_COLUMNS)
    )
    flagged_df = typed_df.withColumn(
        "is_faulty", isnull(SHELTER_ID) | isnull(CENSUS_DATE) | has_invalid_count
    )
    raw = when(col("is_faulty"), col("raw")).alias("raw")
    return flagged_df.select(LINE, *OBSERVATION_COLUMNS, "is_faulty", raw)


def export_observations(parsed_df: DataFrame) -> DataFrame:
    """Return the last valid row per shelter and day from ``parse_lines`` output."""
    valid_df = parsed_df.filter(~col("is_faulty")).select(LINE, *OBSERVATION_COLUMNS)
    return latest_per_key(valid_df, SHELTER_DATE_KEY, [LINE]).drop(LINE)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw invalid rows from ``parse_lines``, with validation errors in ``faults``."""
    is_date_missing = coalesce(trim(CENSUS_DATE), lit("")) == ""
    errors = {
        SHELTER_ID: when(isnull(SHELTER_ID), "missing"),
        CENSUS_DATE: when(is_date_missing, "missing").when(
            parse_day(CENSUS_DATE).isNull(), "bad_date"
        ),
        **{c: when(is_junk(c), "bad_number") for c in COUNT_COLUMNS},
    }
    errors = {name: when(isnull(RAGGED), error) for name, error in errors.items()}
    errors[RAGGED] = when(isnotnull(RAGGED), "wrong_cell_count")
    field_checks = [
        struct(
            lit(name).alias("column_name"),
            error.alias("problem"),
            when(error != "missing", col(name).cast("string")).alias("raw_value"),
        )
        for name, error in errors.items()
    ]
    failed_checks = F.filter(
        array(*field_checks), lambda check: check["problem"].isNotNull()
    )
    return (
        parsed_df.filter("is_faulty")
        .select("raw.*")
        .withColumn("faults", failed_checks)
    )


def invalid_cells(rejected_df: DataFrame) -> DataFrame:
    """Explode ``rejected_lines`` output into one row per invalid field."""
    return rejected_df.select(LINE, inline("faults"))
