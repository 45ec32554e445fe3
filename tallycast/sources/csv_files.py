"""Read and write RFC 4180 CSV files with headers, doubled quotes and multiline fields."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, isnull, lit, when

from tallycast.errors import SourceError
from tallycast.functions.labels import normalize_header
from tallycast.operators.schema import require_columns

RAGGED = "ragged_line"

# Multiline CSV files are not splittable across tasks, so keep them small.
_ROWS_PER_FILE = 1_000_000

# If unset, charToEscapeQuoteEscaping is NUL, which the parser would drop from quoted fields.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV without trimming whitespace. The path must not already exist."""
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_DIALECT
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    defaults: Mapping[str, Column] | None = None,
    keep_ragged: bool = False,
) -> DataFrame:
    """Read ``columns``, a mapping of normalized header to type, regardless of column order.

    Values that are empty or cannot be cast become null. All files must have the same header.
    Columns missing from the header take their values from ``defaults``.

    A ragged row has a different field count than the header, so none of its values are reliable.
    It fails the read unless ``keep_ragged`` is set, in which case its fields are null and its raw
    text is stored in the ``RAGGED`` column.

    Raises:
        SourceError: The path is missing or cannot be read as CSV.
        SchemaError: A required column is not in the header and has no default.
    """
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, columnPruning=False
    )
    try:
        schema = reader.csv(str(path), **_DIALECT).schema
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"Cannot read CSV from {path}: {error}") from error
    names = list(map(normalize_header, schema.names))
    raw_df = reader.csv(
        str(path),
        schema.add(RAGGED, "string"),
        mode="PERMISSIVE" if keep_ragged else "FAILFAST",
        columnNameOfCorruptRecord=RAGGED,
        **_DIALECT,
    ).toDF(*names, RAGGED)
    missing_cols = {
        name: value for name, value in (defaults or {}).items() if name not in names
    }
    raw_df = raw_df.withColumns(missing_cols)
    require_columns(raw_df, columns, f"The CSV at {path}")
    typed_df = raw_df.select(
        *(
            when(isnull(RAGGED), col(c).try_cast(dtype)).alias(c)
            for c, dtype in columns.items()
        ),
        btrim(RAGGED, lit("\r\n")).alias(RAGGED),
    )
    return typed_df if keep_ragged else typed_df.drop(RAGGED)


def with_ragged_column(df: DataFrame) -> DataFrame:
    """Add a null ``RAGGED`` column if missing, so non-CSV input matches ``read_csv`` output."""
    if RAGGED in df.columns:
        return df
    return df.withColumn(RAGGED, lit(None).cast("string"))
