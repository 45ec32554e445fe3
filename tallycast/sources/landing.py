"""Write archived tables, unchanged, to scratch files in the formats that the jobs ingest."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    unix_date,
    zeroifnull,
)

from tallycast.runtime import scratch_path
from tallycast.sources.csv_files import write_csv
from tallycast.sources.files import Folder

# Words that stay lowercase in the census export headers.
_MINOR_WORDS = {"in", "of", "with"}

# Accuracy for percentile_approx. Batch boundaries have a relative error of about 1 / accuracy.
_QUANTILE_ACCURACY = 100


def _to_title_case(name: str) -> str:
    return " ".join(
        word if word in _MINOR_WORDS else word.title() for word in name.split("_")
    )


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table with fewer files than cores, as each text file is parsed by one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df


def land_export(export: DataFrame) -> str:
    """Lands the census download as CSV with headers like ``Date of Census``; returns the path."""
    path = scratch_path(export.sparkSession)
    write_csv(
        _ensure_min_partitions(export).toDF(*map(_to_title_case, export.columns)), path
    )
    return path


def land_forecasts(forecasts: DataFrame) -> str:
    """Write the forecasts as CSV with headers like ``REFERENCE YEAR`` and return the path."""
    path = scratch_path(forecasts.sparkSession)
    write_csv(
        forecasts.toDF(*(_to_title_case(name).upper() for name in forecasts.columns)),
        path,
    )
    return path


def land_answers(responses: DataFrame) -> str:
    """Write the service responses as JSON Lines and return the path."""
    path = scratch_path(responses.sparkSession)
    _ensure_min_partitions(responses).write.json(path)
    return path


def land_deliveries(
    df: DataFrame, file_format: str, num_batches: int
) -> tuple[str, int]:
    """Distribute the rows round-robin across batches of compressed files, without a shuffle.

    Returns the path and the number of files per trigger needed for a stream to read them in
    ``num_batches`` micro-batches.
    """
    path = scratch_path(df.sparkSession)
    batch_index = pmod(monotonically_increasing_id(), lit(num_batches))
    options = {} if file_format == "parquet" else {"compression": "gzip"}
    writer = df.withColumn("delivery", batch_index).write.options(**options)
    writer.save(path, file_format, partitionBy="delivery")
    return path, _files_per_delivery(Folder(df.sparkSession, path), num_batches)


def land_in_arrival_order(
    df: DataFrame, arrival_col: str, num_batches: int
) -> tuple[str, int]:
    """Write Parquet batches like ``land_deliveries``, with earlier arrivals in earlier files."""
    folder = Folder(df.sparkSession, scratch_path(df.sparkSession))
    arrival_day = zeroifnull(unix_date(col(arrival_col).cast("date")))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(arrival_day, quantiles, _QUANTILE_ACCURACY)).first()[0]
        or []
    )
    batch_index = sum(((arrival_day > bound).cast("int") for bound in bounds), lit(0))
    for i in range(num_batches):
        df.filter(batch_index == i).write.parquet(folder.child(str(i)).path)
    return folder.path, _files_per_delivery(folder, num_batches)


def _files_per_delivery(folder: Folder, num_batches: int) -> int:
    return max(1, ceil(folder.count_matches("*/part-*") / num_batches))
