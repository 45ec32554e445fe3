"""DataFrame helpers shared by the corpus operators: row keys, staging and skewed joins."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallycast.llm.arrays import CHUNK_BYTES, text_chunk_slices
from tallycast.runtime import materialize, scratch_path, scratch_scope

DOC_ID = "doc_id"
TEXT = "text"

ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: Column | str = TEXT) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def hash128(*columns: Column | str) -> Column:
    """Return a 128-bit binary hash of the column values."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in range(2))
    return unhex(concat(*halves))


def row_key() -> Column:
    """Hash a row's id and text into a key that is usable even if ids are null or duplicated."""
    return hash128(DOC_ID, TEXT)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the columns of ``row_struct``, adding or replacing those given in ``results``."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF that passes it whole texts, a few megabytes at a time."""
    result_type = arrow_type(return_ddl)

    @arrow_udf(return_ddl)
    def map_texts(texts: pa.Array) -> pa.Array:
        results = [
            kernel(texts[chunk]).cast(result_type)
            for chunk in text_chunk_slices(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return lambda column: map_texts(sanitize_text(column))


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Mark a costly UDF nondeterministic so Catalyst does not copy it into filters and joins."""
    return function.asNondeterministic()


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count high enough to respect ``partition_size`` and use all cores."""
    return max(-(-total_size // partition_size), spark.sparkContext.defaultParallelism)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size, since a task holds several copies of each batch."""
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage and clean up their upstream shuffle files."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and clean up any intermediate tables it staged."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        result = build()
        with _shuffle_cleanup(spark):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_col: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, salting hot keys to spread them across tasks.

    The salt is a hash of ``salt_col``, and only lookup rows with hot keys are replicated. At most
    ``MAX_SALTED_KEYS`` keys are salted, which bounds the broadcast size; any hot key beyond that
    limit has at most 1/10,000 of the rows. Pass ``sizes`` (the key and ``count``) to reuse
    precomputed key counts.
    """
    if sizes is None:
        sizes = rows.groupBy(key).count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_factor = least(ceil(col("count") / ROWS_PER_SALT), lit(4 * num_partitions))
    hot_keys = sizes.where(col("count") > ROWS_PER_SALT).orderBy(desc("count"))
    salted_keys = (
        hot_keys.limit(MAX_SALTED_KEYS)
        .select(key, salt_factor.alias("_ways"))
        .toArrow()
    )
    if len(salted_keys) == 0:
        return rows.join(lookup, key, how)
    broadcast_keys = broadcast(rows.sparkSession.createDataFrame(salted_keys))
    num_salts = coalesce("_ways", lit(1))
    salted = rows.join(broadcast_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(salt_col), num_salts)
    )
    replicated = lookup.join(broadcast_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [key, "_salt"], how)
        .drop("_salt")
    )
