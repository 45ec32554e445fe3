"""Spark session setup, shared scratch storage and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.errors import TallycastError
from tallycast.sources.files import Folder

MAX_CONCURRENT_ACTIONS = 4

# Spark tuning for the jobs. None of these settings affects results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch compiles more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SCRATCH = f"scratch-{uuid.uuid4().hex}"
_scoped_scratch: ContextVar[Folder | None] = ContextVar("scoped_scratch", default=None)


def build_session(app_name: str = "tallycast") -> SparkSession:
    """Get or create the session for a CLI job; the master and resources come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def checkpoint_folder(spark: SparkSession) -> Folder:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not sc.master.startswith("local"):
            raise TallycastError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tallycast-"))
    return Folder(spark, sc.getCheckpointDir())


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, valid until the ``scratch_scope`` or the application ends."""
    folder = _scoped_scratch.get() or checkpoint_folder(spark).temporary_child(_SCRATCH)
    return folder.child(uuid.uuid4().hex).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Required for jobs that run indefinitely."""
    with checkpoint_folder(spark).transient_child() as folder:
        token = _scoped_scratch.set(folder)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage.

    Unlike cached blocks, the files survive executor loss. They also enable downstream column
    pruning and give the planner an actual size for broadcast decisions.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage like ``materialize``, but preserve the exact partitioning and row order."""
    checkpoint_folder(df.sparkSession)
    # Persist first, or writing the checkpoint would recompute the DataFrame.
    try:
        return df.persist().checkpoint()
    finally:
        df.unpersist()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, with a size known to the planner."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently to reduce idle time between Spark jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
