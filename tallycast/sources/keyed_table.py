"""Upserts and deletes on plain Parquet, using merge-on-read.

A table consists of a base folder, partitioned by month, plus one small folder for each later
batch. Reads merge them with an anti-join. The cost of an upsert is therefore proportional to the
batch size, even when late corrections touch every partition of a large table.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    trunc,
)
from pyspark.sql.types import StructType

from tallycast.errors import NotFoundError, SchemaError
from tallycast.operators.latest import latest_per_key
from tallycast.operators.schema import conform_to_schema, select_by_name
from tallycast.operators.screening import split_by_bloom_filter
from tallycast.runtime import materialize, small_frame
from tallycast.sources.files import Folder

_DEFINITION = "_table.json"
_BASE = "base"
_BATCH = "batch"
_MERGED = "merged"
_MONTH = "_month"
_SERIES_MONTHS = "_index/months"
_ORDER = "_order"
_DELETED = "_deleted"

# The base is rewritten only once the batches reach this fraction of its size.
_REWRITE_FRACTION = 0.1

# Below this size, shuffling the base is faster than applying a Bloom filter of the batch keys.
_SCREENED_BYTES = 32 << 20

# Start and end dates, both inclusive.
_DateRange = tuple[date, date]


@dataclass(frozen=True)
class TableSpec:
    """A table definition, persisted with the table when it is created.

    Attributes:
        columns: The schema, as DDL.
        key: The primary key. Its columns must not be null.
        event_time: A date column in the key, used for partitioning and range reads.
        sequence: A non-null ordering column. The row with the highest value is kept for each key.
            If unset, the last write wins.
        series: An integer column in the key. If set, each base stores an index of the months in
            each series, which ``read_around`` requires.
        compact_after: The number of batches that triggers compaction.
    """

    name: str
    description: str
    columns: str
    key: tuple[str, ...]
    event_time: str | None = None
    sequence: str | None = None
    series: str | None = None
    version: int = 1
    compact_after: int = 64

    def __post_init__(self):
        if self.event_time and self.event_time not in self.key:
            raise SchemaError(
                f"The event time of table {self.name} must be part of its key"
            )


class KeyedTable:
    """One version of a stored table, with one row per key."""

    def __init__(self, folder: Folder, spec: TableSpec):
        self.folder = folder
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self._listed_bases: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, folder: Folder) -> "KeyedTable":
        if not folder.has(_DEFINITION):
            raise NotFoundError(f"There is no table at {folder.path}")
        stored_spec = folder.read_json(_DEFINITION)
        return cls(
            folder, TableSpec(**stored_spec | {"key": tuple(stored_spec["key"])})
        )

    @classmethod
    def open_or_create(cls, folder: Folder, spec: TableSpec) -> "KeyedTable":
        """Open or create a table. An existing table keeps its definition and ignores ``spec``."""
        if folder.has(_DEFINITION):
            return cls.open(folder)
        folder.write_json(_DEFINITION, asdict(spec))
        return cls(folder, spec)

    def read(
        self,
        since: date | None = None,
        before: date | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return a snapshot of the rows with an event time in ``[since, before)``.

        ``among`` holds the values to filter on for a subset of the key columns. Unlike a join on
        the result, it is applied before base and batches are merged, so other rows skip the merge.
        """
        date_range = (
            since or date.min,
            before - timedelta(days=1) if before else date.max,
        )
        return self._read([date_range] if since or before else None, among)

    def read_with(self, right_df: DataFrame) -> DataFrame:
        """Return all rows, left-joined to ``right_df`` on the primary key.

        Unlike a join on the result of ``read``, this reuses the merge-on-read shuffle of the base.
        """
        writes = self.folder.live_writes()
        if len(writes) <= 1:
            return self.read().join(right_df, list(self.spec.key), "left")
        base_df = self._scan_base(writes[0]).drop(_MONTH)
        return self._reconcile(base_df, self._scan_batches(writes[1:]), right_df)

    def read_days_of(self, rows: DataFrame, reconcile: bool = True) -> DataFrame:
        """Return at least the rows whose event time occurs in ``rows``, pruning other months.

        Pass ``reconcile=False`` to skip the merge if rows are immutable and duplicates are harmless.
        """
        if not self.folder.live_writes():
            return self._read(None)
        date_col = self.spec.event_time
        bounds = (
            rows.groupBy(trunc(date_col, "month"))
            .agg(F.min(date_col), F.max(date_col))
            .collect()
        )
        date_ranges = [(start, end) for month, start, end in bounds if month]
        return self._read(date_ranges, reconcile=reconcile)

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in ``rows``, shuffling few non-matching rows."""
        stored_df = self.read_days_of(rows)
        key_cols = self.spec.key
        keys = rows.select(
            *(col(name).cast(self.schema[name].dataType) for name in key_cols)
        )
        if self._has_large_base(self.folder.live_writes()):
            stored_df, _ = split_by_bloom_filter(stored_df, keys)
        return select_by_name(
            stored_df.join(keys, keys.columns, "left_semi"), self.schema.names
        )

    def read_years(self, years: Iterable[int]) -> DataFrame:
        """Return the rows whose event time falls in one of the given years."""
        valid_years = (year for year in years if date.min.year <= year <= date.max.year)
        return self._read(
            [(date(year, 1, 1), date(year, 12, 31)) for year in valid_years]
        )

    def read_around(self, days: DataFrame, depth: int) -> DataFrame:
        """For each series and day in ``days``, read at least its month and ``depth`` rows each side.

        Neighboring rows can be arbitrarily far apart in time. The base's month index locates them,
        so other partitions are pruned, and no base partition is scanned for a new series.
        """
        series_col = self.spec.series
        writes = self.folder.live_writes()
        if not writes:
            return self._read(None)
        requested_months = days.groupBy(series_col).agg(
            collect_set(trunc(self.spec.event_time, "month")).alias("asked")
        )
        indexed_df = requested_months.join(
            self._series_months(writes[0]), series_col, "left"
        )
        scan_months = materialize(
            indexed_df.select(series_col, _nearby_months(depth).alias("months"))
        )
        by_month = scan_months.select(series_col, explode("months").alias(_MONTH))
        bounds = (
            by_month.groupBy(_MONTH).agg(F.min(series_col), F.max(series_col)).collect()
        )
        predicates = (
            f"{_MONTH} = DATE '{month}' AND {series_col} BETWEEN {lo} AND {hi}"
            for month, lo, hi in bounds
        )
        base_df = self._scan_base(writes[0]).filter(" OR ".join(predicates) or "false")
        df = select_by_name(
            base_df.join(by_month, [series_col, _MONTH], "left_semi"), self.schema.names
        )
        if len(writes) == 1:
            return df
        batches = self._scan_batches(writes[1:])
        batches = select_by_name(
            batches.join(scan_months, series_col, "left_semi"), batches.columns
        )
        return self._reconcile(df, batches)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        rows = self._conform(rows)
        with self.folder.new_write(_BASE) as target:
            if self.spec.event_time:
                # Rebalancing splits large months across tasks and writes small ones as one file.
                by_month = rows.withColumn(_MONTH, trunc(self.spec.event_time, "month"))
                # This sort order lets Parquet statistics skip data by both week and series.
                sort_cols = _MONTH, trunc(self.spec.event_time, "week"), *self.spec.key
                sorted_df = by_month.hint("rebalance", _MONTH).sortWithinPartitions(
                    *sort_cols
                )
                sorted_df.write.partitionBy(_MONTH).parquet(target.path)
                if self.spec.series:
                    self._list_series_months(target)
            else:
                rows.write.parquet(target.path)

    def load(self, rows: DataFrame) -> DataFrame:
        """Upsert rows that already have unique keys, skipping deduplication on the initial load."""
        if self.folder.live_writes():
            return self.upsert(rows)
        self.replace(rows)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Upsert rows, writing even the initial load as a batch to avoid a shuffle."""
        if not self.folder.live_writes():
            self.replace(self.read())
        self.upsert(rows)

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
        """Atomically delete the keys in ``deleted`` and then insert or update ``rows`` by key.

        Returns the upserted rows as written, so callers do not need to recompute them.
        """
        batch = self._conform(rows).withColumn(_DELETED, lit(False))
        writes = self.folder.live_writes()
        if not writes:
            self.replace(self._newest(batch.withColumn(_ORDER, lit(0))))
            return self.read()
        if deleted is not None:
            batch = batch.unionByName(
                self._deletions(deleted), allowMissingColumns=True
            )
        with self.folder.new_write(_BATCH, keeping=writes) as target:
            deletes_first_order = expr(f"{2 * target.write_number} - int({_DELETED})")
            batch.withColumn(_ORDER, deletes_first_order).write.parquet(target.path)
        if len(writes) >= self.spec.compact_after:
            self._fold(writes[0], [*writes[1:], target])
        return _drop_tombstones(self._scan_batches([target]))

    def compact(self) -> None:
        """Compact the batches into a new base, so reads become a plain scan again."""
        if len(self.folder.live_writes()) > 1:
            self.replace(self.read())

    def superseded_paths(self) -> list[str]:
        """List folders that new reads no longer use. Cleanup is left to the retention policy."""
        finished_writes = self.folder.finished_writes()
        live_paths = {write.path for write in self.folder.live_writes()}
        return [write.path for write in finished_writes if write.path not in live_paths]

    def _fold(self, base: Folder, batches: list[Folder]) -> None:
        """Compact the batches, merging small ones into one batch to avoid rewriting the base."""
        if sum(batch.size() for batch in batches) >= _REWRITE_FRACTION * base.size():
            self.compact()
            return
        with self.folder.new_write(_MERGED, keeping=[base]) as target:
            self._last_versions(self._scan_batches(batches)).write.parquet(target.path)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows, self.schema, f"The batch for table {self.spec.name}"
        )

    def _deletions(self, deleted: DataFrame) -> DataFrame:
        columns = [name for name in (*self.spec.key, self.spec.sequence) if name]
        schema = StructType([self.schema[name] for name in columns])
        keys = conform_to_schema(
            deleted.select(*columns), schema, f"The deletion from {self.spec.name}"
        )
        return keys.withColumn(_DELETED, lit(True))

    def _scan_base(self, base: Folder) -> DataFrame:
        """Scan a base. Bases are immutable, so the file listing is cached."""
        if base.path not in self._listed_bases:
            ddl = self.spec.columns + (
                f", {_MONTH} date" if self.spec.event_time else ""
            )
            self._listed_bases = {
                base.path: base.spark.read.schema(ddl).parquet(base.path)
            }
        return self._listed_bases[base.path]

    def _list_series_months(self, base: Folder) -> None:
        row_counts = self._scan_base(base).groupBy(self.spec.series, _MONTH).count()
        months = collect_list(struct(col(_MONTH).alias("month"), "count")).alias(
            "stored"
        )
        index_df = row_counts.groupBy(self.spec.series).agg(months)
        index_df.write.parquet(base.child(_SERIES_MONTHS).path)

    def _series_months(self, base: Folder) -> DataFrame:
        months_schema = StructType.fromDDL(
            "stored array<struct<month: date, count: bigint>>"
        )
        schema = StructType([self.schema[self.spec.series], *months_schema])
        return base.spark.read.schema(schema).parquet(base.child(_SERIES_MONTHS).path)

    def _scan_batches(self, batches: list[Folder]) -> DataFrame:
        ddl = f"{self.spec.columns}, {_DELETED} boolean, {_ORDER} int"
        return self.folder.spark.read.schema(ddl).parquet(
            *(batch.path for batch in batches)
        )

    def _read(
        self,
        date_ranges: list[_DateRange] | None,
        among: DataFrame | None = None,
        reconcile: bool = True,
    ) -> DataFrame:
        if date_ranges and not self.spec.event_time:
            raise SchemaError(f"Table {self.spec.name} has no event time to read by")
        writes = self.folder.live_writes()
        if not writes:
            return small_frame(self.folder.spark, [], self.spec.columns)

        def apply_filters(df: DataFrame) -> DataFrame:
            if date_ranges is not None:
                df = df.filter(
                    _build_range_predicate(self.spec.event_time, date_ranges)
                )
            if among is None:
                return df
            return select_by_name(
                df.join(among, among.columns, "left_semi"), df.columns
            )

        base_df = self._scan_base(writes[0])
        if date_ranges:
            # Spark cannot prune partitions from the event time, so filter on the month as well.
            month_ranges = [(start.replace(day=1), end) for start, end in date_ranges]
            base_df = base_df.filter(_build_range_predicate(_MONTH, month_ranges))
        base_df = apply_filters(base_df.drop(_MONTH))
        if len(writes) == 1:
            return base_df
        batches = apply_filters(self._scan_batches(writes[1:]))
        if not reconcile:
            return base_df.union(_drop_tombstones(batches))
        if (
            date_ranges is not None
            or among is not None
            or not self._has_large_base(writes)
        ):
            return self._reconcile(base_df, batches)
        candidates, unchanged = split_by_bloom_filter(
            base_df, batches.select(*self.spec.key)
        )
        return self._reconcile(candidates, batches).unionByName(unchanged)

    @staticmethod
    def _has_large_base(writes: list[Folder]) -> bool:
        """Check whether the base is large, both in absolute size and relative to its batches."""
        base_size, *batch_sizes = [write.size() for write in writes] or [0]
        return base_size >= max(_SCREENED_BYTES, 2 * sum(batch_sizes))

    def _reconcile(
        self, base: DataFrame, batches: DataFrame, right_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge the base and batches, deduplicating only the keys that occur in a batch."""
        key_cols = list(self.spec.key)
        changed_keys = batches.select(*key_cols)
        candidates = batches
        if self.spec.sequence:
            matched_df = select_by_name(
                base.join(changed_keys, key_cols, "left_semi"), base.columns
            )
            base_versions = matched_df.withColumns(
                {_DELETED: lit(False), _ORDER: lit(0)}
            )
            candidates = base_versions.unionByName(batches)
        changed, unchanged = self._newest(candidates), base.join(
            changed_keys, key_cols, "left_anti"
        )
        if right_df is not None:
            changed, unchanged = (
                df.join(right_df, key_cols, "left") for df in (changed, unchanged)
            )
        merged_df = changed.unionByName(unchanged)
        for field in self.schema:
            if field.metadata:
                merged_df = merged_df.withMetadata(field.name, field.metadata)
        return merged_df

    def _last_versions(self, versions: DataFrame) -> DataFrame:
        order_cols = [self.spec.sequence, _ORDER] if self.spec.sequence else [_ORDER]
        return latest_per_key(versions, self.spec.key, order_cols)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return _drop_tombstones(self._last_versions(versions))


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter(f"NOT {_DELETED}").drop(_DELETED, _ORDER)


def _nearby_months(depth: int) -> Column:
    """Select ``stored`` months separated from an ``asked`` month by fewer than ``depth`` rows."""
    is_between = "s.month > least(own, other) AND s.month < greatest(own, other)"
    rows_between = (
        f"aggregate(stored, 0L, (total, s) -> total + if({is_between}, s.count, 0))"
    )
    return expr(
        f"filter(stored.month, own -> exists(asked, other -> {rows_between} < {depth}))"
    )


def _build_range_predicate(column: str, date_ranges: list[_DateRange]) -> str:
    predicates = (
        f"{column} BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in date_ranges
    )
    return " OR ".join(predicates) or "false"
