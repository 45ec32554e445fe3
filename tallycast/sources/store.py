"""Storage for the jobs' tables, indicator cache, quarantined rows and models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, struct, to_json

from tallycast.columns import CITY_ID, JOIN_YEAR
from tallycast.errors import NotFoundError, SchemaError
from tallycast.functions.labels import column_names
from tallycast.operators.indicators import means_from_totals, drop_empty_columns
from tallycast.operators.versions import STANDARD_VERSION, FeatureVersion
from tallycast.runtime import scratch_path
from tallycast.series import IndicatorChoice, SeriesSpec
from tallycast.sources.catalog import (
    FEATURES,
    INDICATOR_CACHE,
    QUARTERLY_INDICATORS,
    indicator_cache,
)
from tallycast.sources.csv_files import write_csv
from tallycast.sources.files import Folder
from tallycast.sources.keyed_table import KeyedTable, TableSpec

_CACHE_SCHEMA = "_schema.json"
_INDICATOR_SELECTION_FILE = "indicators.json"
_FINGERPRINT = "fingerprint"


class Store:
    """A data store under one root folder, on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._cache = self.root.child("indicator_cache")
        self._tables: dict[tuple[str, int], KeyedTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch space that lasts until the application ends."""
        return cls(spark, scratch_path(spark))

    def table(self, name: str, version: int = 1) -> KeyedTable:
        """Open a table by name and version, raising ``NotFoundError`` if it does not exist."""
        if (name, version) not in self._tables:
            self._tables[name, version] = KeyedTable.open(
                self._table_folder(name, version)
            )
        return self._tables[name, version]

    def ensure_table(self, spec: TableSpec) -> KeyedTable:
        """Open a table, creating an empty one if it does not exist."""
        table_id = (spec.name, spec.version)
        if table_id not in self._tables:
            self._tables[table_id] = KeyedTable.open_or_create(
                self._table_folder(*table_id), spec
            )
        return self._tables[table_id]

    def quarantine(self, source: str, invalid_df: DataFrame) -> None:
        """Quarantine invalid rows, keyed by content hash so that reruns are idempotent."""
        hashed_df = invalid_df.withColumn(
            _FINGERPRINT, sha2(to_json(struct(*invalid_df.columns)), 256)
        )
        spec = TableSpec(
            name=f"quarantine_{source}",
            description=f"Rows of {source} that could not be used, with the reason.",
            columns=", ".join(
                f"{name} {data_type}" for name, data_type in hashed_df.dtypes
            ),
            key=(_FINGERPRINT,),
        )
        self.ensure_table(spec).upsert(hashed_df)

    def quarantined(self, source: str) -> DataFrame:
        return self.table(f"quarantine_{source}").read().drop(_FINGERPRINT)

    def indicator_choice(self) -> IndicatorChoice:
        """Return the indicator labels used by all jobs on this store, or the defaults if unset."""
        if not self.root.has(_INDICATOR_SELECTION_FILE):
            return IndicatorChoice()
        config = self.root.read_json(_INDICATOR_SELECTION_FILE)
        return IndicatorChoice(tuple(config["requested"]), tuple(config["used"]))

    def choose_indicators(self, choice: IndicatorChoice) -> None:
        """Set the indicator labels. They determine the feature schema, so cannot change later."""
        current = self.indicator_choice()
        dependent_paths = (
            _INDICATOR_SELECTION_FILE,
            f"tables/{FEATURES.name}",
            f"tables/{INDICATOR_CACHE}",
        )
        if not any(map(self.root.has, dependent_paths)):
            self.root.write_json(_INDICATOR_SELECTION_FILE, asdict(choice))
        elif choice.series() != current.series():
            raise SchemaError(
                f"The store uses the indicators {current.used}, not {choice.used}"
            )

    def series(self) -> SeriesSpec:
        """Return the column roles for this store's tables."""
        return self.indicator_choice().series()

    def indicator_cache(self) -> KeyedTable:
        """Open the yearly indicator totals, which batch loads overwrite and streams increment."""
        return self.ensure_table(indicator_cache(self.indicator_choice().requested))

    def indicator_means(self) -> DataFrame:
        """Return the model's indicators and ``n_forecasts`` for each city and year with data."""
        return means_from_totals(
            self.table(INDICATOR_CACHE).read(), self.series().indicators
        )

    def indicators(self, version: FeatureVersion = STANDARD_VERSION) -> DataFrame:
        """Return a feature version's indicators for each city and year (or quarter) with data."""
        if version.quarterly:
            return self.table(QUARTERLY_INDICATORS).read()
        return self.indicator_means().drop("n_forecasts")

    def publish_indicator_cache(self) -> None:
        """Atomically replace the cache's human-readable export, a CSV with a header row."""
        indicator_cols = list(column_names(self.indicator_choice().requested).values())
        means = means_from_totals(
            self.table(INDICATOR_CACHE).read(), indicator_cols
        ).drop("n_forecasts")
        wide_df = drop_empty_columns(means, keep=(CITY_ID, JOIN_YEAR))
        with self._cache.new_write("csv") as target:
            write_csv(wide_df, target.path)
            target.write_json(_CACHE_SCHEMA, {"columns": wide_df.schema.toDDL()})

    def read_indicator_cache(self) -> DataFrame:
        """Read the latest published CSV, which omits columns for labels with no values."""
        writes = self._cache.live_writes()
        if not writes:
            raise NotFoundError(f"There is no indicator cache in {self.root.path}")
        schema = writes[-1].read_json(_CACHE_SCHEMA)["columns"]
        return self.spark.read.csv(
            writes[-1].path, schema, header=True, mode="FAILFAST"
        )

    def published_indicators(self) -> DataFrame:
        """Read the published CSV in the same shape as ``indicators``."""
        cache_df = self.read_indicator_cache()
        indicator_cols = list(self.series().indicators)
        missing_cols = {
            name: lit(None).cast("double")
            for name in indicator_cols
            if name not in cache_df.columns
        }
        wide_df = cache_df.withColumns(missing_cols).select(
            CITY_ID, JOIN_YEAR, *indicator_cols
        )
        return wide_df.dropna(how="all", subset=indicator_cols)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, alongside the tables it writes."""
        return self.root.child("stream_checkpoints", job_name).path

    def _table_folder(self, name: str, version: int) -> Folder:
        return self.root.child("tables", name, f"v{version}")
