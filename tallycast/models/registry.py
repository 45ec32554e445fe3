"""Model registry: versioned model storage, run metadata and promotion of the live version."""

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tallycast.errors import NotFoundError
from tallycast.models.boosting import BoostedModel
from tallycast.operators.latest import latest_per_key
from tallycast.runtime import small_frame
from tallycast.sources.files import Folder
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.store import Store

MODEL_NAME = "children_boosted_trees"

MODEL_RUNS = TableSpec(
    name="model_runs",
    description="Registered models with their hold-out errors and an example input.",
    columns=(
        "model_name string, model_version int, model_description string, "
        "rmse double, mae double, input_example string"
    ),
    key=("model_name", "model_version"),
)

_PROMOTION = "promotion.json"

# Models are trained concurrently, but the runs table supports only one writer at a time.
_REGISTRY_LOCK = Lock()


class ModelRegistry:
    """Manages the versions of one named model in a store."""

    def __init__(self, store: Store, name: str = MODEL_NAME):
        self.store = store
        self.name = name
        self._folder = store.root.child("models", name)
        self._promotions = self._folder.child("promotions")

    def save(self, model: BoostedModel, version: int) -> None:
        """Save a model. If the version already exists, subsequent loads return the new model."""
        with self._version_folder(version).new_write("model") as target:
            model.save(target)

    def has(self, version: int) -> bool:
        return bool(self._version_folder(version).live_writes())

    def load(self, version: int | None = None) -> BoostedModel:
        """Load a model version from storage, defaulting to the live version."""
        version = self.live_version() if version is None else version
        self._require(version)
        return BoostedModel.load(self._version_folder(version).live_writes()[-1])

    def promote(self, version: int) -> None:
        """Set the version that scoring jobs load. Promote an older version to roll back."""
        self._require(version)
        with self._promotions.new_write("promotion") as target:
            target.write_json(_PROMOTION, {"version": version})

    def live_version(self) -> int:
        """Return the most recently promoted version, or 1 if none has been promoted."""
        promotions = self._promotions.live_writes()
        return promotions[-1].read_json(_PROMOTION)["version"] if promotions else 1

    def register(
        self,
        version: int,
        description: str,
        rmse: float,
        mae: float,
        input_example: str,
    ) -> None:
        """Upsert a version's metadata into the runs table."""
        record = (self.name, version, description, rmse, mae, input_example)
        run_df = small_frame(self.store.spark, [record], MODEL_RUNS.columns)
        with _REGISTRY_LOCK:
            self.store.ensure_table(MODEL_RUNS).upsert(run_df)

    def import_runs(self, run_log: DataFrame) -> None:
        """Upsert the latest run per model name and version from a previous registry's log."""
        table = self.store.ensure_table(MODEL_RUNS)
        latest_runs = latest_per_key(run_log, MODEL_RUNS.key, ["run_id"])
        table.upsert(latest_runs.select(*table.schema.names))

    def runs(self) -> DataFrame:
        """Return the registered runs of all models in the store."""
        return self.store.ensure_table(MODEL_RUNS).read()

    def _version_folder(self, version: int) -> Folder:
        return self._folder.child(f"v{version}")

    def _require(self, version: int) -> None:
        if not self.has(version):
            raise NotFoundError(f"There is no version {version} of model {self.name}")


def input_example(
    df: DataFrame, feature_cols: tuple[str, ...], order: tuple[str, ...]
) -> str:
    """Return the features of the first row, sorted by ``order``, as a JSON object."""
    return df.orderBy(*order).limit(1).select(to_json(struct(*feature_cols))).first()[0]
