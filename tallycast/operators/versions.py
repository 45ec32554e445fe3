"""Feature table versions, which share column names but differ in semantics."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tallycast.errors import SchemaError
from tallycast.functions.dates import CALENDAR_FIELDS

# The feature version is stored in the comment metadata of this column, which is an input to every
# model. Spark preserves the comment through filters, joins and table writes.
MARKED_COLUMN = CALENDAR_FIELDS[0]


@dataclass(frozen=True)
class FeatureVersion:
    """A numbered feature definition: row or calendar lags, and yearly or quarterly indicators."""

    number: int = 1
    calendar_lags: bool = False
    quarterly: bool = False

    def __post_init__(self):
        if self.number == 1 and (self.calendar_lags or self.quarterly):
            raise SchemaError(
                "Feature version 1 is that of the daily jobs; choose another number"
            )

    def __str__(self) -> str:
        lag_type = "calendar" if self.calendar_lags else "row"
        granularity = "quarterly" if self.quarterly else "yearly"
        return (
            f"feature version {self.number} ({lag_type} lags, {granularity} indicators)"
        )

    @property
    def comment(self) -> str:
        return json.dumps(asdict(self))

    def mark(self, df: DataFrame) -> DataFrame:
        return df.withMetadata(MARKED_COLUMN, {"comment": self.comment})

    @classmethod
    def of(cls, df: DataFrame) -> "FeatureVersion | None":
        """Reads the feature version from column metadata. Returns None if it is absent."""
        metadata = MARKED_COLUMN in df.columns and df.schema[MARKED_COLUMN].metadata
        return (
            cls(**json.loads(metadata["comment"]))
            if metadata and "comment" in metadata
            else None
        )


STANDARD_VERSION = FeatureVersion()
CALENDAR_VERSION = FeatureVersion(2, calendar_lags=True)
QUARTERLY_VERSION = FeatureVersion(3, quarterly=True)
