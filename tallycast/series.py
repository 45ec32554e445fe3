"""Specifications for daily time series, so the same operators work on any of them."""

from dataclasses import dataclass, replace

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import unix_date

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COVARIATES,
    CENSUS_DATE,
    INDICATORS,
    MODEL_LABELS,
    REQUESTED_LABELS,
    SHELTER_ID,
)
from tallycast.functions.dates import CALENDAR_FIELDS
from tallycast.functions.labels import column_names


@dataclass(frozen=True)
class Lag:
    """A lag feature: column ``name`` holds ``source`` lagged by ``steps``."""

    name: str
    source: str
    steps: int


@dataclass(frozen=True)
class SeriesSpec:
    """Column roles in a table with at most one row per series and day.

    This grain makes per-series windows safe at any scale: partition size is bounded by the
    number of calendar days, regardless of how many raw reports a series has.

    Attributes:
        keys: Columns that identify a series. Empty for a table that holds a single series.
        day: The date column.
        target: The column to forecast.
        lags: Lag features used as model inputs.
        region: Columns that, with the year, form the join key to the indicator table.
        indicators: Columns of the indicator table used as model inputs.
    """

    keys: tuple[str, ...]
    day: str
    target: str
    lags: tuple[Lag, ...]
    region: tuple[str, ...] = ()
    indicators: tuple[str, ...] = ()

    @property
    def row_key(self) -> tuple[str, ...]:
        return (*self.keys, self.day)

    @property
    def lag_names(self) -> tuple[str, ...]:
        return tuple(lag.name for lag in self.lags)

    @property
    def measures(self) -> tuple[str, ...]:
        """The columns of same-day observations, which must not be used as model inputs."""
        return tuple(dict.fromkeys([self.target, *(lag.source for lag in self.lags)]))

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature columns, in the order the models expect."""
        return (*self.indicators, *CALENDAR_FIELDS, *self.lag_names)

    @property
    def model_columns(self) -> tuple[str, ...]:
        """The columns required to fit and evaluate a model."""
        return (*self.row_key, self.target, *self.inputs)

    @property
    def depth(self) -> int:
        """The maximum lag: how many earlier rows a row needs, and how many later rows it affects."""
        return max((lag.steps for lag in self.lags), default=0)

    def in_day_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.day)

    def days_between(self, start: int, end: int) -> WindowSpec:
        """Return a per-series range window from ``start`` to ``end`` days after the current row."""
        window = Window.partitionBy(*self.keys).orderBy(unix_date(self.day))
        return window.rangeBetween(start, end)


LAG_1 = "children_lag_1"
LAG_7 = "children_lag_7"

SHELTER_SERIES = SeriesSpec(
    keys=(SHELTER_ID,),
    day=CENSUS_DATE,
    target=CHILDREN,
    lags=(
        Lag(LAG_1, CHILDREN, 1),
        Lag(LAG_7, CHILDREN, 7),
        *(Lag(f"{covariate}_lag_1", covariate, 1) for covariate in COVARIATES),
    ),
    region=(CITY_ID,),
    indicators=INDICATORS,
)
CITY_SERIES = replace(SHELTER_SERIES, keys=(CITY_ID,))


@dataclass(frozen=True)
class IndicatorChoice:
    """The indicator labels ``requested`` from the forecasts, and those ``used`` as model inputs."""

    requested: tuple[str, ...] = REQUESTED_LABELS
    used: tuple[str, ...] = MODEL_LABELS

    def series(self) -> SeriesSpec:
        """Return the shelter series spec with the ``used`` indicators."""
        return replace(
            SHELTER_SERIES, indicators=tuple(column_names(self.used).values())
        )
