"""Month and weekday seasonality in child counts."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, log, when

from tallycast.columns import CHILDREN, CITY_ID, CENSUS_DATE, SHELTER_ID
from tallycast.functions.dates import calendar_fields
from tallycast.operators.features import all_not_null
from tallycast.runtime import materialize, small_frame

_SEASONS = {"month": range(1, 13), "day_of_week": range(7)}
_SLOTS = [(season, slot) for season, slots in _SEASONS.items() for slot in slots]


def _aggregate_by_month_and_weekday(
    observations: DataFrame, value: Column, *keys: str
) -> DataFrame:
    """Compute the row count ``n`` and value sum ``total`` per key, month and weekday."""
    return (
        observations.withColumns(calendar_fields(CENSUS_DATE))
        .groupBy(*keys, *_SEASONS)
        .agg(count("*").alias("n"), F.sum(value).alias("total"))
    )


def _explode_slots(aggregates: DataFrame) -> DataFrame:
    """Unpivot each aggregate into one row for its month and one for its weekday."""
    id_cols = [name for name in aggregates.columns if name not in _SEASONS]
    return aggregates.unpivot(id_cols, list(_SEASONS), "season", "slot")


def seasonal_profile(observations: DataFrame) -> DataFrame:
    """Compute each city's month and weekday seasonal indices, relative to per-shelter means."""
    valid_observations = observations.filter(all_not_null((CITY_ID, CHILDREN)))
    shelter_window = Window.partitionBy(SHELTER_ID)
    shelter_mean = F.sum("total").over(shelter_window) / F.sum("n").over(shelter_window)
    aggregates = _aggregate_by_month_and_weekday(
        valid_observations, col(CHILDREN).cast("double"), SHELTER_ID, CITY_ID
    )
    return (
        _explode_slots(aggregates.withColumn("usual", col("n") * shelter_mean))
        .groupBy(CITY_ID, "season", "slot")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("total") / F.sum("n")).alias("mean_children"),
            when(F.sum("usual") > 0, F.sum("total") / F.sum("usual")).alias(
                "seasonal_index"
            ),
        )
    )


def _slot_statistics(aggregates: DataFrame) -> DataFrame:
    """Compute sufficient statistics for backfitting, with one row per month or weekday slot.

    ``excess`` sums the slot's values after subtracting their shelter means. For each pair of
    slots, ``together`` is the co-occurrence count and ``by_chance`` is the expected count if slots
    were independent within each shelter.
    """
    slot_counts = [
        when(col(season) == slot, col("n")).otherwise(0) for season, slot in _SLOTS
    ]
    shelter_stats = aggregates.groupBy(SHELTER_ID).agg(
        (F.sum("total") / F.sum("n")).alias("shelter_mean"),
        array(*(F.sum(n) / F.sum("n") for n in slot_counts)).alias("shelter_shares"),
    )
    slot_indices = range(len(_SLOTS))
    return (
        _explode_slots(
            aggregates.join(shelter_stats, SHELTER_ID).withColumn(
                "in_slot", array(*slot_counts)
            )
        )
        .groupBy("season", "slot")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("total") - col("n") * col("shelter_mean")).alias("excess"),
            array(*(F.sum(get("in_slot", i)) for i in slot_indices)).alias("together"),
            array(
                *(F.sum(col("n") * get("shelter_shares", i)) for i in slot_indices)
            ).alias("by_chance"),
        )
    )


def calendar_effects(observations: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Backfit month and weekday factors for child counts, controlling for shelter size.

    The log count is modelled as the sum of shelter, month and weekday effects, and each iteration
    refits the three in turn. A shelter's effect is linear in the 19 calendar effects, so Spark
    aggregates out the shelters in one pass and the iterations run on a 19 by 19 system.
    """
    positive_counts = observations.filter(col(CHILDREN) > 0)
    slot_stats = _slot_statistics(
        materialize(
            _aggregate_by_month_and_weekday(positive_counts, log(CHILDREN), SHELTER_ID)
        )
    ).collect()
    effects = np.zeros(len(_SLOTS))
    index_by_slot = {slot: index for index, slot in enumerate(_SLOTS)}
    slot_stats.sort(key=lambda row: index_by_slot[row.season, row.slot])
    for _ in range(n_iterations):
        previous_effects = effects.copy()
        for row in slot_stats:
            shelter_adjustment = np.dot(row.by_chance, previous_effects)
            residual = row.excess + shelter_adjustment - np.dot(row.together, effects)
            effects[index_by_slot[row.season, row.slot]] += residual / row.n
    factors = np.exp(effects)
    rows = [
        (row.season, row.slot, row.n, factors[index_by_slot[row.season, row.slot]])
        for row in slot_stats
    ]
    schema = "season string, slot int, n bigint, factor double"
    return small_frame(observations.sparkSession, rows, schema)
