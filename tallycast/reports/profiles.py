"""Data profiling for table columns and model input features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallycast.operators.ordering import running_totals, with_position
from tallycast.operators.splits import SPLIT, is_test, is_train, split_latest
from tallycast.runtime import small_frame
from tallycast.series import LAG_1, SHELTER_SERIES, SeriesSpec

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 4_000

# Round so that means differing only by floating-point summation order compare as equal.
_DRIFT_DECIMALS = 6


def first_days(
    df: DataFrame, n: int = 5, spec: SeriesSpec = SHELTER_SERIES
) -> DataFrame:
    """Preview the first ``n`` days of each series, with a zero-based ``position``."""
    # Spark only pushes the limit below the shuffle when filtering on the unmodified row number.
    ranked = df.withColumn("_rank", row_number().over(spec.in_day_order()))
    return with_position(ranked.filter(col("_rank") <= n).drop("_rank"), spec)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the data type, row count and non-null count of each column."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count(name).alias("non_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _unpivot_inputs(features: DataFrame, spec: SeriesSpec, *id_cols: str) -> DataFrame:
    """Unpivot the input columns into ``feature`` and ``value`` rows."""
    value_cols = [col(name).cast("double").alias(name) for name in spec.inputs]
    return features.unpivot(list(id_cols), value_cols, "feature", "value")


def input_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    spec: SeriesSpec = SHELTER_SERIES,
) -> DataFrame:
    """Compute approximate percentiles of each input in one pass, shuffling only sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        percentile_approx(
            col(name).cast("double"), probabilities, _SKETCH_ACCURACY
        ).alias(name)
        for name in spec.inputs
    ]
    return (
        features.agg(count("*").alias("n"), *sketches)
        .unpivot("n", list(spec.inputs), "feature", "values")
        .select("*", posexplode("values").alias("index", "value"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("feature", "percentile", "n", "value")
    )


def input_correlations(features: DataFrame) -> DataFrame:
    """Compute each input's Pearson correlation with the child count and with its daily change."""
    spec = SHELTER_SERIES
    level = col(spec.target).cast("double")
    targets = {"with_level": level, "with_change": level - col(LAG_1)}

    def compute_correlation(target_col: str) -> Column:
        # Rounding error can give a constant column a tiny variance; corr raises on zero variance.
        both_vary = (F.min("value") < F.max("value")) & (
            F.min(target_col) < F.max(target_col)
        )
        stddev_product = stddev_pop("value") * stddev_pop(target_col)
        return when(
            both_vary, try_divide(covar_pop("value", target_col), stddev_product)
        ).alias(target_col)

    correlations = (
        _unpivot_inputs(features.withColumns(targets), spec, *targets)
        .groupBy("feature")
        .agg(count("*").alias("n"), *map(compute_correlation, targets))
    )
    expected_features = small_frame(
        features.sparkSession, zip(spec.inputs), "feature string"
    )
    return expected_features.join(correlations, "feature", "left").withColumn(
        "n", zeroifnull("n")
    )


def input_drift(features: DataFrame, spec: SeriesSpec = SHELTER_SERIES) -> DataFrame:
    """Measure each input's distribution drift between the training and test sets.

    ``outside_rows`` counts test rows outside the training range, where tree models cannot
    extrapolate. ``distance`` is the exact Kolmogorov-Smirnov statistic, computed from cumulative
    counts over each input's distinct values.
    """
    histogram = (
        _unpivot_inputs(split_latest(features, spec), spec, SPLIT)
        .groupBy("feature", "value")
        .agg(count_if(is_train()).alias("train"), count_if(is_test()).alias("test"))
        .withColumn("level", F.round("value", _DRIFT_DECIMALS))
    )
    cumulative_counts = running_totals(
        histogram, ["feature"], ["level"], ["train", "test"]
    )
    train_cdf = try_divide("train_so_far", "train_total")
    test_cdf = try_divide("test_so_far", "test_total")
    n_below_min = F.max(when(col("train_so_far") == 0, col("test_so_far")))
    n_up_to_max = F.min(
        when(col("train_so_far") == col("train_total"), col("test_so_far"))
    )
    return (
        cumulative_counts.filter(col("train_total") > 0)
        .groupBy("feature")
        .agg(
            *(
                try_divide(F.sum(col("value") * col(split)), F.sum(split)).alias(
                    f"{split}_mean"
                )
                for split in ("train", "test")
            ),
            (zeroifnull(n_below_min) + F.sum("test") - n_up_to_max).alias(
                "outside_rows"
            ),
            F.max(F.abs(train_cdf - test_cdf)).alias("distance"),
        )
    )
