"""Train/test split strategies for a feature table. Each labels rows in the ``split`` column."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number, when, xxhash64

from tallycast.operators.ordering import running_totals
from tallycast.series import SHELTER_SERIES, SeriesSpec

SPLIT = "split"
TRAIN = "train"
TEST = "test"

# Fraction keeps split sizes exact; floating-point error could round up by one extra row.
TEST_SHARE = Fraction(1, 5)


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _split_label_by_rank(rank: Column, total: Column, share: Fraction) -> Column:
    """Holds out the last ``share`` of ranks 1 to ``total``, rounded up."""
    return _split_label((total - rank) * share.denominator < total * share.numerator)


def is_train() -> Column:
    return col(SPLIT) == TRAIN


def is_test() -> Column:
    return col(SPLIT) == TEST


def split_latest(
    features: DataFrame, spec: SeriesSpec = SHELTER_SERIES, share: Fraction = TEST_SHARE
) -> DataFrame:
    """Holds out the latest days of every series."""
    date_window = spec.in_day_order()
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_label = _split_label_by_rank(
        row_number().over(date_window), count("*").over(full_window), share
    )
    return features.withColumn(SPLIT, split_label)


def split_pooled(
    features: DataFrame, spec: SeriesSpec = SHELTER_SERIES, share: Fraction = TEST_SHARE
) -> DataFrame:
    """Adds a global zero-based ``position`` by day and then series, and holds out the last rows."""
    with_counter = features.withColumn("_rows", lit(1))
    ranked = running_totals(with_counter, [], [spec.day, *spec.keys], ["_rows"])
    rank = col("_rows_so_far")
    return ranked.select(
        *features.columns,
        (rank - 1).alias("position"),
        _split_label_by_rank(rank, col("_rows_total"), share).alias(SPLIT),
    )


def split_random(
    features: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    share: Fraction = TEST_SHARE,
    seed: int = 42,
) -> DataFrame:
    """Holds out rows by a hash of their key, so assignments stay stable as the table changes."""
    hash_bucket = pmod(xxhash64(lit(seed), *spec.row_key), lit(share.denominator))
    return features.withColumn(SPLIT, _split_label(hash_bucket < share.numerator))


SPLIT_KINDS = {"latest": split_latest, "pooled": split_pooled, "random": split_random}
