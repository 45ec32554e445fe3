"""A salted many-to-one join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from tallycast.operators.schema import select_by_name

SALT_BUCKETS = 16


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join ``dimension``, which has one row per join key, to ``facts``.

    Dimensions such as city and year grow with the data, so this is a shuffle join. A salt hashed
    from the ``spread_by`` columns splits every key, including null. Salting also puts a plain
    shuffle under both sides, which adaptive query execution needs to split skewed partitions.

    The replicated dimension is never broadcast. Spark would estimate its size from the compressed
    source files, and then build a table a hundred times larger in a single process.
    """
    salted = facts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)).cast("int")
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    value_cols = [name for name in dimension.columns if name not in join_keys]
    joined = salted.join(replicated.hint("merge"), [*join_keys, "_salt"], "left")
    return select_by_name(joined, [*facts.columns, *value_cols])
