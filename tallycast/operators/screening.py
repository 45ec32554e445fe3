"""Bloom filter pre-filtering, to avoid shuffling most of a large table in a selective join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallycast.functions.labels import quoted
from tallycast.operators.schema import select_by_name

# The filter has a fixed size. Its false positive rate is about 1% at 5 million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Splits ``df`` into rows that may match one of ``keys`` and rows that definitely do not.

    ``keys`` has a subset of the columns of ``df``, with the same types. A Bloom filter of the keys
    is broadcast, so ``df`` is not shuffled. Each returned DataFrame scans ``df`` once.
    """
    key_hash = xxhash64(*map(quoted, keys.columns))
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    # shiftleft uses only the lowest six bits of the shift distance.
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, offset).cast("int")
        )
        for offset in (40, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return select_by_name(probed.filter(may_match), df.columns), select_by_name(
        probed.filter(~may_match), df.columns
    )
