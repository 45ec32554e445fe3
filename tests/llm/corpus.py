"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallycast.runtime import small_frame

SYLLABLES = "ka lo mi ten dra us vel or"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !!!",
    "no\xa0break and wide\u3000space",
    "nul\0byte, 床と枕, 🙂\ufe0f and Ünïcödé",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "host",
    "content",
    "cut",
    "position",
    "_salt",
    "a.b",
    "c d",
)


def generate_words(count: int, seed: int, syllables: str = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count: int, seed: int, **options) -> str:
    return " ".join(generate_words(count, seed, **options))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return small_frame(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_edge_case_rows(texts: list[str | None]) -> list[tuple]:
    """Assign ids to the given and edge-case texts; add a duplicate row, duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose(60, seed=991)),
        (None, prose(60, seed=992)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
