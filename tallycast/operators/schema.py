"""Schema validation helpers that fail fast with descriptive error messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallycast.errors import SchemaError
from tallycast.functions.labels import quoted

# Allowed widening casts, keyed by source type.
_WIDENINGS = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "bigint": {"double"},
    "float": {"double"},
}


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Raises unless ``df`` has each column exactly once. Errors refer to ``dataset_name``."""
    actual_columns = df.columns
    occurrences = {name: actual_columns.count(name) for name in names}
    if missing := [name for name, count in occurrences.items() if count == 0]:
        raise SchemaError(f"{dataset_name} lacks the columns {missing}")
    if duplicates := [name for name, count in occurrences.items() if count > 1]:
        raise SchemaError(f"{dataset_name} repeats the columns {duplicates}")


def select_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Selects columns by their literal names, which may contain dots and spaces."""
    return df.selectExpr(*map(quoted, names))


def drop_columns_strict(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drops columns. Unlike ``DataFrame.drop``, raises if a column does not exist."""
    require_columns(df, names, "The table")
    return df.drop(*names)


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Aligns columns to ``schema`` by name and widens their types. Raises on any other mismatch."""
    require_columns(df, schema.names, dataset_name)
    if unexpected := [name for name in df.columns if name not in schema.names]:
        raise SchemaError(f"{dataset_name} has the unknown columns {unexpected}")
    dtypes = dict(df.dtypes)
    select_exprs = []
    for field in schema:
        source_type = dtypes[field.name]
        target_type = field.dataType.simpleString()
        if source_type == target_type:
            select_exprs.append(quoted(field.name))
        elif source_type == "void" or target_type in _WIDENINGS.get(source_type, ()):
            select_exprs.append(f"CAST({quoted(field.name)} AS {target_type})")
        else:
            raise SchemaError(
                f"{dataset_name} has {field.name} as {source_type}, which does not fit {target_type}"
            )
    return df.selectExpr(*select_exprs)
