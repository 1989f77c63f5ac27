"""Validate and reshape DataFrames before they are written."""

from collections.abc import Collection, Iterable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from billweave.functions.records import NESTED_TYPES, json_text


class EmptyBatchError(ValueError):
    """A load received no rows, which indicates a failed delivery rather than an empty month."""


def require_rows(batch: DataFrame, description: str) -> DataFrame:
    """Return the batch unchanged, or raise :class:`EmptyBatchError` if it is empty."""
    if batch.isEmpty():
        raise EmptyBatchError(f"{description} has no rows")
    return batch


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching names case-insensitively.

    Missing columns are filled with nulls and extra columns are dropped.
    """
    input_columns = {name.lower() for name in df.columns}
    expressions = []
    for field in schema:
        source = f"`{field.name}`" if field.name.lower() in input_columns else "NULL"
        expressions.append(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*expressions)


def unique_column_names(
    keys: Collection[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map keys to column names, appending ``_2``, ``_3``... on case-insensitive collisions."""
    used = {name.lower() for name in reserved}
    lower_keys = {key.lower() for key in keys}
    names = {}
    for key in keys:
        candidates = (f"{key}_{suffix}" for suffix in count(2))
        available = (
            name for name in candidates if name.lower() not in used | lower_keys
        )
        names[key] = key if key and key.lower() not in used else next(available)
        used.add(names[key].lower())
    return names


def stringify_nested(df: DataFrame) -> DataFrame:
    """Serialize struct, array and map columns to JSON strings so they can be written to CSV."""
    nested = [
        field.name for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    return (
        df.withColumns({name: json_text(col(name)) for name in nested})
        if nested
        else df
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup or cube of empty input still has a grand total."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
