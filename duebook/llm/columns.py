"""Helpers that evaluate an expensive struct once per row, using a collision-free temporary column."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def filter_by_struct(
    df: DataFrame, struct_col: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the rows whose struct satisfies ``predicate``, with their columns unchanged."""
    temp_col = unique_column_name(df, "_record")
    return (
        df.withColumn(temp_col, struct_col)
        .filter(predicate(col(temp_col)))
        .drop(temp_col)
    )
