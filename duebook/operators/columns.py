"""Handle schema drift by conforming source headers and types to the schema the reports expect."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from duebook.functions.dates import parse_date
from duebook.functions.money import parse_amount
from duebook.functions.text import WHITE_SPACE
from duebook.schemas import MONEY_TYPE


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names, keeping the first of any resulting duplicates."""
    names = [name.strip(WHITE_SPACE).lower() for name in df.columns]
    unique_names = list(dict.fromkeys(names))
    if unique_names == df.columns:
        return df
    indexed_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    return indexed_df.select(*(f"c{names.index(name)}" for name in unique_names)).toDF(
        *unique_names
    )


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the sorted names of the required columns that are missing."""
    return sorted(set(required) - set(df.columns))


def conform_schema(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast the columns in ``types`` to their target types, leaving other columns unchanged.

    A missing column is added with its default, or as null. A value that cannot be cast
    becomes null. ``date_formats`` are fallback patterns tried after the two default formats.
    """
    source_types = dict(df.dtypes)
    column_exprs = {}
    for name, target_type in types.items():
        if name not in source_types:
            column_exprs[name] = lit((defaults or {}).get(name)).cast(target_type)
        elif source_types[name] != target_type:
            column_exprs[name] = _cast_column(
                col(name), source_types[name], target_type, date_formats
            )
    return df.withColumns(column_exprs) if column_exprs else df


def _cast_column(
    column: Column, source_type: str, target_type: str, date_formats: Sequence[str]
) -> Column:
    if source_type == "string" and target_type == "date":
        return parse_date(column, date_formats)
    if source_type == "string" and target_type == MONEY_TYPE:
        return parse_amount(column)
    return column.try_cast(target_type)
