"""Helpers for building small tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duebook import storage
from duebook.schemas import MONEY_TYPE, TABLE_SCHEMAS

RUN_DATE = date(2025, 12, 30)

# Dummy salts for tests only.
SALT = "test-salt"
NEXT_SALT = "test-salt-2"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
_SHORTHAND_CONVERTERS = {
    "date": lambda value: date.fromisoformat(str(value)),
    "timestamp": lambda value: datetime.fromisoformat(str(value)).replace(tzinfo=UTC),
    MONEY_TYPE: lambda value: Decimal(str(value)),
}


def make_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Dates and UTC timestamps may be ISO strings, and money values may be any numeric type.
    """

    def convert_row(row: Mapping | tuple) -> dict:
        record = (
            row
            if isinstance(row, Mapping)
            else dict(zip(column_types, row, strict=True))
        )
        return {
            name: _SHORTHAND_CONVERTERS.get(column_types[name], lambda x: x)(value)
            for name, value in record.items()
            if value is not None
        }

    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    return pa.Table.from_pylist([convert_row(row) for row in rows], schema)


def make_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(column_types, rows))


def make_raw_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw table, defaulting to sequential IDs, fixed timestamps and nulls elsewhere."""
    column_types = TABLE_SCHEMAS[table_name]
    id_column = next(iter(column_types))
    timestamps = {
        column: "2025-06-01"
        for column, dtype in column_types.items()
        if dtype == "timestamp"
    }
    has_numeric_id = column_types[id_column] == "bigint"
    records = (
        ({id_column: n} if has_numeric_id else {}) | timestamps | row
        for n, row in enumerate(rows, 1)
    )
    return make_arrow_table(column_types, records)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_raw_table(table_name, rows))


def data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every raw table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a data folder."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    exact_key = [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last.

    Decimals become floats and dates become ISO strings, so expected rows can be plain literals.
    """

    def to_primitive(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if isinstance(value, date) else value

    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(to_primitive, row)) for row in _to_sorted_tuples(table)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order.

    Floats are compared with a tolerance.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert got == wanted or all(map(_values_match, got, wanted)), (got, wanted)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_write(number: int) -> Iterator[None]:
    """Make the write at position `number` (1-based) fail on its first row."""
    write_counter = count(1)
    original_writer = storage.marking_writer

    def patched_writer(df: DataFrame):
        fail_expr = f"assert_true(xxhash64({df.columns[0]}) = 0, 'stopped') IS NULL"
        return original_writer(
            df.checkpoint().filter(fail_expr) if next(write_counter) == number else df
        )

    with patch.object(storage, "marking_writer", patched_writer):
        yield


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def read_stored_bytes(folder: str | Path) -> bytes:
    """Concatenate all files under a folder, decoding Parquet, to check for data leaks."""
    files = (file for file in Path(folder).rglob("*") if file.is_file())
    return b"".join(
        (
            str(pq.read_table(file).to_pylist()).encode()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        for file in files
    )


def make_sale(
    contract_code: str,
    price: float | None = None,
    extra_units: str | None = None,
    **deed_overrides,
) -> list[dict]:
    """Build the process rows for an active signed sale: a deed, plus a reservation if priced."""
    base_row = {
        "codigo_proforma": contract_code,
        "tipo_unidad_principal": "departamento flat",
        "estado": "Activo",
    }
    deed = {
        "nombre": "Venta",
        "fecha_fin": "2024-01-15",
        "codigo_unidades_asignadas": extra_units,
    }
    reservation = {
        "nombre": "Separación",
        "fecha_inicio": "2023-12-01",
        "precio_venta": price,
    }
    return [
        base_row | deed | deed_overrides,
        *([] if price is None else [base_row | reservation]),
    ]


def make_payment(
    contract_code: str | None,
    amount: float | None,
    payment_date: str | None = "2025-05-20",
    **overrides,
) -> dict:
    """Build a raw payment sheet row."""
    return {
        "codigo_proforma": contract_code,
        "monto_pagado": amount,
        "fecha_pago": payment_date,
        **overrides,
    }


def reference_parse_date(text: str | None) -> date | None:
    """Parse a date string in pure Python, as a reference for the Spark implementation."""
    match = re.fullmatch(
        r"(?as)(\d\d/\d\d/\d{4})|(\d{4}-\d\d-\d\d)([ T].*)?", (text or "").strip()
    )
    try:
        return match and date.fromisoformat(
            match[2] or "-".join(reversed(match[1].split("/")))
        )
    except ValueError:
        return None


def reference_parse_amount(text: str | None) -> Decimal | None:
    """Parse an amount string in pure Python, as a reference for the Spark implementation."""
    match = re.fullmatch(r"(?a)-?0*\d{1,16}(\.\d+)?", (text or "").strip())
    return match and Decimal(match[0]).quantize(Decimal("0.01"), ROUND_HALF_UP)
