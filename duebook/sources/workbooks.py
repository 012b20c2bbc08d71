"""Decode branch office payment workbooks on the executors, one file at a time.

Input files follow the ``libros_pagos`` table schema: an id, a path, a received timestamp and the
binary content. A repeated path is a new version of that file.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    col,
    expr,
    ifnull,
    isnull,
    lit,
    lower,
    nvl2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duebook.functions.dates import parse_date
from duebook.functions.money import parse_amount
from duebook.functions.text import strip
from duebook.operators.payments import ITEM_TAG_COLUMNS
from duebook.operators.skew import lookup_join, ensure_min_partitions
from duebook.schemas import MONEY_TYPE, PAYMENT_SHEET_SCHEMA, REQUIRED_PAYMENT_COLUMNS
from duebook.sources import xlsx
from duebook.sources.folders import HIDDEN_NAME, read_binary_files
from duebook.storage import materialize

# Serialize the decoder with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

SHEET_NAME = "pagos"
VALID, LACKS_COLUMNS = "valido", "faltan_columnas"

VERSION_COLUMNS = {
    "archivo": "string",
    "recibido_en": "timestamp",
    "libro_id": "bigint",
}
CHECK_COLUMNS = {
    **VERSION_COLUMNS,
    "estado": "string",
    "n_filas": "bigint",
    "columnas": "string",
    "columnas_faltantes": "string",
}
PAYMENT_COLUMNS = {
    "archivo": "string",
    "libro_id": "bigint",
    "fila": "int",
    **PAYMENT_SHEET_SCHEMA,
    "fecha_pago": "date",
}

_DECODED_SCHEMA = pa.schema(
    {
        "archivo": pa.string(),
        "recibido_en": pa.timestamp("us", "UTC"),
        "libro_id": pa.int64(),
        **xlsx.CHUNK_FIELDS,
    }
)
_CHUNKS_PER_BATCH = 50

# Convert serial dates in both Excel date systems, up to 9999-12-31. In the 1900 system, serial 60
# is the nonexistent date 29 February 1900.
_SERIAL_DATE_SQL = """
    CASE WHEN desde_1904 THEN if(dia BETWEEN 0 AND 2957003, DATE '1904-01-01' + int(dia), NULL)
         WHEN dia BETWEEN 61 AND 2958465 THEN DATE '1899-12-30' + int(dia)
         WHEN dia BETWEEN 1 AND 59 THEN DATE '1899-12-31' + int(dia) END
"""


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Per-file validation results (``CHECK_COLUMNS``) and parsed payments (``PAYMENT_COLUMNS``)."""

    checks: DataFrame
    payments: DataFrame

    @property
    def rejected(self) -> DataFrame:
        """The files that failed validation, with the reason in ``estado``."""
        return self.checks.where(col("estado") != VALID)

    @property
    def versions(self) -> DataFrame:
        """``VERSION_COLUMNS`` of the valid files."""
        return self.checks.where(col("estado") == VALID).select(*VERSION_COLUMNS)

    @property
    def current_payments(self) -> DataFrame:
        """The payments from the latest valid version of each path."""
        return filter_payments_by_version(self.payments, newest_versions(self.versions))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently received version of each path, breaking ties by highest id."""
    latest_version = expr("max(struct(recibido_en, libro_id)) AS version")
    return (
        versions.groupBy("archivo").agg(latest_version).select("archivo", "version.*")
    )


def filter_payments_by_version(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the payments that belong to the given workbook versions."""
    return lookup_join(payments, versions, ["archivo", "libro_id"], "left_semi")


def to_workbook_files(binary_files: DataFrame) -> DataFrame:
    """Map ``binaryFile`` rows to ``libros_pagos``, using modification time as the received time."""
    return binary_files.selectExpr(
        "xxhash64(path, modificationTime) AS libro_id",
        "path AS archivo",
        "modificationTime AS recibido_en",
        "content AS contenido",
    )


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single workbook, or recursively read all workbooks under a folder."""
    return to_workbook_files(read_binary_files(spark, path, "xlsx"))


def validate_workbooks(files: DataFrame) -> DataFrame:
    """Validate each file and return its ``CHECK_COLUMNS``.

    The status is ``valido``, ``nombre_oculto``, ``ilegible``, ``sin_hoja`` or ``faltan_columnas``.
    """
    return _select_file_checks(_with_validation_status(_read_sheet_chunks(files)))


def decode_workbooks(
    files: DataFrame,
    accepted_statuses: tuple[str, ...] = (VALID,),
    date_formats: Sequence[str] = (),
) -> DecodedWorkbooks:
    """Validate each file and parse payments from those whose status is in ``accepted_statuses``.

    Each file is read once. ``date_formats`` lists additional patterns for dates stored as text.
    """
    observation = Observation()
    partial_read_count = expr("count_if(NOT legible AND pieza > 0) AS found_late")
    chunks = materialize(
        _with_validation_status(_read_sheet_chunks(files)).observe(
            observation, partial_read_count
        )
    )
    accepted_chunks = chunks.where(col("estado").isin(*accepted_statuses))
    if observation.get["found_late"]:
        corrupt_chunks = chunks.where("NOT legible")
        accepted_chunks = lookup_join(
            accepted_chunks, corrupt_chunks, ["archivo", "libro_id"], "left_anti"
        )
    return DecodedWorkbooks(
        _select_file_checks(chunks), _parse_payments(accepted_chunks, date_formats)
    )


def _read_sheet_chunks(files: DataFrame) -> DataFrame:
    """Read each file's payment sheet in chunks, so that record size does not grow with file size."""

    def decode_file(file: dict) -> Iterator[dict]:
        content = file.pop("contenido")
        chunks = (
            [{"ultima": True}]
            if content is None
            else xlsx.iter_sheet_chunks(content, SHEET_NAME)
        )
        return (file | chunk for chunk in chunks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            file.as_py() for batch in batches for file in batch.to_struct_array()
        )
        chunks = (chunk for file in file_records for chunk in decode_file(file))
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk_batch, _DECODED_SCHEMA)

    contents = ensure_min_partitions(files.select(*VERSION_COLUMNS, "contenido"))
    return contents.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA))


def _with_validation_status(chunks: DataFrame) -> DataFrame:
    normalized_df = chunks.withColumn(
        "titulos", transform("titulos", lambda cell: lower(strip(cell)))
    )
    missing_columns = array_except(lit(sorted(REQUIRED_PAYMENT_COLUMNS)), "titulos")
    status = (
        when(isnull("legible"), HIDDEN_NAME)
        .when(~col("legible"), "ilegible")
        .when(isnull("titulos"), "sin_hoja")
        .when(size(missing_columns) > 0, LACKS_COLUMNS)
        .otherwise(VALID)
    )
    return normalized_df.withColumns(
        {
            "estado": status,
            "columnas": array_join(array_remove("titulos", ""), ","),
            "columnas_faltantes": array_join(missing_columns, ","),
        }
    )


def _select_file_checks(chunks: DataFrame) -> DataFrame:
    return chunks.where("ultima").selectExpr(*CHECK_COLUMNS)


def _parse_payments(chunks: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Return one typed row per sheet row. If a header is duplicated, use its first occurrence."""
    positions = {
        name: f"int(array_position(titulos, '{name}')) - 1"
        for name in PAYMENT_SHEET_SCHEMA
    }
    has_both_tags = " AND ".join(
        f"array_contains(titulos, '{tag}')" for tag in ITEM_TAG_COLUMNS
    )
    positions |= {
        tag: f"if({has_both_tags}, {positions[tag]}, NULL)" for tag in ITEM_TAG_COLUMNS
    }
    cells = (
        chunks.withColumns(
            {name: expr(position) for name, position in positions.items()}
        )
        .selectExpr("archivo", "libro_id", "desde_1904", *positions, "inline(filas)")
        .selectExpr(
            "archivo",
            "libro_id",
            "desde_1904",
            "fila",
            "floor(get(numeros, fecha_pago)) AS dia",
            f"try_cast(get(numeros, monto_pagado) AS {MONEY_TYPE}) AS importe",
            *(f"get(textos, {name}) AS {name}" for name in positions),
        )
    )
    typed_columns = {
        "fecha_pago": nvl2(
            "dia", expr(_SERIAL_DATE_SQL), parse_date("fecha_pago", date_formats)
        ),
        "monto_pagado": ifnull("importe", parse_amount("monto_pagado")),
    }
    return cells.withColumns(typed_columns).selectExpr(*PAYMENT_COLUMNS)
