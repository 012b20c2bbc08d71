"""CSV sources: exports with a shared header, and installment files with per-file headers.

Every column is read as a string, because schema inference would strip leading zeros from identity
numbers. Empty and missing fields are null. A record with more fields than its header is rejected:
an unquoted ``1,250.00`` would otherwise be parsed as 1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    explode,
    expr,
    get,
    lit,
    size,
    transform,
)

from duebook.operators.columns import conform_schema
from duebook.operators.skew import ensure_min_partitions
from duebook.schemas import INSTALLMENT_EXPORT_SCHEMA, REQUIRED_EXPORT_COLUMNS
from duebook.sources.csv_records import (
    split_fields,
    get_first_records,
    read_records,
    split_records,
    pin_file_splits,
    unquote,
)
from duebook.sources.folders import HIDDEN_NAME, read_binary_files

REJECT_SCHEMA = {
    "archivo_id": "bigint",
    "archivo": "string",
    "registro": "int",
    "motivo": "string",
}


@dataclass(frozen=True)
class CsvExport:
    """The rows of an export, and the ``archivo`` and ``texto`` of each rejected record."""

    rows: DataFrame
    rejected: DataFrame


def read_csv(spark: SparkSession, path: str) -> CsvExport:
    """Read a CSV file of any size, or a folder of files that must all have the same header."""
    records_df = read_records(spark, path)
    header_fields = transform(split_fields(col("text")), unquote)
    with pin_file_splits(spark):
        headers = get_first_records(records_df).select(header_fields).distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"The files in {path} have different headers.")
    header = headers[0][0] if headers else [None]

    values = [unquote(get("fields", position)) for position in range(len(header))]
    column_names = [name or f"_c{position}" for position, name in enumerate(header)]
    fields_df = _with_column_evaluated_once(
        records_df, "fields", split_fields(col("text"))
    )
    has_valid_field_count = size("fields") <= len(header)
    is_header = values[0].eqNullSafe(header[0]) & (array(values) == lit(header))
    return CsvExport(
        fields_df.filter(has_valid_field_count & ~is_header)
        .select(values)
        .toDF(*column_names),
        fields_df.filter(~has_valid_field_count).selectExpr(
            "file AS archivo", "text AS texto"
        ),
    )


def as_installment_files(binary_files_df: DataFrame) -> DataFrame:
    """Convert Spark's ``binaryFile`` rows to the schema of the ``archivos_cuotas`` table."""
    return binary_files_df.selectExpr(
        "xxhash64(path) AS archivo_id",
        "path AS archivo",
        "make_valid_utf8(string(content)) AS contenido",
    )


def read_installment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files under a folder, one row per file."""
    return as_installment_files(read_binary_files(spark, folder, "csv"))


@dataclass(frozen=True)
class InstallmentFiles:
    """Parsed ``records``, both accepted and rejected. Materialize them first if using both."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid installment records, with all their columns."""
        return self.records.filter("motivo IS NULL")

    @property
    def installments(self) -> DataFrame:
        """The typed installments, each with its file ID and record number."""
        return self.accepted.select(
            "archivo_id", "registro", *INSTALLMENT_EXPORT_SCHEMA
        )

    @property
    def rejected(self) -> DataFrame:
        """The location and reason of each reject. Content is omitted, as it may contain PII.

        ``registro`` is null when an entire file is rejected.
        """
        return self.records.filter("motivo IS NOT NULL").select(*REJECT_SCHEMA)


def parse_installment_files(files_df: DataFrame) -> InstallmentFiles:
    """Parse each file using its own header. ``registro`` is the 1-based record number in the file.

    A file is rejected if it is missing a required column or its content could not be read.
    """
    header_exprs = (
        "size(encabezado) AS ancho",
        *(
            f"int(array_position(encabezado, '{name}')) AS {name}"
            for name in INSTALLMENT_EXPORT_SCHEMA
        ),
    )
    # Emit a rejected file as a single record 0, so one pass finds both file and record rejects.
    lines_df = (
        _with_header_columns(ensure_min_partitions(files_df))
        .selectExpr(
            "archivo_id",
            "archivo",
            "lineas",
            "lineas IS NULL AS oculto",
            "falta",
            *header_exprs,
        )
        .selectExpr(
            "* EXCEPT (lineas)",
            "posexplode(if(falta = '', lineas, array(''))) AS (registro, linea)",
        )
    )
    reject_reason = f"""
        CASE WHEN oculto THEN '{HIDDEN_NAME}'
             WHEN falta != '' THEN 'faltan_columnas: ' || falta
             WHEN size(campos) > ancho THEN 'campos_de_mas' END
    """
    values = {
        name: unquote(expr(f"get(campos, {name} - 1)"))
        for name in INSTALLMENT_EXPORT_SCHEMA
    }
    records_df = (
        _with_column_evaluated_once(lines_df, "campos", split_fields(col("linea")))
        .withColumn("motivo", expr(reject_reason))
        .filter("registro > 0 OR motivo IS NOT NULL")
        .withColumns({**values, "registro": expr("nullif(registro, 0)")})
        .select(*REJECT_SCHEMA, *INSTALLMENT_EXPORT_SCHEMA)
    )
    return InstallmentFiles(conform_schema(records_df, INSTALLMENT_EXPORT_SCHEMA))


def _with_header_columns(files_df: DataFrame) -> DataFrame:
    lines_df = _with_column_evaluated_once(
        files_df, "lineas", split_records(col("contenido"))
    )
    header = transform(split_fields(expr("coalesce(get(lineas, 0), '')")), unquote)
    missing = array_except(lit(sorted(REQUIRED_EXPORT_COLUMNS)), "encabezado")
    return lines_df.withColumn("encabezado", header).withColumn(
        "falta", array_join(missing, ",")
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via ``explode`` so Spark does not inline it into later filters."""
    return df.withColumn(name, explode(array(value)))
