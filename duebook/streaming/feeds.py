"""Streaming sources for inbox folders. ``files_per_batch`` limits the files per micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamReader

from duebook import storage
from duebook.schemas import TABLE_SCHEMAS, to_ddl
from duebook.sources.csv_files import as_installment_files
from duebook.sources.folders import HIDDEN_NAME, file_options, list_skipped_files
from duebook.sources.workbooks import to_workbook_files

# File extensions of the tables ingested as binary files. All other tables arrive as Parquet.
_FILE_SUFFIXES = {"libros_pagos": "xlsx", "archivos_cuotas": "csv"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming Parquet files using the declared schema of a raw table, such as ``pagos``."""
    return _reader(spark, to_ddl(TABLE_SCHEMAS[table]), files_per_batch).parquet(inbox)


def read_installment_file_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming CSV files with the ``archivos_cuotas`` table schema."""
    reader = _reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).options(
        **file_options("csv")
    )
    return as_installment_files(reader.load(inbox, "binaryFile"))


def read_workbook_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming workbooks with the ``libros_pagos`` table schema.

    Spark reads each path only once, so every delivery needs its own folder:
    ``inbox/DELIVERY/OFFICE/NAME.xlsx``. Files with the same path relative to their delivery folder
    are versions of the same workbook. A file directly in the inbox is identified by its name.
    """
    reader = _reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).options(
        **file_options("xlsx")
    )
    files = to_workbook_files(reader.load(inbox, "binaryFile"))
    depth = storage.qualify_path(spark, inbox).rstrip("/").count("/") + 1
    delivery_prefix_pattern = rf"\A(?:[^/]*/){{{depth},{depth + 1}}}"
    return files.withColumn(
        "archivo", regexp_replace("archivo", delivery_prefix_pattern, "")
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's inbox folder using the reader for that table's file format."""
    folder = f"{inbox}/{table}"
    if table == "libros_pagos":
        return read_workbook_stream(spark, folder, files_per_batch)
    if table == "archivos_cuotas":
        return read_installment_file_stream(spark, folder, files_per_batch)
    return read_table_stream(spark, folder, table, files_per_batch)


def list_skipped_inbox_files(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Return ``archivo`` and ``motivo`` for the files in a table's inbox that streams skip."""
    files = list_skipped_files(
        spark, f"{inbox}/{table}", _FILE_SUFFIXES.get(table, "parquet")
    )
    reason = f"if(length = 0, 'ilegible', '{HIDDEN_NAME}')"
    return files.selectExpr("path AS archivo", f"{reason} AS motivo")
