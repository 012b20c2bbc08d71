"""Steps for inspecting each source and round-tripping data through each sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from duebook.plans import sharing, stages
from duebook.plans.inputs import JobInputs
from duebook.plans.reports import EXAMPLE_SALES_SQL
from duebook.plans.steps.receivables import agg_anon_receivables, kpi_receivables
from duebook.sinks.folder import OutputFolder
from duebook.sinks.snapshots import SnapshotTable
from duebook.sources import workbooks
from duebook.sources.payments import PaymentSource
from duebook.sources.sql_file import read_sql_file
from duebook.sources.tables import ParquetTables


def run_sql_file(
    spark: SparkSession, data_dir: str, *, sales_sql: str | None = None
) -> DataFrame:
    """Run a sales SQL file to preview its result before using it in the daily job."""
    return ParquetTables(spark, data_dir).query(
        read_sql_file(sales_sql or EXAMPLE_SALES_SQL)
    )


def scan_excel_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current workbook payments with their source file, version and row number."""
    return workbooks.decode_workbooks(
        JobInputs(spark, data_dir)["libros_pagos"]
    ).current_payments


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count workbooks and their rows by status and combination of missing required columns."""
    validation_df = workbooks.validate_workbooks(
        JobInputs(spark, data_dir)["libros_pagos"]
    )
    return validation_df.groupBy("estado", "columnas_faltantes").agg(
        count("*").alias("n_libros"), F.sum("n_filas").alias("n_filas")
    )


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the payment sheet's row count, columns and missing required columns."""
    source = PaymentSource.from_path(
        spark, ParquetTables(spark, data_dir).path("pagos")
    )
    return source.rows.agg(
        count("*").alias("n_rows"),
        lit(",".join(source.rows.columns)).alias("column_names"),
        lit(",".join(source.missing)).alias("missing_required_columns"),
    )


def sink_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the payment sheet as a CSV extract and read it back."""
    payments_df = JobInputs(spark, data_dir)["pagos"]
    return OutputFolder(spark, out_dir).publish(stages.PAYMENT_EXTRACT, payments_df)


def sink_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pseudonymized receivables as Parquet and read them back."""
    receivables_df = agg_anon_receivables(spark, data_dir)
    return OutputFolder(spark, out_dir).publish(
        sharing.RECEIVABLES_TABLE, receivables_df
    )


def sink_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the KPIs as JSON and read them back."""
    kpis_df = kpi_receivables(spark, data_dir)
    return OutputFolder(spark, out_dir).publish(sharing.KPI_SUMMARY, kpis_df)


def sink_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the contract report as the run date's snapshot and read it back."""
    inputs = JobInputs(spark, data_dir)
    snapshots = SnapshotTable(
        spark, OutputFolder(spark, out_dir).path(stages.SNAPSHOTS)
    )
    snapshots.save(inputs.report, inputs.run_date)
    return snapshots.read(inputs.run_date, inputs.report.schema)
