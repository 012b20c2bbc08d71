"""Streaming jobs that ingest whole files: payment workbooks and installment CSVs."""

from pyspark.sql import DataFrame

from duebook.operators import privacy
from duebook.settings import resolve_salt
from duebook.sinks.folder import OutputFolder
from duebook.sinks.loads import UpsertTable, AppendTable
from duebook.sources import csv_files, workbooks
from duebook.storage import materialize
from duebook.streaming.job import StreamJob

_NON_PII_COLUMNS = (
    *csv_files.REJECT_SCHEMA,
    *privacy.RECEIVABLE_KEY,
    "estado",
    "monto_programado",
    "fecha_vcto",
)


class WorkbookLedger(StreamJob):
    """Maintain the payments from the latest valid version of each workbook.

    Rows are stored with their source version, and a small table tracks the current version of each
    path. Replacing a file of any size is therefore a single-row update, and versions may arrive
    out of order. Invalid files are recorded in ``quarantine``.
    """

    name = "libro_de_pagos"
    feeds = ("libros_pagos",)

    def __init__(self, output_folder: OutputFolder):
        super().__init__(output_folder)
        spark, folder = self.spark, self.folder
        self.rows = AppendTable(spark, f"{folder}/filas", workbooks.PAYMENT_COLUMNS)
        self.quarantine = AppendTable(
            spark, f"{folder}/cuarentena", workbooks.CHECK_COLUMNS
        )
        self.current = UpsertTable(
            spark, f"{folder}/vigentes", workbooks.VERSION_COLUMNS, keys=["archivo"]
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        decoded = workbooks.decode_workbooks(batch_df)
        self.quarantine.append(decoded.rejected, load_id)
        # Mark a version as current only after its rows are written.
        self.rows.append(decoded.payments, load_id)
        self.current.merge(decoded.versions, load_id, workbooks.newest_versions)

    def read(self) -> DataFrame:
        return workbooks.filter_payments_by_version(
            self.rows.read(), self.current.read()
        )


class SharedReceivables(StreamJob):
    """Maintain pseudonymized receivables across all ingested installment files.

    Personal identifiers are hashed within each batch. Neither the raw identifiers nor the salt are
    written to the totals, the ``rejected`` table of files and records, or Spark's checkpoint.
    """

    name = "cuentas_por_cobrar_anon"
    feeds = ("archivos_cuotas",)

    def __init__(self, output_folder: OutputFolder, salt: str | None = None):
        super().__init__(output_folder)
        self._salt = resolve_salt(salt)
        self.rejected = AppendTable(
            self.spark, f"{self.folder}/rechazos", csv_files.REJECT_SCHEMA
        )
        self.totals = UpsertTable(
            self.spark,
            f"{self.folder}/totales",
            privacy.RECEIVABLE_SCHEMA,
            privacy.RECEIVABLE_KEY,
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        records = csv_files.parse_installment_files(batch_df).records
        pseudonymized_df = privacy.with_pseudonyms(records, self._salt).select(
            *_NON_PII_COLUMNS
        )
        parsed = csv_files.InstallmentFiles(materialize(pseudonymized_df))
        self.rejected.append(parsed.rejected, load_id)
        batch_totals = privacy.aggregate_open_installments(parsed.accepted)
        self.totals.merge(batch_totals, load_id, privacy.combine_receivables)

    def read(self) -> DataFrame:
        return self.totals.read()
