"""Read a job's payments from any supported file format."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from duebook import storage
from duebook.operators.columns import (
    MissingColumnsError,
    find_missing_columns,
    normalize_headers,
)
from duebook.operators.payments import parse_payments
from duebook.schemas import REQUIRED_PAYMENT_COLUMNS
from duebook.sources.csv_files import read_csv
from duebook.sources.workbooks import (
    LACKS_COLUMNS,
    VALID,
    decode_workbooks,
    read_workbook_files,
)

FORMATS = ("parquet", "csv", "xlsx")


class UnreadableSourceError(ValueError):
    """A payment source could not be read. Continuing would report everything as unpaid."""


@dataclass(frozen=True)
class PaymentSource:
    """Raw payment rows and the source metadata reported in a stage record.

    Attributes:
        rows: the raw payment rows.
        location: the location they were read from.
        missing: the required columns that are missing.
        date_formats: Spark date patterns to try after the two defaults.
        rejected_files: the rejected workbooks.
        rejected_records: the rejected CSV records.
        is_readable: whether any file could be read.
    """

    rows: DataFrame
    location: str
    missing: list[str]
    date_formats: Sequence[str] = ()
    rejected_files: DataFrame | None = None
    rejected_records: DataFrame | None = None
    is_readable: bool = True

    def typed(self, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        """Clean and classify the payments. Raises on missing columns or an unreadable source."""
        if self.missing:
            raise MissingColumnsError(self.location, self.missing)
        if not self.is_readable:
            raise UnreadableSourceError(f"{self.location} has no valid workbook.")
        return parse_payments(self.rows, extra_columns, self.date_formats)

    @classmethod
    def from_rows(
        cls, df: DataFrame, location: str, date_formats: Sequence[str] = ()
    ) -> "PaymentSource":
        """Create a source from a DataFrame, ignoring case and padding in its column names."""
        df = normalize_headers(df)
        return cls(
            df,
            location,
            find_missing_columns(df, REQUIRED_PAYMENT_COLUMNS),
            date_formats,
        )

    @classmethod
    def from_workbooks(
        cls,
        files_df: DataFrame,
        location: str,
        date_formats: Sequence[str] = (),
        *,
        required: bool = False,
    ) -> "PaymentSource":
        """Create a source from the latest valid version of each workbook.

        Invalid workbooks are rejected. This is fatal only if ``required`` is set and none is valid.
        """
        workbooks = decode_workbooks(files_df, date_formats=date_formats)
        readable = not (required and workbooks.versions.isEmpty())
        return cls(
            workbooks.current_payments,
            location,
            [],
            (),
            workbooks.rejected,
            is_readable=readable,
        )

    @classmethod
    def from_path(
        cls, spark: SparkSession, path: str, date_formats: Sequence[str] = ()
    ) -> "PaymentSource":
        """Read a Parquet table, a CSV export, a single workbook or a folder of workbooks.

        The format is inferred from the path's extension, or else from its files, which must agree.
        """
        path = str(path)
        match _detect_format(spark, path):
            case "parquet":
                return cls.from_rows(spark.read.parquet(path), path, date_formats)
            case "csv":
                export = read_csv(spark, path)
                source = cls.from_rows(export.rows, path, date_formats)
                return replace(source, rejected_records=export.rejected)
            case _ if _get_extension(path) == "xlsx":
                return cls._from_one_workbook(spark, path, date_formats)
        files_df = read_workbook_files(spark, path)
        return cls.from_workbooks(files_df, path, date_formats, required=True)

    @classmethod
    def _from_one_workbook(
        cls, spark: SparkSession, path: str, date_formats: Sequence[str]
    ) -> "PaymentSource":
        """Read one workbook. As the only source, its rows are kept even if a column is missing."""
        file_df = read_workbook_files(spark, path)
        workbook = decode_workbooks(file_df, (VALID, LACKS_COLUMNS), date_formats)
        rejection = workbook.rejected.first()
        if rejection is None:
            return cls(workbook.payments, path, [])
        missing = (
            rejection.columnas_faltantes.split(",")
            if rejection.columnas_faltantes
            else []
        )
        return cls(
            workbook.payments, path, missing, (), workbook.rejected, is_readable=False
        )


def _get_extension(path: str) -> str:
    return path.rstrip("/").rpartition(".")[2].lower()


def _detect_format(spark: SparkSession, path: str) -> str:
    if _get_extension(path) in FORMATS:
        return _get_extension(path)
    formats = {
        _get_extension(file.path) for file in storage.iter_files(spark, path)
    }.intersection(FORMATS)
    if len(formats) != 1:
        format_names = ", ".join(sorted(formats)) or "none"
        raise UnreadableSourceError(
            f"{path} must hold files of one format, but has {format_names}."
        )
    return formats.pop()
