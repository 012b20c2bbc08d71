"""A job's output folder. Each output is a subfolder of part files that is overwritten on rerun."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from duebook import storage
from duebook.concurrency import run_concurrently
from duebook.sinks.audit import AuditLog

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}

# Standard, lossless CSV: quotes are escaped by doubling, leading and trailing whitespace is
# preserved, null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    "parquet": {},
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark reads an empty field as ``nullValue`` and then converts that value to null. Use a random
# sentinel because the default, an empty string, would also turn quoted empty strings into null.
_READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": uuid.uuid4().hex},
    "json": {},
    "parquet": {},
}


class IncompleteOutputError(RuntimeError):
    """Raised when an output is missing or only partially written."""


class OutputFolder:
    """Writes and reads outputs by name. The extension sets the format: csv, json or parquet.

    If no location is given, outputs are written to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else storage.new_temp_path(spark)
        )
        self.audit = AuditLog(spark, self.path("stages"))

    def path(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output was written completely."""
        return storage.is_complete(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame, *, gzip: bool = False) -> None:
        """Overwrite the named output. ``read`` decompresses ``gzip`` outputs transparently."""
        file_format = _infer_format(name)
        options = _WRITE_OPTIONS[file_format] | (_GZIP_OPTIONS if gzip else {})
        writer = storage.marking_writer(df).options(**options)
        writer.mode("overwrite").save(self.path(name), file_format)

    def write_all(self, outputs: Mapping[str, DataFrame]) -> None:
        """Write multiple independent outputs concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *output) for output in outputs.items())
        )

    def write_measured(
        self, name: str, df: DataFrame, *agg_exprs: Column, gzip: bool = False
    ) -> dict[str, object]:
        """Write a DataFrame and return ``n_rows`` and any aggregates observed in the same pass."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n_rows"), *agg_exprs)
        self.write(name, observed_df, gzip=gzip)
        return observation.get

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output, raising ``IncompleteOutputError`` if it is missing or incomplete."""
        if not self.has(name):
            raise IncompleteOutputError(f"{self.path(name)} is missing or incomplete.")
        file_format = _infer_format(name)
        return self.spark.read.options(**_READ_OPTIONS[file_format]).load(
            self.path(name), file_format, schema
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back from storage."""
        self.write(name, df)
        return self.read(name, df.schema)

    def retract(self, name: str) -> None:
        """Replace the output, if it exists, with an empty folder that has no success marker."""
        if storage.exists(self.spark, self.path(name)):
            storage.clear_output(self.spark, self.path(name))


def _infer_format(name: str) -> str:
    file_format = name.rpartition(".")[2]
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(
            f"An output's name must end in .csv, .json or .parquet: {name!r}"
        )
    return file_format
