"""Read folders of binary files, including the files that Spark's readers skip."""

from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebook import storage

# Spark cannot read a file if its name, or that of a parent folder, starts with _ or a dot.
HIDDEN_NAME = "nombre_oculto"

_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)


def file_options(suffix: str) -> dict[str, str]:
    """Return reader options for a recursive, case-insensitive lookup of files with a suffix."""
    suffix_glob = "".join(f"[{letter}{letter.upper()}]" for letter in suffix)
    return {"pathGlobFilter": f"*.{suffix_glob}", "recursiveFileLookup": "true"}


def read_binary_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read ``binaryFile`` rows for all files with a suffix, including ``list_skipped_files``."""
    return _scan_binary_files(spark, path, suffix).unionByName(
        list_skipped_files(spark, path, suffix)
    )


def list_skipped_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Return rows for the files a scan skips: empty files, and hidden files with null content."""
    scanned_paths = {
        unquote(urlsplit(uri).path)
        for uri in _scan_binary_files(spark, path, suffix).inputFiles()
    }

    def is_scanned(file: storage.ListedFile) -> bool:
        return (
            file.length > 0
            and unquote(urlsplit(quote(file.path, ":/")).path) in scanned_paths
        )

    skipped_files = [
        file._asdict()
        for file in storage.iter_files(spark, path)
        if file.path.lower().endswith(f".{suffix}") and not is_scanned(file)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(skipped_files, _FILE_LISTING_SCHEMA)
    ).selectExpr(
        "path",
        "timestamp_millis(modified) AS modificationTime",
        "length",
        "if(length = 0, X'', NULL) AS content",
    )


def _scan_binary_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    return spark.read.format("binaryFile").options(**file_options(suffix)).load(path)
