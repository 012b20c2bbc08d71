"""Shared storage utilities for checkpoints, default outputs and success markers."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from duebook import settings

SUCCESS_MARKER = "_SUCCESS"
STANDBY_SUFFIX = "_standby"

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without one. It uses ``DUEBOOK_SHARED_DIR``, or else a
    folder in its warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        folder = (
            settings.get_setting(settings.SHARED_FOLDER_ENV_VAR)
            or f"{warehouse_dir}/duebook-work"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{get_shared_folder(spark)}/duebook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that readers of wide results can prune columns.

    The temporary folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark)
    rows.write.parquet(path, compression="zstd")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting for the actions run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def marking_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables markers."""
    return rows.write.option(_SUCCESS_MARKER_OPTION, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_complete_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``path`` that have a success marker."""
    return [
        marker.split("/")[-2]
        for marker in glob_paths(spark, f"{path}/*/{SUCCESS_MARKER}")
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and with a URI scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class ListedFile(NamedTuple):
    """A file's path, size in bytes and modification time in milliseconds."""

    path: str
    length: int
    modified: int


def iter_files(spark: SparkSession, path: str) -> Iterator[ListedFile]:
    """Recursively yield all files at a path or glob, including those that Spark's readers skip."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = list(fs.globStatus(hadoop_path) or [])
    while entries:
        entry = entries.pop()
        entry_path = entry.getPath()
        if entry.isDirectory():
            entries.extend(fs.listStatus(entry_path))
        else:
            yield ListedFile(
                entry_path.toString(), entry.getLen(), entry.getModificationTime()
            )


def clear_output(spark: SparkSession, path: str) -> None:
    """Remove an output's data files and success marker so that it no longer counts as complete."""
    writer = (
        spark.range(0)
        .selectExpr("id", "id AS part")
        .write.option(_SUCCESS_MARKER_OPTION, False)
    )
    writer.partitionBy("part").mode("overwrite").parquet(path)


def overwrite_with_standby(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet table so that ``find_complete_version`` always finds a complete copy.

    If the table already exists, ``rows`` is first written in full to a standby folder next to it.
    It is therefore safe to derive ``rows`` from the table being overwritten.
    """
    spark = rows.sparkSession
    standby_path = _standby(path)

    def overwrite(df: DataFrame, target_path: str) -> None:
        marking_writer(df).mode("overwrite").parquet(target_path)

    current_path = find_complete_version(spark, path)
    if current_path == path:
        overwrite(rows, standby_path)
        rows = spark.read.schema(rows.schema).parquet(standby_path)
    overwrite(rows, path)
    if current_path:
        clear_output(spark, standby_path)


def find_complete_version(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if complete, else the standby copy left by an interrupted overwrite, if any."""
    return next(
        (
            candidate
            for candidate in (path, _standby(path))
            if is_complete(spark, candidate)
        ),
        None,
    )


def _standby(path: str) -> str:
    parent, _, name = path.rpartition("/")
    return f"{parent}/{STANDBY_SUFFIX}/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
