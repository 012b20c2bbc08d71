"""Table history stored as one full snapshot per day."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook import storage
from duebook.concurrency import run_concurrently
from duebook.sinks.folder import IncompleteOutputError

_PARTITION_PREFIX = "snapshot_date="


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table partitioned by ``snapshot_date``. Incomplete partitions are ignored."""

    spark: SparkSession
    path: str

    def save(self, df: DataFrame, day: date) -> None:
        """Overwrite one snapshot, even if ``df`` is empty. Old rows stay until the write commits."""
        storage.overwrite_with_standby(df, self._folder(day))

    def save_days(
        self, days: Iterable[date], build_snapshot: Callable[[date], DataFrame]
    ) -> None:
        """Overwrite the snapshots of several days concurrently."""

        def save_day(day: date) -> None:
            self.save(build_snapshot(day), day)

        run_concurrently(self.spark, *(partial(save_day, day) for day in set(days)))

    def folders(self) -> list[str]:
        """List the folders under ``path`` that contain complete snapshots."""
        primary = storage.list_complete_subfolders(self.spark, self.path)
        standby = storage.list_complete_subfolders(
            self.spark, f"{self.path}/{storage.STANDBY_SUFFIX}"
        )
        return primary + [
            f"{storage.STANDBY_SUFFIX}/{name}"
            for name in standby
            if name not in primary
        ]

    def days(self) -> list[date]:
        """List the dates that have a complete snapshot, oldest first."""
        return sorted(
            date.fromisoformat(name.partition(_PARTITION_PREFIX)[2])
            for name in self.folders()
        )

    def read(
        self, day: date | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the partition for ``day``, or the full history if no day is given.

        Passing the snapshots' ``schema`` avoids a schema inference job.
        """
        if day is None:
            folders = [f"{self.path}/{name}" for name in self.folders()]
        else:
            folders = [storage.find_complete_version(self.spark, self._folder(day))]
        paths_by_base: dict[str, list[str]] = {}
        for folder in filter(None, folders):
            paths_by_base.setdefault(folder.rpartition("/")[0], []).append(folder)
        if not paths_by_base:
            raise IncompleteOutputError(
                f"{self.path} has no whole snapshot of {day or 'any day'}."
            )
        scans = (
            self.spark.read.option("basePath", base_path).load(paths, "parquet", schema)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(DataFrame.unionByName, scans)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{_PARTITION_PREFIX}{day.isoformat()}"
