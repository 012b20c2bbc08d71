"""Plain Parquet tables built from named loads, each applied atomically and idempotently.

A load is a single Spark write to its own folder, and is committed when Spark writes the folder's
success marker. An interrupted write therefore leaves the table unchanged, and a load whose name is
already committed is skipped, which makes replaying micro-batches safe. A table supports one writer
at a time, and its files are never deleted.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, pmod, when, xxhash64

from duebook import storage
from duebook.operators.skew import lookup_join
from duebook.schemas import to_ddl

_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")

# After this many loads, the next one compacts the table, limiting the folders a reader must open.
MAX_LIVE_LOADS = 500


@dataclass(frozen=True)
class _Load:
    """A load's folder. A full load contains the entire table and supersedes earlier loads."""

    folder: str

    @classmethod
    def after(cls, loads: Sequence["_Load"], name: str, *, is_full: bool) -> "_Load":
        """Create the next load. Each attempt gets a new folder, so none overwrites a failed one."""
        number = loads[-1].number + 1 if loads else 0
        kind = "full" if is_full else "part"
        return cls(
            f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}-{_validate_load_name(name)}"
        )

    @staticmethod
    def pattern(name: str = "*", kind: str = "????") -> str:
        """Return a glob pattern that matches load folders by name or kind."""
        return f"{'?' * 10}-{kind}-{'?' * 8}-{name}"

    @property
    def number(self) -> int:
        return int(self.folder.split("-")[0])

    @property
    def is_full(self) -> bool:
        return self.folder.split("-")[1] == "full"

    @property
    def name(self) -> str:
        return self.folder.split("-", 3)[3]


def _validate_load_name(name: str) -> str:
    if not _LOAD_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A load's name may hold only letters, digits and _.-: {name!r}"
        )
    return name


class _BaseTable:
    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)

    def applied_loads(self) -> list[str]:
        """Return the names of the committed loads, in the order they were applied."""
        return [load.name for load in self._loads("*")]

    def has(self, load_name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return bool(self._loads(_Load.pattern(_validate_load_name(load_name))))

    def _loads(self, pattern: str) -> list[_Load]:
        markers = storage.glob_paths(
            self.spark, f"{self.path}/{pattern}/{storage.SUCCESS_MARKER}"
        )
        return [_Load(marker.split("/")[-2]) for marker in markers]

    def _live_loads(self) -> list[_Load]:
        """Return loads since the last full one, inclusive. They span at most two ranges of 1000."""
        last_full = max(
            (load.number for load in self._loads(_Load.pattern(kind="full"))), default=0
        )
        prefixes = ",".join(f"{last_full // 1000 + offset:07d}" for offset in (0, 1))
        return [
            load for load in self._loads(f"{{{prefixes}}}*") if load.number >= last_full
        ]

    def _typed(self, rows: DataFrame, names: Iterable[str]) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({name} AS {self.columns[name]}) {name}" for name in names)
        )


class AppendTable(_BaseTable):
    """An unkeyed table in which each load either appends rows or replaces all of them."""

    def append(self, rows: DataFrame, load_name: str) -> None:
        """Append rows, unless this load has already been committed."""
        if self.has(load_name):
            return
        loads = self._live_loads()
        if should_compact := len(loads) >= MAX_LIVE_LOADS:
            rows = self._typed(rows, self.columns).union(self.read())
        self._write(rows, _Load.after(loads, load_name, is_full=should_compact))

    def replace(self, rows: DataFrame, load_name: str) -> None:
        """Atomically replace the table's contents. The load name may be reused."""
        self._write(rows, _Load.after(self._live_loads(), load_name, is_full=True))

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._read(self.folders())

    def written_by(self, load_name: str) -> DataFrame:
        """Read the rows a load wrote, including earlier rows if it compacted the table."""
        return self._read(
            load.folder
            for load in self._loads(_Load.pattern(_validate_load_name(load_name)))
        )

    def folders(self) -> list[str]:
        """List the folders under ``path`` that contain the current rows."""
        return [load.folder for load in self._live_loads()]

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)

    def _write(self, rows: DataFrame, load: _Load) -> None:
        writer = storage.marking_writer(self._typed(rows, self.columns))
        writer.parquet(f"{self.path}/{load.folder}")


class UpsertTable(_BaseTable):
    """A merge-on-read table with one row per key, in which each load upserts rows.

    Rows are hash-partitioned by key, with the partition count fixed at the session's number of
    shuffle partitions when the first row is written. A load writes only changed rows, and readers
    take the latest row per key from only the partitions they need. A partition that has been
    written ``compact_every`` times is compacted on its next write. Null is a valid key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        super().__init__(spark, path, columns)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, rows: DataFrame, load_name: str) -> None:
        """Upsert rows, which must have unique keys, unless this load has already been committed."""
        if self.has(load_name):
            return
        loads = self._live_loads()
        rows = self._typed(rows, self.columns)
        num_partitions, folders = self._partitions(loads)
        new_load = _Load.after(
            loads, load_name, is_full=not 0 < len(loads) < MAX_LIVE_LOADS
        )
        to_compact = {
            part
            for part in folders
            if new_load.is_full or len(folders[part]) >= self.compact_every
        }
        if to_compact:
            rows = storage.materialize(rows)
            to_compact = (
                to_compact
                if new_load.is_full
                else to_compact & self._touched(rows, num_partitions)
            )
            existing_df = self._latest([folders[part] for part in to_compact])
            rows = rows.union(
                lookup_join(existing_df, rows, self.keys, "left_anti", nulls_match=True)
            )
        part = self._partition(num_partitions)
        label = concat_ws(
            "-", part, lit(f"of-{num_partitions}"), when(part.isin(to_compact), "whole")
        )
        partitioned_df = rows.withColumns(
            {"_load": lit(new_load.number), "part": label}
        ).repartition("part")
        writer = storage.marking_writer(
            partitioned_df.sortWithinPartitions("part", *self.keys)
        )
        writer.partitionBy("part").parquet(f"{self.path}/{new_load.folder}")

    def merge(
        self, rows: DataFrame, load_name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union the new rows with existing rows of the same keys, apply ``combine`` and upsert."""
        if not self.has(load_name):
            rows = storage.materialize(rows)
            self.upsert(combine(rows.unionByName(self.read(keys_of=rows))), load_name)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys present in ``keys_of``."""
        num_partitions, folders = self._partitions(self._live_loads())
        if keys_of is None or not folders:
            return self._latest(list(folders.values()))
        keys_df = self._typed(keys_of, self.keys)
        matching_parts = self._touched(keys_df, num_partitions) & folders.keys()
        return self._latest(
            [folders[part] for part in matching_parts], keys_df.distinct()
        )

    def _partition(self, num_partitions: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_partitions))

    def _touched(self, rows: DataFrame, num_partitions: int) -> set[int]:
        return {
            part
            for (part,) in rows.select(self._partition(num_partitions))
            .distinct()
            .collect()
        }

    def _partitions(self, loads: Sequence[_Load]) -> tuple[int, dict[int, list[str]]]:
        """Return the partition count and each partition's folders since its last compaction."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        folders = {}
        for load in loads:
            for folder in storage.glob_paths(
                self.spark, f"{self.path}/{load.folder}/part=*"
            ):
                part, _, total, *compaction_flag = folder.rpartition("=")[2].split("-")
                previous_folders = [] if compaction_flag else folders.get(int(part), [])
                num_partitions, folders[int(part)] = int(total), [
                    *previous_folders,
                    folder,
                ]
        return num_partitions, folders

    def _latest(
        self, partitions: list[list[str]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.columns, "_load": "int"}))
        rows = reader.parquet(*(folder for folders in partitions for folder in folders))
        if keys_df is not None:
            rows = lookup_join(rows, keys_df, self.keys, "left_semi", nulls_match=True)
        if any(len(folders) > 1 for folders in partitions):
            value_columns = ", ".join(
                name for name in self.columns if name not in self.keys
            )
            latest = expr(f"max_by(struct({value_columns}), _load) AS latest")
            rows = rows.groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")
        return rows.selectExpr(*self.columns)
