"""Append-only audit table with one record per stage of each run."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from duebook.functions.display import show_utc
from duebook.schemas import to_ddl

_AUDIT_LOG_SCHEMA = dict.fromkeys(
    ("run_id", "name", "started_at", "finished_at", "metrics"), "string"
)


class AuditLog:
    """Records the stages of one run under a common ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def stage(self, name: str) -> Iterator[dict[str, object]]:
        """Time a block and record the metrics it adds to the yielded dictionary as JSON.

        Failed stages are also recorded, with the exception type. The exception message is omitted
        because it may contain source data.
        """
        started_at = datetime.now(UTC)
        metrics: dict[str, object] = {}
        try:
            yield metrics
        except Exception as error:
            self._append(name, started_at, {**metrics, "error": type(error).__name__})
            raise
        self._append(name, started_at, metrics)

    def all_runs(self) -> DataFrame:
        """Return the audit records of all runs."""
        return self.spark.read.json(self.path, to_ddl(_AUDIT_LOG_SCHEMA)).select(
            *_AUDIT_LOG_SCHEMA
        )

    def this_run(self) -> DataFrame:
        """Return the audit records of the current run."""
        return self.all_runs().filter(col("run_id") == self.run_id).drop("run_id")

    def _append(
        self, name: str, started_at: datetime, metrics: dict[str, object]
    ) -> None:
        finished_at = max(started_at, datetime.now(UTC))
        metrics_struct = struct(
            *(lit(value).alias(key) for key, value in metrics.items())
        )
        record = self.spark.range(0, 1, 1, 1).select(
            show_utc(lit(started_at)).alias("started_at"),
            show_utc(lit(finished_at)).alias("finished_at"),
            to_json(metrics_struct, {"ignoreNullFields": "false"}).alias("metrics"),
        )
        # Write directly to the record's partition path because stages can finish concurrently.
        record.write.mode("append").json(
            f"{self.path}/run_id={self.run_id}/name={name}"
        )
