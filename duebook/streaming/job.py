"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.sinks.folder import OutputFolder
from duebook.storage import materialize


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to stored tables as an idempotent load.

    The load id is derived from the batch id, and tables apply each load id only once. Combined with
    Spark's checkpoint, stored next to the tables in the output folder, this lets a stopped job
    resume without losing or duplicating rows.

    Attributes:
        name: the job's subfolder within the output folder.
        feeds: the raw tables whose streams are passed to ``start``, in order.
        output_mode: Spark's output mode for ``transform``.
        has_spark_state: whether ``transform`` is stateful (aggregates or joins streams).
    """

    name: str
    feeds: tuple[str, ...] = ("pagos",)
    output_mode = "append"
    has_spark_state = False

    def __init__(self, output_folder: OutputFolder):
        self.spark = output_folder.spark
        self.folder = output_folder.path(self.name)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an interval like ``every="1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.has_spark_state:
            # Spark commits state as the batch is read, so consume it fully even if the load is skipped.
            batch_df = materialize(batch_df)
        self.apply(batch_df, f"batch-{batch_id}")
