"""Per-item payment totals, updated incrementally with each load."""

from pyspark.sql import DataFrame

from duebook.operators.payments import (
    ITEM_KEY,
    PAID_TOTALS_SCHEMA,
    merge_paid_totals,
    aggregate_payments_by_item,
    parse_payments,
)
from duebook.sinks.folder import OutputFolder
from duebook.sinks.loads import UpsertTable
from duebook.streaming.job import StreamJob


class ItemLedger(StreamJob):
    """Maintain the total paid for each apartment, parking space and storage room.

    Also works in batch mode: a daily job can call ``apply`` with the day's raw rows and the date as
    the load id. Earlier payments are never reread, and loads are idempotent.
    """

    name = "pagos_por_item"

    def __init__(self, output_folder: OutputFolder):
        super().__init__(output_folder)
        columns = {**dict.fromkeys(ITEM_KEY, "string"), **PAID_TOTALS_SCHEMA}
        self.totals = UpsertTable(
            self.spark, f"{self.folder}/totales", columns, ITEM_KEY
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        batch_totals = aggregate_payments_by_item(parse_payments(batch_df))
        self.totals.merge(
            batch_totals, load_id, lambda totals: merge_paid_totals(totals, *ITEM_KEY)
        )

    def read(self) -> DataFrame:
        return self.totals.read()
