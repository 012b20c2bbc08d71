"""Source tables and the derived DataFrames shared by many jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import allocation, portfolio
from duebook.operators.debt import contract_debt
from duebook.operators.payments import aggregate_payments_by_contract
from duebook.operators.sales import FIRST_DEED_DATE, assemble_sales
from duebook.settings import resolve_run_date
from duebook.sources import selections
from duebook.sources.payments import PaymentSource
from duebook.sources.tables import ParquetTables, Tables
from duebook.storage import materialize


class JobInputs:
    """Lazily built input DataFrames for a job. ``inputs["cuotas"]`` returns a raw table.

    ``tables`` is a data directory or a warehouse. ``payments`` is any path supported by
    ``PaymentSource`` and defaults to the ``pagos`` table in the data directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str | Tables,
        run_date: date | None = None,
        payments: str | None = None,
    ):
        self.tables = (
            tables if isinstance(tables, Tables) else ParquetTables(spark, str(tables))
        )
        self.run_date = resolve_run_date(run_date)
        self._payment_path = payments

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables.table(name)

    @cached_property
    def sales(self) -> DataFrame:
        """Active signed sales, including duplicates."""
        return assemble_sales(
            *map(self.tables.select, selections.get_sales_selections(FIRST_DEED_DATE))
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Typed payments. The source is maintained manually, so its columns are validated."""
        if not self._payment_path and not isinstance(self.tables, ParquetTables):
            raise ValueError(
                "The warehouse has no payment sheet: name a payment source."
            )
        path = self._payment_path or self.tables.path("pagos")
        return PaymentSource.from_path(self.tables.spark, path).typed()

    @cached_property
    def report(self) -> DataFrame:
        """The contract debt report."""
        return contract_debt(self.sales, aggregate_payments_by_contract(self.payments))

    @cached_property
    def contracts(self) -> DataFrame:
        """One row per contract, without payments."""
        return portfolio.contracts(self.sales)

    @cached_property
    def book(self) -> DataFrame:
        """One row per contract, with payments and debt."""
        return portfolio.contract_book(self.sales, self.payments)

    @cached_property
    def schedule(self) -> DataFrame:
        """Payable installments by contract, materialized because every consumer rereads them."""
        return materialize(
            allocation.payment_schedule(self["cuotas"], self["unidades"])
        )

    @cached_property
    def collections(self) -> DataFrame:
        """Payments eligible for allocation to installments."""
        return allocation.collections(self.payments, self.run_date)

    @cached_property
    def settlement(self) -> DataFrame:
        """Scheduled installments with their covered amounts and settlement dates."""
        return allocation.settle_installments(
            self.schedule, self.collections, self.run_date
        )
