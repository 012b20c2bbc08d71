"""Portfolio-level jobs: debtor rankings, debt distribution and agent worklists.

``payments`` overrides the default ``pagos`` table with a Parquet table, a CSV export or workbooks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import identity, portfolio
from duebook.plans.inputs import JobInputs


def contract_book(
    spark: SparkSession, data_dir: str, *, payments: str | None = None
) -> DataFrame:
    """Return one row per contract, showing how duplicate sales and item payments affect its debt."""
    return JobInputs(spark, data_dir, payments=payments).book


def top_debtor_clients(
    spark: SparkSession, data_dir: str, *, payments: str | None = None, size: int = 10
) -> DataFrame:
    """Return the clients with the highest total debt across their contracts."""
    return portfolio.get_top_debtors(
        JobInputs(spark, data_dir, payments=payments).book, size
    )


def agent_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    payments: str | None = None,
    run_date: date | None = None,
    size: int = 10,
) -> DataFrame:
    """Return each agent's call list: the largest debts on contracts with no recent payments."""
    inputs = JobInputs(spark, data_dir, run_date, payments)
    last_payment_date = portfolio.last_payment_date_expr(inputs.run_date)
    book = portfolio.contract_book(
        inputs.sales, inputs.payments, ultimo_pago=last_payment_date
    )
    return portfolio.build_agent_worklists(book, inputs.run_date, size)


def debt_concentration(
    spark: SparkSession, data_dir: str, *, payments: str | None = None
) -> DataFrame:
    """Rank all contracts with outstanding debt and add cumulative shares for Pareto analysis."""
    return portfolio.compute_debt_concentration(
        JobInputs(spark, data_dir, payments=payments).book
    )


def approx_debt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debt percentiles per project and overall, to assess the priority thresholds."""
    return portfolio.compute_debt_percentiles(JobInputs(spark, data_dir).report)


def reservation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservation-to-active-deed conversions and time to convert, by project and month."""
    return portfolio.compute_reservation_conversion(
        JobInputs(spark, data_dir)["procesos"]
    )


def client_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate client records into identities, using fuzzy matching on surnames."""
    return identity.resolve_client_identities(JobInputs(spark, data_dir)["clientes"])


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts by shared buyers and payers, and compute each group's total debt."""
    inputs = JobInputs(spark, data_dir)
    return identity.build_payer_groups(inputs.book, inputs["procesos"], inputs["pagos"])
