"""Debt recovery jobs: collections against the installment schedule and over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import allocation, cash, delinquency
from duebook.plans.inputs import JobInputs
from duebook.sinks.folder import OutputFolder

PAYER_SKETCHES = "pagadores_por_mes.parquet"


def installment_allocation(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Allocate each contract's payments to installments in FIFO order, splitting them as needed."""
    inputs = JobInputs(spark, data_dir, run_date)
    return allocation.allocate_collections(inputs.schedule, inputs.collections)


def installment_settlement(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return each installment's covered amount, settlement date and days past due."""
    return JobInputs(spark, data_dir, run_date).settlement


def payment_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    days_ahead: int = 7
) -> DataFrame:
    """Return each contract's overdue amount and the amount due within ``days_ahead`` days."""
    inputs = JobInputs(spark, data_dir, run_date)
    return delinquency.compute_amounts_due(
        inputs.settlement, inputs.run_date, days_ahead
    )


def collection_efficiency(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Compare amounts due and collected by project and due month.

    Future months show the scheduled cash inflows.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    return allocation.collection_efficiency(inputs.schedule, inputs.collections)


def schedule_implied_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the implied annual interest rate of each schedule whose total exceeds the price."""
    inputs = JobInputs(spark, data_dir)
    schedule = allocation.payment_schedule(inputs["cuotas"], inputs["unidades"])
    return allocation.implied_rates(inputs.contracts, schedule)


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return contract roll rates between delinquency buckets from one month-end to the next."""
    inputs = JobInputs(spark, data_dir, run_date)
    return delinquency.compute_roll_rates(inputs.settlement, inputs.run_date)


def delinquency_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    months: int = 24
) -> DataFrame:
    """Forecast how many existing contracts will be in each delinquency bucket in future months."""
    inputs = JobInputs(spark, data_dir, run_date)
    return delinquency.forecast_state_counts(inputs.settlement, inputs.run_date, months)


def arrears_survival_curve(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return the probability that an installment is still unpaid, by project and days past due."""
    inputs = JobInputs(spark, data_dir, run_date)
    return delinquency.compute_survival_curves(inputs.settlement, inputs.run_date)


def vintage_recovery(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return the cumulative recovery rate of each monthly sales cohort by months on book."""
    inputs = JobInputs(spark, data_dir, run_date)
    return cash.vintage_recovery(inputs.contracts, inputs.payments, inputs.run_date)


def rolling_collections(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Return daily collections per project, rolling 7/30-day totals and paying contract counts."""
    inputs = JobInputs(spark, data_dir, run_date)
    return cash.rolling_collections(inputs.contracts, inputs.payments, inputs.run_date)


def late_load_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much late-arriving payments changed each month's collections after month close."""
    return cash.late_load_restatement(JobInputs(spark, data_dir).payments)


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly payer sketches and estimate distinct payers per month, per year and overall."""
    sketches = cash.monthly_payer_sketches(JobInputs(spark, data_dir).payments)
    return cash.estimate_payers_by_period(
        OutputFolder(spark, out_dir).publish(PAYER_SKETCHES, sketches)
    )
