"""Data quality and reconciliation jobs that identify report inaccuracies and their causes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import (
    allocation,
    cash,
    payment_controls,
    reconciliation,
    warehouse_controls,
)
from duebook.operators.portfolio import contract_book
from duebook.operators.sales import get_active_deeds
from duebook.operators.skew import bloom_filtering
from duebook.plans.inputs import JobInputs
from duebook.sinks.folder import OutputFolder
from duebook.storage import materialize

SUSPENSE_PAYMENTS = "pagos_en_suspenso.parquet"


def payment_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize payments by destination and write those in no report to a suspense table."""
    inputs = JobInputs(spark, data_dir)
    output = OutputFolder(spark, out_dir)
    sales = materialize(inputs.sales.select(*reconciliation.SALE_CODE_COLUMNS))
    destinations = materialize(
        reconciliation.classify_payment_destinations(
            inputs.payments, sales, inputs["procesos"]
        )
    )
    with bloom_filtering(spark):
        output.write(
            SUSPENSE_PAYMENTS,
            reconciliation.find_suspense_payments(inputs.payments, destinations),
        )
    return reconciliation.aggregate_by_destination(destinations)


def orphan_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the likely contract for each payment with a missing or mistyped contract code."""
    inputs = JobInputs(spark, data_dir)
    return reconciliation.propose_contract_matches(
        inputs["pagos"], inputs.sales, inputs["procesos"]
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which understate debt."""
    return payment_controls.find_duplicate_payments(JobInputs(spark, data_dir).payments)


def corrected_contract_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debts that would change if duplicates were removed and orphan payments credited."""
    inputs = JobInputs(spark, data_dir)
    sales = materialize(inputs.sales)
    return reconciliation.compute_corrected_debt(
        contract_book(sales, inputs.payments),
        payment_controls.find_duplicate_payments(inputs.payments),
        reconciliation.propose_contract_matches(
            inputs["pagos"], sales, inputs["procesos"]
        ),
    )


def refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute potential refunds: overpayments and payments on cancelled or withdrawn contracts."""
    inputs = JobInputs(spark, data_dir)
    return reconciliation.compute_refunds_due(
        inputs.contracts, inputs.payments, inputs["procesos"]
    )


def unmatched_receipts(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Find cash desk receipts missing from the payment sheet, with their age."""
    inputs = JobInputs(spark, data_dir, run_date)
    return reconciliation.find_unmatched_receipts(
        inputs["pagos_cliente"], inputs.payments, inputs.run_date
    )


def foreign_currency_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose debt is misstated by unconverted foreign currency payments."""
    inputs = JobInputs(spark, data_dir)
    return reconciliation.aggregate_foreign_currency_payments(
        inputs.contracts, inputs.payments
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the single payment it cancels, keeping unmatched reversals."""
    return payment_controls.match_reversals(JobInputs(spark, data_dir).payments)


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts far above their contract's typical payment, which could mask its debt."""
    return payment_controls.find_amount_outliers(JobInputs(spark, data_dir)["pagos"])


def payment_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payment sheet column for nulls, blanks, padding and distinct values."""
    return payment_controls.profile_columns(JobInputs(spark, data_dir)["pagos"])


def frequent_payment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment sheet's hot keys: catch-all contract codes, bulk payers and placeholders."""
    return payment_controls.find_frequent_values(JobInputs(spark, data_dir)["pagos"])


def payment_audit_sample(
    spark: SparkSession, data_dir: str, *, interval: int = cash.AUDIT_INTERVAL
) -> DataFrame:
    """Draw a deterministic audit sample of payments, with probability proportional to amount."""
    return cash.monetary_unit_sample(JobInputs(spark, data_dir)["pagos"], interval)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations that would drop or duplicate report rows."""
    inputs = JobInputs(spark, data_dir)
    tables = {name: inputs[name] for name in warehouse_controls.RELATED_TABLES}
    return warehouse_controls.check_referential_integrity(tables)


def unpriced_extra_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assigned parking spaces and storage rooms excluded from a sale's total price."""
    inputs = JobInputs(spark, data_dir)
    return warehouse_controls.find_unpriced_extras(
        get_active_deeds(inputs["procesos"]), inputs["unidades"]
    )


def units_sold_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units assigned to multiple active signed contracts."""
    inputs = JobInputs(spark, data_dir)
    return warehouse_controls.find_double_sold_units(
        inputs["procesos"], inputs["unidades"]
    )


def export_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose open installments differ between the CSV export and the warehouse."""
    inputs = JobInputs(spark, data_dir)
    export = inputs["cuotas_export"]
    return warehouse_controls.diff_export_against_warehouse(
        export, inputs["cuotas"], inputs["unidades"]
    )


def schedule_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each contract's installment schedule covers its sale price."""
    inputs = JobInputs(spark, data_dir)
    return warehouse_controls.check_schedule_coverage(
        inputs.contracts, inputs["cuotas"], inputs["unidades"]
    )


def installment_state_mismatches(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Find installments marked paid but not covered by payments, or marked open but fully paid."""
    inputs = JobInputs(spark, data_dir, run_date)
    schedule = allocation.payment_schedule(
        inputs["cuotas"], inputs["unidades"], also=("estado",)
    )
    settlement = allocation.settle_installments(
        materialize(schedule), inputs.collections, inputs.run_date
    )
    return warehouse_controls.find_state_mismatches(settlement)
