"""Portfolio reports built on a consolidated ledger of central sheet and branch office payments."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from duebook.functions.money import amount_or_zero
from duebook.operators import portfolio
from duebook.plans import stages
from duebook.plans.daily import workbook_source
from duebook.plans.inputs import JobInputs
from duebook.sinks.folder import OutputFolder
from duebook.sources.payments import PaymentSource
from duebook.storage import materialize_as_parquet

LEDGER = "pagos_consolidados.parquet"
BOOK = "cartera.parquet"
WORKLISTS = "llamadas.parquet"
TOP_DEBTORS = "mayores_deudores.parquet"
DEBT_ROLLUP = "deuda_resumen.parquet"

SHEET, WORKBOOKS = "central", "libros"

# Lineage columns that locate a payment in its source, in addition to the sheet's ``fila_id``.
_ROW_POSITION_COLUMNS = {SHEET: (), WORKBOOKS: ("archivo", "libro_id", "fila")}


def consolidated_portfolio_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    payments: str | None = None,
    workbook_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the ledger and derive the contract book, call lists, top debtors and debt rollup.

    Pass a payment table, a workbook directory or both; by default, both are read from ``data_dir``.
    Payments are not deduplicated across sources. Returns each contract in the book with the amount
    paid per source and its rank on its agent's call list.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    output = OutputFolder(spark, out_dir)
    with output.audit.stage("consolidate_pagos") as metrics:
        sources = {}
        if payments or not workbook_dir:
            sources[SHEET] = PaymentSource.from_path(
                spark, payments or inputs.tables.path("pagos")
            )
        if workbook_dir or not payments:
            sources[WORKBOOKS] = workbook_source(inputs.tables, workbook_dir)
        metrics.update(stages.write_rejects(output, *sources.values()))
        ledger = _build_ledger(sources)
        source_counts = (
            count_if(col("origen") == name).alias(f"n_{name}") for name in sources
        )
        metrics.update(
            output.write_measured(LEDGER, ledger, *source_counts),
            path=output.path(LEDGER),
        )

    paid_by_source = {
        f"pagado_{name}": F.sum(when(col("origen") == name, col("monto_pagado")))
        for name in (SHEET, WORKBOOKS)
    }
    with output.audit.stage("publish_cartera") as metrics:
        inputs.sales, inputs.payments = materialize_as_parquet(
            inputs.sales
        ), output.read(LEDGER, ledger.schema)
        extra_aggs = {
            **paid_by_source,
            "ultimo_pago": portfolio.last_payment_date_expr(inputs.run_date),
        }
        book = materialize_as_parquet(
            portfolio.contract_book(inputs.sales, inputs.payments, **extra_aggs)
        )
        worklists = portfolio.build_agent_worklists(book, inputs.run_date)
        metrics.update(
            output.write_measured(BOOK, book.drop(*extra_aggs)), path=output.path(BOOK)
        )
        output.write_all(
            {
                WORKLISTS: worklists,
                TOP_DEBTORS: portfolio.get_top_debtors(book),
                DEBT_ROLLUP: portfolio.compute_debt_rollup(inputs.report),
            }
        )

    worklist_ranks = output.read(WORKLISTS, worklists.schema).select(
        "codigo_proforma", "puesto", "dias_sin_pago"
    )
    return book.select(
        "codigo_proforma",
        "proyecto",
        "asesor",
        "precio",
        *(amount_or_zero(name).alias(name) for name in paid_by_source),
        *portfolio.PAID_COLUMN_BY_LEVEL.values(),
        "deuda",
        "deuda_neta",
    ).join(worklist_ranks, "codigo_proforma", "left")


def _build_ledger(sources: dict[str, PaymentSource]) -> DataFrame:
    source_dfs = (
        source.typed(_ROW_POSITION_COLUMNS[name]).select(lit(name).alias("origen"), "*")
        for name, source in sources.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
