"""Jobs that publish gold-layer tables for dashboards.

If ``database`` is set, each table also gets a view of the same name in that Spark catalog database.
Views switch to new data only after it is fully written, so BI tools should query the views.
"""

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, xxhash64

from duebook.concurrency import run_concurrently
from duebook.functions.money import total
from duebook.operators import portfolio, star_schema
from duebook.operators.payments import parse_payments
from duebook.operators.skew import lookup_join
from duebook.plans.inputs import JobInputs
from duebook.schemas import SALES_TABLES
from duebook.sinks.folder import OutputFolder
from duebook.sinks.loads import AppendTable
from duebook.sinks.snapshots import SnapshotTable
from duebook.storage import materialize

DEBT_ROLLUP = "deuda_resumen"

PublishedTable = AppendTable | SnapshotTable

# Maps each fact table to its measure column and the alias of that measure in the overview.
_FACT_AMOUNTS = {
    "fact_deuda": ("deuda_pendiente", "deuda"),
    "fact_pagos": ("monto_pagado", "cobrado"),
    "fact_cuotas": ("monto_programado", "programado"),
}

# Dimension keys that a payment inherits from its contract. They keep their values from first load.
_OWNER_KEYS = ("proyecto_key", "asesor_key")


def _replace(out: OutputFolder, name: str, rows: DataFrame, day: date) -> AppendTable:
    table = AppendTable(out.spark, out.path(name), dict(rows.dtypes))
    table.replace(rows, day.isoformat())
    return table


def _refresh_views(database: str, tables: dict[str, PublishedTable]) -> None:
    for name, table in tables.items():
        path_glob = table.path + "/{" + ",".join(table.folders()) + "}"
        ddl = f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path_glob}`"
        table.spark.sql(ddl)


def gold_debt_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    payments: str | None = None,
    run_date: date | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a new version of the debt rollup by project, agent and deed month, with subtotals."""
    inputs = JobInputs(spark, data_dir, run_date, payments)
    out = OutputFolder(spark, out_dir)
    table = _replace(
        out, DEBT_ROLLUP, portfolio.compute_debt_rollup(inputs.report), inputs.run_date
    )
    if database:
        _refresh_views(database, {DEBT_ROLLUP: table})
    return table.read()


def _add_debt_snapshot(out: OutputFolder, facts: DataFrame, day: date) -> SnapshotTable:
    snapshots = SnapshotTable(out.spark, out.path("fact_deuda"))
    snapshots.save(facts, day)
    return snapshots


def _append_new_rows(
    out: OutputFolder, name: str, facts: DataFrame, day: date
) -> AppendTable:
    """Append payments that are not yet in the table, regardless of their load timestamps.

    Falls back to a full overwrite if an existing payment was updated or deleted in the source.
    """
    table = AppendTable(out.spark, out.path(name), dict(facts.dtypes))
    row_json = to_json(struct(facts.drop(*_OWNER_KEYS).columns))
    id_and_hash = ["fila_id", xxhash64(row_json).alias("huella")]
    existing = table.read().select(id_and_hash)
    if existing.join(
        facts.select(id_and_hash), existing.columns, "left_anti"
    ).isEmpty():
        table.append(
            facts.join(existing, "fila_id", "left_anti"), f"{day}-{uuid.uuid4().hex}"
        )
    else:
        table.replace(facts, day.isoformat())
    return table


def refresh_star_schema(
    inputs: JobInputs, out: OutputFolder, *, restate: bool = False
) -> dict[str, PublishedTable]:
    """Refresh all fact and dimension tables and return them by name.

    Debt gets a daily snapshot, and installments and dimensions get a new version. Payments are
    loaded incrementally; use ``restate`` to force a full refresh after contracts change project
    or agent. Dimensions cover the keys of all stored facts, including earlier snapshots.
    """
    day = inputs.run_date
    report = materialize(inputs.report)
    owners = materialize(
        star_schema.resolve_contract_owners(
            report, inputs["procesos"], inputs["proyectos"]
        )
    )
    payments = star_schema.build_payment_facts(
        parse_payments(inputs["pagos"], ("codigo_unidad",)), owners
    )
    installments = star_schema.build_installment_facts(
        inputs["cuotas"], inputs["unidades"], inputs["clientes"], owners
    )
    facts = run_concurrently(
        out.spark,
        partial(
            _add_debt_snapshot, out, star_schema.build_debt_facts(report, day), day
        ),
        partial(
            _replace if restate else _append_new_rows, out, "fact_pagos", payments, day
        ),
        partial(_replace, out, "fact_cuotas", installments, day),
    )
    referenced_keys = materialize(
        star_schema.get_referenced_keys([fact.read() for fact in facts])
    )
    dimensions = star_schema.build_dimensions(
        referenced_keys, *map(inputs.tables.table, SALES_TABLES)
    )
    write_tasks = (
        partial(_replace, out, name, rows, day) for name, rows in dimensions.items()
    )
    return dict(
        zip(
            [*_FACT_AMOUNTS, *dimensions],
            [*facts, *run_concurrently(out.spark, *write_tasks)],
        )
    )


def gold_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    database: str | None = None,
    restate: bool = False,
) -> DataFrame:
    """Refresh the star schema and return the totals of its three facts by project and month.

    The overview joins the published facts to their conformed dimensions, as a BI tool would.
    Debt comes from the run date's snapshot, so it appears only in that month.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    tables = refresh_star_schema(inputs, OutputFolder(spark, out_dir), restate=restate)
    if database:
        _refresh_views(database, tables)
    facts = {name: tables[name].read() for name in _FACT_AMOUNTS}
    facts["fact_deuda"] = facts["fact_deuda"].filter(
        col("snapshot_date") == inputs.run_date
    )
    amounts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            facts[fact].selectExpr(
                "proyecto_key", "fecha_key", f"{amount_col} AS {name}"
            )
            for fact, (amount_col, name) in _FACT_AMOUNTS.items()
        ),
    )
    sum_exprs = [total(name).alias(name) for _, name in _FACT_AMOUNTS.values()]
    daily_totals = amounts.groupBy("proyecto_key", "fecha_key").agg(*sum_exprs)
    with_date = lookup_join(
        daily_totals, tables["dim_fecha"].read(), ["fecha_key"], "inner"
    )
    with_project = lookup_join(
        with_date, tables["dim_proyecto"].read(), ["proyecto_key"], "inner"
    )
    return with_project.groupBy(col("etiqueta").alias("proyecto"), "mes").agg(
        *sum_exprs
    )
