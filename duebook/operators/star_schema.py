"""Fact tables and conformed dimensions for BI tools.

Dimensions use natural keys, so keys are stable across refreshes and facts need no key lookup.
A client or unit without a business code is keyed by its warehouse id. Every fact key matches
exactly one dimension row: missing values map to the ``UNKNOWN`` member, and codes absent from
the master tables get an inferred member with ``registrado`` set to false.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duebook.operators.skew import detect_hot_keys, lookup_join, salted_join

UNKNOWN = "?"
DIMENSION_KEYS = {
    "dim_cliente": "cliente_key",
    "dim_unidad": "unidad_key",
    "dim_proyecto": "proyecto_key",
    "dim_asesor": "asesor_key",
}


def _dimension_key_sql(
    dimension: str, code_column: str, id_column: str = "NULL"
) -> str:
    return f"coalesce('c:' || {code_column}, 'id:' || {id_column}, '{UNKNOWN}') AS {dimension}_key"


def _date_key_sql(date_expr: str) -> str:
    return f"coalesce(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}), 0) AS fecha_key"


def build_debt_facts(report: DataFrame, run_date: date) -> DataFrame:
    """Build one fact per contract report row, with ``run_date`` as the snapshot date."""
    return report.selectExpr(
        _date_key_sql(f"DATE '{run_date}'"),
        _dimension_key_sql("cliente", "documento_cliente"),
        _dimension_key_sql("unidad", "codigo_unidad"),
        _dimension_key_sql("proyecto", "proyecto"),
        _dimension_key_sql("asesor", "asesor"),
        "codigo_proforma",
        "fecha_minuta",
        "tipo_compra",
        "prioridad",
        "precio_total_venta",
        "total_pagado",
        "deuda_pendiente",
    )


def resolve_contract_owners(
    sales: DataFrame, processes: DataFrame, projects: DataFrame
) -> DataFrame:
    """Resolve each contract's project and agent from its sale, falling back to its process steps.

    Payments start before the deed is signed, and also occur on contracts outside the debt report.
    """
    project_names = projects.selectExpr(
        "codigo AS codigo_proyecto", "nombre AS proyecto"
    )
    process_steps = processes.join(project_names, "codigo_proyecto", "left").selectExpr(
        "codigo_proforma",
        "proyecto",
        "usuario_separacion AS asesor",
        "false AS vendido",
    )
    owner_exprs = (
        f"coalesce(min({name}) FILTER (WHERE vendido), min({name})) AS {name}"
        for name in ("proyecto", "asesor")
    )
    return (
        sales.selectExpr("codigo_proforma", "proyecto", "asesor", "true AS vendido")
        .union(process_steps)
        .groupBy("codigo_proforma")
        .agg(*map(expr, owner_exprs))
    )


def build_payment_facts(payments: DataFrame, owners: DataFrame) -> DataFrame:
    """Build one fact per payment, keyed by payer, payment date and contract project and agent."""
    contract_grouping = detect_hot_keys(payments, "codigo_proforma")
    return salted_join(payments, owners, contract_grouping).selectExpr(
        _date_key_sql("fecha_pago"),
        _dimension_key_sql("cliente", "documento_cliente"),
        _dimension_key_sql("unidad", "codigo_unidad"),
        _dimension_key_sql("proyecto", "proyecto"),
        _dimension_key_sql("asesor", "asesor"),
        "fila_id",
        "codigo_proforma",
        "nivel",
        "metodo_pago",
        "moneda",
        "cargado_en",
        "monto_pagado",
    )


def build_installment_facts(
    installments: DataFrame, units: DataFrame, clients: DataFrame, owners: DataFrame
) -> DataFrame:
    """Build one fact per installment, keyed by due date and contract project and agent."""
    unit_codes = units.selectExpr("id AS unidad_id", "codigo", "codigo_proforma")
    lookups = {
        "unidad_id": lookup_join(unit_codes, owners, ["codigo_proforma"]),
        "cliente_id": clients.selectExpr("id AS cliente_id", "documento"),
    }
    enriched_df = installments
    for key, lookup in lookups.items():
        enriched_df = salted_join(
            enriched_df, lookup, detect_hot_keys(installments, key), row_id="id"
        )
    return enriched_df.selectExpr(
        _date_key_sql("fecha_vcto"),
        _dimension_key_sql("cliente", "documento", "cliente_id"),
        _dimension_key_sql("unidad", "codigo", "unidad_id"),
        _dimension_key_sql("proyecto", "proyecto"),
        _dimension_key_sql("asesor", "asesor"),
        "id AS cuota_id",
        "codigo_proforma",
        "estado",
        "monto_programado",
    )


def get_referenced_keys(facts: list[DataFrame]) -> DataFrame:
    """Return the distinct keys (``valor``) in each key column (``columna``) of the fact tables."""
    key_columns = [*DIMENSION_KEYS.values(), "fecha_key"]
    cast_exprs = [f"string({column}) AS {column}" for column in key_columns]
    keys_df = reduce(DataFrame.union, (fact.selectExpr(*cast_exprs) for fact in facts))
    return keys_df.unpivot([], key_columns, "columna", "valor").distinct()


def build_dimensions(
    referenced_keys: DataFrame,
    processes: DataFrame,
    clients: DataFrame,
    units: DataFrame,
    projects: DataFrame,
) -> dict[str, DataFrame]:
    """Build all dimension tables, keyed by name. Duplicate codes keep their latest attributes."""
    master_tables = {
        "dim_cliente": clients.selectExpr(
            _dimension_key_sql("cliente", "documento", "id"),
            "struct(id, documento, nombres, apellidos, canal_entrada, medio_captacion) AS detalle",
        ),
        "dim_unidad": units.selectExpr(
            _dimension_key_sql("unidad", "codigo", "id"),
            """struct(id, codigo, codigo_proyecto, nombre, tipo, tipo_unidad, total_habitaciones,
                      area_techada, area_libre, precio_venta) AS detalle""",
        ),
        "dim_proyecto": projects.selectExpr(
            _dimension_key_sql("proyecto", "nombre", "codigo"),
            "struct(codigo, nombre) AS detalle",
        ),
        "dim_asesor": processes.filter("usuario_separacion IS NOT NULL").selectExpr(
            _dimension_key_sql("asesor", "usuario_separacion"),
            "struct(usuario_separacion AS nombre) AS detalle",
        ),
    }
    dimensions = {
        name: _build_dimension(master_tables[name], referenced_keys, key)
        for name, key in DIMENSION_KEYS.items()
    }
    return {**dimensions, "dim_fecha": _build_date_dimension(referenced_keys)}


def _build_dimension(
    master_df: DataFrame, referenced_keys: DataFrame, key: str
) -> DataFrame:
    fact_keys = referenced_keys.filter(f"columna = '{key}'").selectExpr(
        f"valor AS {key}"
    )
    return (
        master_df.unionByName(fact_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(F.max("detalle").alias("detalle"))
        .selectExpr(
            key,
            f"regexp_replace({key}, '^c:', '') AS etiqueta",
            "detalle IS NOT NULL AS registrado",
            "detalle.*",
        )
    )


def _build_date_dimension(referenced_keys: DataFrame) -> DataFrame:
    """Build one row per day of each year referenced by a fact, plus key 0 for undated facts."""
    years = referenced_keys.filter("columna = 'fecha_key'").selectExpr(
        "nullif(int(try_cast(valor AS int) DIV 10000), 0) AS anio"
    )
    dates_expr = "explode_outer(sequence(make_date(anio, 1, 1), make_date(anio, 12, 31))) AS fecha"
    return (
        years.distinct()
        .selectExpr("anio", dates_expr)
        .selectExpr(
            _date_key_sql("fecha"),
            "fecha",
            "anio",
            "quarter(fecha) AS trimestre",
            "trunc(fecha, 'month') AS mes",
            "weekday(fecha) + 1 AS dia_semana",
        )
    )
