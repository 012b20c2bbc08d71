"""Warehouse data quality checks for issues that silently drop, duplicate or misprice rows."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    expr,
    ifnull,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
    trim,
    when,
    zeroifnull,
)

from duebook.functions.categories import classify_extra_unit, is_cancelled, is_open
from duebook.functions.money import balance, amount_or_zero, total
from duebook.functions.text import split_codes
from duebook.operators.payments import CONTRACT_KEY
from duebook.operators.privacy import parse_export
from duebook.operators.receivables import filter_open
from duebook.operators.sales import EXTRA_SLOTS, is_active, is_signed_sale
from duebook.operators.skew import lookup_join

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "procesos.documento_cliente": "clientes.documento",
    "pagos.documento_cliente": "clientes.documento",
    "procesos.codigo_unidad": "unidades.codigo",
    "pagos.codigo_unidad": "unidades.codigo",
    "procesos.codigo_proyecto": "proyectos.codigo",
    "unidades.codigo_proyecto": "proyectos.codigo",
    "cuotas.unidad_id": "unidades.id",
    "cuotas.cliente_id": "clientes.id",
}
RELATED_TABLES = ("procesos", "pagos", "cuotas", "unidades", "clientes", "proyectos")


def check_referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """For each of ``FOREIGN_KEYS``, count rows that are null or match zero, one or many parents.

    No join is needed: each table is scanned once, and both sides of every foreign key are counted
    per value in a single aggregation.
    """

    def unpivot_keys(table: str) -> DataFrame:
        stack_rows = [
            f"'{foreign_key}', string({column}), {int(column == foreign_key)}"
            for foreign_key, parent_key in FOREIGN_KEYS.items()
            for column in (foreign_key, parent_key)
            if column.startswith(f"{table}.")
        ]
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (relacion, valor, refiere)"
        return tables[table].alias(table).selectExpr(stack_expr)

    value_counts = (
        reduce(DataFrame.union, map(unpivot_keys, RELATED_TABLES))
        .groupBy("relacion", "valor")
        .agg(expr("sum(refiere) AS filas"), expr("sum(1 - refiere) AS destinos"))
    )
    # Include every foreign key in the output, even if its tables are empty.
    zero_counts = value_counts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(FOREIGN_KEYS))).alias("relacion"), lit(0).alias("filas")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("destinos", expr("if(valor IS NULL, NULL, destinos)"))
        .groupBy("relacion")
        .agg(
            expr("sum(filas) AS n_filas"),
            expr("sum(if(valor IS NULL, filas, 0)) AS n_nulas"),
            expr("sum(if(destinos = 0, filas, 0)) AS n_huerfanas"),
            expr("sum(if(destinos = 1, filas, 0)) AS n_unicas"),
            expr("sum(if(destinos > 1, filas, 0)) AS n_ambiguas"),
            expr("sum(if(destinos > 1, filas * (destinos - 1), 0)) AS filas_de_mas"),
        )
    )


def find_unpriced_extras(deeds: DataFrame, units: DataFrame) -> DataFrame:
    """Find extra unit codes that do not contribute to their deed's total price, with the reason."""
    exploded_codes = posexplode(split_codes("unidades_adicionales")).alias(
        "indice", "codigo"
    )
    extras_df = (
        deeds.select("proceso_id", "codigo_proforma", exploded_codes)
        .filter("codigo != ''")
        .withColumn("posicion", col("indice") + 1)
    )
    unit_struct = struct(
        classify_extra_unit("tipo_unidad").alias("clase"), "precio_venta"
    )
    deduplicated_units = units.groupBy("codigo").agg(
        min_by(unit_struct, "id").alias("unidad")
    )
    # Both windows are bounded by the number of extras on a single deed.
    deed_window = Window.partitionBy("proceso_id").orderBy("posicion")
    code_window = Window.partitionBy("proceso_id", "codigo")
    reason_expr = f"""
        CASE WHEN unidad IS NULL THEN 'desconocida'
             WHEN posicion > primera_vez THEN 'repetida'
             WHEN unidad.clase IS NULL THEN 'otro_tipo'
             WHEN posicion > {max(EXTRA_SLOTS)} THEN 'fuera_de_cupo'
             WHEN anterior.clase = unidad.clase AND anterior.precio_venta IS NOT NULL
                 THEN 'segunda_del_tipo'
             WHEN unidad.precio_venta IS NULL THEN 'sin_precio' END
    """
    return (
        lookup_join(extras_df, deduplicated_units, ["codigo"])
        .withColumn("anterior", lag("unidad").over(deed_window))
        .withColumn("primera_vez", F.min("posicion").over(code_window))
        .withColumn("motivo", expr(reason_expr))
        .filter("motivo IS NOT NULL")
        .select(
            "proceso_id",
            "posicion",
            "codigo_proforma",
            "codigo",
            "motivo",
            "unidad.precio_venta",
        )
    )


def find_double_sold_units(processes: DataFrame, units: DataFrame) -> DataFrame:
    """Find units assigned to multiple active signed contracts, as the main unit or an extra."""
    unit_codes = array_append(
        ifnull(split_codes("codigo_unidades_asignadas"), array()), trim("codigo_unidad")
    )
    contract_units = (
        processes.filter(is_signed_sale() & is_active())
        .dropna(subset=CONTRACT_KEY)
        .select("codigo_proforma", "fecha_fin", explode(unit_codes).alias("codigo"))
        .filter("codigo != ''")
    )
    return (
        lookup_join(
            contract_units, units.select("codigo").distinct(), ["codigo"], "left_semi"
        )
        .groupBy("codigo")
        .agg(
            collect_set("codigo_proforma").alias("contratos"),
            F.min("fecha_fin").alias("primera_minuta"),
            F.max("fecha_fin").alias("ultima_minuta"),
        )
        .filter("size(contratos) > 1")
        .selectExpr(
            "codigo AS codigo_unidad",
            "bigint(size(contratos)) AS n_contratos",
            "array_join(sort_array(contratos), ',') AS contratos",
            "primera_minuta",
            "ultima_minuta",
        )
    )


def _map_units_to_contracts(units: DataFrame) -> DataFrame:
    return units.dropna(subset=CONTRACT_KEY).selectExpr(
        "id AS unidad_id", "codigo_proforma"
    )


def diff_export_against_warehouse(
    export: DataFrame, installments: DataFrame, units: DataFrame
) -> DataFrame:
    """Find contracts whose open installment count or total differs between export and warehouse."""
    warehouse_df = (
        filter_open(installments)
        .groupBy("unidad_id")
        .agg(
            count("*").alias("n_almacen"),
            F.sum("monto_programado").alias("monto_almacen"),
        )
        .join(_map_units_to_contracts(units), "unidad_id")
    )
    export_df = (
        filter_open(parse_export(export))
        .dropna(subset=CONTRACT_KEY)
        .selectExpr(
            "codigo_proforma", "1 AS n_export", "monto_programado AS monto_export"
        )
    )
    return (
        warehouse_df.unionByName(export_df, allowMissingColumns=True)
        .groupBy(*CONTRACT_KEY)
        .agg(
            expr("coalesce(sum(n_almacen), 0) AS n_almacen"),
            total("monto_almacen").alias("monto_almacen"),
            expr("count(n_export) AS n_export"),
            total("monto_export").alias("monto_export"),
        )
        .withColumn("diferencia", balance("monto_export", "monto_almacen"))
        .filter("n_almacen != n_export OR diferencia != 0")
        .selectExpr(
            "codigo_proforma",
            """CASE WHEN n_export = 0 THEN 'solo_almacen'
                    WHEN n_almacen = 0 THEN 'solo_export'
                    ELSE 'difiere' END AS resultado""",
            "* EXCEPT (codigo_proforma)",
        )
    )


def check_schedule_coverage(
    contracts: DataFrame, installments: DataFrame, units: DataFrame
) -> DataFrame:
    """Check whether each contract's non-cancelled installments sum to its price."""
    unit_totals = (
        installments.filter(~is_cancelled("estado"))
        .groupBy("unidad_id")
        .agg(
            count("*").alias("n_cuotas"),
            total("monto_programado").alias("programado"),
            total("monto_programado", is_open("estado")).alias("abierto"),
        )
    )
    contract_totals = (
        unit_totals.join(_map_units_to_contracts(units), "unidad_id")
        .groupBy(*CONTRACT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cuotas", "programado", "abierto"))
        )
    )
    status_expr = """
        CASE WHEN n_cuotas = 0 THEN 'sin_cronograma'
             WHEN diferencia = 0 THEN 'cuadra'
             WHEN diferencia > 0 THEN 'excede'
             ELSE 'falta' END
    """
    return (
        contracts.join(contract_totals, "codigo_proforma", "left")
        .select(
            "codigo_proforma",
            "precio",
            zeroifnull("n_cuotas").alias("n_cuotas"),
            amount_or_zero("programado").alias("programado"),
            amount_or_zero("abierto").alias("abierto"),
        )
        .withColumn("diferencia", balance("programado", "precio"))
        .withColumn("resultado", expr(status_expr))
    )


def find_state_mismatches(settlement: DataFrame) -> DataFrame:
    """Find installments in ``settlement`` whose ``estado`` conflicts with allocated payments."""
    mismatch_type = (
        when(expr("estado = 'pagado' AND cubierto = 0"), "pagada_sin_cobro")
        .when(expr("estado = 'pagado' AND saldo > 0"), "pagada_en_parte")
        .when(is_open("estado") & (col("saldo") == 0), "abierta_ya_cubierta")
    )
    columns = ("cuota_id", "codigo_proforma", "estado", "monto_programado", "saldo")
    return settlement.select(*columns, mismatch_type.alias("hallazgo")).filter(
        "hallazgo IS NOT NULL"
    )
