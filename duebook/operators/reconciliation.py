"""Reconcile payments against the debt reports and propose contracts for unmatched payments."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    get,
    ifnull,
    lit,
    lower,
    posexplode,
    sequence,
    xxhash64,
)

from duebook.functions.categories import TERMINATED_STATES, SALE_STEP
from duebook.functions.dates import days_between
from duebook.functions.money import balance, outstanding_balance, safe_ratio, total
from duebook.functions.text import normalize_code, strip_leading_zeros
from duebook.operators.debt import ITEM_COLUMNS, explode_sale_items
from duebook.operators.payments import CONTRACT_KEY, ITEM_KEY
from duebook.operators.portfolio import TOTAL_PAID_SQL
from duebook.operators.sales import is_active, is_reservation
from duebook.operators.skew import detect_hot_keys, lookup_join, salted_join
from duebook.storage import materialize

REPORTED_DESTINATIONS = ("contrato", "item")
LOCAL_CURRENCY = "PEN"
RECEIPT_TOLERANCE_DAYS = 3

# The sale columns that determine a payment's destination.
SALE_CODE_COLUMNS = (*CONTRACT_KEY, *(code for code, _ in ITEM_COLUMNS.values()))

# Rules for matching an orphan payment to a contract, most reliable first.
MATCH_RULES = ("codigo", "unidad", "documento")


def classify_payment_destinations(
    payments: DataFrame, sales: DataFrame, processes: DataFrame
) -> DataFrame:
    """Aggregate payments by contract, item tags and currency, and assign each group a ``destino``.

    ``contrato`` and ``item`` are included in a debt report. The others are not: ``huerfano`` (the
    contract is not in the warehouse), ``fuera_de_cartera`` (it is not an active signed sale),
    ``incompleto`` (only one tag is set) and ``item_desconocido`` (the sale has no such item).
    """
    payment_totals = payments.groupBy(*ITEM_KEY, "nivel", "moneda").agg(
        count("*").alias("n_filas"), F.sum("monto_pagado").alias("monto")
    )
    known_contracts = (
        processes.selectExpr("codigo_proforma", "false AS vendido")
        .union(sales.selectExpr("codigo_proforma", "true AS vendido"))
        .groupBy(*CONTRACT_KEY)
        .agg(F.max("vendido").alias("vendido"))
    )
    sale_items = (
        explode_sale_items(sales).selectExpr(*ITEM_KEY, "true AS listado").distinct()
    )
    destination_sql = """
        CASE WHEN vendido IS NULL THEN 'huerfano'
             WHEN NOT vendido THEN 'fuera_de_cartera'
             WHEN nivel != 'item' OR listado THEN nivel
             ELSE 'item_desconocido' END
    """
    joined = lookup_join(
        lookup_join(payment_totals, known_contracts, CONTRACT_KEY), sale_items, ITEM_KEY
    )
    return joined.selectExpr(
        *ITEM_KEY, "moneda", "n_filas", "monto", f"{destination_sql} AS destino"
    )


def aggregate_by_destination(destinations: DataFrame) -> DataFrame:
    """Compute the row count, contract count and amount per destination and currency.

    The row counts and amounts reconcile with the full payment sheet.
    """
    return destinations.groupBy("destino", "moneda").agg(
        F.sum("n_filas").alias("n_filas"),
        count_distinct("codigo_proforma").alias("n_contratos"),
        total("monto").alias("monto"),
    )


def find_suspense_payments(payments: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return the payments excluded from both debt reports, with the reason in ``destino``.

    Write the result with runtime Bloom filters enabled to keep the reported payments out of the
    shuffle.
    """
    keys = [*ITEM_KEY, "moneda"]
    # The Bloom filter covers a single join key, so the join also compares a hash of all the keys.
    key_hash = xxhash64(*keys)
    joined = salted_join(
        payments,
        destinations.select(*keys, "destino", key_hash.alias("huella")),
        detect_hot_keys(payments, *keys),
        "inner",
        nulls_match=True,
        store_lookup=True,
    )
    is_unreported = ~col("destino").isin(*REPORTED_DESTINATIONS)
    return joined.filter(is_unreported & (key_hash == col("huella"))).drop("huella")


def _match_rule_keys() -> Column:
    """Explode ``MATCH_RULES`` into each rule's priority (``orden``) and match key (``pista``)."""
    match_keys = array(
        normalize_code("codigo_proforma"),
        normalize_code("codigo_unidad"),
        strip_leading_zeros(normalize_code("documento_cliente")),
    )
    return posexplode(match_keys).alias("orden", "pista")


def propose_contract_matches(
    raw_payments: DataFrame, sales: DataFrame, processes: DataFrame
) -> DataFrame:
    """Match each payment on an unknown contract using the first rule that finds any sale.

    A contract is proposed only if that rule finds exactly one. Sales are aggregated to one row
    per match key before the join, so a buyer with many contracts causes no fan-out.
    """
    known_contracts = processes.select(*CONTRACT_KEY).distinct()
    hot_keys = detect_hot_keys(raw_payments, *CONTRACT_KEY)
    payment_columns = ("fila_id", "codigo_proforma", "monto_pagado")
    orphans = salted_join(raw_payments, known_contracts, hot_keys, "left_anti")
    orphan_keys = materialize(orphans.select(*payment_columns, _match_rule_keys()))
    candidates = (
        sales.dropna(subset=CONTRACT_KEY)
        .select("codigo_proforma", _match_rule_keys())
        .groupBy("orden", "pista")
        .agg(expr("""struct(orden, count(DISTINCT codigo_proforma) AS n,
                          min(codigo_proforma) AS contrato) AS hallazgo"""))
    )
    best_matches = (
        salted_join(
            orphan_keys, candidates, detect_hot_keys(orphan_keys, "orden", "pista")
        )
        .groupBy(*payment_columns)
        .agg(F.min("hallazgo").alias("hallazgo"))
    )
    matched_rule = ifnull(get(lit(list(MATCH_RULES)), "hallazgo.orden"), lit("ninguna"))
    return best_matches.withColumn("regla", matched_rule).selectExpr(
        *payment_columns,
        "regla",
        "coalesce(hallazgo.n, 0) AS n_candidatos",
        "if(hallazgo.n = 1, hallazgo.contrato, NULL) AS propuesta",
    )


def compute_corrected_debt(
    contract_book: DataFrame, duplicates: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Return the contracts affected by payment corrections, with their net debt before and after.

    Duplicate payments are deducted, and orphan payments are credited to their proposed contract.
    A duplicated orphan payment is credited only once.
    """
    deductions = duplicates.selectExpr("codigo_proforma", "monto_pagado AS duplicado")
    reassignments = proposals.join(duplicates, "fila_id", "left_anti").selectExpr(
        "propuesta AS codigo_proforma", "monto_pagado AS reasignado"
    )
    corrections = (
        deductions.unionByName(reassignments, allowMissingColumns=True)
        .groupBy(*CONTRACT_KEY)
        .agg(
            total("duplicado").alias("duplicado"),
            total("reasignado").alias("reasignado"),
        )
        .filter("duplicado != 0 OR reasignado != 0")
    )
    corrected_paid = expr(f"{TOTAL_PAID_SQL} - duplicado + reasignado")
    return contract_book.join(corrections, "codigo_proforma").select(
        "codigo_proforma",
        "proyecto",
        "deuda_neta",
        "duplicado",
        "reasignado",
        outstanding_balance("precio", corrected_paid).alias("deuda_corregida"),
    )


def compute_refunds_due(
    contracts: DataFrame, payments: DataFrame, processes: DataFrame
) -> DataFrame:
    """Compute the refunds due on overpaid and terminated contracts.

    The debt reports show neither: they floor debt at 0 and exclude inactive contracts. A contract
    is terminated if any of its steps is cancelled or withdrawn and no reservation or sale is
    still active.
    """
    is_reservation_or_sale = is_reservation() | (lower("nombre") == SALE_STEP)
    terminated_contracts = (
        processes.dropna(subset=CONTRACT_KEY)
        .groupBy(*CONTRACT_KEY)
        .agg(
            count_if(col("estado").isin(*TERMINATED_STATES)).alias("n_anulados"),
            count_if(is_reservation_or_sale & is_active()).alias("n_activos"),
        )
        .filter("n_anulados > 0 AND n_activos = 0")
        .selectExpr("codigo_proforma", "'anulado' AS motivo", "0 AS precio")
    )
    active_contracts = contracts.selectExpr(
        "codigo_proforma", "'sobrepago' AS motivo", "precio"
    )
    paid_totals = payments.groupBy(*CONTRACT_KEY).agg(
        total("monto_pagado").alias("pagado")
    )
    # A price of 0 on an active contract means missing warehouse data, so it is not an overpayment.
    return (
        active_contracts.filter("precio > 0")
        .unionByName(terminated_contracts)
        .join(paid_totals, "codigo_proforma")
        .withColumn("por_devolver", balance("pagado", "precio"))
        .filter("por_devolver > 0")
    )


def find_unmatched_receipts(
    receipts: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Return cash receipts that are missing from the payment sheet and therefore reduce no debt.

    A receipt matches a payment with the same contract and amount, dated within
    ``RECEIPT_TOLERANCE_DAYS``. Identical receipts are deduplicated and counted in ``n_recibos``.
    """
    keys = ["unidad", "monto", "fecha_pago"]
    day_offsets = sequence(lit(-RECEIPT_TOLERANCE_DAYS), lit(RECEIPT_TOLERANCE_DAYS))
    candidate_dates = (
        receipts.select(*keys)
        .distinct()
        .withColumn("desfase", explode(day_offsets))
        .withColumn("dia", date_add("fecha_pago", "desfase"))
    )
    distinct_payments = payments.select(
        "codigo_proforma", "monto_pagado", "fecha_pago"
    ).distinct()
    join_keys = ["unidad", "monto", "dia"]
    matched = candidate_dates.join(
        distinct_payments.toDF(*join_keys), join_keys, "left_semi"
    )
    distinct_receipts = receipts.groupBy("cliente", *keys).agg(
        count("*").alias("n_recibos")
    )
    return lookup_join(distinct_receipts, matched, keys, "left_anti").withColumn(
        "dias_en_espera", days_between("fecha_pago", lit(run_date))
    )


def aggregate_foreign_currency_payments(
    contracts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Sum payments per contract and foreign currency. The reports add these without conversion."""
    foreign_totals = (
        payments.filter(col("moneda") != LOCAL_CURRENCY)
        .dropna(subset=["monto_pagado"])
        .groupBy(*CONTRACT_KEY, "moneda")
        .agg(count("*").alias("n_pagos"), total("monto_pagado").alias("monto"))
    )
    contract_prices = contracts.select("codigo_proforma", "proyecto", "precio")
    return contract_prices.join(foreign_totals, "codigo_proforma").withColumn(
        "parte_del_precio", safe_ratio("monto", "precio")
    )
