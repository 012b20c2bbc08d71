"""Data quality checks on the payment sheet: duplicates, reversals, outliers and profiling."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, xxhash64

from duebook.functions.dates import days_between, to_utc_date
from duebook.functions.money import safe_ratio
from duebook.functions.text import is_blank, strip
from duebook.operators.payments import CONTRACT_KEY
from duebook.operators.skew import (
    detect_hot_keys,
    lookup_join,
    salted_join,
    with_preceding_aggregates,
)
from duebook.schemas import PAYMENT_SHEET_SCHEMA
from duebook.storage import materialize

# Rows are duplicates if they match on PAYMENT_DEDUP_KEY and no PAYMENT_MATCH_KEY column is null.
PAYMENT_MATCH_KEY = ("codigo_proforma", "referencia", "monto_pagado")
PAYMENT_DEDUP_KEY = (*PAYMENT_MATCH_KEY, "fecha_pago")

SKEW_CHECK_COLUMNS = ("codigo_proforma", "documento_cliente", "referencia")


def find_duplicate_payments(payments: DataFrame) -> DataFrame:
    """Return duplicate payments, each with the ID of the earliest-loaded row it duplicates.

    Duplicates are rare, so rows are pre-filtered on key hash counts before comparing full keys.
    """
    hashed = payments.withColumn("huella", xxhash64(*PAYMENT_MATCH_KEY))
    non_null = hashed.dropna(subset=PAYMENT_MATCH_KEY)
    duplicate_hashes = non_null.groupBy("huella").count().filter("count > 1")
    hash_matches = salted_join(
        non_null, duplicate_hashes, detect_hot_keys(hashed, "huella"), "left_semi"
    )
    candidates = materialize(
        hash_matches.select("fila_id", "cargado_en", *PAYMENT_DEDUP_KEY)
    )
    hot_keys = detect_hot_keys(candidates, *PAYMENT_DEDUP_KEY)
    duplicate_groups = (
        candidates.groupBy(*PAYMENT_DEDUP_KEY)
        .agg(
            F.min(struct("cargado_en", "fila_id")).alias("original"),
            count("*").alias("n_entradas"),
        )
        .filter("n_entradas > 1")
    )
    days_since_original = days_between(
        to_utc_date("original.cargado_en"), to_utc_date("cargado_en")
    )
    return (
        salted_join(candidates, duplicate_groups, hot_keys, "inner", nulls_match=True)
        .filter("fila_id != original.fila_id")
        .select(
            "fila_id",
            col("original.fila_id").alias("original_id"),
            *PAYMENT_DEDUP_KEY,
            "n_entradas",
            days_since_original.alias("dias_despues"),
        )
    )


def match_reversals(payments: DataFrame) -> DataFrame:
    """Match each reversal (negative amount) to the payment it cancels, if any.

    Within each contract, bank reference and absolute amount, the n-th reversal loaded cancels
    the n-th payment loaded. Including that rank in the join key avoids a many-to-many join.
    """
    keys = ("codigo_proforma", "referencia", "importe")
    entries = payments.selectExpr(
        "fila_id",
        "cargado_en",
        "fecha_pago",
        *PAYMENT_MATCH_KEY,
        "abs(monto_pagado) AS importe",
    )
    reversals = entries.filter("monto_pagado < 0")
    reversal_keys = reversals.select(*keys).distinct()
    hot_keys = detect_hot_keys(entries, *keys)
    candidates = salted_join(
        entries.filter("monto_pagado > 0"), reversal_keys, hot_keys, "left_semi"
    )
    combined = materialize(
        reversals.unionByName(candidates).withColumn("anula", expr("monto_pagado < 0"))
    )
    ranked = with_preceding_aggregates(
        combined,
        detect_hot_keys(combined, *keys, "anula"),
        ["cargado_en", "fila_id"],
        sums={"turno": lit(1)},
    )
    originals = ranked.filter("NOT anula").selectExpr(
        *keys, "turno", "fila_id AS original_id", "fecha_pago AS fecha_original"
    )
    return lookup_join(ranked.filter("anula"), originals, [*keys, "turno"]).select(
        "fila_id",
        *PAYMENT_MATCH_KEY,
        "original_id",
        days_between("fecha_original", "fecha_pago").alias("dias"),
    )


def find_amount_outliers(
    raw_payments: DataFrame, factor: int = 50, min_payments: int = 5
) -> DataFrame:
    """Return payments of at least ``factor`` times their contract's median amount.

    This catches errors such as a missing decimal point. The median is exact (the lower of the
    two middle amounts). It is computed from cumulative counts per distinct amount, so no task
    has to hold all of a contract's payments in memory.
    """
    positive_payments = raw_payments.filter(~is_blank("codigo_proforma")).filter(
        "monto_pagado > 0"
    )
    amount_counts = materialize(
        positive_payments.groupBy(*CONTRACT_KEY, "monto_pagado").agg(
            count("*").alias("veces")
        )
    )
    # The minimum is a lower bound on the median, which prunes most contracts before sorting.
    candidate_contracts = (
        amount_counts.groupBy(*CONTRACT_KEY)
        .agg(
            F.sum("veces").alias("n_pagos"),
            (F.max("monto_pagado") >= F.min("monto_pagado") * factor).alias("dispar"),
        )
        .filter(col("dispar") & (col("n_pagos") >= min_payments))
    )
    hot_keys = detect_hot_keys(raw_payments, *CONTRACT_KEY)
    cumulative_counts = with_preceding_aggregates(
        salted_join(
            amount_counts, candidate_contracts, hot_keys, "inner", row_id="monto_pagado"
        ),
        hot_keys,
        ["monto_pagado"],
        sums={"menores": "veces"},
    )
    is_median = "2 * menores < n_pagos AND n_pagos <= 2 * (menores + veces)"
    medians = cumulative_counts.filter(is_median).selectExpr(
        "codigo_proforma", "n_pagos", "monto_pagado AS mediana"
    )
    return (
        salted_join(positive_payments, medians, hot_keys, "inner")
        .filter(col("monto_pagado") >= col("mediana") * factor)
        .select("fila_id", "codigo_proforma", "monto_pagado", "n_pagos", "mediana")
        .withColumn("veces", safe_ratio("monto_pagado", "mediana"))
    )


def profile_columns(raw_payments: DataFrame) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length per sheet column.

    All metrics are derived from per-column value counts, which take a single scan.
    """
    columns = list(PAYMENT_SHEET_SCHEMA)
    value_counts = (
        raw_payments.selectExpr(*(f"string({name}) AS {name}" for name in columns))
        .unpivot([], columns, "columna", "valor")
        .groupBy("columna", "valor")
        .agg(count("*").alias("n"))
    )
    # Add a zero-count row per column so that every column appears even if the sheet is empty.
    placeholder_rows = raw_payments.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(columns)).alias("columna"), lit(0).alias("n")
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("limpio", strip("valor"))
        .groupBy("columna")
        .agg(
            expr("sum(n) AS n_filas"),
            expr("sum(if(valor IS NULL, n, 0)) AS n_nulos"),
            expr("sum(if(limpio = '', n, 0)) AS n_blancos"),
            expr("sum(if(limpio NOT IN ('', valor), n, 0)) AS n_con_bordes"),
            expr("count(valor) AS n_distintos"),
            expr("max(if(columna = 'monto_pagado', NULL, length(valor))) AS largo_max"),
        )
    )


def find_frequent_values(
    raw_payments: DataFrame,
    columns: tuple[str, ...] = SKEW_CHECK_COLUMNS,
    inverse_support: int = 1_000,
) -> DataFrame:
    """Find the heavy hitters of each column in a single pass with minimal shuffle.

    Each batch emits only the values that occur in more than ``1 / inverse_support`` of its rows
    (lossy counting). Counts are never overestimated, and are underestimated by at most that
    fraction of the table: values with twice that frequency are always returned, and values
    below it never are.
    """
    schema = pa.schema({"campo": pa.string(), "valor": pa.string(), "n": pa.int64()})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The row with a null "campo" holds the batch's row count.
            counts = [{"n": batch.num_rows}]
            for column in columns:
                value_counts = batch[column].drop_null().value_counts()
                frequent = value_counts.filter(
                    pc.greater(
                        value_counts.field("counts"), batch.num_rows // inverse_support
                    )
                )
                counts += [
                    {"campo": column, "valor": entry["values"], "n": entry["counts"]}
                    for entry in frequent.to_pylist()
                ]
            yield pa.RecordBatch.from_pylist(counts, schema)

    counts = materialize(
        raw_payments.select(*columns)
        .mapInArrow(count_batches, "campo string, valor string, n bigint")
        .groupBy("campo", "valor")
        .agg(F.sum("n").alias("n_estimado"))
    )
    row_count = counts.filter("campo IS NULL").select("n_estimado").scalar()
    return counts.withColumn("n_total", row_count).filter(
        f"campo IS NOT NULL AND n_estimado * {inverse_support} >= n_total"
    )
