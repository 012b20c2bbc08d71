"""Diff workbook versions. A re-sent workbook silently replaces the old one and can drop payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from duebook.functions.money import amount_or_zero, total
from duebook.operators.skew import (
    detect_hot_keys,
    lookup_join,
    with_preceding_aggregates,
)
from duebook.schemas import PAYMENT_SHEET_SCHEMA


def diff_versions(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute rows added, rows removed and net amount for each version that has a previous one.

    Rows are compared by content as a multiset: reordering is not a change, duplicating a row is
    an addition, and editing a row is one removal plus one addition.
    """
    revisions = (
        with_preceding_aggregates(
            versions,
            detect_hot_keys(versions, "archivo"),
            ["recibido_en", "libro_id"],
            maxima={"anterior": struct("recibido_en", "libro_id")},
        )
        .filter("anterior IS NOT NULL")
        .selectExpr("libro_id", "archivo", "anterior.libro_id AS anterior_id")
    )
    version_signs = revisions.selectExpr(
        "libro_id AS revision",
        "stack(2, libro_id, 1, anterior_id, -1) AS (libro_id, signo)",
    )
    differences = (
        lookup_join(payments, version_signs, ["libro_id"], "inner")
        .groupBy("revision", *PAYMENT_SHEET_SCHEMA)
        .agg(F.sum("signo").alias("de_mas"))
        .groupBy(col("revision").alias("libro_id"))
        .agg(
            expr("sum(greatest(de_mas, 0)) AS n_agregadas"),
            expr("sum(greatest(-de_mas, 0)) AS n_quitadas"),
            total(expr("de_mas * monto_pagado")).alias("monto_neto"),
        )
    )
    return (
        revisions.join(differences, "libro_id", "left")
        .fillna(0, ["n_agregadas", "n_quitadas"])
        .withColumn("monto_neto", amount_or_zero("monto_neto"))
    )
