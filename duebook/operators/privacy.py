"""Shareable reports in which client and contract identifiers are replaced by salted pseudonyms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, expr, when

from duebook.functions.categories import export_item_code
from duebook.functions.money import total
from duebook.functions.pseudonyms import client_identity, pseudonymize, salt_column
from duebook.functions.text import is_blank, null_to_empty
from duebook.operators.columns import (
    MissingColumnsError,
    conform_schema,
    find_missing_columns,
)
from duebook.operators.receivables import filter_open
from duebook.operators.skew import lookup_join
from duebook.schemas import (
    INSTALLMENT_EXPORT_SCHEMA,
    MONEY_TYPE,
    REQUIRED_EXPORT_COLUMNS,
)

RECEIVABLE_KEY = ("cliente_anon", "unidad_anon", "tipo_item")
RECEIVABLE_SCHEMA = {
    **dict.fromkeys(RECEIVABLE_KEY, "string"),
    "total_por_cobrar": MONEY_TYPE,
    "fecha_vencimiento": "date",
}

# Maps each entity type to the published column that holds its pseudonym.
PSEUDONYM_COLUMNS = {"cliente": "cliente_anon", "unidad": "unidad_anon"}


def parse_export(export: DataFrame) -> DataFrame:
    """Parse an installment export's amounts and dates. Name and document columns are optional."""
    if missing := find_missing_columns(export, REQUIRED_EXPORT_COLUMNS):
        raise MissingColumnsError("The installment export", missing)
    return conform_schema(export, INSTALLMENT_EXPORT_SCHEMA)


def _export_client_identity() -> Column:
    full_name = concat_ws(" ", "nombres_cliente", "apellidos_cliente")
    return client_identity("documento_cliente", full_name)


def with_pseudonyms(export: DataFrame, salt: str) -> DataFrame:
    """Parse an export and add the ``RECEIVABLE_KEY`` columns."""
    salt_col = salt_column(export.sparkSession, salt)
    return parse_export(export).withColumns(
        {
            "cliente_anon": pseudonymize(_export_client_identity(), salt_col),
            "unidad_anon": pseudonymize("codigo_proforma", salt_col),
            "tipo_item": export_item_code("tipo"),
        }
    )


def combine_receivables(receivables: DataFrame) -> DataFrame:
    """Aggregate pseudonymized rows by key, with the total amount and the latest due date."""
    return receivables.groupBy(*RECEIVABLE_KEY).agg(
        total("total_por_cobrar").alias("total_por_cobrar"),
        F.max("fecha_vencimiento").alias("fecha_vencimiento"),
    )


def anonymize_receivables(export: DataFrame, salt: str) -> DataFrame:
    """Aggregate open installments per pseudonymized client, contract and item type.

    Identifiers are hashed before the shuffle, so no name or document is written to shuffle files.
    """
    return aggregate_open_installments(with_pseudonyms(export, salt))


def aggregate_open_installments(pseudonymized: DataFrame) -> DataFrame:
    """Compute receivables from installments that already have the ``RECEIVABLE_KEY`` columns."""
    open_installments = filter_open(pseudonymized).selectExpr(
        *RECEIVABLE_KEY,
        "monto_programado AS total_por_cobrar",
        "fecha_vcto AS fecha_vencimiento",
    )
    return combine_receivables(open_installments)


def compute_receivable_kpis(receivables: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct clients, total amount and latest due date."""
    return receivables.agg(
        count("*").alias("rows"),
        count_distinct("cliente_anon").alias("clientes_unicos"),
        total("total_por_cobrar").alias("total_por_cobrar"),
        F.max("fecha_vencimiento").alias("fecha_max_vcto"),
    )


def anonymize_debt(report: DataFrame, salt: str) -> DataFrame:
    """Pseudonymize the contract report, using the same pseudonyms as the receivables."""
    salt_col = salt_column(report.sparkSession, salt)
    return report.select(
        pseudonymize(client_identity("documento_cliente", "cliente"), salt_col).alias(
            "cliente_anon"
        ),
        pseudonymize("codigo_proforma", salt_col).alias("unidad_anon"),
        "proyecto",
        "tipo_compra",
        "precio_total_venta",
        "total_pagado",
        "deuda_pendiente",
        "prioridad",
    )


def find_inconsistent_identities(export: DataFrame, salt: str) -> DataFrame:
    """Find contracts that distort the client count with multiple or missing client identities."""
    identity_source = (
        when(~is_blank("documento_cliente"), "documento")
        .when(_export_client_identity() != "", "nombre")
        .otherwise("nada")
    )
    return (
        filter_open(with_pseudonyms(export, salt))
        .withColumn("identidad", identity_source)
        .groupBy("unidad_anon")
        .agg(
            count_distinct("cliente_anon").alias("n_seudonimos"),
            expr("count_if(identidad = 'documento') AS n_por_documento"),
            expr("count_if(identidad = 'nombre') AS n_por_nombre"),
            expr("count_if(identidad = 'nada') AS n_sin_identidad"),
            total("monto_programado").alias("total_por_cobrar"),
        )
        .filter("n_seudonimos > 1 OR n_sin_identidad > 0")
    )


def build_rotation_mapping(
    export: DataFrame, old_salt: str, new_salt: str
) -> DataFrame:
    """Map the old pseudonym of every client and contract in an export to its new pseudonym."""
    if old_salt == new_salt:
        raise ValueError("The new salt must differ from the old one.")
    old_salt_col, new_salt_col = (
        salt_column(export.sparkSession, salt) for salt in (old_salt, new_salt)
    )
    identifiers = parse_export(export).select(
        _export_client_identity().alias("cliente"),
        null_to_empty("codigo_proforma").alias("unidad"),
    )
    return (
        identifiers.unpivot([], list(PSEUDONYM_COLUMNS), "clase", "valor")
        .groupBy("clase", "valor")
        .agg(count("*").alias("n_filas"))
        .select(
            "clase",
            pseudonymize("valor", old_salt_col).alias("anon_anterior"),
            pseudonymize("valor", new_salt_col).alias("anon_nuevo"),
            "n_filas",
        )
    )


def rotate_pseudonyms(published: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap a published table's pseudonyms to the new salt. Unmapped pseudonyms become null.

    Already rotated pseudonyms are left unchanged, so the operation is idempotent.
    """
    lookup = mapping.selectExpr(
        "clase", "explode(array(anon_anterior, anon_nuevo)) AS publicado", "anon_nuevo"
    )
    for entity_type, column in PSEUDONYM_COLUMNS.items():
        entity_lookup = lookup.filter(f"clase = '{entity_type}'").selectExpr(
            f"publicado AS {column}", "anon_nuevo"
        )
        joined = lookup_join(published, entity_lookup, [column])
        published = joined.withColumn(column, col("anon_nuevo")).drop("anon_nuevo")
    return published
