"""Per-job columns and predicates to push down, so only the required data leaves the warehouse.

String comparison differs between databases, so a predicate here may match more rows than the job
needs. The operators reapply the exact filter in Spark.
"""

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from duebook.functions import categories
from duebook.schemas import TABLE_SCHEMAS


class TableSelection(NamedTuple):
    """Columns to read from a raw table, and a portable SQL predicate matching all required rows."""

    table: str
    columns: Sequence[str]
    condition: str = "1 = 1"


def get_sales_selections(since: date) -> list[TableSelection]:
    """Return the input selections for ``assemble_sales``: processes, clients, units, projects."""
    is_reservation = _build_like_predicate(
        "LOWER(nombre)", categories.RESERVATION_STEPS
    )
    is_sale = _build_like_predicate("LOWER(nombre)", [categories.SALE_STEP])
    is_active = _build_like_predicate("estado", [categories.ACTIVE_STATE])
    process_filter = f"""{_build_like_predicate("tipo_unidad_principal", categories.APARTMENT_TYPES)}
        AND ({is_reservation} OR {is_sale} AND {is_active} AND fecha_fin >= CAST('{since}' AS DATE))"""
    unit_columns = (
        "codigo nombre nombre_proyecto tipo_unidad total_habitaciones precio_venta"
    )
    return [
        TableSelection("procesos", list(TABLE_SCHEMAS["procesos"]), process_filter),
        TableSelection(
            "clientes", ["documento", "nombres", "apellidos", "medio_captacion"]
        ),
        TableSelection("unidades", unit_columns.split()),
        TableSelection("proyectos", ["codigo", "nombre"]),
    ]


def get_receivables_selections() -> list[TableSelection]:
    """Return the input selections for ``compute_receivables``: installments, units, clients."""
    installment_columns = [
        "unidad_id",
        "cliente_id",
        "estado",
        "monto_programado",
        "fecha_vcto",
    ]
    return [
        TableSelection(
            "cuotas",
            installment_columns,
            _build_like_predicate("estado", categories.OPEN_STATES),
        ),
        TableSelection(
            "unidades", ["id", "codigo_proforma", "codigo_proyecto", "tipo"]
        ),
        TableSelection("clientes", ["id", "nombres_cliente"]),
    ]


def _build_like_predicate(column_expr: str, values: Sequence[str]) -> str:
    """Use LIKE, which works on all text types. Wildcard non-ASCII letters, which LOWER may skip."""
    patterns = (re.sub(r"[^\x00-\x7F]", "%", value) for value in values)
    return (
        "("
        + " OR ".join(f"{column_expr} LIKE '{pattern}'" for pattern in patterns)
        + ")"
    )
