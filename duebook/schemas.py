"""Schemas of the raw tables. Column names are in Spanish to match the source systems."""

from collections.abc import Mapping

MONEY_TYPE = "decimal(18,2)"

PAYMENT_SHEET_SCHEMA = {
    "codigo_proforma": "string",
    "documento_cliente": "string",
    "codigo_unidad": "string",
    "tipo_item": "string",
    "codigo_item": "string",
    "fecha_pago": "string",
    "monto_pagado": MONEY_TYPE,
    "moneda": "string",
    "metodo_pago": "string",
    "referencia": "string",
    "observaciones": "string",
}
REQUIRED_PAYMENT_COLUMNS = ("codigo_proforma", "monto_pagado")

INSTALLMENT_EXPORT_SCHEMA = {
    "codigo_proforma": "string",
    "estado": "string",
    "tipo": "string",
    "monto_programado": MONEY_TYPE,
    "fecha_vcto": "date",
    "nombres_cliente": "string",
    "apellidos_cliente": "string",
    "documento_cliente": "string",
}
REQUIRED_EXPORT_COLUMNS = (
    "codigo_proforma",
    "estado",
    "tipo",
    "monto_programado",
    "fecha_vcto",
)

TABLE_SCHEMAS = {
    "proyectos": {"codigo": "string", "nombre": "string"},
    "clientes": {
        "id": "bigint",
        "documento": "string",
        "nombres": "string",
        "apellidos": "string",
        "nombres_cliente": "string",
        "canal_entrada": "string",
        "medio_captacion": "string",
    },
    "unidades": {
        "id": "bigint",
        "codigo": "string",
        "codigo_proyecto": "string",
        "nombre_proyecto": "string",
        "nombre": "string",
        "tipo_unidad": "string",
        "tipo": "string",
        "total_habitaciones": "int",
        "area_techada": "double",
        "area_libre": "double",
        "precio_venta": MONEY_TYPE,
        "codigo_proforma": "string",
    },
    "procesos": {
        "id": "bigint",
        "nombre": "string",
        "codigo_proforma": "string",
        "documento_cliente": "string",
        "codigo_unidad": "string",
        "codigo_proyecto": "string",
        "usuario_separacion": "string",
        "tipo_unidad_principal": "string",
        "estado": "string",
        "codigo_unidades_asignadas": "string",
        "precio_venta": MONEY_TYPE,
        "fecha_inicio": "date",
        "fecha_fin": "date",
    },
    "cuotas": {
        "id": "bigint",
        "unidad_id": "bigint",
        "cliente_id": "bigint",
        "estado": "string",
        "monto_programado": MONEY_TYPE,
        "fecha_vcto": "date",
    },
    "pagos": {"fila_id": "bigint", **PAYMENT_SHEET_SCHEMA, "cargado_en": "timestamp"},
    "pagos_cliente": {
        "cliente": "string",
        "unidad": "string",
        "monto": MONEY_TYPE,
        "fecha_pago": "date",
    },
    "cuotas_export": dict.fromkeys(INSTALLMENT_EXPORT_SCHEMA, "string"),
    "libros_pagos": {
        "libro_id": "bigint",
        "archivo": "string",
        "recibido_en": "timestamp",
        "contenido": "binary",
    },
    "archivos_cuotas": {
        "archivo_id": "bigint",
        "archivo": "string",
        "contenido": "string",
    },
}
SALES_TABLES = ("procesos", "clientes", "unidades", "proyectos")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
