"""Generate a small test dataset by sampling each column from a short list of edge-case values.

Low cardinality makes ties, duplicates, nulls and boundary values common. All names and identity
numbers are synthetic.
"""

import random
from pathlib import Path

from tests.support import data_folder

_CONTRACTS = [f"C{n}" for n in range(24)] + [
    "C1 ",
    "c-2",
    "",
    " ",
    "Ñ",
    "😀",
    "\ufffd",
    None,
]
_SKEWED_CONTRACTS = _CONTRACTS + ["C0"] * 16 + ["c3", "C-4", "X9"]
_UNITS = [f"U{n}" for n in range(22)] + [" U1", "", None]
_DOCUMENTS = [f"00{n}" for n in range(10, 50)]
_DOCUMENTS += ["10", " 0011\t", "x12", "X12", "000", "C1", "", None]
_GIVEN_NAMES = [
    "Ana",
    "ANA",
    " ána ",
    "A\u0301na",
    "Lu  Mi",
    "lu\xa0mi",
    'Jo "x",\ny',
    "",
    None,
]
_SURNAMES = [
    "Ruiz",
    "Ruíz",
    "Ruis",
    "Rui",
    "Ruizz",
    "Riuz",
    "Luis",
    "R",
    "S",
    "z" * 90,
    "",
    None,
]
_PRICES = [100, 5000, 5000.01, 10000, 20000, 20000.01, 33333.33, 90000, 0, -50, None]
_AMOUNTS = [100, 100, 100, 200, 2500, 5000, 0.01, 250000, -100, -5000, 0, None]
_DAYS = [
    "2021-12-31",
    "2022-01-01",
    "2024-02-29",
    "2025-05-31",
    "2025-06-30",
    "2025-07-15",
    "2025-08-30",
    "2025-10-01",
    "2025-10-31",
    "2025-11-15",
    "2025-11-30",
    "2025-12-27",
    "2025-12-29",
    "2025-12-30",
    "2025-12-31",
    "2026-03-01",
    None,
]
_DATE_TEXTS = _DAYS + [
    "30/11/2025",
    "\u20032025-11-30 ",
    "2025-10-01T08:00",
    "2025-10-01 x\ny",
    "2025-02-29",
    "31/04/2025",
    "00/00/0000",
    "2025-1-5",
    "20251130",
    "2025-11-301",
    "s/f",
    "",
]
_LOAD_TIMES = [
    "2021-06-01",
    "2025-06-30T23:59:59.999999",
    "2025-07-01",
    "2025-07-30T03:00",
    "2025-10-31T02:00",
    "2025-12-01",
    "2025-12-24",
    "2025-12-27T23:59:59",
    "2025-12-28",
    "2025-12-29T23:59:59.999999",
    "2025-12-30",
    "2025-12-30T22:00",
    "2025-12-31",
    "2026-01-01",
]
_STATUSES = ["pendiente"] * 2 + [
    "por_cobrar",
    "pagado",
    "anulado",
    "pendiente ",
    "Anulado",
    None,
]
_UNIT_TYPES = [
    "departamento",
    "estacionamiento",
    "deposito",
    " Depósito",
    "depo\u0301sito",
    None,
]
_PROJECTS = ["P1", "P1", "P2", "P3", "P9", None]

_COLUMN_VALUES = {
    "clientes": {
        "documento": _DOCUMENTS + [None] * 8,
        "nombres": _GIVEN_NAMES,
        "apellidos": _SURNAMES,
        "nombres_cliente": _GIVEN_NAMES,
        "medio_captacion": ["web", "", None],
    },
    "unidades": {
        "codigo": _UNITS,
        "codigo_proyecto": _PROJECTS,
        "nombre_proyecto": ["Torre Quelvandra", "torre b", None],
        "nombre": ["K1", "K2", " K1", " ", None],
        "tipo_unidad": [
            "departamento flat",
            "Estacionamiento Simple",
            "estacionamiento con depósito",
            "DEPÓSITO",
            "deposito",
            "depo\u0301sito",
            "estacionamiento doble ",
            None,
        ],
        "tipo": _UNIT_TYPES,
        "total_habitaciones": [1, 3, -1, None],
        "area_techada": [12.5, 80.0, 0.0, -3.0, float("nan"), float("inf"), None],
        "area_libre": [0.0, 9.0, float("nan"), None],
        "precio_venta": _PRICES,
        "codigo_proforma": _SKEWED_CONTRACTS,
    },
    "procesos": {
        "nombre": ["Venta"] * 2
        + ["VENTA", "Separación", "separacion", "Venta ", "Entrega", None],
        "codigo_proforma": _CONTRACTS,
        "documento_cliente": _DOCUMENTS,
        "codigo_unidad": _UNITS,
        "codigo_proyecto": _PROJECTS,
        "usuario_separacion": ["Eva", "Eva", "eva ", None],
        "tipo_unidad_principal": ["departamento flat", "departamento duplex"] * 4
        + ["local", None],
        "estado": ["Activo"] * 6 + ["Anulado", "Activo ", None],
        "codigo_unidades_asignadas": [
            "U1",
            "U2,U3",
            " U4 , U5 ",
            ",U6",
            "U7,U7",
            "U8,U9,U10,U8",
            "ZZ,U11",
            "U12,,U13",
            "\tU14",
            "U15,U16",
            "U17,U18",
            "",
            None,
        ],
        "precio_venta": _PRICES,
        "fecha_inicio": _DAYS,
        "fecha_fin": _DAYS,
    },
    "cuotas": {
        "unidad_id": [*range(1, 45), None],
        "cliente_id": [*range(1, 8), 999, None],
        "estado": _STATUSES,
        "monto_programado": _AMOUNTS,
        "fecha_vcto": _DAYS,
    },
    "pagos": {
        "codigo_proforma": _SKEWED_CONTRACTS,
        "documento_cliente": _DOCUMENTS + [None] * 400,
        "codigo_unidad": _UNITS + ["u-3"],
        "tipo_item": [None] * 8
        + ["\xa0", " Departamento", "estacionamiento", "deposito"],
        "codigo_item": [None] * 8 + ["", "K1", " K2\t", "U1", "U2"],
        "fecha_pago": _DATE_TEXTS,
        "monto_pagado": _AMOUNTS,
        "moneda": ["PEN", " pen", "USD", "", None],
        "metodo_pago": ["Móvil", "MÓVIL ", "caja", None],
        "referencia": ["r1", " R1", "r2", "s/n", "", None],
        "observaciones": ['a, "b"\r\nc\\', " ", "😀" * 3, "", None],
        "cargado_en": _LOAD_TIMES,
    },
    "pagos_cliente": {
        "cliente": _GIVEN_NAMES,
        "unidad": _SKEWED_CONTRACTS,
        "monto": _AMOUNTS,
        "fecha_pago": _DAYS,
    },
    "cuotas_export": {
        "codigo_proforma": _SKEWED_CONTRACTS,
        "estado": _STATUSES,
        "tipo": _UNIT_TYPES,
        "monto_programado": [
            "100",
            " 2.345",
            "-2.345",
            "0.004",
            "1,000",
            "1e3",
            ".5",
            "5.",
            "+1",
            "9" * 17,
            "",
            None,
        ],
        "fecha_vcto": _DATE_TEXTS,
        "nombres_cliente": _GIVEN_NAMES,
        "apellidos_cliente": _SURNAMES,
        "documento_cliente": ["0010", "10", " 0010 ", " ", "", None],
    },
}
_ROW_COUNTS = {
    "clientes": 70,
    "unidades": 40,
    "procesos": 150,
    "cuotas": 300,
    "pagos": 600,
    "pagos_cliente": 150,
    "cuotas_export": 200,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    choose = random.Random(seed).choice
    tables = {
        name: [
            dict(zip(columns, map(choose, columns.values())))
            for _ in range(_ROW_COUNTS[name])
        ]
        for name, columns in _COLUMN_VALUES.items()
    }
    project_names = {"P1": "Torre Quelvandra", "P2": None, "P3": ' Torre, "C" '}
    projects = [
        {"codigo": code, "nombre": name} for code, name in project_names.items()
    ]
    return tables | {"proyectos": projects}


def awkward_folder(folder: Path, seed: int = 1) -> str:
    return data_folder(folder, **generate_edge_case_tables(seed))
