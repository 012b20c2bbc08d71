from datetime import date

import pytest

from duebook.operators import receivables
from duebook.schemas import MONEY_TYPE
from tests.support import make_df, make_raw_df, collect_rows

RECEIVABLE_SCHEMA = {
    "cliente": "string",
    "unidad": "string",
    "tipo_item": "string",
    "total_por_cobrar": MONEY_TYPE,
    "fecha_vencimiento": "string",
}
TODAY = date(2025, 1, 10)


@pytest.fixture
def owed(spark):
    rows = [
        ("Ana", "C1", "DEP", 1000, "2025-01-01"),
        ("Ana", "C1", "EST", 200, "2025-02-01"),
        (None, "C1", "DEP", None, "junk"),
    ]
    return make_df(spark, RECEIVABLE_SCHEMA, rows)


@pytest.fixture
def receipts(spark):
    rows = [
        {"cliente": "Ana", "unidad": "C1", "monto": 300, "fecha_pago": "2024-12-01"},
        {"cliente": "Ana", "unidad": "C1", "monto": None, "fecha_pago": "2024-12-05"},
        {"cliente": None, "unidad": "C1", "monto": 50},
    ]
    return make_raw_df(spark, "pagos_cliente", rows)


def test_each_item_type_is_credited_with_all_receipts(owed, receipts):
    balances_df = receivables.overdue_balances(owed, receipts, TODAY)
    metric_columns = (
        "total_pagado",
        "ultima_fecha_pago",
        "saldo_pendiente",
        "dias_mora",
    )
    assert collect_rows(balances_df, "cliente", "tipo_item", *metric_columns) == [
        ("Ana", "DEP", 300, "2024-12-05", 700, 9),
        ("Ana", "EST", 300, "2024-12-05", -100, 0),
        (None, "DEP", 0, None, None, None),
    ]


def test_days_overdue_is_null_without_due_date_column(owed, receipts):
    balances_df = receivables.overdue_balances(
        owed.drop("fecha_vencimiento"), receipts, TODAY
    )
    assert collect_rows(balances_df, "dias_mora") == [(None,)] * 3
