import random
from datetime import date, timedelta

import pytest

from duebook.operators import allocation
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.schemas import MONEY_TYPE
from tests.support import RUN_DATE, configured, make_df, collect_rows

SCHEDULE_SCHEMA = {
    "fecha_vcto": "date",
    "cuota_id": "bigint",
    "codigo_proforma": "string",
    "monto_programado": MONEY_TYPE,
    "codigo_proyecto": "string",
}
PAYMENT_SCHEMA = {
    "fecha_pago": "date",
    "fila_id": "bigint",
    "codigo_proforma": "string",
    "monto_pagado": MONEY_TYPE,
}


def reference_allocation(schedule, payments):
    balances = {inst_id: amount for _, inst_id, _, amount, _ in schedule}
    allocations, settled_dates = [], {}
    for payment_date, payment_id, contract, unapplied in sorted(payments):
        installments = [
            (due_date, inst_id)
            for due_date, inst_id, code, _, _ in sorted(schedule)
            if code == contract
        ]
        for due_date, inst_id in installments:
            if applied := min(unapplied, balances[inst_id]):
                allocations.append(
                    (
                        contract,
                        payment_id,
                        inst_id,
                        applied,
                        (payment_date - due_date).days,
                    )
                )
                unapplied, balances[inst_id] = (
                    unapplied - applied,
                    balances[inst_id] - applied,
                )
                settled_dates[inst_id] = (
                    None if balances[inst_id] else payment_date.isoformat()
                )
        if unapplied and installments:
            allocations.append((contract, payment_id, None, unapplied, None))
    return allocations, [
        (inst_id, balance, settled_dates.get(inst_id))
        for inst_id, balance in balances.items()
    ]


@pytest.mark.parametrize("hot_rows", [30, 100_000])
def test_allocation_matches_fifo_reference(spark, hot_rows):
    choice = random.Random(5).choice
    dates = [date(2025, 1, 1) + timedelta(weeks=n) for n in range(6)]
    schedule = [
        (choice(dates), n, choice("AAAABCD"), choice([10, 20, 25]), "P")
        for n in range(90)
    ]
    payments = [
        (choice(dates), n, choice("AAABBCE"), choice([5, 10, 10, 45]))
        for n in range(110)
    ]
    expected_allocations, expected_settlement = reference_allocation(schedule, payments)
    input_dfs = make_df(spark, SCHEDULE_SCHEMA, schedule), make_df(
        spark, PAYMENT_SCHEMA, payments
    )
    with configured(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        allocations = collect_rows(allocation.allocate_collections(*input_dfs))
        settlement_df = allocation.settle_installments(*input_dfs, RUN_DATE)
    assert len(allocations) == len(expected_allocations) and set(allocations) == set(
        expected_allocations
    )
    assert (
        collect_rows(settlement_df, "cuota_id", "saldo", "fecha_cubierta")
        == expected_settlement
    )


def test_installment_underpaid_by_one_cent_is_not_settled(spark):
    schedule_df = make_df(spark, SCHEDULE_SCHEMA, [("2025-12-01", 1, "A", 100, "P")])
    payments_df = make_df(spark, PAYMENT_SCHEMA, [("2025-11-01", 1, "A", 99.99)])
    settlement_df = allocation.settle_installments(schedule_df, payments_df, RUN_DATE)
    assert collect_rows(settlement_df, "saldo", "fecha_cubierta", "dias_mora") == [
        (0.01, None, 29)
    ]


def test_implied_rates(spark):
    contract_schema = {
        "codigo_proforma": "string",
        "precio": MONEY_TYPE,
        "fecha_minuta": "date",
    }
    installments = {
        "ten percent": ("2023-01-01", 121),
        "double": ("2022-01-01", 200),
        "usury": ("2022-01-01", 200.01),
        "up front": ("2020-06-01", 150),
        "at cost": ("2022-01-01", 100),
    }
    contracts_df = make_df(
        spark, contract_schema, [(code, 100, "2021-01-01") for code in installments]
    )
    schedule = [
        (due_date, 1, code, amount, "P")
        for code, (due_date, amount) in installments.items()
    ]
    rates_df = allocation.implied_rates(
        contracts_df, make_df(spark, SCHEDULE_SCHEMA, schedule)
    )
    assert dict(collect_rows(rates_df, "codigo_proforma", "factor_anual")) == {
        "ten percent": pytest.approx(1.1, rel=1e-12),
        "double": pytest.approx(2, rel=1e-12),
        "usury": None,
        "up front": None,
    }
