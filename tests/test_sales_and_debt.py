"""Tests for the sales and debt reports, using six sales with hand-calculated expected values."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from duebook.operators import debt
from duebook.operators.columns import MissingColumnsError
from duebook.operators.payments import (
    aggregate_payments_by_contract,
    aggregate_payments_by_item,
    parse_payments,
)
from duebook.plans import controls, portfolio, reports
from duebook.plans.inputs import JobInputs
from tests.support import (
    data_folder,
    make_df,
    make_payment,
    make_raw_table,
    collect_rows,
    make_sale,
)

UNITS = [
    {"codigo": code, "nombre": name, "tipo_unidad": unit_type, "precio_venta": price}
    for code, name, unit_type, price in [
        ("E1", "P-1", "Estacionamiento Simple", 4000),
        ("E2", "P-2", "estacionamiento con depósito", 6000),
        ("E3", "P-3", "estacionamiento doble", None),
        ("D1", "S-1", "Depósito", 1000),
    ]
] + [{"codigo": "A1", "nombre": "101", "nombre_proyecto": "Torre Sur"}]
PROCESSES = [
    *make_sale("C1", 30000, codigo_proyecto="P1"),
    *make_sale("C2", 20000, "E1, D1", codigo_unidad="A1", codigo_proyecto="P9"),
    *make_sale("C3", 20000, "E1,E2,D1"),
    *make_sale("C4", 20000, "E3,E2"),
    *make_sale("C5", 9000, " ,D1"),
    *make_sale("C6", None, "ZZ"),
    *make_sale("OLD", 1, fecha_fin="2021-12-31"),
    *make_sale("CANCELLED", 1, estado="Anulado"),
    *make_sale("UNSIGNED", 1, fecha_fin=None),
]
PAYMENTS = [
    make_payment("C1", 9999.99),
    make_payment("C1", None, "2025-05-25"),
    make_payment("C2", 5000, tipo_item="\t", codigo_item=""),
    make_payment("C3", 19000),
    make_payment("C5", 12000, "someday"),
    make_payment("C6", 100),
    make_payment("C2", 1500, tipo_item=" Estacionamiento ", codigo_item="P-1"),
    make_payment("C2", 700, tipo_item="estacionamiento", codigo_item="E1"),
    make_payment("C3", 800, tipo_item="deposito", codigo_item=""),
    make_payment("C9", 50),
    make_payment("OLD", 1),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    projects = [{"codigo": "P1", "nombre": "Torre Norte"}]
    tables = {
        "procesos": PROCESSES,
        "unidades": UNITS,
        "proyectos": projects,
        "pagos": PAYMENTS,
    }
    return data_folder(tmp_path_factory.mktemp("sales"), **tables)


def test_contract_debt(spark, folder):
    report_df = reports.contract_debt_report(spark, folder)
    metric_columns = (
        "precio_total_venta",
        "n_pagos",
        "fecha_ultimo_pago",
        "deuda_pendiente",
        "prioridad",
    )
    assert collect_rows(report_df, "codigo_proforma", *metric_columns) == [
        ("C1", 30000, 1, "2025-05-25", 20000.01, "alta"),
        ("C2", 25000, 1, "2025-05-20", 20000, "media"),
        ("C3", 24000, 1, "2025-05-20", 5000, "baja"),
        ("C4", 26000, 0, None, 26000, "alta"),
        ("C5", 10000, 1, None, 0, "sin_deuda"),
        ("C6", 0, 1, "2025-05-20", 0, "sin_deuda"),
    ]
    assert collect_rows(report_df, "codigo_proforma", "avance_pct")[4:] == [
        ("C5", 1.2),
        ("C6", 0),
    ]


def test_extra_name_and_price_can_come_from_different_slots(spark, folder):
    extras = collect_rows(reports.sale_extras(spark, folder).drop("proceso_id"))
    assert extras[1:6] == [
        ("C2", "P-1", 4000, "S-1", 1000, "depa + estacionamiento + deposito"),
        ("C3", "P-1", 4000, None, None, "depa + estacionamiento"),
        ("C4", "P-3", 6000, None, None, "depa + estacionamiento"),
        ("C5", None, None, "S-1", 1000, "depa + deposito"),
        ("C6", None, None, None, None, "departamento solo"),
    ]


def test_sales_base_filters_by_deed_date_and_project(spark, folder):
    earlier_cutoff_df = reports.sales_base(spark, folder, since=date(2021, 12, 31))
    assert ("OLD",) in collect_rows(earlier_cutoff_df, "codigo_proforma")
    project_sales_df = reports.sales_base(spark, folder, project="Torre Sur")
    assert collect_rows(project_sales_df, "codigo_proforma", "unidad") == [
        ("C2", "101")
    ]


def test_item_payments_join_on_unit_name(spark, folder):
    items_df = reports.item_debt_report(spark, folder)
    assert items_df.count() == 11
    paid_items = collect_rows(
        items_df.filter("n_pagos > 0"), "codigo_item", "deuda_item", "avance_item_pct"
    )
    assert paid_items == [("P-1", 2500, 0.375)]


def test_prorated_amounts_sum_to_total_paid(spark, folder):
    items_df = reports.item_debt_prorated(spark, folder).filter(
        "codigo_proforma = 'C3'"
    )
    assert collect_rows(items_df, "tipo_item", "pagado_prorrateado") == [
        ("departamento", 15833.34),
        ("estacionamiento", 3166.66),
    ]


def test_summary_includes_settled_sales_when_few_have_debt(spark, folder):
    summary_df = reports.debt_summary(spark, folder)
    assert collect_rows(summary_df, "puesto", "codigo_proforma", "deuda", "avance") == [
        (1, "C4", "26,000.00", "0.0%"),
        (2, "C1", "20,000.01", "33.3%"),
        (3, "C2", "20,000.00", "20.0%"),
        (4, "C3", "5,000.00", "79.2%"),
        (5, "C5", "0.00", "120.0%"),
        (6, "C6", "0.00", "0.0%"),
    ]
    assert set(collect_rows(summary_df, "deuda_total", "ventas_con_deuda")) == {
        ("71,000.01", 4)
    }


def test_unmatched_payments_are_written_to_suspense_table(spark, folder, out):
    totals_df = controls.payment_reconciliation(spark, folder, out.location)
    assert sum(count for (count,) in collect_rows(totals_df, "n_filas")) == len(
        PAYMENTS
    )
    assert collect_rows(
        spark.read.parquet(out.path(controls.SUSPENSE_PAYMENTS)),
        "monto_pagado",
        "destino",
    ) == [
        (1, "fuera_de_cartera"),
        (50, "huerfano"),
        (700, "item_desconocido"),
        (800, "incompleto"),
    ]


def test_refunds_include_overpayments_and_payments_on_cancelled_sales(spark, tmp_path):
    cancelled_processes = [
        process | {"estado": "Desistido"} for process in make_sale("GONE", 900)
    ]
    folder = data_folder(
        tmp_path,
        procesos=[
            *make_sale("OVER", 100),
            *make_sale("EXACT", 150),
            *make_sale("UNPRICED"),
            *cancelled_processes,
        ],
        pagos=[
            make_payment(code, 150)
            for code in ("OVER", "EXACT", "UNPRICED", "GONE", "UNKNOWN")
        ],
    )
    refunds = collect_rows(
        controls.refunds_due(spark, folder), "motivo", "por_devolver"
    )
    assert refunds == [("anulado", 150), ("sobrepago", 50)]


def test_corrections_reverse_duplicates_and_credit_orphan_payment_once(spark, tmp_path):
    payments = [
        make_payment("C1", 100, referencia="r1"),
        make_payment("c-1", 30, referencia="r2"),
    ]
    folder = data_folder(tmp_path, procesos=make_sale("C1", 1000), pagos=payments * 2)
    corrected_df = controls.corrected_contract_debt(spark, folder).drop("proyecto")
    assert collect_rows(corrected_df) == [("C1", 800, 100, 30, 870)]


def test_second_reservation_duplicates_sale_and_contract_book_reports_duplicated_debt(
    spark, tmp_path
):
    processes = [*make_sale("C1", 1000), make_sale("C1", 700)[1]]
    folder = data_folder(tmp_path, procesos=processes, pagos=[make_payment("C1", 400)])
    report_df = JobInputs(spark, folder).report
    assert collect_rows(report_df, "total_pagado", "deuda_pendiente") == [
        (400, 300),
        (400, 600),
    ]
    contract_book_df = portfolio.contract_book(spark, folder)
    assert collect_rows(contract_book_df, "n_filas", "deuda", "deuda_repetida") == [
        (2, 600, 300)
    ]


@pytest.mark.parametrize("absent", ["tipo_item", "codigo_item"])
def test_payments_are_contract_level_when_an_item_column_is_missing(
    spark, folder, absent
):
    payments_df = parse_payments(
        JobInputs(spark, folder)["pagos"].drop(absent, "fecha_pago")
    )
    assert ("C2", 7200, 3, None) in collect_rows(
        aggregate_payments_by_contract(payments_df)
    )
    assert aggregate_payments_by_item(payments_df).isEmpty()


def test_report_detects_missing_columns_in_stored_payments(spark, tmp_path):
    folder = data_folder(tmp_path, procesos=PROCESSES)
    payments_table = make_raw_table("pagos", PAYMENTS)
    pq.write_table(
        payments_table.drop_columns("codigo_item"), tmp_path / "pagos.parquet"
    )
    report_df = reports.contract_debt_report(spark, folder)
    assert ("C2", 7200) in collect_rows(report_df, "codigo_proforma", "total_pagado")
    pq.write_table(
        payments_table.drop_columns("monto_pagado"), tmp_path / "pagos.parquet"
    )
    with pytest.raises(MissingColumnsError, match="monto_pagado"):
        reports.contract_debt_report(spark, folder)


def test_custom_sales_source_may_omit_names_and_prices(spark, folder):
    schema = {"codigo_proforma": "string", "precio_total_venta": "string"}
    sales_df = make_df(spark, schema, [("C2", "6000"), ("C3", "unknown")])
    payments_df = JobInputs(spark, folder).payments
    report_df = debt.contract_debt(
        sales_df, aggregate_payments_by_contract(payments_df)
    )
    summary_df = debt.build_summary_rows(report_df)
    assert collect_rows(summary_df, "cliente", "deuda") == [
        ("", "0.00"),
        ("", "1,000.00"),
    ]
    items_df = debt.compute_item_debt(sales_df, aggregate_payments_by_item(payments_df))
    assert set(collect_rows(items_df, "tipo_item", "precio_item", "asesor")) == {
        ("departamento", 0, "")
    }
