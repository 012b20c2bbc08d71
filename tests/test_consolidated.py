import pytest

from duebook.plans import consolidated
from duebook.plans.definitions import load_sql_definitions
from duebook.plans.stages import REJECTED_WORKBOOKS
from tests.awkward import awkward_folder
from tests.support import (
    assert_same_rows,
    data_folder,
    make_payment,
    collect_rows,
    run_sql,
    make_sale,
)
from tests.workbook_builder import HEADER, build_workbook


@pytest.mark.parametrize(
    ("with_sheet", "first"),
    [
        (True, (100, 107, 200, 7, 0, 800, 793, 1, 224)),
        (False, (0, 107, 100, 7, 0, 900, 893, 1, 715)),
    ],
)
def test_consolidates_both_payment_sources_into_one_ledger(
    spark, tmp_path, out, with_sheet, first
):
    extended_header = [*HEADER, "tipo_item", "codigo_item", "fecha_pago"]
    rows = [
        ["A", 100],
        ["A", 7, " Deposito", "D1"],
        ["B", 5, "deposito", None, "2025-12-20"],
    ]
    workbook_dir = tmp_path / "inbox"
    workbook_dir.mkdir()
    (workbook_dir / "a.xlsx").write_bytes(build_workbook([extended_header, *rows]))
    (workbook_dir / "b.xlsx").write_bytes(build_workbook([["codigo_proforma"], ["A"]]))
    tables = {
        "procesos": [*make_sale("A", 1000), *make_sale("B", 500)],
        "pagos": [make_payment("A", 100)],
    }
    data_dir = data_folder(tmp_path / "data", **tables)
    payments_path = f"{data_dir}/pagos.parquet" if with_sheet else None

    contract_book_df = consolidated.consolidated_portfolio_run(
        spark,
        data_dir,
        out.location,
        payments=payments_path,
        workbook_dir=str(workbook_dir),
    )
    assert collect_rows(contract_book_df.drop("proyecto", "asesor", "precio")) == [
        ("A", *first),
        ("B", 0, 5, 0, 0, 5, 500, 495, None, None),
    ]
    ledger_df = spark.read.parquet(out.path(consolidated.LEDGER))
    assert collect_rows(ledger_df, "origen", "fila_id", "fila") == [
        *[("central", 1, None)] * with_sheet,
        *(("libros", None, row_number) for row_number in (2, 3, 4)),
    ]
    assert spark.read.parquet(out.path(REJECTED_WORKBOOKS)).count() == 1
    assert collect_rows(out.audit.all_runs(), "name") == [
        ("consolidate_pagos",),
        ("publish_cartera",),
    ]


def test_outputs_match_standalone_reports_without_workbooks(spark, tmp_path, out):
    data_dir = awkward_folder(tmp_path / "data")
    payments_path = f"{data_dir}/pagos.parquet"
    consolidated.consolidated_portfolio_run(
        spark, data_dir, out.location, payments=payments_path
    )
    for output_name, report_name in {
        consolidated.BOOK: "contract_book",
        consolidated.WORKLISTS: "agent_worklist",
        consolidated.TOP_DEBTORS: "top_debtor_clients",
        consolidated.DEBT_ROLLUP: "gold_debt_rollup",
    }.items():
        output_df = spark.read.parquet(out.path(output_name))
        assert_same_rows(
            output_df, run_sql(load_sql_definitions()[report_name], data_dir)
        )
