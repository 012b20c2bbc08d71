import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from duebook.operators.columns import MissingColumnsError
from duebook.plans import daily, history, stages
from duebook.sinks.snapshots import SnapshotTable
from duebook.sources.csv_files import read_csv
from duebook.sources.payments import PaymentSource, UnreadableSourceError
from duebook.sources.tables import ParquetTables
from tests.support import (
    RUN_DATE,
    data_folder,
    make_payment,
    get_query_plan,
    make_raw_table,
    collect_rows,
    make_sale,
)
from tests.workbook_builder import HEADER, build_workbook

YESTERDAY = date(2025, 12, 29)
SALES = [
    *make_sale("B", 1000, codigo_unidad="U1"),
    *make_sale("A", 500),
    *make_sale("C", 300, fecha_fin="2023-01-01", documento_cliente="007"),
]
PAYMENTS = [
    make_payment("B", 400),
    make_payment("B", 100, tipo_item="departamento", codigo_item="U1"),
    make_payment(None, None, tipo_item="deposito"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return data_folder(tmp_path_factory.mktemp("daily"), procesos=SALES, pagos=PAYMENTS)


def read_output_column(out, output_name, column):
    """Read one column of a CSV output with Python's csv module, preserving file order."""
    part_files = sorted(Path(out.path(output_name)).glob("part-*"))
    readers = (
        csv.DictReader(path.read_text("utf-8").splitlines()) for path in part_files
    )
    return [row[column] for reader in readers for row in reader]


def get_stage_metrics(out, stage):
    return json.loads(out.audit.all_runs().filter(col("name") == stage).first().metrics)


def test_run_writes_all_outputs_and_audits_every_stage(spark, folder, out):
    audit_df = daily.stage_audit_log(spark, folder, out.location)
    assert collect_rows(audit_df.drop("started_at", "finished_at", "metrics")) == [
        ("extract_pagos", 3, "", None, None, None, None, None),
        ("extract_ventas", 3, None, None, None, None, None, None),
        ("report_summary", None, None, None, None, None, None, None),
        ("transform", 3, None, 1400, 3, 600, 1, True),
    ]
    assert len(get_stage_metrics(out, "extract_ventas")["columns"]) == 20
    assert read_output_column(out, stages.SALES_EXTRACT, "codigo_proforma") == [
        "C",
        "A",
        "B",
    ]
    assert read_output_column(out, stages.CONTRACT_REPORT, "documento_cliente") == [
        "007",
        "",
        "",
    ]
    assert read_output_column(out, stages.PAYMENT_EXTRACT, "monto_pagado") == [
        "400.00",
        "100.00",
        "",
    ]
    assert sorted(read_output_column(out, stages.ITEM_REPORT, "deuda_item")) == [
        "300.00",
        "500.00",
        "900.00",
    ]
    assert read_output_column(out, stages.SUMMARY, "codigo_proforma") == ["B", "A", "C"]
    assert daily.read_completed_run_date(out) == RUN_DATE


def test_extract_over_spreadsheet_row_limit_is_gzipped_without_truncation(
    spark, out, tmp_path, monkeypatch
):
    def run_extract(row_limit, suffix):
        monkeypatch.setattr(stages, "SPREADSHEET_ROWS", row_limit)
        stages.extract_payments(out, f"{tmp_path}/pagos.parquet")
        [part_file] = Path(out.path(stages.PAYMENT_EXTRACT)).glob(f"part-*{suffix}")
        return part_file.read_bytes()

    note = ' ñ,"a"\nb '
    data_folder(tmp_path, pagos=[make_payment("007", 5, observaciones=note)] * 500)
    uncompressed = run_extract(501, ".csv")
    compressed = run_extract(500, ".csv.gz")
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 3
    )
    extract_df = read_csv(spark, out.path(stages.PAYMENT_EXTRACT)).rows
    assert (
        collect_rows(extract_df, "codigo_proforma", "observaciones")
        == [("007", note)] * 500
    )


def test_run_scans_payments_twice_and_does_not_recompute_report_joins(
    spark, folder, out
):
    tables = ParquetTables(spark, folder)
    rows_read = spark.sparkContext.accumulator(0)
    plans = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    class PlanRecordingRun(daily.DailyRun):
        def save_snapshot(self, report):
            plans.append(get_query_plan(report))
            return super().save_snapshot(report)

    payments_df = tables.table("pagos")
    source = PaymentSource.from_rows(
        payments_df.mapInArrow(count_rows, payments_df.schema), "sheet"
    )
    PlanRecordingRun(tables, lambda: source, out, RUN_DATE).run()
    assert rows_read.value == 2 * len(PAYMENTS)
    assert "Join" not in plans[0]


@pytest.mark.parametrize(
    ("copies", "suffix"), [(0, ".csv"), (3, ".csv"), (4, ".csv.gz")]
)
def test_extract_row_count_includes_blank_and_duplicate_rows(
    out, tmp_path, monkeypatch, copies, suffix
):
    monkeypatch.setattr(stages, "SPREADSHEET_ROWS", 4)
    data_folder(tmp_path, pagos=[make_payment(None, None, None, fila_id=1)] * copies)
    stages.extract_payments(out, f"{tmp_path}/pagos.parquet", as_totals=True)
    assert any(Path(out.path(stages.PAYMENT_EXTRACT)).glob(f"part-*{suffix}"))
    assert get_stage_metrics(out, "extract_pagos")["n_rows"] == copies


def test_extract_is_written_when_payment_totals_overflow(out, tmp_path):
    data_folder(tmp_path, pagos=[make_payment("A", 9 * 10**15)] * 2)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        stages.extract_payments(out, f"{tmp_path}/pagos.parquet", as_totals=True)
    assert read_output_column(out, stages.PAYMENT_EXTRACT, "codigo_proforma") == [
        "A",
        "A",
    ]


def test_next_day_run_overwrites_reports_and_appends_history(
    spark, folder, out, tmp_path
):
    daily.daily_collections_run(spark, folder, out.location, run_date=YESTERDAY)
    csv_path = tmp_path / "pagos.csv"
    csv_path.write_text(" Codigo_Proforma ,MONTO_PAGADO\nB,400\nA,500\nC,n/a\n")
    daily.daily_collections_run(spark, folder, out.location, payments=str(csv_path))
    assert read_output_column(out, stages.CONTRACT_REPORT, "deuda_pendiente") == [
        "300.00",
        "0.00",
        "600.00",
    ]
    assert not out.has(stages.ITEM_REPORT) and not any(
        Path(out.path(stages.ITEM_REPORT)).iterdir()
    )
    assert out.audit.all_runs().count() == 9
    changes_df = SnapshotTable(spark, out.path(stages.REPORT_CHANGES)).read()
    assert collect_rows(changes_df.filter("cambio != 'sin_cambio'")) == [
        (
            "A",
            "2025-12-29",
            "saldado",
            0,
            500,
            500,
            0,
            "baja",
            "sin_deuda",
            "2025-12-30",
        )
    ]
    snapshots_df = (
        SnapshotTable(spark, out.path(stages.SNAPSHOTS))
        .read()
        .filter("codigo_proforma = 'A'")
    )
    assert collect_rows(snapshots_df, "snapshot_date", "deuda_pendiente") == [
        ("2025-12-29", 500),
        ("2025-12-30", 0),
    ]


def test_debt_changes_use_same_price_for_both_days_when_contract_is_signed_again(
    spark, tmp_path
):
    data_dir = data_folder(
        tmp_path,
        procesos=[
            *make_sale("A", 500),
            *make_sale("A", None, "D1", fecha_fin="2025-12-30"),
        ],
        unidades=[{"codigo": "D1", "tipo_unidad": "deposito", "precio_venta": 100}],
        pagos=[make_payment("A", 500), make_payment("A", 100, cargado_en="2025-12-30")],
    )
    changes_df = history.debt_changes_since_yesterday(spark, data_dir)
    assert collect_rows(changes_df, "cambio", "deuda_ayer", "deuda_hoy") == [
        ("saldado", 100, 0)
    ]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("in.csv", b"codigo_proforma\nB\n"),
        ("in.xlsx", build_workbook([["codigo_proforma"], ["B"]])),
    ],
    ids=["csv", "xlsx"],
)
def test_missing_column_fails_run_after_writing_audit_record(
    spark, folder, out, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(MissingColumnsError, match="monto_pagado"):
        daily.daily_collections_run(
            spark, folder, out.location, payments=str(tmp_path / name)
        )
    assert get_stage_metrics(out, "extract_pagos")["missing_required_columns"] == [
        "monto_pagado"
    ]
    assert read_output_column(out, stages.PAYMENT_EXTRACT, "codigo_proforma") == ["B"]
    assert not out.has(stages.CONTRACT_REPORT)
    assert daily.read_completed_run_date(out) is None


def test_workbook_run_skips_invalid_files(spark, folder, out, tmp_path):
    workbook_dir = tmp_path / "inbox"
    workbook_dir.mkdir()
    (workbook_dir / "a.xlsx").write_bytes(
        build_workbook([[*HEADER, "tipo_item"], ["A", 200, "deposito"]])
    )
    (workbook_dir / "b.xlsx").write_bytes(build_workbook([HEADER, ["A", 200]]))
    (workbook_dir / "c.xlsx").write_bytes(build_workbook([["codigo_proforma"], ["A"]]))
    report_df = daily.workbook_collections_run(
        spark, folder, out.location, workbook_dir=str(workbook_dir)
    )
    assert collect_rows(report_df, "codigo_proforma", "total_pagado") == [
        ("A", 400),
        ("B", 0),
        ("C", 0),
    ]
    assert get_stage_metrics(out, "extract_pagos")["rejected_files"] == 1
    assert not Path(out.path(stages.ITEM_REPORT)).exists()

    stages.extract_payments(out, ParquetTables(spark, folder).path("pagos"))
    assert not out.has(stages.REJECTED_WORKBOOKS)


def test_run_can_be_retried_after_snapshot_failure(spark, folder, out):
    class FailingSnapshotRun(daily.DailyRun):
        def save_snapshot(self, report):
            failing_df = report.filter("assert_true(n_pagos = 0, 'stopped') IS NULL")
            return super().save_snapshot(failing_df)

    tables = ParquetTables(spark, folder)
    with pytest.raises(Exception, match="stopped"):
        FailingSnapshotRun(tables, tables.path("pagos"), out, RUN_DATE).run()
    snapshots = SnapshotTable(spark, out.path(stages.SNAPSHOTS))
    assert snapshots.days() == [] and daily.read_completed_run_date(out) is None

    daily.daily_collections_run(spark, folder, out.location)
    assert collect_rows(snapshots.read(), "deuda_pendiente") == [(300,), (500,), (600,)]
    assert read_output_column(out, stages.CONTRACT_REPORT, "codigo_proforma") == [
        "C",
        "A",
        "B",
    ]
    assert (
        out.audit.all_runs().count() == 8
        and daily.read_completed_run_date(out) == RUN_DATE
    )


def test_summary_totals_are_zero_without_sales(spark, tmp_path, out):
    empty_dir = data_folder(tmp_path / "empty")
    daily.daily_collections_run(spark, empty_dir, out.location, snapshot=False)
    assert collect_rows(spark.read.json(out.path(stages.SUMMARY_TOTALS))) == [
        ("0.00", 0)
    ]
    assert get_stage_metrics(out, "transform")["top_deuda_max"] == 0
    assert not Path(out.path(stages.SNAPSHOTS)).exists()


def test_infers_source_format_from_directory_contents(spark, out, tmp_path):
    table_dir = tmp_path / "pagos_tabla"
    table_dir.mkdir()
    pq.write_table(make_raw_table("pagos", PAYMENTS[:1]), table_dir / "part-0.parquet")
    assert collect_rows(
        stages.extract_payments(out, str(table_dir)), "monto_pagado"
    ) == [(400,)]


@pytest.mark.parametrize(
    "names", [[], ["notes.txt"], ["a.csv", "b.xlsx"], ["broken.xlsx"]]
)
def test_unreadable_source_fails_run_after_writing_audit_record(out, tmp_path, names):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for name in names:
        (source_dir / name).write_text("made up for the test")
    with pytest.raises(UnreadableSourceError):
        stages.extract_payments(out, str(source_dir))
    assert get_stage_metrics(out, "extract_pagos")["error"] == "UnreadableSourceError"
