"""Streaming job tests with restarts after each delivery and between a batch's write and commit."""

import re
import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.plans.live import UNREAD_FILES, follow_inbox
from duebook.schemas import MONEY_TYPE
from duebook.sinks import loads as load_tables
from duebook.streaming import payments as payment_streams
from duebook.streaming.debt import ContractDebt, PaidOffAlerts
from duebook.streaming.feeds import read_inbox_stream
from duebook.streaming.files import SharedReceivables, WorkbookLedger
from duebook.streaming.item_ledger import ItemLedger
from duebook.streaming.payments import (
    DailyCash,
    PaymentSessions,
    ReceiptMatches,
    DeduplicatedPayments,
)
from tests.support import (
    SALT,
    data_folder,
    make_df,
    make_payment,
    get_query_plan,
    make_raw_df,
    make_raw_table,
    collect_rows,
    make_sale,
    read_stored_bytes,
)
from tests.workbook_builder import HEADER, build_workbook


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a table's inbox and reads the inbox as a stream."""

    def write_and_stream(*rows, table="pagos"):
        inbox = tmp_path / table
        inbox.mkdir(exist_ok=True)
        pq.write_table(
            make_raw_table(table, rows), inbox / f"{uuid.uuid4().hex}.parquet"
        )
        return read_inbox_stream(spark, str(tmp_path), table, files_per_batch=1)

    return write_and_stream


@pytest.fixture
def contracts(spark):
    return make_df(
        spark,
        {"codigo_proforma": "string", "precio": MONEY_TYPE},
        [("A", 100), ("B", 9000)],
    )


def catch_up(job, *feeds):
    job.start(*feeds).awaitTermination()


def catch_up_with_a_replay(job, *feeds):
    original_apply = job.apply

    def apply_then_fail(batch_df, load_id):
        original_apply(batch_df, load_id)
        raise RuntimeError("stopped")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up(job, *feeds)
    job.apply = original_apply
    catch_up(job, *feeds)


def count_state_rows(job, *feeds):
    query = job.start(*feeds)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_contract_debt_updates_incrementally(out, deliver, contracts):
    job = ContractDebt(out, contracts)
    item_payment = make_payment("B", 5, tipo_item="deposito", codigo_item="S1")
    catch_up_with_a_replay(
        job, deliver(make_payment("A", 100), make_payment("X", 1), item_payment)
    )
    assert collect_rows(job.read(), "deuda", "prioridad") == [
        (0, "sin_deuda"),
        (9000, "media"),
    ]
    catch_up(
        ContractDebt(out, contracts), deliver(make_payment("A", -30, "2021-01-01"))
    )
    assert collect_rows(job.read()) == [
        ("A", 100, 70, 2, "2025-05-20", 30, "baja"),
        ("B", 9000, 0, 0, None, 9000, "media"),
    ]


def test_alerts_alternate_within_and_across_batches(out, deliver, contracts):
    def make_entry(row_id, amount, load_day):
        return make_payment(
            "A", amount, fila_id=row_id, cargado_en=f"2025-06-0{load_day}"
        )

    job = PaidOffAlerts(out, contracts)
    catch_up_with_a_replay(
        job, deliver(make_entry(9, 60, 1), make_entry(2, -1, 2), make_entry(1, 40, 2))
    )
    catch_up(
        job,
        deliver(make_entry(3, 0.99, 3), make_entry(4, 0.01, 3), make_entry(5, 50, 3)),
    )
    assert collect_rows(job.read(), "fila_id", "evento", "acumulado") == [
        (1, "saldado", 100),
        (2, "reabierto", 99),
        (4, "saldado", 100),
    ]


def test_deduplicates_payments_within_and_across_batches(out, deliver):
    original = make_payment("A", 5, "2025-05-20", referencia="r1")
    undated = make_payment("A", 5, None, referencia="r1")
    no_reference = make_payment("A", 5, referencia="S/N")
    job = DeduplicatedPayments(out)
    catch_up_with_a_replay(job, deliver(original, original, undated, no_reference))
    reformatted = make_payment(
        "A", 5, "20/05/2025", referencia=" R1", cargado_en="2027-01-01"
    )
    catch_up(
        job,
        deliver(reformatted, undated, no_reference, original | {"monto_pagado": -5}),
    )
    assert collect_rows(job.read()) == [
        ("A", "R1", -5, "2025-05-20"),
        ("A", "R1", 5, "2025-05-20"),
        ("A", "R1", 5, None),
        ("A", None, 5, "2025-05-20"),
        ("A", None, 5, "2025-05-20"),
    ]


def test_deduplicates_against_ledger_without_streaming_state(out, deliver):
    payments = [
        make_payment("A", 5, day, referencia="R1")
        for day in ("2021-01-01", None, "2025-05-20")
    ]
    assert count_state_rows(DeduplicatedPayments(out), deliver(*payments[:2])) == 0
    assert count_state_rows(DeduplicatedPayments(out), deliver(payments[1])) == 0
    assert count_state_rows(DeduplicatedPayments(out), deliver(*payments)) == 0
    dates = collect_rows(DeduplicatedPayments(out).read(), "fecha_pago")
    assert dates == [("2021-01-01",), ("2025-05-20",), (None,)]


def make_alternating_dates(count):
    return [str(date(2022, 1, 1) + timedelta(days=2 * n)) for n in range(count)]


def test_date_window_filter_selects_only_rows_near_backfill_dates(spark):
    def make_dates_df(*dates):
        return make_df(spark, {"fecha_pago": "date"}, [(day,) for day in dates])

    batch_dates = ["1925-06-10", *make_alternating_dates(400), "9999-12-01", None]
    stored_df = make_dates_df(
        *batch_dates,
        "1925-06-13",
        "1925-06-14",
        "2021-12-28",
        "2021-12-29",
        "2030-01-01",
    )
    for window_days, nearby_dates in ((0, []), (3, ["1925-06-13", "2021-12-29"])):
        filtered_df = stored_df.filter(
            payment_streams._build_date_window_filter(
                make_dates_df(*batch_dates), window_days
            )
        )
        assert collect_rows(filtered_df) == collect_rows(
            make_dates_df(*batch_dates, *nearby_dates)
        )


def test_repeated_backfill_duplicates_only_rows_with_incomplete_keys(out, deliver):
    dates = ["1925-06-10", *make_alternating_dates(400), "9999-12-31", None]
    keyed_rows = [make_payment("", 5, day, referencia="R1", fila_id=1) for day in dates]
    incomplete_rows = [
        make_payment(None, 5, referencia="R1"),
        make_payment("A", None, None, referencia="R1"),
    ]
    job = DeduplicatedPayments(out)
    catch_up(job, deliver(*keyed_rows[::2], *keyed_rows[::4], *incomplete_rows))
    for _ in range(2):
        catch_up(job, deliver(*keyed_rows, *incomplete_rows))
    assert collect_rows(job.read()) == [
        *(("", "R1", 5, day) for day in dates),
        *[("A", "R1", None, None)] * 3,
        *[(None, "R1", 5, "2025-05-20")] * 3,
    ]


def test_payments_are_deduplicated_before_shuffle_and_written_in_date_order(spark, out):
    payments = [
        make_payment("A", 5, day, referencia="R1")
        for day in reversed(make_alternating_dates(50))
    ]
    job = DeduplicatedPayments(out)
    batch_df = job.transform(make_raw_df(spark, "pagos", payments))
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(job._unseen(batch_df), "simple")
    )
    job.apply(batch_df, "first")
    files = Path(job.ledger.path).glob("*/part-*")
    dates_by_file = [pq.read_table(file)["fecha_pago"].to_pylist() for file in files]
    assert sum(map(len, dates_by_file)) == 50
    assert all(dates == sorted(dates) for dates in dates_by_file)


def test_daily_cash_separates_late_and_invalid_rows(out, deliver):
    job = DailyCash(out)
    future_dated = make_payment("A", 1, "2052-05-20")
    invalid_rows = (make_payment("A", None), make_payment("A", 3, "?"))
    catch_up_with_a_replay(
        job, deliver(future_dated, make_payment("A", 2), *invalid_rows)
    )
    before_cutoff = make_payment("A", 4, cargado_en="2025-06-19T23:59")
    catch_up(job, deliver(before_cutoff, make_payment("A", 8, cargado_en="2025-06-20")))
    assert collect_rows(job.read()) == [
        ("2025-05-20", None, None, 2, 6, 1, 8),
        ("2052-05-20", None, None, 1, 1, 0, 0),
    ]
    assert collect_rows(job.late.read(), "monto_pagado") == [(8,)]
    assert collect_rows(job.quarantine.read(), "defecto") == [
        ("sin_fecha",),
        ("sin_monto",),
    ]


def test_receipts_match_payments_regardless_of_arrival_order(out, deliver):
    def deliver_receipts(code, *days):
        rows = (
            {"unidad": code, "monto": 5, "fecha_pago": f"2025-05-{day}"} for day in days
        )
        return deliver(*rows, table="pagos_cliente")

    job = ReceiptMatches(out)
    early_receipts = deliver_receipts("B", *range(16, 25))
    catch_up_with_a_replay(
        job, deliver(make_payment("A", 5), make_payment(None, 5)), early_receipts
    )
    catch_up(
        job,
        deliver(make_payment("B", 5), make_payment("B", 6)),
        deliver_receipts("A", 21, 21),
    )
    expected = [("A", 1), ("A", 1), *(("B", days) for days in range(-3, 4))]
    assert collect_rows(job.read(), "codigo_proforma", "dias") == expected


def test_join_buffers_rows_in_a_table_that_survives_compaction(
    out, deliver, monkeypatch
):
    def deliver_pair(payment_code, receipt_code):
        receipt = {"unidad": receipt_code, "monto": 5, "fecha_pago": "2025-05-23"}
        return deliver(make_payment(payment_code, 5)), deliver(
            receipt, table="pagos_cliente"
        )

    monkeypatch.setattr(load_tables, "MAX_LIVE_LOADS", 1)
    job = ReceiptMatches(out)
    assert count_state_rows(job, *deliver_pair("A", "A")) == 0
    assert count_state_rows(job, *deliver_pair("B", "A")) == 0
    assert collect_rows(job.read(), "codigo_proforma", "dias") == [("A", 3)] * 2


def test_failure_between_input_write_and_match_write_loses_no_matches(out, deliver):
    def failing_append(df, load_id):
        raise RuntimeError("stopped")

    dates = [str(date(2024, 1, 1) + timedelta(7 * n)) for n in range(400)]
    receipts = ({"unidad": "A", "monto": 5, "fecha_pago": day} for day in dates)
    payments = (make_payment("A", 5, day) for day in dates)
    feeds = deliver(*payments), deliver(*receipts, table="pagos_cliente")
    failing_job = ReceiptMatches(out)
    job = ReceiptMatches(out)
    failing_job.matches.append = failing_append
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up(failing_job, *feeds)
    catch_up(job, *feeds)
    assert collect_rows(job.read(), "fecha_pago", "dias") == [(day, 0) for day in dates]


def test_late_payment_merges_two_sessions(out, deliver):
    def deliver_payments(*dates):
        return deliver(*(make_payment("A", 1, day) for day in dates))

    job = PaymentSessions(out)
    initial_feed = deliver_payments(
        "2025-01-01", "2025-02-15", "2025-04-02", "2025-11-15", "2026-01-01"
    )
    catch_up_with_a_replay(job, initial_feed)
    assert job.read().count() == 3
    catch_up(job, deliver_payments("2025-01-01", "2025-01-02", "2025-03-30"))
    assert collect_rows(job.read()) == [
        ("A", "2025-01-01", "2025-04-02", 6, 6, False),
        ("A", "2025-11-15", "2025-11-15", 1, 1, True),
    ]


def test_future_dated_payment_is_excluded_until_its_payment_date(out, deliver):
    feed = deliver(
        make_payment("A", 100, "2025-12-01"), make_payment("A", 10, "2025-12-30")
    )
    yesterday_job, today_job = (
        PaymentSessions(out, date(2025, 12, day)) for day in (29, 30)
    )
    catch_up(yesterday_job, feed)
    assert collect_rows(yesterday_job.read(), "fin", "monto") == [("2025-12-01", 100)]
    assert collect_rows(today_job.read(), "fin", "monto") == [("2025-12-30", 110)]
    catch_up(today_job, deliver(make_payment("A", 1, "2025-12-15")))
    assert collect_rows(today_job.read()) == [
        ("A", "2025-12-01", "2025-12-30", 3, 111, True)
    ]


def test_skewed_receipt_key_is_spread_across_partitions(spark, out, deliver):
    job = ReceiptMatches(out)
    receipt = {"unidad": "A", "monto": 5, "fecha_pago": "2025-05-21"}
    catch_up(
        job,
        deliver(*[make_payment("A", 5)] * 400),
        deliver(receipt, table="pagos_cliente"),
    )
    assert collect_rows(job.read(), "fila_id") == [(n,) for n in range(1, 401)]
    assert job.read().select("_metadata.file_name").distinct().count() >= 4


def test_every_workbook_is_ingested_or_reported_as_unread(spark, out, tmp_path):
    relative_paths = [
        "d1/lima/2025/pagos.xlsx",
        "d1/cusco/2025/pagos.xlsx",
        "pagos.xlsx",
        "d1/_draft.xlsx",
    ]
    for path in (
        tmp_path / "libros_pagos" / relative_path for relative_path in relative_paths
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(build_workbook([HEADER, ["A", 1]]))
    ledger_df = follow_inbox(spark, "workbook_ledger", str(tmp_path), out.location)
    names = [name for (name,) in collect_rows(ledger_df, "archivo")]
    assert names == ["cusco/2025/pagos.xlsx", "lima/2025/pagos.xlsx", "pagos.xlsx"]
    unread_df = spark.read.parquet(out.path(f"{WorkbookLedger.name}/{UNREAD_FILES}"))
    assert collect_rows(unread_df, "motivo") == [("nombre_oculto",)]


def test_resent_workbook_replaces_its_previous_rows(spark, out, tmp_path):
    def deliver_workbooks(delivery, **files):
        folder = tmp_path / "libros_pagos" / delivery / "north"
        folder.mkdir(parents=True)
        for name, content in files.items():
            (folder / f"{name}.xlsx").write_bytes(content)
        return read_inbox_stream(spark, str(tmp_path), "libros_pagos")

    job = WorkbookLedger(out)
    two_rows = build_workbook([HEADER, ["A", 1], ["B", 2]])
    catch_up(
        job,
        deliver_workbooks("monday", fixed=two_rows, emptied=two_rows, broken=two_rows),
    )
    one_row = build_workbook([HEADER, ["A", 9]])
    no_rows = build_workbook([HEADER])
    resent_feed = deliver_workbooks(
        "tuesday", fixed=one_row, emptied=no_rows, broken=b"not a workbook"
    )
    catch_up_with_a_replay(job, resent_feed)
    assert collect_rows(job.read(), "archivo", "monto_pagado") == [
        ("north/broken.xlsx", 1),
        ("north/broken.xlsx", 2),
        ("north/fixed.xlsx", 9),
    ]
    rejected = collect_rows(job.quarantine.read(), "archivo", "estado")
    assert rejected == [("north/broken.xlsx", "ilegible")]


def test_late_arriving_older_workbook_is_ignored(spark, out):
    job = WorkbookLedger(out)
    for workbook_id, (received_at, code) in enumerate(
        [("2025-02-01", "new"), ("2025-01-01", "old")]
    ):
        metadata = {"libro_id": workbook_id, "archivo": "a", "recibido_en": received_at}
        content = build_workbook([HEADER, [code, 1]])
        job.apply(
            make_raw_df(spark, "libros_pagos", [metadata | {"contenido": content}]),
            code,
        )
    assert collect_rows(job.read(), "codigo_proforma") == [("new",)]


def test_installment_files_are_aggregated_without_persisting_pii(spark, out, tmp_path):
    # The client name is synthetic test data.
    csv_template = (
        "codigo_proforma,estado,tipo,monto_programado,fecha_vcto,nombres_cliente\n"
        "C-001,pendiente,x,10,{},Zoila\nC-001,pendiente,x,10,,Zoila,extra\n"
    )
    inbox = tmp_path / "archivos_cuotas"
    inbox.mkdir()
    job = SharedReceivables(out)
    for run_job, due_date in (
        (catch_up_with_a_replay, "2026-02-01"),
        (catch_up, "2026-01-01"),
    ):
        (inbox / f"{due_date}.csv").write_text(csv_template.format(due_date))
        run_job(job, read_inbox_stream(spark, str(tmp_path), "archivos_cuotas"))
    assert collect_rows(job.read(), "total_por_cobrar", "fecha_vencimiento") == [
        (20, "2026-02-01")
    ]
    assert (
        collect_rows(job.rejected.read(), "registro", "motivo")
        == [(2, "campos_de_mas")] * 2
    )
    stored_bytes = read_stored_bytes(out.location)
    assert not any(
        secret.encode() in stored_bytes for secret in (SALT, "Zoila", "C-001")
    )


def test_follow_inbox_runs_stream_by_name(spark, out, deliver, tmp_path):
    deliver(make_payment("A", 40))
    inbox = str(tmp_path)
    sales_dir = data_folder(tmp_path / "data", procesos=make_sale("A", 100))
    debt_df = follow_inbox(
        spark, "contract_debt", inbox, out.location, sales_dir=sales_dir
    )
    assert collect_rows(debt_df, "codigo_proforma", "deuda") == [("A", 60)]
    with pytest.raises(ValueError, match="sales_dir"):
        follow_inbox(spark, "contract_debt", inbox, out.location)
    with pytest.raises(ValueError, match="daily_cash"):
        follow_inbox(spark, "no such stream", inbox, out.location)


def test_receivables_stream_requires_salt(out):
    with pytest.raises(ValueError, match="salt"):
        SharedReceivables(out, salt="")
    assert not Path(out.location).exists()


def test_item_ledger_loads_are_idempotent(spark, out):
    ledger = ItemLedger(out)
    loads = {
        "monday": ("S1", "2025-05-20"),
        "tuesday": (" S1", "2025-01-01"),
        "friday": ("S2", None),
    }
    for load_id in (*loads, "tuesday"):
        item_code, day = loads[load_id]
        rows = [
            make_payment("A", 5, day, tipo_item="Deposito", codigo_item=item_code),
            make_payment("A", 7),
        ]
        ledger.apply(make_raw_df(spark, "pagos", rows), load_id)
    assert ledger.totals.applied_loads() == list(loads)
    assert collect_rows(ledger.read()) == [
        ("A", "deposito", "S1", 10, 2, "2025-05-20"),
        ("A", "deposito", "S2", 5, 1, None),
    ]
