"""All names, identity numbers and salts here are made up for the tests."""

import csv
import json
from pathlib import Path

import pytest

from duebook import settings
from duebook.operators import privacy
from duebook.operators.columns import MissingColumnsError
from duebook.plans import sharing
from duebook.schemas import INSTALLMENT_EXPORT_SCHEMA
from duebook.sinks.folder import IncompleteOutputError
from tests.support import (
    NEXT_SALT,
    SALT,
    assert_same_rows,
    data_folder,
    failing_write,
    get_query_plan,
    make_raw_df,
    collect_rows,
    make_sale,
    read_stored_bytes,
)

EXPORT = [
    dict(zip(INSTALLMENT_EXPORT_SCHEMA, row))
    for row in [
        (
            "C-001",
            "pendiente",
            "duplex",
            "100.005",
            "2026-01-31",
            "Zoila",
            "Vega",
            "00123456",
        ),
        (
            "C-001",
            "por_cobrar",
            "Flat",
            "50",
            "01/02/2026",
            "ZOILA",
            None,
            " 00123456 ",
        ),
        ("C-001", "pendiente", "Depósito", "n/a", "soon", "Niño", "Ejemplo", " "),
        ("C-001", "pagado", "departamento", "900", "2025-01-01", "Zoila", "Vega", "99"),
    ]
]
BY_DOCUMENT = "b6db300dc2555e55008f0324"
BY_NAME = "3baa40feb5db0b4527fbb207"
NOBODY = "081bfa77b7bf0f127a45fda5"
CONTRACT = "60204946cdbd131bc2ed62fb"
SECRETS = (SALT, "Zoila", "Ejemplo", "00123456", "C-001")


def write_export(path, columns=tuple(INSTALLMENT_EXPORT_SCHEMA)):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(EXPORT)
    return str(path)


def find_leaked_secrets(folder):
    content = read_stored_bytes(folder)
    return [secret for secret in SECRETS if secret.encode() in content]


def test_export_publishes_receivables_and_kpis_without_pii(spark, tmp_path, out):
    published_df = sharing.export_receivables(
        spark, write_export(tmp_path / "in.csv"), out.location
    )
    assert collect_rows(published_df) == [
        (BY_NAME, CONTRACT, "DEP", 0, None),
        (BY_DOCUMENT, CONTRACT, "DEPTO", 150.01, "2026-02-01"),
    ]
    assert collect_rows(sharing.read_kpis(out)) == [(2, 2, 150.01, "2026-02-01")]
    assert out.has(sharing.RECEIVABLES_CSV)
    assert "in.csv" in out.audit.all_runs().first().metrics
    assert find_leaked_secrets(out.location) == []


def test_name_and_document_columns_are_optional_but_amount_is_required(spark, tmp_path):
    columns = ("fecha_vcto", "tipo", "estado", "codigo_proforma", "monto_programado")
    published_df = sharing.export_receivables(
        spark, write_export(tmp_path / "a.csv", columns)
    )
    assert set(collect_rows(published_df, "cliente_anon")) == {(NOBODY,)}
    with pytest.raises(MissingColumnsError, match="monto_programado"):
        sharing.export_receivables(
            spark, write_export(tmp_path / "b.csv", columns[:-1])
        )


@pytest.mark.parametrize(
    "job",
    [
        sharing.export_receivables,
        sharing.anonymized_debt_report,
        sharing.pseudonym_rotation,
    ],
)
def test_missing_salt_fails_before_any_io(spark, out, monkeypatch, job):
    with pytest.raises(ValueError, match="salt"):
        job(spark, "no such input", out.location, salt="")
    monkeypatch.delenv(settings.SALT_ENV_VAR)
    with pytest.raises(ValueError, match="salt"):
        job(spark, "no such input", out.location)
    assert not Path(out.location).exists()


def test_salt_does_not_leak_into_query_plans(spark):
    anonymized_df = privacy.anonymize_receivables(
        make_raw_df(spark, "cuotas_export", EXPORT), SALT
    )
    anonymized_df.collect()
    assert SALT not in get_query_plan(anonymized_df, "extended") + get_query_plan(
        anonymized_df
    )


def test_debt_report_uses_same_pseudonyms_as_receivables(spark, tmp_path, out):
    processes = make_sale("C-001", 5, documento_cliente="00123456\t")
    folder = data_folder(tmp_path / "data", procesos=processes)
    report_df = sharing.anonymized_debt_report(spark, folder, out.location)
    assert collect_rows(report_df, "cliente_anon", "unidad_anon") == [
        (BY_DOCUMENT, CONTRACT)
    ]
    assert find_leaked_secrets(out.location) == []


def test_rotation_matches_fresh_run_and_is_idempotent(spark, tmp_path, out):
    folder = data_folder(tmp_path / "data", cuotas_export=EXPORT)
    private_dir = str(tmp_path / "private")
    sharing.export_receivables(spark, write_export(tmp_path / "in.csv"), out.location)
    expected_df = privacy.anonymize_receivables(
        make_raw_df(spark, "cuotas_export", EXPORT), NEXT_SALT
    )
    for _ in range(2):
        sharing.pseudonym_rotation(spark, folder, out.location, mapping_dir=private_dir)
        assert_same_rows(
            spark.read.parquet(out.path(sharing.RECEIVABLES_TABLE)), expected_df
        )
    assert BY_DOCUMENT.encode() not in read_stored_bytes(out.location)
    assert find_leaked_secrets(private_dir) == []


def test_unsafe_rotation_is_rejected_and_leaves_output_unchanged(spark, tmp_path, out):
    folder = data_folder(tmp_path / "data", cuotas_export=EXPORT)
    sharing.export_receivables(spark, write_export(tmp_path / "in.csv"), out.location)
    original_bytes = read_stored_bytes(out.location)
    for expected_error, kwargs in {
        "must differ": {"next_salt": SALT},
        "inside the shared folder": {"mapping_dir": out.path("keys")},
        "not of this export": {"salt": "another-salt"},
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            sharing.pseudonym_rotation(spark, folder, out.location, **kwargs)
    assert read_stored_bytes(out.location) == original_bytes


@pytest.mark.parametrize("stopped_write", [2, 3], ids=["new version", "switch"])
def test_interrupted_rotation_preserves_published_amounts(
    spark, tmp_path, out, stopped_write
):
    sharing.export_receivables(spark, write_export(tmp_path / "in.csv"), out.location)
    updated_export = [row | {"monto_programado": "20"} for row in EXPORT]
    folder = data_folder(tmp_path / "data", cuotas_export=updated_export)
    with failing_write(stopped_write), pytest.raises(Exception, match="stopped"):
        sharing.pseudonym_rotation(spark, folder, out.location)
    assert collect_rows(
        sharing.read_published_receivables(out), "total_por_cobrar"
    ) == [(0,), (150.01,)]
    sharing.pseudonym_rotation(spark, folder, out.location)
    expected_df = privacy.anonymize_receivables(
        make_raw_df(spark, "cuotas_export", EXPORT), NEXT_SALT
    )
    assert_same_rows(
        spark.read.parquet(out.path(sharing.RECEIVABLES_TABLE)), expected_df
    )


def test_rotation_rejects_incomplete_output(spark, tmp_path, out):
    with failing_write(1), pytest.raises(Exception, match="stopped"):
        sharing.export_receivables(
            spark, write_export(tmp_path / "in.csv"), out.location
        )
    folder = data_folder(tmp_path / "data", cuotas_export=EXPORT)
    with pytest.raises(IncompleteOutputError):
        sharing.pseudonym_rotation(spark, folder, out.location)


def test_record_with_extra_fields_is_rejected_and_counted(spark, tmp_path, out):
    export_path = Path(write_export(tmp_path / "in.csv"))
    export_path.write_bytes(
        export_path.read_bytes() + b"C-001,pendiente,x,1,250.00,2026-01-31,Zoila,V,9\n"
    )
    published_df = sharing.export_receivables(spark, str(export_path), out.location)
    assert collect_rows(published_df, "total_por_cobrar") == [(0,), (150.01,)]
    assert json.loads(out.audit.all_runs().first().metrics)["rejected_records"] == 1
    assert find_leaked_secrets(out.location) == []
