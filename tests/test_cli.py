from datetime import date

import pytest

from duebook import cli
from duebook.plans import daily
from tests.support import data_folder, make_payment, collect_rows, make_sale


def test_job_parameters_are_exposed_as_cli_options():
    command = "daily_collections_run --data-dir d --out-dir o --run-date 2025-01-02 --no-snapshot"
    assert vars(cli.build_parser().parse_args(command.split())) == {
        "job": daily.daily_collections_run,
        "data_dir": "d",
        "out_dir": "o",
        "run_date": date(2025, 1, 2),
        "snapshot": False,
        "where": None,
        "save": None,
    }


def test_rejects_salt_as_cli_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            "export_receivables --csv-path a.csv --salt x".split()
        )


def test_help_lists_jobs():
    assert "contract_debt_report" in cli.build_parser().format_help()


def test_trace_filters_and_saves_step_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    tables = {
        "procesos": [*make_sale("A", 10), *make_sale("B", 20)],
        "pagos": [make_payment("A", 4)],
    }
    data_dir = data_folder(tmp_path / "data", **tables)
    output_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        data_dir,
        "--where",
        "codigo_proforma = 'A'",
        "--save",
        output_path,
    ]
    cli.main(["trace", "outstanding_debt", *options])
    assert collect_rows(spark.read.parquet(output_path)) == [("A", 10, 4, 6)]


def test_business_rules_are_configurable_via_cli_options(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    sales = [*make_sale("A", 10), *make_sale("B", 20, fecha_fin="2022-06-01")]
    data_dir = data_folder(tmp_path / "data", procesos=sales)
    output_path = str(tmp_path / "result")
    rule_options = (
        "--since 2023-01-01 --priority-limits 1 2 --date-formats dd.MM.yyyy".split()
    )
    cli.main(
        [
            "daily_collections_run",
            "--data-dir",
            data_dir,
            "--save",
            output_path,
            *rule_options,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_path), "codigo_proforma", "prioridad"
    ) == [("A", "alta")]
