"""Tests for SQL file and JDBC warehouse sources, using an embedded in-memory Derby database."""

import json
import uuid
from datetime import date

import pytest

from duebook.plans import daily, reports
from duebook.sources import selections
from duebook.sources.warehouse import Warehouse
from tests.support import data_folder, collect_rows, make_sale
from tests.workbook_builder import HEADER, build_workbook

# Dummy credentials for tests.
USER, PASSWORD = "app", "not-a-real-password"

_STATEMENTS = [
    "CREATE TABLE unidades (id BIGINT, codigo_proforma VARCHAR(20), tipo VARCHAR(20))",
    "CREATE TABLE clientes (id BIGINT, nombres_cliente VARCHAR(20))",
    "INSERT INTO clientes VALUES (5, 'Ana'), (900, 'Ana ')",
    """CREATE TABLE procesos (id BIGINT, nombre VARCHAR(20), tipo_unidad_principal VARCHAR(20),
                              estado VARCHAR(20), fecha_fin DATE)""",
    """INSERT INTO procesos VALUES
        (1, 'SEPARACIÓN', 'departamento flat', NULL, NULL),
        (2, 'Venta', 'departamento duplex', 'Activo', '2024-01-01'),
        (3, 'Venta', 'departamento flat', 'Activo', '2023-12-31'),
        (4, 'Venta', 'departamento flat', 'Anulado', '2024-01-01'),
        (5, 'Venta', 'oficina', 'Activo', '2024-01-01'),
        (6, 'Entrega', 'departamento flat', 'Activo', '2024-01-01')""",
    "INSERT INTO unidades VALUES (1, ' Ñ-1 ', NULL), (2, '', 'depósito')",
    """CREATE TABLE cuotas (id BIGINT, unidad_id BIGINT, cliente_id BIGINT, estado VARCHAR(20),
                            monto_programado DECIMAL(18, 2), fecha_vcto DATE)""",
    """INSERT INTO cuotas VALUES
        (-7, 1, 5, 'pendiente', 0.01, '2025-03-30'), (3, 2, NULL, 'por_cobrar', NULL, NULL),
        (9000000000, 1, 900, 'pendiente', -5, '2029-01-01'), (4, 1, 5, 'pendiente ', 1, NULL),
        (5, 1, 5, 'pagado', 1, NULL), (6, 99, 5, 'pendiente', 1, NULL)""",
]


@pytest.fixture(scope="module")
def database_url(spark):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in _STATEMENTS:
        connection.createStatement().execute(statement)
    connection.close()
    return url


def test_partitioned_query_handles_empty_result(spark, database_url):
    assert (
        Warehouse(spark, database_url)
        .query("SELECT id FROM cuotas WHERE 1 = 0", "id")
        .isEmpty()
    )


def test_warehouse_table_conforms_to_declared_schema(spark, database_url):
    units_df = Warehouse(spark, database_url).table("unidades")
    assert collect_rows(units_df, "id", "tipo", "precio_venta") == [
        (1, None, None),
        (2, "depósito", None),
    ]


def test_sales_selections_push_down_filters_and_projections(spark, database_url):
    process_selection, client_selection, *_ = selections.get_sales_selections(
        date(2024, 1, 1)
    )
    warehouse = Warehouse(spark, database_url)
    assert collect_rows(warehouse.select(process_selection), "id") == [(1,), (2,)]
    assert warehouse.select(client_selection).columns == client_selection.columns


def test_daily_job_reads_sales_from_warehouse(
    spark, database_url, tmp_path, monkeypatch
):
    monkeypatch.setenv("WAREHOUSE_JDBC_URL", database_url)
    sql_path = tmp_path / "sales.sql"
    workbook_path = tmp_path / "pagos.xlsx"
    sql_path.write_text(
        "SELECT codigo_proforma, id * 100 AS precio_total_venta FROM unidades;"
    )
    workbook_path.write_bytes(build_workbook([HEADER, [" Ñ-1 ", 30]]))
    report_df = daily.warehouse_collections_run(
        spark, str(workbook_path), sales_sql=str(sql_path)
    )
    assert collect_rows(report_df, "codigo_proforma", "deuda_pendiente") == [
        ("", 200),
        (" Ñ-1 ", 70),
    ]


def test_connection_settings_are_read_from_environment(spark, monkeypatch):
    for name in ("WAREHOUSE_JDBC_URL", "REDSHIFT_HOST", "REDSHIFT_PORT"):
        monkeypatch.delenv(name, raising=False)
    monkeypatch.setenv("REDSHIFT_DB", "ventas")
    with pytest.raises(ValueError, match="REDSHIFT_HOST"):
        Warehouse.from_environment(spark)
    monkeypatch.setenv("REDSHIFT_HOST", "db.example")
    assert (
        Warehouse.from_environment(spark).url
        == "jdbc:redshift://db.example:5439/ventas"
    )
    monkeypatch.setenv("REDSHIFT_PORT", "high")
    with pytest.raises(ValueError, match="REDSHIFT_PORT"):
        Warehouse.from_environment(spark)


def test_location_redacts_credentials_from_jdbc_url(spark):
    url = f"jdbc:postgresql://{USER}:{PASSWORD}@db.example:5432/ventas?password={PASSWORD}"
    assert Warehouse(spark, url).location == "jdbc:postgresql://db.example:5432/ventas"


def test_sales_extract_accepts_custom_sql_file(spark, tmp_path, out):
    sql_path = tmp_path / "mine.sql"
    sql_path.write_text(
        """-- It's a comment; with a semicolon.
        WITH picked AS (SELECT * FROM procesos WHERE nombre = 'Separación') /* ; */
        SELECT codigo_proforma, '{a};--' AS marca FROM picked; -- done""",
        "utf-8-sig",
    )
    folder = data_folder(tmp_path / "data", procesos=make_sale("C1", 5))
    extract_df = reports.sql_file_sales_extract(
        spark, folder, out.location, sales_sql=sql_path
    )
    assert collect_rows(extract_df) == [("C1", "{a};--")]
    assert json.loads(out.audit.all_runs().first().metrics)["sql_path"] == str(sql_path)
    assert not spark.catalog.tableExists("procesos")
