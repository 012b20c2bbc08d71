from datetime import date

from duebook.operators.star_schema import DIMENSION_KEYS
from duebook.plans import gold
from duebook.plans.inputs import JobInputs
from tests.awkward import generate_edge_case_tables
from tests.support import data_folder, make_payment, collect_rows, make_sale


def test_incremental_refresh_preserves_fact_uniqueness_and_referential_integrity(
    spark, tmp_path, out
):
    tables = generate_edge_case_tables()
    all_payments = sorted(tables["pagos"], key=lambda row: row["cargado_en"])
    # The first day's cutoff falls between rows with the same load timestamp.
    for day, payments in ((29, all_payments[:310]), (30, all_payments)):
        folder = data_folder(tmp_path / str(day), **tables | {"pagos": payments})
        star_tables = gold.refresh_star_schema(
            JobInputs(spark, folder, date(2025, 12, day)), out
        )
    star_tables = {
        name: table.read().toArrow().to_pydict() for name, table in star_tables.items()
    }

    assert sorted(star_tables["fact_pagos"]["fila_id"]) == list(
        range(1, len(all_payments) + 1)
    )
    assert len(star_tables["fact_cuotas"]["cuota_id"]) == len(tables["cuotas"])
    assert set(star_tables["fact_deuda"]["fecha_key"]) == {20251229, 20251230}
    for dimension, key_column in (DIMENSION_KEYS | {"dim_fecha": "fecha_key"}).items():
        member_keys = star_tables[dimension][key_column]
        assert len(member_keys) == len(set(member_keys)) and None not in member_keys
        for fact in ("fact_deuda", "fact_pagos", "fact_cuotas"):
            assert set(star_tables[fact][key_column]) <= set(member_keys)


def test_fact_table_includes_late_arriving_future_dated_and_corrected_payments(
    spark, tmp_path, out
):
    first_batch = [
        make_payment("A", 100, cargado_en="2025-12-28"),
        make_payment("A", 1, cargado_en="2030-01-01"),
    ]
    second_batch = [
        make_payment("A", 50, cargado_en="2025-12-27"),
        make_payment("A", 7, cargado_en="2025-12-29"),
    ]
    corrected_payments = [
        first_batch[0] | {"monto_pagado": 10},
        first_batch[1],
        second_batch[0],
    ]
    for day, payments, expected_load_count in (
        (28, first_batch, 1),
        (29, first_batch + second_batch, 2),
        (30, corrected_payments, 1),
    ):
        folder = data_folder(
            tmp_path / str(day), procesos=make_sale("A", 1000), pagos=payments
        )
        star_tables = gold.refresh_star_schema(
            JobInputs(spark, folder, date(2025, 12, day)), out
        )
        expected_rows = list(enumerate((row["monto_pagado"] for row in payments), 1))
        assert (
            collect_rows(star_tables["fact_pagos"].read(), "fila_id", "monto_pagado")
            == expected_rows
        )
        assert len(star_tables["fact_pagos"].folders()) == expected_load_count


def test_overview_combines_all_three_fact_tables(spark, tmp_path):
    folder = data_folder(
        tmp_path,
        proyectos=[{"codigo": "P1", "nombre": "Torre"}],
        procesos=make_sale("A", 1000, codigo_proyecto="P1"),
        unidades=[{"codigo_proforma": "A"}],
        cuotas=[{"unidad_id": 1, "monto_programado": 250, "fecha_vcto": "2025-12-05"}],
        pagos=[make_payment("A", 400, "2025-12-01"), make_payment("unknown", 7, None)],
    )
    assert collect_rows(gold.gold_star_schema(spark, folder)) == [
        ("?", None, 0, 7, 0),
        ("Torre", "2025-12-01", 600, 400, 250),
    ]


def test_views_reflect_each_refresh_and_restatement_rekeys_existing_payments(
    spark, tmp_path, out
):
    projects = [{"codigo": "P1", "nombre": "Norte"}, {"codigo": "P2", "nombre": "Sur"}]

    def refresh(day, project, **options):
        reservation = {
            "nombre": "Separación",
            "codigo_proforma": "A",
            "codigo_proyecto": project,
        }
        processes = [reservation, *make_sale("B", day)]
        tables = {
            "proyectos": projects,
            "procesos": processes,
            "pagos": [make_payment("A", 5)],
        }
        folder = data_folder(tmp_path / str(day), **tables)
        publish_options = {"run_date": date(2025, 12, day), "database": "default"}
        gold.gold_star_schema(spark, folder, out.location, **publish_options, **options)
        gold.gold_debt_rollup(spark, folder, out.location, **publish_options)

    refresh(29, "P1")
    assert collect_rows(spark.table("fact_pagos"), "proyecto_key") == [("c:Norte",)]
    refresh(30, "P2", restate=True)
    assert collect_rows(spark.table("fact_pagos"), "proyecto_key") == [("c:Sur",)]
    assert collect_rows(spark.table("fact_deuda"), "fecha_key") == [
        (20251229,),
        (20251230,),
    ]
    assert collect_rows(
        spark.table(gold.DEBT_ROLLUP).filter("nivel = 0"), "deuda_total"
    ) == [(30,)]
