"""Tests that reconciliation prunes rows and columns before shuffling without dropping payments."""

import pytest

from duebook.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from duebook.plans import controls
from duebook.sinks.folder import OutputFolder
from duebook.storage import materialize
from tests.support import (
    configured,
    data_folder,
    make_payment,
    get_query_plan,
    collect_rows,
    make_sale,
)

PAYMENTS = [
    *[make_payment("A", 1)] * 6,
    make_payment("A", 2, tipo_item="departamento", codigo_item="U1"),
    *[make_payment(None, 3, fila_id=1)] * 6,
    make_payment("", None),
    # Spark's hash functions skip nulls, so these three keys collide.
    make_payment("A", 4, moneda="1"),
    make_payment("A", 5, tipo_item="1"),
    make_payment("A", 6, codigo_item="1"),
    make_payment("A", 7, tipo_item="deposito", codigo_item="U1"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    processes = [*make_sale("A", 100, codigo_unidad="U1") * 2, *make_sale(None, 100)]
    return data_folder(
        tmp_path_factory.mktemp("reconciliation"), procesos=processes, pagos=PAYMENTS
    )


@pytest.mark.parametrize("hot_rows", [DEFAULT_HOT_KEY_ROWS, 4])
def test_payments_are_bloom_filtered_before_shuffle(
    spark, folder, out, monkeypatch, hot_rows
):
    plans, original_write = [], OutputFolder.write

    def spy_write(self, name, df):
        plans.append(get_query_plan(df))
        original_write(self, name, df)

    monkeypatch.setattr(OutputFolder, "write", spy_write)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        HOT_KEY_ROWS_SETTING: hot_rows,
    }
    with configured(spark, spark_conf):
        totals_df = controls.payment_reconciliation(spark, folder, out.location)

    [bloom_predicate] = [
        line for line in plans[0].splitlines() if "might_contain" in line
    ]
    assert (
        "xxhash64(xxhash64(codigo_proforma" in bloom_predicate
        and "Broadcast" not in plans[0]
    )
    assert not [name for name in spark.conf.getAll if "bloomFilter" in name]
    assert collect_rows(
        spark.read.parquet(out.path(controls.SUSPENSE_PAYMENTS)),
        "monto_pagado",
        "destino",
    ) == [
        *[(3, "huerfano")] * 6,
        (5, "incompleto"),
        (6, "incompleto"),
        (7, "item_desconocido"),
        (None, "huerfano"),
    ]
    assert collect_rows(totals_df) == [
        ("contrato", "1", 1, 1, 4),
        ("contrato", None, 6, 1, 6),
        ("huerfano", None, 7, 1, 18),
        ("incompleto", None, 2, 1, 11),
        ("item", None, 1, 1, 2),
        ("item_desconocido", None, 1, 1, 7),
    ]


def test_name_and_price_columns_are_pruned_from_sales_joins(
    spark, folder, out, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(controls, "materialize", spy_materialize)
    controls.payment_reconciliation(spark, folder, out.location)
    assert "apellidos" not in plans[0] and "precio_venta" not in plans[0]
