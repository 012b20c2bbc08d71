"""Evaluate the models on held-out outcomes. The scored population and labels are checked against SQL."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from operator import itemgetter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from duebook.functions.dates import month_end
from duebook.models import cashflow, prices, risk, segments, timing, training
from duebook.models.standing import standing_at
from duebook.plans import forecasts
from duebook.plans.definitions import load_sql_definitions
from duebook.plans.inputs import JobInputs
from tests.awkward import awkward_folder
from tests.support import (
    assert_same_rows,
    configured,
    data_folder,
    make_df,
    make_raw_df,
    collect_rows,
    run_sql,
)

CUTOFF = date(2025, 6, 30)


def validate_predictions(predictions_df, sql_name, sample_dir):
    """Assert that the non-predicted columns match their SQL definition and return a pandas DataFrame."""
    actual = predictions_df.toArrow()
    expected = run_sql(load_sql_definitions()[sql_name], sample_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def read_quality_metrics(out, model_name):
    return out.spark.read.json(
        out.path(f"modelos/{model_name}/calidad.json")
    ).toPandas()


def test_risk_model_ranks_delinquent_contracts_higher(spark, sample_dir, out):
    scored = forecasts.payment_risk_model(spark, sample_dir, out.location)
    scored = validate_predictions(scored, "arrears_outcomes", sample_dir)
    positives, negatives = (
        scored.riesgo[scored.cae_en_mora == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75 and scored.riesgo.between(0, 1).all()
    assert abs(scored.riesgo.mean() - scored.cae_en_mora.mean()) <= 0.15
    assert read_quality_metrics(out, forecasts.RISK).area_roc[0] == pytest.approx(
        auc, abs=0.01
    )


def test_days_to_payment_model_beats_median_baseline(spark, sample_dir, out):
    scored = forecasts.days_to_payment_model(spark, sample_dir, out.location)
    scored = validate_predictions(scored, "days_to_next_payment", sample_dir)
    mae = (scored.dias_previstos - scored.dias_reales).abs().mean()
    assert mae <= 0.9 * (scored.dias_reales - scored.dias_reales.median()).abs().mean()
    assert scored.dias_previstos.between(1, 90).all()
    assert read_quality_metrics(out, forecasts.TIMING).error_medio[0] == pytest.approx(
        mae
    )


def test_cashflow_forecast_beats_last_month_baseline(spark, sample_dir, out):
    forecast = forecasts.cashflow_forecast(spark, sample_dir, out.location)
    forecast = validate_predictions(forecast, "cash_after_cutoff", sample_dir)
    actual = forecast.cobro_real.astype(float)
    total_abs_error = (forecast.cobro_previsto - actual).abs().sum()
    assert (
        total_abs_error
        <= 0.7 * (forecast.cobro_junio.astype(float) - actual).abs().sum()
    )
    assert (forecast.cobro_previsto >= 0).all()
    assert read_quality_metrics(out, forecasts.CASHFLOW).error.sum() == pytest.approx(
        total_abs_error
    )


def test_segments_are_compact_and_ordered_by_mean_arrears(spark, sample_dir):
    payers = validate_predictions(
        forecasts.payer_segments(spark, sample_dir), "payer_traits", sample_dir
    )
    points = np.c_[np.log1p(payers.mora_media), payers.puntualidad, payers.cobertura]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = payers.segmento.to_numpy() - 1
    centers = np.array([points[labels == segment].mean(axis=0) for segment in range(4)])
    assert (
        ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centers[labels]) ** 2).sum() <= 0.3 * (points**2).sum()
    assert payers.groupby("segmento").mora_media.mean().is_monotonic_increasing


@pytest.mark.parametrize("groups", [1, 2, 4])
def test_segments_separate_closely_spaced_clusters(spark, groups):
    features_df = spark.range(40).selectExpr(
        "string(id) AS codigo_proforma",
        f"10 + id % {groups} / 100 AS mora_media",
        "log1p(mora_media) AS log_mora",
        f"0.509D - id % {groups} / 1000 AS puntualidad",
        "1D AS cobertura",
    )
    actual = collect_rows(
        segments.predict(segments.fit(features_df), features_df),
        "codigo_proforma",
        "segmento",
    )
    assert dict(actual) == {str(n): n % groups + 1 for n in range(40)}


def test_k_means_deduplicates_points_and_weights_them_by_count(spark):
    feature_exprs = (
        f"if(id < 900, 1e10 + 0.25D, 1e10 + 2.75D) AS {name}"
        for name in segments._SCALED_FEATURES
    )
    points_df = segments._weighted(
        spark.range(1000).selectExpr(*feature_exprs, "1D / 3 AS mora_media")
    )
    assert collect_rows(points_df, "contracts") == [(100,), (900,)]
    [[cluster]] = segments._run_k_means(points_df, [[[1e10] * 3]])
    assert cluster.center == [1e10 + 0.5] * 3
    assert cluster.totals["mora_media"] == 333.333333333
    assert cluster.totals["cost"] == 3 * (900 * 0.25**2 + 100 * 2.25**2)


def test_payments_after_cutoff_affect_only_holdout_labels(spark, sample_dir):
    def build_examples(inputs):
        schedule_dfs = (inputs["cuotas"].drop("estado"), inputs["unidades"])
        return {
            "cae_en_mora": risk.examples(inputs.settlement, CUTOFF),
            "dias_reales": timing.examples(
                inputs.settlement, inputs.collections, CUTOFF
            ),
            "cobro_real": cashflow.build_examples(
                inputs.contracts, *schedule_dfs, inputs.payments, CUTOFF
            ),
        }

    full_inputs = JobInputs(spark, sample_dir)
    truncated_inputs = JobInputs(spark, sample_dir)
    truncated_inputs.payments = truncated_inputs.payments.where(
        col("fecha_pago") <= CUTOFF
    )
    for (label_col, full), truncated in zip(
        build_examples(full_inputs).items(), build_examples(truncated_inputs).values()
    ):
        assert_same_rows(full.training, truncated.training)
        assert_same_rows(
            full.current.drop(label_col), truncated.current.drop(label_col)
        )
        assert collect_rows(full.current, label_col) != collect_rows(
            truncated.current, label_col
        )


@pytest.mark.parametrize("outcome_days", [90, 91, 92, 121, 155])
def test_training_label_windows_end_by_cutoff(spark, outcome_days):
    month_ends_df = spark.range(40).selectExpr(
        f"last_day(add_months('{CUTOFF}', -id)) AS corte"
    )
    training_df = training.Examples.split(month_ends_df, CUTOFF, outcome_days).training
    min_date, max_date = training_df.selectExpr("min(corte)", "max(corte)").first()
    assert outcome_days <= (CUTOFF - max_date).days < outcome_days + 31
    assert min_date == date(2022, 3, 31)


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2025, 6, 12)])
def test_running_totals_match_point_in_time_recomputation(spark, cutoff):
    rng, rows = random.Random(1), []
    for _ in range(90):
        due = date(2021, 1, 1) + timedelta(rng.randrange(1900))
        paid_date = rng.choice(
            [None, *(due + timedelta(n) for n in (-400, 0, 1, 30, 31, 200))]
        )
        rows.append((rng.choice("ABC"), due, paid_date, 0))
    schema = {
        "codigo_proforma": "string",
        "fecha_vcto": "date",
        "fecha_cubierta": "date",
    }
    actual = standing_at(
        make_df(spark, schema | {"dias_mora": "bigint"}, rows), cutoff
    ).collect()

    expected = {}
    for code, as_of in product(
        "ABC", [cutoff, *(month_end(cutoff, -n) for n in range(1, 70))]
    ):
        installments = [
            (due, paid if paid and paid <= as_of else None)
            for c, due, paid, _ in rows
            if c == code
        ]
        days_late = [
            max(((paid or as_of) - due).days, 0)
            for due, paid in installments
            if due <= as_of
        ]
        if upcoming_count := sum(
            0 < (due - as_of).days <= 90 for due, _ in installments
        ):
            days_to_first_unpaid = min(
                ((due - as_of).days for due, paid in installments if not paid),
                default=None,
            )
            means = (
                (np.mean(days_late), np.mean(np.greater(days_late, 30)))
                if days_late
                else (None, None)
            )
            expected[code, as_of] = pytest.approx(
                (upcoming_count, len(days_late), days_to_first_unpaid, *means)
            )
    get_features = itemgetter(
        "n_proximas", "n_vencidas", "plazo_impaga", "mora_media", "parte_en_mora"
    )
    assert {
        (row.codigo_proforma, row.corte): get_features(row) for row in actual
    } == expected


@pytest.mark.parametrize(
    "job", [forecasts.days_to_payment_model, forecasts.payer_segments]
)
def test_predictions_do_not_depend_on_partitioning(spark, sample_dir, job):
    def run_job(num_partitions):
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
        with configured(
            spark, {"spark.sql.shuffle.partitions": num_partitions, **no_coalesce_conf}
        ):
            return job(spark, sample_dir).toArrow()

    assert_same_rows(run_job(2), run_job(16))


def test_price_model_fits_per_project_levels_at_high_cardinality(spark):
    units = [
        {
            "codigo_proyecto": f"P{n // 16}",
            "precio_venta": 100_000 + 50_000 * (n // 16 % 2),
        }
        for n in range(1500 * 16)
    ]
    estimates_df = prices.estimate_prices(make_raw_df(spark, "unidades", units))
    assert estimates_df.where(
        "abs(precio_estimado / precio_venta - 1) > 0.08"
    ).isEmpty()


def test_saved_models_reproduce_training_time_scores(
    spark, sample_dir, out, monkeypatch
):
    training_time_scores = {}
    original_train = forecasts.ModelStore.train

    def recording_train(store, name, examples):
        training_time_scores[name] = original_train(store, name, examples)

    monkeypatch.setattr(forecasts.ModelStore, "train", recording_train)
    scores_df = forecasts.behavior_models_run(spark, sample_dir, out.location)
    assert scores_df.count() == JobInputs(spark, sample_dir).contracts.count()
    for name, flag_col, score_col in [
        (forecasts.RISK, "con_riesgo", "riesgo"),
        (forecasts.TIMING, "con_dias", "dias_previstos"),
        (forecasts.SEGMENTS, "con_segmento", "segmento"),
    ]:
        expected_df = training_time_scores[name].join(
            scores_df, "codigo_proforma", "left_semi"
        )
        columns = ("codigo_proforma", score_col)
        assert_same_rows(
            scores_df.where(flag_col).select(*columns), expected_df.select(*columns)
        )

    first_run_scores = scores_df.toArrow()
    monkeypatch.delattr(forecasts.ModelStore, "train")
    rescored_df = forecasts.behavior_models_run(
        spark, sample_dir, out.location, train=False
    )
    assert_same_rows(rescored_df, first_run_scores)


def test_contract_standing_is_computed_once_per_run(spark, tmp_path, monkeypatch):
    standing_spy = Mock(wraps=standing_at)
    for module in (forecasts, risk, timing):
        monkeypatch.setattr(module, "standing_at", standing_spy, raising=False)
    forecasts.behavior_models_run(spark, data_folder(tmp_path))
    assert standing_spy.call_count == 1


@pytest.mark.parametrize(
    "make_folder", [awkward_folder, data_folder], ids=["awkward", "empty"]
)
def test_models_handle_small_or_empty_training_data(spark, tmp_path, make_folder):
    data_dir = make_folder(tmp_path)
    scores_df = forecasts.behavior_models_run(spark, data_dir)
    in_range = (
        "riesgo BETWEEN 0 AND 1 AND dias_previstos BETWEEN 1 AND 90 AND segmento <= 4"
    )
    assert scores_df.where(f"NOT ({in_range})").isEmpty()
    estimates = collect_rows(
        forecasts.missing_price_model(spark, data_dir), "precio_estimado"
    )
    assert all(0 < estimate < float("inf") for (estimate,) in estimates)


def test_price_estimates_are_close_to_known_prices(spark, sample_dir):
    units = forecasts.missing_price_model(spark, sample_dir).toArrow().to_pandas()
    assert len(units) == JobInputs(spark, sample_dir)["unidades"].count()
    actual = units.precio_venta.astype(float)
    assert (units.sin_precio == ~(actual > 0)).all() and (
        units.precio_estimado > 0
    ).all()
    assert ((units.precio_estimado - actual).abs() / actual)[
        actual > 0
    ].median() <= 0.12


def test_price_estimates_have_no_target_leakage(spark):
    areas = [random.Random(n).uniform(30, 120) for n in range(60)]
    units = [{"area_techada": area, "precio_venta": int(5000 * area)} for area in areas]

    def estimate_first_unit(price):
        units_df = make_raw_df(
            spark, "unidades", [units[0] | {"precio_venta": price}, *units[1:]]
        )
        return (
            prices.estimate_prices(units_df)
            .where("unidad_id = 1")
            .first()
            .precio_estimado
        )

    assert estimate_first_unit(Decimal(10**9)) == pytest.approx(
        estimate_first_unit(None)
    )
