"""Predict the risk that a contract in good standing goes over 30 days past due within 90 days."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from duebook.models.standing import ARREARS_DAYS, HORIZON_DAYS, standing_at
from duebook.models.training import Examples, fit_pipeline, with_features

_FEATURES = {
    "x_antiguedad": "log1p(n_vencidas)",
    "x_atraso": f"greatest(-plazo_impaga, 0) / {ARREARS_DAYS}",
    "x_debe": "n_impagas > 0",
    "x_abiertas": "log1p(least(n_proximas_abiertas, 12))",
    "x_adelantado": "1 - n_proximas_abiertas / n_proximas",
    "x_mora_media": "log1p(mora_media)",
    "x_mora_reciente": "log1p(coalesce(mora_reciente, mora_media))",
    "x_mora_maxima": "log1p(coalesce(mora_maxima, mora_media))",
    "x_en_mora": "parte_en_mora",
    "x_demora": f"tanh(demora_reciente / {ARREARS_DAYS})",
}


def examples(
    settlement: DataFrame, cutoff: date, standing: DataFrame | None = None
) -> Examples:
    """Build examples from contracts at most 30 days past due, with past and upcoming installments.

    Pass ``standing`` to reuse a precomputed ``standing_at`` result.
    """
    if standing is None:
        standing = standing_at(settlement, cutoff)
    in_good_standing = standing.filter(
        f"n_vencidas > 0 AND coalesce(plazo_impaga, 0) >= -{ARREARS_DAYS}"
    )
    outcome_days = HORIZON_DAYS + ARREARS_DAYS + 1
    return Examples.split(
        with_features(in_good_standing, _FEATURES), cutoff, outcome_days
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression by iteratively reweighted least squares, which needs few passes."""
    estimator = GeneralizedLinearRegression(
        family="binomial",
        labelCol="cae_en_mora",
        predictionCol="riesgo",
        regParam=1e-3,
        tol=1e-3,
    )
    return fit_pipeline(estimator, training, list(_FEATURES), fallback=0.5)


def predict(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Return each contract's predicted probability (``riesgo``) and actual outcome."""
    return model.transform(current).select("codigo_proforma", "cae_en_mora", "riesgo")


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted risk and actual delinquency rate."""
    labeled = predictions.selectExpr("riesgo", "double(cae_en_mora) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="riesgo").evaluate(labeled)
    return labeled.selectExpr(
        "count(*) AS n_contratos",
        f"if(min(label) < max(label), double('{auc}'), NULL) AS area_roc",
        "avg(riesgo) AS riesgo_medio",
        "avg(label) AS parte_en_mora",
    )
