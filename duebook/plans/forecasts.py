"""Jobs that train the models, save them with their evaluation metrics, and run batch scoring.

``cutoff`` is the last payment date visible to a predictive model. It defaults to six months
before the run date, so that predictions can be backtested against actual outcomes.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from duebook.concurrency import run_concurrently
from duebook.models import cashflow, prices, risk, segments, timing
from duebook.models.standing import standing_at
from duebook.models.training import Examples, default_cutoff
from duebook.plans.inputs import JobInputs
from duebook.sinks.folder import OutputFolder
from duebook.storage import materialize_as_parquet

RISK = "riesgo"
TIMING = "dias_al_pago"
CASHFLOW = "flujo_de_caja"
SEGMENTS = "segmentos"
MODELS: dict[str, ModuleType] = {
    RISK: risk,
    TIMING: timing,
    CASHFLOW: cashflow,
    SEGMENTS: segments,
}

SCORES = "puntajes.parquet"
CASH_FORECAST = "flujo_previsto.parquet"

# Payment and settlement columns required by the models and the contract book.
_PAYMENT_COLUMNS = ("fila_id", "codigo_proforma", "nivel", "fecha_pago", "monto_pagado")
_SETTLEMENT_COLUMNS = ("codigo_proforma", "fecha_vcto", "fecha_cubierta", "dias_mora")

_MONTH_NAMES = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()


@dataclass(frozen=True)
class ModelStore:
    """Stores the trained ``MODELS`` and their evaluation metrics in an output folder."""

    out: OutputFolder

    def train(self, name: str, examples: Examples) -> DataFrame:
        """Fit and save a model, write its evaluation metrics, and return its predictions."""
        module = MODELS[name]
        model = module.fit(examples.training)
        predictions = module.predict(model, examples.current)
        run_concurrently(
            self.out.spark,
            lambda: model.write()
            .overwrite()
            .save(self.out.path(f"modelos/{name}/modelo")),
            lambda: self.out.write(
                f"modelos/{name}/calidad.json", module.quality(predictions)
            ),
        )
        return predictions

    def score(self, name: str, current: DataFrame) -> DataFrame:
        """Predict with a saved model, without training."""
        model = PipelineModel.load(self.out.path(f"modelos/{name}/modelo"))
        return MODELS[name].predict(model, current)


def _build_examples(
    name: str, inputs: JobInputs, cutoff: date | None, standing: DataFrame | None = None
) -> Examples:
    cutoff = cutoff or default_cutoff(inputs.run_date)
    if name == RISK:
        return risk.examples(inputs.settlement, cutoff, standing)
    if name == TIMING:
        return timing.examples(inputs.settlement, inputs.collections, cutoff, standing)
    if name == SEGMENTS:
        return segments.examples(inputs.settlement, inputs.run_date)
    schedule_tables = (inputs["cuotas"], inputs["unidades"])
    return cashflow.build_examples(
        inputs.contracts, *schedule_tables, inputs.payments, cutoff
    )


def _train_model(
    name: str, inputs: JobInputs, out: OutputFolder, cutoff: date | None = None
) -> DataFrame:
    return ModelStore(out).train(name, _build_examples(name, inputs, cutoff))


def payment_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the risk that each contract in good standing becomes more than 30 days past due.

    The result also includes the actual outcome.
    """
    return _train_model(
        RISK, JobInputs(spark, data_dir, run_date), OutputFolder(spark, out_dir), cutoff
    )


def days_to_payment_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Return the predicted and actual days until each active contract's next payment."""
    return _train_model(
        TIMING,
        JobInputs(spark, data_dir, run_date),
        OutputFolder(spark, out_dir),
        cutoff,
    )


def cashflow_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Return each project's forecast and actual cash flow for the months after the cutoff.

    Collections for the cutoff month are in a column named after it, such as ``cobro_junio``.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    cutoff = cutoff or default_cutoff(inputs.run_date)
    forecast = _train_model(CASHFLOW, inputs, OutputFolder(spark, out_dir), cutoff)
    return forecast.withColumnRenamed(
        "cobro_al_corte", f"cobro_{_MONTH_NAMES[cutoff.month - 1]}"
    )


def payer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Return each contract's arrears, punctuality, coverage and payment behavior segment."""
    return _train_model(
        SEGMENTS, JobInputs(spark, data_dir, run_date), OutputFolder(spark, out_dir)
    )


def behavior_models_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
    cutoff: date | None = None,
    train: bool = True,
) -> DataFrame:
    """Train and save all four models, then reload them to write scores and the cash forecast.

    Returns one row per contract, with a flag per model indicating whether it was scored. With
    ``train=False``, the models already in ``out_dir`` are used.
    """
    inputs = JobInputs(spark, data_dir, run_date)
    out = OutputFolder(spark, out_dir)
    cutoff = cutoff or default_cutoff(inputs.run_date)
    # Materialize the inputs shared by several models to avoid recomputing them.
    inputs.sales, inputs.payments = run_concurrently(
        spark,
        lambda: materialize_as_parquet(inputs.sales),
        lambda: materialize_as_parquet(inputs.payments.select(*_PAYMENT_COLUMNS)),
    )
    inputs.settlement = materialize_as_parquet(
        inputs.settlement.select(*_SETTLEMENT_COLUMNS)
    )
    standing = materialize_as_parquet(standing_at(inputs.settlement, cutoff))
    model_store = ModelStore(out)

    def run_model(name: str) -> DataFrame:
        examples = _build_examples(name, inputs, cutoff, standing)
        if train:
            model_store.train(name, examples)
        return model_store.score(name, examples.current)

    predictions = dict(
        zip(MODELS, run_concurrently(spark, *(partial(run_model, n) for n in MODELS)))
    )
    out.write(CASH_FORECAST, predictions.pop(CASHFLOW))
    scores = inputs.book
    for model_scores in predictions.values():
        scores = scores.join(model_scores, "codigo_proforma", "left")
    return out.publish(
        SCORES,
        scores.selectExpr(
            "codigo_proforma",
            "proyecto",
            "deuda",
            "riesgo IS NOT NULL AS con_riesgo",
            "dias_previstos IS NOT NULL AS con_dias",
            "segmento IS NOT NULL AS con_segmento",
            "riesgo",
            "dias_previstos",
            "segmento",
        ),
    )


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a list price for every unit, flagging units whose actual price is missing."""
    return prices.estimate_prices(JobInputs(spark, data_dir)["unidades"])
