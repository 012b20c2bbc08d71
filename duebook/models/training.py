"""Feature engineering and training utilities shared by the models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    explode,
    last_day,
    least,
    lit,
    sequence,
    transform,
    when,
)

from duebook.functions.dates import month_end, calendar_months_between
from duebook.storage import materialize_as_parquet

SEED = 7
WEIGHT_COLUMN = "peso"

# Spark's tree models need at least as many rows as a feature has bins. The weight is a power of
# two so that weighted sums of integer labels stay exact in any order.
_FALLBACK_ROWS = 64
_FALLBACK_WEIGHT = 2.0**-16


@dataclass(frozen=True)
class Examples:
    """Training rows, and the rows to score at the cutoff, whose labels are only for evaluation."""

    training: DataFrame
    current: DataFrame

    @classmethod
    def split(cls, df: DataFrame, cutoff: date, outcome_days: int) -> "Examples":
        """Materialize all snapshots once and split them by snapshot date (``corte``).

        Training uses every snapshot whose label, ``outcome_days`` later, was known by the cutoff.
        """
        df = materialize_as_parquet(df)
        snapshot_date = col("corte")
        is_label_known = snapshot_date <= cutoff - timedelta(days=outcome_days)
        return cls(df.filter(is_label_known), df.filter(snapshot_date == cutoff))


def default_cutoff(run_date: date) -> date:
    """Return the month end six months back, which leaves time to observe every label."""
    return month_end(run_date, -6)


def next_cutoff(date_col: Column, cutoff: date) -> Column:
    """Return the earlier of ``date_col``'s month end and the cutoff, or null after the cutoff."""
    return when(date_col <= cutoff, least(last_day(date_col), lit(cutoff)))


def explode_nearby_cutoffs(
    df: DataFrame, date_col: str, days_before: int, days_after: int, cutoff: date
) -> DataFrame:
    """Explode each row into one per snapshot date (``corte``) in a range around ``date_col``.

    The range bounds the fan-out regardless of history length. Aggregate the result before any
    shuffle.
    """
    start = date_sub(date_col, days_before)
    end = least(date_add(date_col, days_after), lit(cutoff))
    month_offsets = sequence(lit(0), calendar_months_between(start, end))
    snapshot_dates = transform(
        month_offsets, lambda n: least(last_day(add_months(start, n)), lit(cutoff))
    )
    exploded = df.filter(start <= end).withColumn("corte", explode(snapshot_dates))
    return exploded.filter(col("corte") <= end)


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add named SQL expressions as double columns, filling nulls with 0."""
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in features.items()
    )
    return df.selectExpr("*", *feature_exprs)


def fit_pipeline(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[str],
    fallback: float,
    bin_edges: Sequence[float] = (),
) -> PipelineModel:
    """Fit an estimator on feature columns, using sample weights from ``WEIGHT_COLUMN`` if present.

    A few synthetic rows with near-zero weight and the label ``fallback`` are appended, so a
    portfolio too new to have training data gets a model that predicts that value instead of a
    failed job. If ``bin_edges`` is given, features are bucketized and treated as categorical.
    """
    label = estimator.getLabelCol()
    weight = WEIGHT_COLUMN if WEIGHT_COLUMN in df.columns else f"1D AS {WEIGHT_COLUMN}"
    examples = df.selectExpr(*features, f"double({label}) AS {label}", weight)
    fallback_rows = df.sparkSession.range(0, _FALLBACK_ROWS, 1, 1).selectExpr(
        *("0D" for _ in features), f"double({fallback})", f"double({_FALLBACK_WEIGHT})"
    )
    stages, input_cols = [], list(features)
    if bin_edges:
        input_cols = [f"{name}_tramo" for name in features]
        splits = [bin_edges] * len(features)
        stages.append(
            Bucketizer(
                inputCols=list(features), outputCols=input_cols, splitsArray=splits
            )
        )
    stages += [VectorAssembler(inputCols=input_cols, outputCol="features")]
    return Pipeline(stages=[*stages, estimator.setWeightCol(WEIGHT_COLUMN)]).fit(
        examples.union(fallback_rows)
    )
