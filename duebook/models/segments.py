"""Cluster contracts into four payment segments, from most punctual (1) to most delinquent (4)."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, stddev_pop

from duebook.models.training import SEED, Examples
from duebook.storage import materialize

NUM_SEGMENTS = 4
BEHAVIOR_COLUMNS = ("mora_media", "puntualidad", "cobertura")

_CLUSTERING_FEATURES = ("log_mora", "puntualidad", "cobertura")
_SCALED_FEATURES = tuple(f"{name}_std" for name in _CLUSTERING_FEATURES)

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 8
_MAX_ITERATIONS = 200

# Values are rounded to 12 decimals and split into integer parts at these scales, which makes
# sums exact and fast.
_UNITS = (10**12, 10**6, 1)

_Centers = list[list[float]]


class _Cluster(NamedTuple):
    contracts: int
    totals: dict[str, float]

    def mean(self, name: str) -> float:
        return self.totals[name] / self.contracts

    @property
    def center(self) -> list[float]:
        return [self.mean(feature) for feature in _SCALED_FEATURES]


def examples(settlement: DataFrame, run_date: date) -> Examples:
    """Compute each contract's mean days overdue, on-time rate and paid rate.

    Only installments due by ``run_date`` are included.
    """
    features = (
        settlement.filter(col("fecha_vcto") <= run_date)
        .groupBy("codigo_proforma")
        .agg(
            expr("avg(dias_mora) AS mora_media"),
            expr("log1p(avg(dias_mora)) AS log_mora"),
            expr("count_if(dias_mora = 0) / count(*) AS puntualidad"),
            expr("count(fecha_cubierta) / count(*) AS cobertura"),
        )
    )
    features = materialize(features)
    return Examples(training=features, current=features)


def fit(training: DataFrame) -> PipelineModel:
    """Fit k-means on standardized features. The model stores the scaling, centers and numbering.

    Each iteration aggregates all distinct points, weighted by contract count, and only centers
    are collected to the driver. Initial centers are sampled by hash and sums are exact, so the
    model does not depend on partitioning.
    """
    if training.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 1 AS segmento FROM __THIS__")]
        )
    stddevs = training.select(
        [F.round(stddev_pop(name), 9) for name in _CLUSTERING_FEATURES]
    ).first()
    scaled_exprs = [
        f"{name} / {stddev or 1.0}D"
        for name, stddev in zip(_CLUSTERING_FEATURES, stddevs)
    ]
    points = training.withColumns(dict(zip(_SCALED_FEATURES, map(expr, scaled_exprs))))
    runs = _run_k_means(_weighted(points), _init_centers(points))
    best_run = min(
        runs, key=lambda clusters: sum(cluster.totals["cost"] for cluster in clusters)
    )
    centers = [
        cluster.center
        for cluster in sorted(best_run, key=lambda cluster: cluster.mean("mora_media"))
    ]
    segment_expr = f"{_nearest_center_sql(_squared_distances_sql(scaled_exprs, centers))} AS segmento"
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {segment_expr} FROM __THIS__")]
    )


def _weighted(points: DataFrame) -> DataFrame:
    """Aggregate identical points into one row with a ``contracts`` count and fixed-point sums."""
    sums = (
        expr(f"sum({part}) AS {name}_{scale}")
        for name in (*_SCALED_FEATURES, "mora_media")
        for scale, part in _parts(name).items()
    )
    return materialize(
        points.groupBy(*_SCALED_FEATURES).agg(count("*").alias("contracts"), *sums)
    )


def _parts(value: str) -> dict[int, str]:
    """Return SQL that splits a value into fixed-point integer parts, keyed by ``_UNITS`` scale."""
    whole_scale, micro_scale, _ = _UNITS
    rounded = f"CAST({value} AS decimal(28, 12))"
    fraction = f"bigint({rounded} % 1 * {whole_scale})"
    parts = (
        f"bigint({rounded})",
        f"{fraction} div {micro_scale}",
        f"{fraction} % {micro_scale}",
    )
    return dict(zip(_UNITS, parts))


def _run_k_means(
    points: DataFrame, initial_centers: list[_Centers]
) -> list[list[_Cluster]]:
    """Run k-means from each initialization and return the clusters of every run.

    Runs that have not converged share one pass over the data per iteration. Only the final pass
    also sums days overdue and ``cost``, the squared distances to the centers.
    """
    active_runs = latest_centers = dict(enumerate(initial_centers))
    for _ in range(_MAX_ITERATIONS - 1):
        clusters = _aggregate_clusters(
            _assign_clusters(points, active_runs), _SCALED_FEATURES
        )
        new_centers = {
            run: [cluster.center for cluster in clusters[run]] for run in active_runs
        }
        active_runs = {
            run: centers
            for run, centers in new_centers.items()
            if centers != active_runs[run]
        }
        latest_centers = latest_centers | active_runs
        if not active_runs:
            break
    cost_exprs = (
        f"({part}) * contracts AS cost_{scale}"
        for scale, part in _parts("distance").items()
    )
    assignments = _assign_clusters(points, latest_centers).selectExpr("*", *cost_exprs)
    return list(
        _aggregate_clusters(
            assignments, (*_SCALED_FEATURES, "mora_media", "cost")
        ).values()
    )


def _init_centers(points: DataFrame) -> list[_Centers]:
    """Choose each run's initial centers with k-means++.

    Points are sampled in proportion to their squared distance from the nearest chosen center.
    """
    centers_by_run = [[] for _ in range(_NUM_INITIALIZATIONS)]

    def sample_center_sql(run: int, centers: _Centers) -> str:
        hashed = f"xxhash64(codigo_proforma, {SEED}, {run}, {len(centers)})"
        uniform = f"(shiftrightunsigned({hashed}, 11) + 1) / {2**53}D"
        weight = (
            f"array_min({_squared_distances_sql(_SCALED_FEATURES, centers)})"
            if centers
            else "1"
        )
        return f"min_by(array({', '.join(_SCALED_FEATURES)}), try_divide(-ln({uniform}), {weight}))"

    for _ in range(NUM_SEGMENTS):
        samples = points.selectExpr(
            *(sample_center_sql(*item) for item in enumerate(centers_by_run))
        ).first()
        centers_by_run = [
            [*centers, sample] if sample else centers
            for centers, sample in zip(centers_by_run, samples)
        ]
    return centers_by_run


def _assign_clusters(
    points: DataFrame, centers_by_run: dict[int, _Centers]
) -> DataFrame:
    """Find each point's ``nearest`` center and squared ``distance``, once per run (``start``).

    The centers are broadcast as a table because literals would make Spark recompile the
    generated code on every iteration.
    """
    center_columns = [
        [f"center_{i}_{feature}" for feature in _SCALED_FEATURES]
        for i in range(NUM_SEGMENTS)
    ]
    columns = [name for center in center_columns for name in center]

    def values_row_sql(run: int, centers: _Centers) -> str:
        values = [f"{coord}D" for center in centers for coord in center]
        return f"({run}, {', '.join(values + ['double(NULL)'] * (len(columns) - len(values)))})"

    rows = ", ".join(values_row_sql(*item) for item in centers_by_run.items())
    centers_df = points.sparkSession.sql(
        f"VALUES {rows} AS centers(start, {', '.join(columns)})"
    )
    return (
        points.crossJoin(broadcast(centers_df))
        .selectExpr(
            "*", f"{_squared_distances_sql(_SCALED_FEATURES, center_columns)} AS apart"
        )
        .selectExpr(
            "*",
            f"{_nearest_center_sql('apart')} AS nearest",
            "array_min(apart) AS distance",
        )
    )


def _aggregate_clusters(
    assignments: DataFrame, metrics: Sequence[str]
) -> dict[int, list[_Cluster]]:
    """Collect each run's clusters in center order, with the totals of ``metrics``."""

    def combine_parts(row: Row, value: str) -> float:
        return sum(row[f"{value}_{scale}"] * scale for scale in _UNITS) / _UNITS[0]

    sum_columns = (
        "contracts",
        *(f"{metric}_{scale}" for metric in metrics for scale in _UNITS),
    )
    sums = (expr(f"sum({name}) AS {name}") for name in sum_columns)
    clusters = {}
    for row in sorted(assignments.groupBy("start", "nearest").agg(*sums).collect()):
        totals = {metric: combine_parts(row, metric) for metric in metrics}
        clusters.setdefault(row.start, []).append(_Cluster(row.contracts, totals))
    return clusters


def _squared_distances_sql(
    features: Sequence[str], centers: Sequence[Sequence[float | str]]
) -> str:
    """Return SQL for an array of squared distances to centers given as numbers or column names."""

    def distance_sql(center: Sequence[float | str]) -> str:
        coords = (coord if isinstance(coord, str) else f"{coord}D" for coord in center)
        return " + ".join(
            f"pow({feature} - {coord}, 2)" for feature, coord in zip(features, coords)
        )

    return f"array({', '.join(map(distance_sql, centers))})"


def _nearest_center_sql(distances: str) -> str:
    return f"int(array_position({distances}, array_min({distances})))"


def predict(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Return each contract's behavior features and assigned ``segmento``."""
    return model.transform(current).select(
        "codigo_proforma", *BEHAVIOR_COLUMNS, "segmento"
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return each segment's contract count and mean behavior features."""
    means = (avg(name).alias(name) for name in BEHAVIOR_COLUMNS)
    return predictions.groupBy("segmento").agg(count("*").alias("n_contratos"), *means)
