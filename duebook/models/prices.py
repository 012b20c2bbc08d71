"""Impute missing unit list prices, which the sales total counts as 0."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    lit,
    lower,
    regexp_replace,
    translate,
    upper,
    when,
)

from duebook.functions.text import strip
from duebook.models.training import with_features
from duebook.operators.skew import lookup_join
from duebook.storage import materialize

NUM_FOLDS = 4

# Each category in these columns gets its own price effect, fitted from coarsest to finest.
_CATEGORICAL_COLUMNS = ("tipo", "detalle", "proyecto")
_CELL_KEYS = ["pliegue", *_CATEGORICAL_COLUMNS]

# Shrink each category effect toward 0, as if it had this many extra units at the base price.
_PRIOR_UNITS = 1
_RIDGE_PENALTY = 1e-3
_MIN_PRICE = 0.01

_SIZE_FEATURES = {
    "x_techada": "log1p(techada)",
    "x_sin_techada": "techada IS NULL",
    "x_vivienda_techada": "if(vivienda, log1p(techada), 0)",
    "x_vivienda_sin_techada": "vivienda AND techada IS NULL",
    "x_libre": "least(coalesce(libre / techada, 0), 2)",
    "x_habitaciones": "least(greatest(total_habitaciones, 0), 10)",
}


def _build_unit_features(units: DataFrame) -> DataFrame:
    def normalize_category(name: str) -> Column:
        unaccented = translate(lower(name), "áéíóú", "aeiou")
        return regexp_replace(unaccented, "[^a-z]+", "")

    cleaned = units.withColumns(
        {
            "tipo": normalize_category("tipo"),
            "tipo_unidad": normalize_category("tipo_unidad"),
            "codigo_proyecto": upper(strip("codigo_proyecto")),
        }
    )
    unit_attributes = cleaned.selectExpr(
        "id AS unidad_id",
        "precio_venta",
        "ln(precio_venta) AS label",
        # Assign relistings of a unit to the same fold to prevent target leakage.
        f"pmod(xxhash64(coalesce(codigo, string(id))), {NUM_FOLDS}) AS pliegue",
        "tipo",
        "coalesce(tipo_unidad, tipo) AS detalle",
        "codigo_proyecto AS proyecto",
        "coalesce(tipo, tipo_unidad) LIKE 'departamento%' AS vivienda",
        "if(area_techada BETWEEN 1 AND 1e6, area_techada, NULL) AS techada",
        "if(area_libre BETWEEN 0 AND 1e6, area_libre, NULL) AS libre",
        "total_habitaciones",
    )
    return with_features(unit_attributes, _SIZE_FEATURES)


def estimate_prices(units: DataFrame) -> DataFrame:
    """Estimate every unit's price by regressing log price on project, type and size.

    Units are split into ``NUM_FOLDS`` folds, each scored by a model trained on the other folds.
    All estimates are out-of-fold, so errors on priced units indicate the accuracy for unpriced
    ones. Without any training data, the estimate falls back to one cent.
    """
    unit_features = materialize(_build_unit_features(units))
    other_folds = F.expr(
        f"explode(array_remove(sequence(0L, {NUM_FOLDS - 1}), pliegue))"
    )
    training = unit_features.filter("precio_venta > 0").withColumn(
        "pliegue", other_folds
    )
    size_effect = _fit_size_effect(training)
    levels = _fit_price_levels(
        training.withColumn("resto", col("label") - size_effect), unit_features
    )
    estimate = greatest(exp(col("nivel") + size_effect), lit(_MIN_PRICE))
    return lookup_join(unit_features, levels, _CELL_KEYS, nulls_match=True).select(
        "unidad_id",
        "precio_venta",
        F.expr("coalesce(precio_venta, 0) <= 0 AS sin_precio"),
        estimate.alias("precio_estimado"),
    )


def _fit_size_effect(training: DataFrame) -> Column:
    """Fit a ridge regression on the size features per fold, within project and type groups."""
    pairs = product(_SIZE_FEATURES, [*_SIZE_FEATURES, "label"])
    cross_products = {
        f"suma_{i}": covar_pop(*pair) * count("*") for i, pair in enumerate(pairs)
    }
    cell_scatter = training.groupBy(_CELL_KEYS).agg(
        *(expr.alias(name) for name, expr in cross_products.items())
    )
    effects = []
    for fold, *scatter in (
        cell_scatter.groupBy("pliegue").sum(*cross_products).collect()
    ):
        matrix = np.reshape(scatter, (len(_SIZE_FEATURES), -1))
        slopes = np.linalg.solve(
            matrix[:, :-1] + _RIDGE_PENALTY * np.eye(len(matrix)), matrix[:, -1]
        )
        effect = sum(
            col(name) * slope for name, slope in zip(_SIZE_FEATURES, slopes.tolist())
        )
        effects.append(when(col("pliegue") == fold, effect))
    return coalesce(*effects, lit(0.0))


def _fit_price_levels(training: DataFrame, unit_features: DataFrame) -> DataFrame:
    """Compute each non-empty cell's price level as its fold's intercept plus category effects."""
    residuals = training.select(*_CELL_KEYS, "resto").union(
        unit_features.selectExpr(*_CELL_KEYS, "NULL")
    )
    cells = materialize(
        residuals.groupBy(_CELL_KEYS).agg(
            count("resto").alias("n"), F.sum("resto").alias("resto")
        )
    )
    intercepts = cells.groupBy("pliegue").agg(
        F.expr("try_divide(sum(resto), sum(n)) AS nivel")
    )
    cells = lookup_join(cells, intercepts, ["pliegue"])
    effect = F.expr(
        f"coalesce(sum(resto - n * nivel) / (sum(n) + {_PRIOR_UNITS}), 0) AS efecto"
    )
    for keys in (["pliegue", category] for category in _CATEGORICAL_COLUMNS):
        cells = lookup_join(
            cells, cells.groupBy(keys).agg(effect), keys, nulls_match=True
        )
        cells = materialize(
            cells.withColumn("nivel", F.expr("nivel + efecto")).drop("efecto")
        )
    return cells.select(*_CELL_KEYS, "nivel")
