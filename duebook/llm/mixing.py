"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Of all sampling rates that meet each source's target word count, the method picks those with the
least relative entropy to using every document once. The solution is an exponential tilt,
``min(max_copies, exp(tilt * size))``, and each source's tilt minimises the convex dual. Long
documents thus deviate most from one copy, and as few documents as possible are affected.

Documents with the same source and size share a rate, so they are first aggregated into one stratum
(a row of ``cells``). A source's row count is then bounded by the word count of its longest text,
regardless of how many documents it has.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from duebook.llm.texts import as_bytes, apply_in_chunks
from duebook.operators.skew import (
    GLOBAL_GROUPING,
    broadcast_if_small,
    lookup_join,
    with_preceding_aggregates,
)
from duebook.storage import materialize

_STRATUM_KEYS = ["source", "size"]
_ITERATIONS_PER_JOB = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a data mixture.

    Attributes:
        weights: a mapping by source, with 0 for unlisted sources; or a sequence assigned
            round-robin to the sources in code point order. Null is a valid source and sorts last.
        scale: the word count of the mixture, as a multiple of the corpus word count.
        max_copies: the maximum copies per document. A source's target is capped at this multiple
            of its size, and the excess is redistributed to the other sources by weight.
        seed: determines which documents in a stratum get an extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.scale)
        ):
            raise ValueError(
                "A mixture needs weights and a scale, finite and not negative."
            )
        if self.max_copies < 1:
            raise ValueError("max_copies must be at least 1.")

    def assign_copies(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
        ``rate`` and ``copies`` (the rate rounded up or down).

        Size is the number of words, split on ASCII whitespace; null or blank texts get no copies.
        A source misses its target by at most half its longest document. Duplicates on id, source
        and text each count toward the sizes and get the same number of copies, so they can increase
        that error. Null ids are allowed, and other columns are ignored. Results are deterministic.
        """
        doc_stats = materialize(docs.select("doc_id", *self._measures()))
        return self._with_copies(doc_stats, self._plan(doc_stats)).select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Replicate each row according to ``assign_copies``, adding a 1-based ``copy`` column."""
        plan = self._plan(materialize(docs.select(self._measures())))
        rows = docs.select(struct("*").alias("row"), *self._measures())
        sampled = self._with_copies(rows, plan).where("copies > 0")
        row_with_copy = col("row").withField("copy", col("copy")).alias("row")
        exploded = sampled.selectExpr("row", "explode(sequence(1, copies)) AS copy")
        return exploded.select(row_with_copy).select("row.*")

    def _measures(self) -> list[Column]:
        return [
            col("source").cast("string"),
            apply_in_chunks(_word_counts, pa.int64(), col("text")).alias("size"),
            xxhash64(lit(self.seed), "doc_id", "text").alias("draw"),
        ]

    def _plan(self, doc_stats: DataFrame) -> DataFrame:
        """Compute each stratum's copy quota and the ``draw`` cutoff for getting an extra copy."""
        cells = materialize(
            doc_stats.groupBy(_STRATUM_KEYS).agg(F.count("*").alias("documents"))
        )
        sources = cells.groupBy("source").agg(
            expr("sum(size * documents) AS source_size")
        )
        targets = self._targets(materialize(self._weighted(sources)))
        cells = lookup_join(cells, targets, ["source"], nulls_match=True)
        rates = solve_sampling_rates(cells, self.max_copies).withColumn(
            "taken", lit(0).cast("long")
        )
        quotas = materialize(
            rates.groupBy("source").applyInPandas(_round_source_quotas, rates.schema)
        )
        return materialize(
            lookup_join(
                quotas,
                _sampling_thresholds(doc_stats, quotas),
                _STRATUM_KEYS,
                nulls_match=True,
            )
        )

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_rows = [
                (source, float(weight)) for source, weight in self.weights.items()
            ]
            weights_df = sources.sparkSession.createDataFrame(
                weight_rows, "source string, weight double"
            )
            return lookup_join(
                sources, weights_df, ["source"], nulls_match=True
            ).fillna({"weight": 0})
        order_by = [col("source").asc_nulls_last()]
        ranked = with_preceding_aggregates(
            sources, GLOBAL_GROUPING, order_by, sums={"place": lit(1)}
        )
        weight_index = (col("place") % len(self.weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit([float(w) for w in self.weights]), weight_index)
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Allocate targets by water-filling: raise words per unit weight until no new cap is hit."""
        cap = col("source_size") * float(self.max_copies)
        weight = col("weight")
        level = 0.0
        while True:
            is_capped = cap <= weight * level
            total_words, capped_words, uncapped_weight = sources.select(
                F.sum("source_size"),
                F.sum(when(is_capped, cap)),
                F.sum(when(~is_capped, weight)),
            ).first()
            next_level = (
                (total_words * self.scale - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else 0
            )
            if next_level <= level:
                target = least(cap, weight * level).alias("target")
                return sources.select("source", "source_size", target)
            level = next_level

    @staticmethod
    def _with_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
        joined = lookup_join(
            doc_stats, broadcast_if_small(plan), _STRATUM_KEYS, nulls_match=True
        )
        copies_sql = "int(taken div documents) + if(draw <= cutoff, 1, 0)"
        return joined.withColumn("copies", expr(copies_sql))


def solve_sampling_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` to strata of ``source``, ``size``, ``documents``, ``source_size``, ``target``.

    The dual's gradient for a source is its expected word count minus its target. Sources are
    disjoint, so the Hessian is diagonal and their Newton steps run in parallel on the executors.
    A step that would leave the interval bracketing the root falls back to bisection.
    """
    # Summing in a fixed order makes the rates independent of partitioning.
    source_window = """(PARTITION BY source ORDER BY size
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    rate = f"least({max_copies}, exp(tilt * size))"
    converged = (
        "abs(gradient) <= 0.01 + 1e-10 * target OR high - low <= 1e-14 * abs(tilt)"
    )

    def with_derivatives(state: DataFrame) -> DataFrame:
        uncapped_rate = f"if({rate} < {max_copies}, {rate}, 0)"
        return state.selectExpr(
            *cells.columns,
            "tilt",
            "low",
            "high",
            f"sum({rate} * documents * size) OVER {source_window} - target AS gradient",
            f"sum({uncapped_rate} * documents * size * size) OVER {source_window} AS hessian",
        )

    def apply_newton_step(state: DataFrame) -> DataFrame:
        newton_tilt = "tilt - try_divide(gradient, hessian)"
        bracket = {
            "low": "if(gradient < 0, tilt, low)",
            "high": "if(gradient > 0, tilt, high)",
        }
        next_tilt = f"""CASE WHEN {converged} THEN tilt
            WHEN {newton_tilt} > low AND {newton_tilt} < high THEN {newton_tilt}
            ELSE sign(tilt) * sqrt(low * high) END"""
        state = state.withColumns(
            {name: expr(value) for name, value in bracket.items()}
        )
        return with_derivatives(state.withColumn("tilt", expr(next_tilt)))

    # The root is bracketed by the tilts that give the mean rate to the longest and shortest text.
    log_ratio = "ln(greatest(try_divide(target, source_size), 1e-300))"
    tilt_for_longest = f"{log_ratio} / greatest(max(size) OVER {source_window}, 1)"
    tilt_for_shortest = (
        f"{log_ratio} / coalesce(min(nullif(size, 0)) OVER {source_window}, 1)"
    )
    weighted_mean_size = (
        f"sum(try_divide(size, source_size) * size * documents) OVER {source_window}"
    )
    state = with_derivatives(
        cells.selectExpr(
            "*",
            f"least({tilt_for_longest}, {tilt_for_shortest}) AS low",
            f"greatest({tilt_for_longest}, {tilt_for_shortest}) AS high",
            f"""if(target > 0 AND target < source_size * {max_copies},
                {log_ratio} / {weighted_mean_size}, {tilt_for_shortest}) AS tilt""",
        )
    )
    while True:
        for _ in range(_ITERATIONS_PER_JOB):
            state = apply_newton_step(state)
        state = materialize(state)
        if state.where(f"NOT ({converged})").isEmpty():
            return state.selectExpr(
                *cells.columns, f"if(size > 0, round({rate}, 12), 0) AS rate"
            )


def _word_counts(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) for text in as_bytes(texts)], pa.int64())


def _round_source_quotas(cells: pd.DataFrame) -> pd.DataFrame:
    """Set ``taken`` to each stratum's total copies, carrying rounding error to shorter texts."""
    cells = cells.sort_values("size", ascending=False)
    sizes, doc_counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    quotas = doc_counts * np.floor(rates).astype(np.int64)
    fractional = np.flatnonzero(rates % 1)
    deficit = cells["target"].iloc[0] - quotas @ sizes
    capacity = doc_counts[fractional] @ sizes[fractional]
    error = 0.0
    for stratum in fractional:
        size, count = sizes[stratum], doc_counts[stratum]
        capacity -= size * count
        ideal_extra = rates[stratum] % 1 * count + error / size
        lower = min(max(math.floor(ideal_extra), 0), count - 1)
        # Prefer leaving a deficit the shorter texts can still cover, then stay close to the rate.
        _, _, extra = min(
            (
                max(n * size - deficit, deficit - n * size - capacity, 0),
                abs(n - ideal_extra),
                n,
            )
            for n in (lower, lower + 1)
        )
        quotas[stratum] += extra
        deficit -= extra * size
        error = (ideal_extra - extra) * size
    return cells.assign(taken=quotas)


def _sampling_thresholds(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return, per stratum, the ``draw`` of the last document that gets an extra copy.

    The leading bits of ``draw`` split a stratum of n documents into about sqrt(n) buckets (column
    ``lot``). The buckets are counted, and only the one containing the cutoff is sorted.
    """
    bucket_keys = [*_STRATUM_KEYS, "lot"]
    remainders = quotas.selectExpr(
        *_STRATUM_KEYS, "documents", "taken % documents AS odd"
    ).where("odd > 0")
    draws = lookup_join(
        doc_stats,
        broadcast_if_small(remainders),
        _STRATUM_KEYS,
        "inner",
        nulls_match=True,
    )
    draws = draws.withColumn(
        "lot", expr("shiftright(draw, 63 - int(log2(documents) / 2))")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(_STRATUM_KEYS).orderBy("lot")
    ) - col("count")
    cutoff_buckets = (
        draws.groupBy(*bucket_keys, "odd")
        .count()
        .withColumn("before", preceding_count)
        .where("odd - before BETWEEN 1 AND count")
        .selectExpr(*bucket_keys, "odd - before AS place")
    )
    return (
        lookup_join(draws, cutoff_buckets, bucket_keys, "inner", nulls_match=True)
        .withColumn(
            "rank", row_number().over(Window.partitionBy(bucket_keys).orderBy("draw"))
        )
        .where("rank = place")
        .selectExpr(*_STRATUM_KEYS, "draw AS cutoff")
    )
