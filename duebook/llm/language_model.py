"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of
each order. The weights are bucketed by the length of the longest context seen in training and the
log2 of its count. They are fitted by expectation-maximisation on leave-one-out counts: each
training document in turn is held out and predicted from the rest.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from duebook.llm.ngram_counts import (
    TokenBlock,
    CountedCorpus,
    CorpusTotals,
    count_ngrams,
)
from duebook.llm.texts import segment_sums
from duebook.storage import eager_shuffle_cleanup

MAX_ORDER = 6

_BUCKETS_PER_ORDER = 64

# Held-out tokens are grouped by their estimates, quantised on a log scale to one byte per order.
_GRID_STEPS_PER_DOUBLING = 2
_GRID_ZERO = 255

_EM_MAX_ITERATIONS = 500
_EM_TOLERANCE = 1e-6
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(
    docs: DataFrame, is_train: Column, order: int = 3, base_smoothing: float = 0.1
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, and score the full ``text`` of every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended; a
    null or empty text has only that token. To score one corpus against another, pass their union.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10
    probability), ``perplexity``, ``base_score`` (an additively smoothed unigram baseline) and
    ``train_tokens`` for each row. Duplicate rows are counted and returned, null ids are preserved,
    and other columns are ignored. Both scores are 0 if there is no training data.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}.")
    with eager_shuffle_cleanup(docs.sparkSession):
        corpus = count_ngrams(docs, is_train, order)
        weights = fit_interpolation_weights(corpus, order)
    scores = corpus.map_blocks(
        partial(_score_block, corpus.totals, weights, base_smoothing), _SCORES_SCHEMA
    )
    return scores.withColumns(
        {
            "perplexity": expr("pow(10, -score / n_tokens)"),
            "train_tokens": lit(corpus.totals.tokens).cast("long"),
        }
    )


def fit_interpolation_weights(corpus: CountedCorpus, order: int) -> np.ndarray:
    """Fit one row of interpolation weights per bucket: the uniform component, then each order.

    Quantisation bounds the size of a bucket's held-out table, so each is fitted in a single task.
    Buckets without held-out tokens fall back to equal weights.
    """
    fit_bucket = partial(_fit_bucket, corpus.totals, order)
    fitted = (
        corpus.map_blocks(
            partial(_held_out_counts, corpus.totals), "cell long, tokens long"
        )
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", shiftright("cell", 8 * order))
        .groupBy("bucket")
        .applyInArrow(
            lambda cells: fit_bucket(cells), "bucket long, weights array<double>"
        )
    )
    buckets = range((order + 1) * _BUCKETS_PER_ORDER)
    weights = np.array([_uniform_weights(bucket, order) for bucket in buckets])
    for bucket, bucket_weights in fitted.collect():
        weights[bucket] = bucket_weights
    return weights


def expectation_maximisation(
    estimates: np.ndarray, token_counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood mixture weights for the columns of ``estimates``.

    ``token_counts`` weights the rows. ``prior`` gives the initial weights and also acts as a
    pseudo-count of one token, so no usable component ends up with zero weight.
    """
    weights = prior
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = (
            weights * ((token_counts / (estimates @ weights)) @ estimates) + prior
        )
        weights, previous = expected_counts / expected_counts.sum(), weights
        if abs(weights - previous).max() < _EM_TOLERANCE:
            break
    return weights


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    usable = np.arange(order + 1) <= bucket // _BUCKETS_PER_ORDER
    return usable / usable.sum()


def _ngram_probabilities(
    block: TokenBlock,
    counts: Iterable[np.ndarray],
    total_tokens: np.ndarray,
    n_texts: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order estimates from the counts of n-grams ending at it.

    Every n-gram except the last in a text is followed by a token, so its count is also the next
    token's context count.
    """
    buckets = np.zeros(len(total_tokens), np.int64)
    estimates = []
    context_counts = total_tokens
    for n, count in enumerate(counts, 1):
        estimates.append(count / np.maximum(context_counts, 1))
        np.copyto(
            buckets,
            n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            where=context_counts > 0,
        )
        context_counts = block.preceding(count, n_texts)
    return buckets, estimates


def _held_out_counts(
    totals: CorpusTotals, block: TokenBlock, counts: list[np.ndarray]
) -> pa.Table:
    lengths = np.diff(block.bounds)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)

    def count_in_other_docs(n: int) -> np.ndarray:
        ngram_indices = block.places(n)
        doc_ngram_keys = doc_indices * len(counts[n - 1]) + ngram_indices
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[n - 1][ngram_indices] - in_doc_counts[inverse]

    leave_one_out_counts = map(count_in_other_docs, range(1, len(counts) + 1))
    cells, estimates = _ngram_probabilities(
        block,
        leave_one_out_counts,
        totals.tokens - lengths[doc_indices],
        totals.texts - 1,
    )
    for estimate in estimates:
        neg_log_probs = -np.log2(np.maximum(estimate, np.finfo(float).tiny))
        steps = np.rint(neg_log_probs * _GRID_STEPS_PER_DOUBLING).astype(np.int64)
        cells = cells << 8 | np.minimum(steps, _GRID_ZERO)
    unique_cells, token_counts = np.unique(cells[block.trains], return_counts=True)
    return pa.table({"cell": unique_cells, "tokens": token_counts})


def _fit_bucket(totals: CorpusTotals, order: int, held_out: pa.Table) -> pa.Table:
    held_out = held_out.sort_by("cell")
    bucket = held_out["bucket"][0].as_py()
    steps = held_out["cell"].to_numpy()[:, None] >> 8 * np.arange(order)[::-1] & 255
    estimates = np.where(
        steps == _GRID_ZERO, 0, 0.5 ** (steps / _GRID_STEPS_PER_DOUBLING)
    )
    weights = expectation_maximisation(
        np.insert(estimates, 0, 1 / (totals.types + 1), axis=1),
        held_out["tokens"].to_numpy(),
        _uniform_weights(bucket, order),
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    totals: CorpusTotals,
    weights: np.ndarray,
    smoothing: float,
    block: TokenBlock,
    counts: list[np.ndarray],
) -> pa.Table:
    per_token_counts = (count[block.places(n)] for n, count in enumerate(counts, 1))
    total_tokens = np.full(len(block.tokens), totals.tokens)
    buckets, estimates = _ngram_probabilities(
        block, per_token_counts, total_tokens, totals.texts
    )
    components = [1 / (totals.types + 1), *estimates]
    interpolated = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, components)
    )
    baseline = np.log10(
        (counts[0] + smoothing) / (totals.tokens + smoothing * (totals.types + 1))
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.bounds),
            "n_known": segment_sums(
                (counts[0] > 0)[block.tokens], block.bounds, np.int64
            ),
            "base_score": segment_sums(baseline[block.tokens], block.bounds),
            "score": segment_sums(np.log10(interpolated), block.bounds),
        }
    )
