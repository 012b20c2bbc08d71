import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from duebook.llm import ngram_counts
from duebook.llm.language_model import (
    expectation_maximisation,
    fit_interpolation_weights,
    score_documents,
)
from duebook.llm.ngram_counts import count_ngrams
from duebook.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_fold,
    random_text,
    read_sample_rows,
    spaced_words,
)
from tests.support import assert_same_rows, configured, make_df, collect_rows

TRAIN_FILTER = "doc_id % 4 > 0"


def chained(seed: int) -> str:
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [1, seed % 9]
    for _ in range(rng.randrange(60)):
        words.append(sum(words[-2:]) % 12 if rng.random() < 0.6 else rng.randrange(40))
    return " ".join(f"w{word}" for word in words)


TEXTS = [*EDGE_CASE_TEXTS, *map(chained, range(120))]


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *spaced_words(text), None]
    return [tuple(tokens[n : n + 3]) for n in range(len(tokens) - 2)]


def counted(texts: list) -> tuple[Counter, Counter]:
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_estimates(
    trigram: tuple, ngrams: Counter, contexts: Counter
) -> tuple[int, list[float]]:
    suffixes = [trigram[2:], trigram[1:], trigram]
    context_counts = [
        contexts[suffix[:-1]] for suffix in suffixes if contexts[suffix[:-1]]
    ]
    estimates = [ngrams[suffix] / max(contexts[suffix[:-1]], 1) for suffix in suffixes]
    return 64 * len(context_counts) + context_counts[-1].bit_length(), estimates


@pytest.fixture(scope="module")
def weights(spark) -> np.ndarray:
    return fit_interpolation_weights(
        count_ngrams(make_documents_df(spark, TEXTS), expr(TRAIN_FILTER), 3), 3
    )


@pytest.fixture(scope="module")
def training() -> tuple[list, float]:
    texts = [text for n, text in enumerate(TEXTS) if n % 4]
    return texts, 1 / (
        len({trigram[2] for text in texts for trigram in extract_trigrams(text)}) + 1
    )


def test_scores_match_reference_interpolated_model(spark, weights, training):
    texts, uniform_prob = training
    counts = counted(texts)
    actual = collect_rows(
        score_documents(make_documents_df(spark, TEXTS), expr(TRAIN_FILTER)),
        "doc_id",
        "score",
    )
    for (_, score), text in zip(actual, TEXTS, strict=True):
        estimates = [
            reference_estimates(trigram, *counts) for trigram in extract_trigrams(text)
        ]
        assert score == pytest.approx(
            sum(math.log10(weights[b] @ [uniform_prob, *p]) for b, p in estimates)
        )


def test_weights_match_leave_one_document_out_likelihood(weights, training):
    (texts, uniform_prob), estimates_by_bucket = training, {}
    ngrams, contexts = counted(texts)
    for text in texts:
        doc_ngrams, doc_contexts = counted([text])
        leave_one_out_counts = ngrams - doc_ngrams, contexts - doc_contexts
        for trigram in extract_trigrams(text):
            bucket, estimates = reference_estimates(trigram, *leave_one_out_counts)
            estimates_by_bucket.setdefault(bucket, []).append(
                [uniform_prob, *estimates]
            )
    assert len(estimates_by_bucket) > 8
    for bucket, rows in estimates_by_bucket.items():
        order_mask = np.arange(4) <= bucket // 64
        exact_weights = expectation_maximisation(
            np.array(rows), np.ones(len(rows)), order_mask / order_mask.sum()
        )
        assert (
            np.log(rows @ weights[bucket]).mean()
            > np.log(rows @ exact_weights).mean() - 0.02
        )
        assert (
            weights[bucket].sum() == pytest.approx(1)
            and not weights[bucket][~order_mask].any()
        )


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    token_counts = 1e6 * estimates @ [0.3, 0.7]
    actual = expectation_maximisation(estimates, token_counts, np.array([0.5, 0.5]))
    assert actual == pytest.approx([0.3, 0.7], abs=1e-4)


def test_scores_do_not_depend_on_partitioning_or_other_columns(spark):
    docs_df = make_documents_df(spark, [*TEXTS, random_text(1, 300_000)])
    expected = score_documents(
        docs_df.coalesce(1), expr(TRAIN_FILTER), order=4
    ).toArrow()
    repartitioned_df = docs_df.repartition(7).withColumns(
        {"trains": lit("x"), "block": lit(1)}
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            score_documents(repartitioned_df, expr(TRAIN_FILTER), order=4), expected
        )


def test_scores_do_not_depend_on_max_fan_out(spark, monkeypatch):
    docs_df = make_documents_df(spark, TEXTS).repartition(7)
    expected = score_documents(docs_df, expr(TRAIN_FILTER)).toArrow()
    monkeypatch.setattr(ngram_counts, "_MAX_FAN_OUT", 3)
    assert_same_rows(score_documents(docs_df, expr(TRAIN_FILTER)), expected)


def test_training_counts_duplicate_rows_and_excludes_null_ids(spark):
    docs_df = make_df(
        spark,
        {"doc_id": "bigint", "text": "string"},
        [(1, "a"), (1, "a"), (None, "a b")],
    )
    result_df = score_documents(docs_df, expr(TRAIN_FILTER), order=2)
    assert collect_rows(result_df, "doc_id", "n_tokens", "n_known", "train_tokens") == [
        *[(1, 2, 2, 4)] * 2,
        (None, 3, 2, 4),
    ]


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(make_documents_df(spark, []), lit(True)).collect() == []
    result_df = score_documents(make_documents_df(spark, ["a b"]), lit(False))
    assert collect_rows(result_df, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]


def test_sample_counts_are_exact_and_model_beats_baseline_on_held_out_data(
    spark, sample_dir
):
    docs = read_sample_rows(sample_dir, "documents")
    tokens_by_doc = {row["doc_id"]: [*spaced_words(row["text"]), None] for row in docs}
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not in_fold(doc_id, 0, 10)
        for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    actual = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(tokens_by_doc)
    assert {row.train_tokens for row in actual} == {counts.total()}
    for row in actual:
        token_counts = [counts[token] for token in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in token_counts)
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
