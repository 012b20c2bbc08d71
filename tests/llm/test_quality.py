import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, struct

from duebook.llm.quality import fit_quality_classifier, measure
from duebook.llm.queries import quality_scores
from duebook.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    in_fold,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}

# Synthetic data: prose at odd indices, and low-quality text repeating one word at even indices.
TEXTS = [random_text(n, 20 + n) if n % 2 else f"w{n}00 " * (20 + n) for n in range(60)]
QUALITY_LABELS = [(n, n % 2) for n in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_classifier(
        make_documents_df(spark, TEXTS), make_df(spark, LABEL_SCHEMA, QUALITY_LABELS)
    )


def test_computes_statistics_for_short_text():
    stats = measure(b"A cat, a dog.\n\nBUY 50% buy buy\nA cat, a dog.")
    assert (stats.words, stats.words_per_line, stats.word_length) == (12, 4, 32 / 12)
    assert (stats.capital_share, stats.digit_share, stats.symbol_share) == (
        5 / 32,
        2 / 32,
        1 / 32,
    )
    assert (stats.top_word_share, stats.stutter_share) == (4 / 12, 1 / 12)
    assert (stats.repeated_line_share, stats.unfinished_line_share) == pytest.approx(
        (1 / 3, 1 / 3)
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    design = np.column_stack([np.ones(2000), rng.random((2000, 12)) < 0.4])
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * design[:, 1] + 2 * design[:, 2])
    )
    weights = fit_lasso_logistic(design, labels.astype(float), penalty=0.02)
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
    assert abs(gradient[3:]).max() <= 0.02


def test_rule_ensemble_learns_conjunction_and_compiles_to_column(spark):
    pdf = pd.DataFrame(np.random.default_rng(2).random((1500, 4)), columns=list("abcd"))
    labels = ((pdf.a > 0.4) & (pdf.b <= 0.7)).to_numpy(float)
    features = {name: pdf[name].to_numpy() for name in pdf}
    ensemble = fit_rule_ensemble(features, labels, penalty=0.01)
    top_rule = max(ensemble.weights, key=lambda rule: abs(ensemble.weights[rule]))
    conditions = {
        (name, above, round(threshold, 2)) for name, above, threshold in top_rule
    }
    assert conditions == {("a", True, 0.4), ("b", False, 0.7)}
    assert len(ensemble.weights) <= 6 and "a > " in str(ensemble)
    scores = (
        spark.createDataFrame(pdf)
        .select(ensemble.probability(struct(*"abcd")))
        .toPandas()
    )
    assert ((scores.iloc[:, 0] >= 0.5) == labels).all()


def test_edge_case_and_long_texts_get_valid_probabilities(spark, model):
    trailing_spam = random_text(1, 500) + " spam" * 300_000
    scored = collect_rows(
        model.score(make_documents_df(spark, [trailing_spam, *EDGE_CASE_TEXTS])),
        "doc_id",
        "score",
    )
    assert all(0 < score < 1 for _, score in scored) and len(scored) == 1 + len(
        EDGE_CASE_TEXTS
    )
    assert scored[0][1] < 0.5 and scored[1][1] == scored[2][1]


def test_duplicate_rows_and_conflicting_columns_pass_through(spark, model):
    docs_df = make_documents_df(spark, TEXTS[:2]).withColumns(
        {"score": lit("x"), "_statistics": lit(7)}
    )
    assert (
        collect_rows(model.keep_good(docs_df.union(docs_df)))
        == [(1, TEXTS[1], "x", 7)] * 2
    )
    assert model.score(docs_df).dtypes[2:] == [
        ("score", "double"),
        ("_statistics", "int"),
    ]


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(spark):
    docs_df = make_documents_df(spark, TEXTS)
    dirty_labels = [
        *QUALITY_LABELS,
        *QUALITY_LABELS,
        (None, 1),
        (3, None),
        (4, 9),
        (999, 0),
    ]
    dirty_df = docs_df.union(docs_df).withColumn("label", lit("x")).repartition(5)
    baseline = fit_quality_classifier(
        docs_df, make_df(spark, LABEL_SCHEMA, QUALITY_LABELS), max_examples=30
    )
    assert baseline.rules.weights
    assert (
        fit_quality_classifier(
            dirty_df, make_df(spark, LABEL_SCHEMA, dirty_labels), max_examples=30
        )
        == baseline
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1)], 0.75), ([(1, 0), (1, 1)], 0.5)]
)
def test_too_few_labels_fall_back_to_smoothed_prior(spark, marks, score):
    docs_df = make_documents_df(spark, TEXTS[:2])
    classifier = fit_quality_classifier(docs_df, make_df(spark, LABEL_SCHEMA, marks))
    assert [row.score for row in classifier.score(docs_df).collect()] == pytest.approx(
        [score] * 2
    )
    assert classifier.score(make_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == in_fold(row.doc_id, 1, 3) for row in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) >= 0.93
