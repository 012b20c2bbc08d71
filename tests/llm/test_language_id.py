import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from duebook.llm.language_id import HashedNgrams, fit_language_identifier
from duebook.llm.queries import language_predictions
from tests.llm.support import make_documents_df, in_fold, read_sample_rows
from tests.support import make_df, collect_rows

LABELLED_SCHEMA = {"text": "string", "lang": "string"}
EXAMPLES = [
    ("The house is near the river, and the weather is warm.", "en"),
    ("What would they think of this?", "en"),
    ("Das Haus ist schön und der Fluß ist nicht weit.", "de"),
    ("unlabelled", None),
    (None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_identifier(
        make_df(spark, LABELLED_SCHEMA, EXAMPLES), HashedNgrams(bits=21)
    )


def ngrams(text: str) -> Counter:
    padded = " " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return Counter(
        padded[start : start + n]
        for n in range(1, 5)
        for start in range(len(padded) - max(n - 1, 1))
    )


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(spark, model):
    def log_joint(text: str, lang: str) -> float:
        lang_examples = [example for example, label in EXAMPLES if label == lang]
        counts = sum(map(ngrams, lang_examples), Counter())
        total = counts.total() + 0.1 * 2**21
        terms = (
            n * math.log((counts[gram] + 0.1) / total)
            for gram, n in ngrams(text).items()
        )
        return math.log(len(lang_examples)) + sum(terms)

    texts = ["is", "a", "Der 7 RIVER!", "SCHÖN", "x"]
    for doc_id, text, lang, score in collect_rows(
        model.identify(make_documents_df(spark, texts).coalesce(1))
    ):
        log_odds = log_joint(text, "en") - log_joint(text, "de")
        assert lang == ("en" if log_odds > 0 else "de"), doc_id
        assert score == pytest.approx(1 / (1 + math.exp(-abs(log_odds))), abs=1e-5)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs_df = make_documents_df(spark, [None, "", " 12 -- € 🙂", "the weather"])
    assert collect_rows(model.identify(docs_df), "doc_id", "lang_pred", "score")[
        :3
    ] == [(n, "und", 0.0) for n in range(3)]
    assert collect_rows(model.keep_identified(docs_df)) == [(3, "the weather")]


def test_rejects_unseen_languages_and_gibberish(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    train_rows = [
        (row["text"], row["lang"]) for row in rows[::2] if row["lang"] != "de"
    ]
    identifier = fit_language_identifier(make_df(spark, LABELLED_SCHEMA, train_rows))
    # The gibberish and the Russian sentence are synthetic test data.
    test_rows = [
        ("qzxv kjwq ppfgh xxkz " * 20, "junk"),
        ("Вчера мы долго гуляли по городу", "ru"),
    ]
    test_rows += [(row["text"], row["lang"]) for row in rows[1::2]]
    accepted_rows = identifier.keep_identified(
        make_df(spark, LABELLED_SCHEMA, test_rows)
    ).collect()
    input_counts = Counter(lang for _, lang in test_rows)
    accepted_counts = Counter(row.lang for row in accepted_rows)
    assert accepted_counts["junk"] == accepted_counts["ru"] == 0
    assert accepted_counts["de"] <= 0.05 * input_counts["de"]
    assert all(
        accepted_counts[lang] >= 0.99 * input_counts[lang]
        for lang in identifier.languages
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = "the house is warm " * 20_000 + "das haus ist nicht weit " * 60_000
    assert collect_rows(
        model.identify(make_documents_df(spark, [text])), "lang_pred"
    ) == [("de",)]


def test_ties_resolve_alphabetically_and_are_rejected(spark):
    tied_model = fit_language_identifier(
        make_df(spark, LABELLED_SCHEMA, [("same", "zu"), ("same", "af")])
    )
    docs_df = make_documents_df(spark, ["same"])
    assert collect_rows(tied_model.identify(docs_df), "lang_pred", "score") == [
        ("af", 0.5)
    ]
    assert tied_model.keep_identified(docs_df).isEmpty()


def test_preserves_duplicate_rows_and_columns_with_conflicting_names(spark, model):
    docs_df = make_documents_df(spark, ["the river"]).withColumns(
        {"score": lit("x"), "_record": lit(7)}
    )
    docs_df = docs_df.union(docs_df)
    assert (
        collect_rows(model.keep_identified(docs_df)) == [(0, "the river", "x", 7)] * 2
    )
    assert (
        collect_rows(model.identify(docs_df), "_record", "lang_pred") == [(7, "en")] * 2
    )


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_language_identifier(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_rows(
        untrained_model.identify(make_documents_df(spark, ["text"]))
    ) == [(0, "text", "und", 0.0)]
    assert model.identify(make_documents_df(spark, [])).collect() == []


def test_fit_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 1 language"):
        fit_language_identifier(
            make_df(spark, LABELLED_SCHEMA, EXAMPLES), max_languages=1
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = language_predictions(spark, sample_dir).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {
        (doc_id, in_fold(doc_id, 2, 4)) for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98
