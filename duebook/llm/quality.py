"""A quality classifier that applies interpretable rules to document-level text statistics.

The rules are fitted on a bounded sample of labelled documents. Scoring is one pass without a
shuffle or a broadcast, because the model is part of the query plan.
"""

import string
from collections import Counter
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from duebook.llm.columns import filter_by_struct, unique_column_name
from duebook.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from duebook.llm.texts import as_bytes, apply_in_chunks
from duebook.storage import materialize

_SENTENCE_MARKS = b".!?"
_SYMBOLS = string.punctuation.encode().translate(None, _SENTENCE_MARKS + b",;:'\"()-")
_SHORT_WORD_BYTES = 3


class TextStatistics(NamedTuple):
    """Input features for the rules. Words are split on ASCII whitespace, and sizes are in bytes."""

    words: float
    word_length: float
    words_per_line: float
    capital_share: float
    digit_share: float
    symbol_share: float
    sentence_marks_per_word: float
    commas_per_word: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    repeated_line_share: float
    unfinished_line_share: float


_STATISTICS_TYPE = pa.struct(dict.fromkeys(TextStatistics._fields, pa.float64()))


def measure(text: bytes) -> TextStatistics:
    """Compute the statistics of one text. All are 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return TextStatistics(*[0.0] * len(_STATISTICS_TYPE))
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    num_short_words = sum(
        n for w, n in word_counts.items() if len(w) <= _SHORT_WORD_BYTES and w.isalpha()
    )
    non_lowercase = text.translate(None, string.ascii_lowercase.encode())

    def count_chars(characters: bytes) -> int:
        return len(non_lowercase) - len(non_lowercase.translate(None, characters))

    word_bytes = len(text) - count_chars(string.whitespace.encode())
    return TextStatistics(
        words=len(words),
        word_length=word_bytes / len(words),
        words_per_line=len(words) / len(lines),
        capital_share=count_chars(string.ascii_uppercase.encode()) / word_bytes,
        digit_share=count_chars(string.digits.encode()) / word_bytes,
        symbol_share=count_chars(_SYMBOLS) / word_bytes,
        sentence_marks_per_word=count_chars(_SENTENCE_MARKS) / len(words),
        commas_per_word=count_chars(b",") / len(words),
        short_word_share=num_short_words / len(words),
        distinct_word_share=len(word_counts) / len(words),
        top_word_share=max(word_counts.values()) / len(words),
        stutter_share=sum(map(eq, words, words[1:])) / len(words),
        repeated_line_share=1 - len(set(lines)) / len(lines),
        unfinished_line_share=sum(line[-1] not in _SENTENCE_MARKS for line in lines)
        / len(lines),
    )


def text_statistics(text: Column) -> Column:
    """Return a ``TextStatistics`` struct column. Null text is treated as empty."""
    return apply_in_chunks(
        lambda texts: pa.array(map(measure, as_bytes(texts)), _STATISTICS_TYPE),
        _STATISTICS_TYPE,
        text,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. Print ``rules`` to see why documents are rejected."""

    rules: RuleEnsemble

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, computed from ``text`` alone.

        Null and empty texts are scored on all-zero statistics. An existing ``score`` column is
        replaced; duplicate rows and other columns are preserved.
        """
        stats_col = unique_column_name(docs, "_statistics")
        with_stats = docs.withColumn(stats_col, text_statistics(col("text")))
        return with_stats.withColumn(
            "score", self.rules.probability(col(stats_col))
        ).drop(stats_col)

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged."""
        return filter_by_struct(
            docs,
            text_statistics(col("text")),
            lambda statistics: self.rules.probability(statistics) >= min_score,
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1e-3,
) -> QualityClassifier:
    """Fit a classifier that predicts ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled, by smallest id hash, so the model does
    not depend on partitioning. Null ids and other label values are ignored, multiple labels for one
    document are averaged, and examples are deduplicated. With no training examples, every score is
    0.5.
    """
    labelled = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = F.abs(xxhash64("doc_id") / 2.0**63)
    # Pre-filter so that each task does not send a full-size sample to the final merge.
    prefilter = sample_key <= (2 * max_examples + 100) / max(labelled.count(), 1)
    sampled_labels = (
        labelled.filter(prefilter).orderBy(sample_key, "doc_id").limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .distinct()
        .orderBy(sample_key, "doc_id", "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in TextStatistics._fields}
    rules = fit_rule_ensemble(features, examples["label"].to_numpy(), penalty=penalty)
    return QualityClassifier(rules)
