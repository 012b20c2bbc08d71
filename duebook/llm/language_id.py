"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text. Each task pre-aggregates its counts, so its
shuffle output is bounded by the model size regardless of input volume or language skew. The model
is a single matrix of log probabilities, broadcast once; scoring needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from duebook.llm.columns import filter_by_struct, expand_struct
from duebook.llm.texts import (
    LETTERS,
    SPACE,
    TokenizedTexts,
    iter_chunks,
    limit_arrow_batch_size,
    apply_in_chunks,
    segment_sums,
)

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

# 2^32 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class HashedNgrams:
    """Character n-grams of up to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Text is lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of buckets; also the sentinel for n-grams that cross a text boundary."""
        return 1 << self.bits

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and row offsets of a sparse text-by-bucket matrix for each n."""
        words = TokenizedTexts.of(texts, LETTERS)
        normalised = " " + words.joined.decode(errors="replace").lower()
        code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
        offsets = np.flatnonzero(code_points == SPACE)[words.bounds]
        code_points = np.pad(code_points, (0, self.longest))
        hashes = np.zeros(offsets[-1], np.uint32)
        for shift in range(self.longest):
            hashes = (
                hashes ^ code_points[shift : shift + len(hashes)]
            ) * _HASH_MULTIPLIER
            bucket_ids = (hashes >> (32 - self.bits)).astype(np.intp)
            for overlap in range(1, shift):
                bucket_ids[offsets[offsets >= overlap] - overlap] = self.buckets
            yield bucket_ids, offsets


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``log_probabilities`` has a row per language and a column per bucket.

    ``means`` and ``deviations`` hold each language's mean and standard deviation of n-gram log
    probability.
    """

    ngrams: HashedNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    means: np.ndarray
    deviations: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language (``lang_pred``) and its posterior probability (``score``).

        Texts are not truncated. A text that is null or has no letters gets ``und`` and 0, as does
        every text if the model is empty. Ties go to the first language by name. Existing columns
        with these two names are overwritten; duplicate rows and other columns are preserved.
        """
        return expand_struct(docs, self._prediction(np.full_like(self.means, -np.inf)))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, max_deviations: float = 1.0
    ) -> DataFrame:
        """Filter to rows identified as a known language with a score of at least ``min_score``.

        The posterior only compares known languages, so it is near 1 for unseen languages and noise
        too. A text is therefore also dropped if its mean n-gram log probability is more than
        ``max_deviations`` standard deviations below the mean for its predicted language. Matching
        rows are returned unchanged.
        """
        return filter_by_struct(
            docs,
            self._prediction(self.means - max_deviations * self.deviations),
            lambda pred: (pred.lang_pred != UNDETERMINED) & (pred.score >= min_score),
        )

    def _prediction(self, thresholds: np.ndarray) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return apply_in_chunks(
            partial(self._predict, thresholds), _PREDICTION_TYPE, col("text")
        )

    def _predict(self, thresholds: np.ndarray, texts: pa.Array) -> pa.Array:
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        n_ngrams = np.zeros(len(texts), np.int64)
        for bucket_ids, offsets in self.ngrams.of(texts):
            n_ngrams += segment_sums(
                bucket_ids != self.ngrams.buckets, offsets, np.int64
            )
            for lang_scores, log_probs in zip(log_joint, self.log_probabilities.value):
                lang_scores += segment_sums(log_probs.take(bucket_ids), offsets)
        best = log_joint.argmax(axis=0)
        best_score = log_joint.max(axis=0)
        posterior = 1 / np.exp(log_joint - best_score).sum(axis=0)
        predicted = pa.array(self.languages).take(best)
        is_inlier = (best_score - self.log_priors[best]) / np.maximum(
            n_ngrams, 1
        ) >= thresholds[best]
        is_known = pc.and_(
            pc.match_substring_regex(texts, r"\pL").fill_null(False), is_inlier
        )
        return pa.StructArray.from_arrays(
            [
                pc.if_else(is_known, predicted, UNDETERMINED),
                pc.if_else(is_known, posterior, 0),
            ],
            type=_PREDICTION_TYPE,
        )


def fit_language_identifier(
    docs: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    The model uses four bytes per language and bucket. More than ``max_languages`` distinct labels
    raise ``ValueError``, which bounds the data collected to the driver and broadcast.
    """
    labelled = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    label_counts = dict(
        sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} language labels."
        )
    languages = tuple(label_counts)

    limit_arrow_batch_size(docs.sparkSession)
    count_partition = partial(_count_ngrams, ngrams, languages)
    totals = (
        labelled.mapInArrow(count_partition, "row int, bucket int, n long")
        .groupBy("row", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.full((len(languages), ngrams.buckets), float(smoothing))
    counts[totals["row"].to_numpy(), totals["bucket"].to_numpy()] += totals[
        "n"
    ].to_numpy()
    log_probabilities = np.zeros((len(languages), ngrams.buckets + 1), np.float32)
    log_probabilities[:, :-1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(log_probabilities)
    log_priors = np.log(list(label_counts.values()))
    means, deviations = np.reshape(
        [_leave_one_out_stats(row, smoothing) for row in counts], (-1, 2)
    ).T
    return LanguageIdentifier(
        ngrams, languages, log_priors, broadcast_log_probs, means, deviations
    )


def _leave_one_out_stats(counts: np.ndarray, smoothing: float) -> tuple[float, float]:
    """Return the mean and standard deviation of a language's training n-gram log probabilities.

    Each occurrence is left out of its own smoothed count, so the statistics generalise to unseen
    text.
    """
    observed = np.rint(counts[counts > smoothing] - smoothing)
    log_probs = np.log((observed - 1 + smoothing) / counts.sum())
    weights = observed / observed.sum()
    mean = weights @ log_probs
    return mean, np.sqrt(weights @ (log_probs - mean) ** 2)


def _count_ngrams(
    ngrams: HashedNgrams, languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                for bucket_ids, _ in ngrams.of(texts[chunk]):
                    counts[language] += np.bincount(
                        bucket_ids, minlength=ngrams.buckets + 1
                    )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[:-1]).astype(np.int32)
        lang_index = np.full_like(nonzero, languages.index(language))
        yield pa.record_batch(
            {"row": lang_index, "bucket": nonzero, "n": bucket_counts[nonzero]}
        )
