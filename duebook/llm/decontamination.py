"""Detect and remove benchmark passages from training documents.

Normalized benchmark items are indexed in a suffix automaton. Each document's words are streamed
through it to find the longest match ending at every word, and matches that meet the length or
coverage threshold become spans. The corpus is never shuffled.

A benchmark too large for one automaton is sharded across several, with the same result. A Bloom
filter then rules out documents that cannot match, and only the remaining candidates are scanned
against each shard in turn.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, zeroifnull

from duebook.llm.columns import unique_column_name, expand_struct
from duebook.llm.suffix_automaton import SuffixAutomaton
from duebook.llm.texts import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    as_bytes,
    apply_in_chunks,
)
from duebook.llm.window_filter import WindowFilter
from duebook.storage import materialize

_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
        "matches_again": pa.bool_(),
    }
)
_WORD_PATTERN = re.compile(rb"[^ ]+")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for a match: at least ``words`` words, or a ``coverage`` fraction of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_length: int) -> int:
        """Return the minimum match length, in words, for an item with ``item_length`` words."""
        return max(min(self.words, math.ceil(self.coverage * item_length)), 1)


class _ItemIndex(NamedTuple):
    """Suffix automaton index of a benchmark shard, in plain containers any executor can unpickle.

    Attributes:
        tokens: the token id of each word in the items.
        automaton: the fields of a ``SuffixAutomaton``.
        windows: for each state, the length and id of every window that is a suffix of its
            word sequences.
        item_ids: for each window, the ids of the items that contain it.
        shortest: the minimum window length.
    """

    tokens: dict[bytes, int]
    automaton: tuple
    windows: list[tuple[tuple[int, int], ...]]
    item_ids: list[tuple[str, ...]]
    shortest: int

    @classmethod
    def of(
        cls, item_ids: list[str | None], words: TokenizedTexts, widths: list[int]
    ) -> Self:
        vocabulary, tokens = words.numbered()
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        automaton = SuffixAutomaton.of(sequences)

        items_by_window = defaultdict(set)
        for item_id, sequence, width in zip(item_ids, sequences, widths):
            for state, length in automaton.matches(sequence, width):
                if length == width:
                    items_by_window[state, width].add(item_id)
        windows = [()] * len(automaton.lengths)
        for window_id, (state, width) in enumerate(items_by_window):
            windows[state] += ((width, window_id),)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            windows[state] += windows[automaton.links[state]]
        return cls(
            {word: token for token, word in enumerate(vocabulary)},
            tuple(automaton),
            windows,
            [tuple(ids - {None}) for ids in items_by_window.values()],
            min((width for _, width in items_by_window), default=1),
        )

    def occurrences(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, start word, end word, window id)`` for each window occurrence."""
        vocabulary, vocab_indices = words.numbered()
        tokens = np.array([self.tokens.get(word, -1) for word in vocabulary], np.int64)[
            vocab_indices
        ]
        # Out-of-vocabulary words reset the automaton, so skip runs between them too short to match.
        oov_positions = np.flatnonzero(tokens < 0)
        starts = np.sort(np.concatenate([words.bounds[:-1], oov_positions + 1]))
        ends = np.sort(np.concatenate([words.bounds[1:], oov_positions]))
        runs = np.column_stack([starts, ends])[ends - starts >= self.shortest]
        text_indices = np.searchsorted(words.bounds, runs[:, 0], side="right") - 1

        automaton = SuffixAutomaton(*self.automaton)
        bounds = words.bounds.tolist()
        for text_idx, (start, end) in zip(text_indices.tolist(), runs.tolist()):
            matches = automaton.matches(tokens[start:end].tolist())
            for position, (state, length) in enumerate(
                matches, start - bounds[text_idx] + 1
            ):
                for width, window_id in self.windows[state]:
                    if width <= length:
                        yield text_idx, position - width, position, window_id


class Decontaminator:
    """Match documents against a benchmark with ``item_id`` and ``text`` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items with no
    words match nothing. Items with a null id match but are not reported, and rows that share an id
    are reported as one item. Each automaton indexes about ``automaton_bytes`` of item text and uses
    roughly 100 times that much memory in each Python worker. With multiple automata, the Bloom
    prefilter is sized to the total item text, capped at ``filter_bytes``.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        thresholds: MatchThresholds = MatchThresholds(),
        automaton_bytes: int = 2 << 20,
        filter_bytes: int = 128 << 20,
    ) -> None:
        items_df = benchmark.selectExpr(
            "string(item_id) AS item_id", "string(text) AS text"
        )
        items_df = items_df.filter("text != ''").distinct()
        total_bytes = items_df.select(zeroifnull(F.sum(octet_length("text")))).first()[
            0
        ]
        num_shards = total_bytes // automaton_bytes + 1
        broadcast = benchmark.sparkSession.sparkContext.broadcast
        bloom_filter = WindowFilter.empty(min(total_bytes, filter_bytes))
        self._indexes = []
        for shard_id in range(num_shards):
            shard = items_df.filter(
                f"pmod(hash(item_id, text), {num_shards}) = {shard_id}"
            ).toArrow()
            words = TokenizedTexts.of(
                shard["text"].combine_chunks(), LETTERS_AND_DIGITS
            )
            widths = [
                thresholds.window(length) for length in np.diff(words.bounds).tolist()
            ]
            index = _ItemIndex.of(shard["item_id"].to_pylist(), words, widths)
            self._indexes.append(broadcast(tuple(index)))
            bloom_filter.add(words, np.array(widths, np.int64))
        self._windows = broadcast(tuple(bloom_filter)) if num_shards > 1 else None

    def inspect(self, docs: DataFrame) -> DataFrame:
        """Add match result columns for the full ``text`` of every row, including duplicate rows.

        ``n_words`` and ``n_hit`` count total and matched words; both are 0 for null text. ``spans``
        holds the merged, half-open ranges of matched words, and ``item_ids`` the matched items,
        sorted as strings. ``clean_text`` is the text with the spans removed, or null if there are
        no spans. Existing columns with these names are overwritten.
        """
        result_col = unique_column_name(docs, "_findings")
        scanned_df = self._scanned(docs, result_col)
        return expand_struct(
            scanned_df, col(result_col).dropFields("matches_again")
        ).drop(result_col)

    def clean(self, docs: DataFrame, max_hit_ratio: float = 0.5) -> DataFrame:
        """Remove matched spans from ``text`` and update ``n_chars`` if that column exists.

        A document is dropped if more than ``max_hit_ratio`` of its words match, or if removing the
        spans creates a new match. Everything else is unchanged, including null and empty texts.
        """
        result_col = unique_column_name(docs, "_findings")
        rescan_col = unique_column_name(docs, "_after_cutting")
        result = col(result_col)
        clean_text = col(result_col).clean_text

        def drop_contaminated(df: DataFrame) -> DataFrame:
            df = df.filter(
                (result.n_hit <= max_hit_ratio * result.n_words) & ~result.matches_again
            )
            # The last automaton already rescanned the cleaned text in the same Python worker.
            if other_indexes := self._indexes[:-1]:
                df = _with_match_results(
                    materialize(df),
                    f"{result_col}.clean_text",
                    rescan_col,
                    other_indexes,
                )
                df = df.filter(f"{rescan_col}.n_hit = 0").drop(rescan_col)
            return df

        updates = {"text": coalesce(clean_text, "text")}
        if "n_chars" in docs.columns:
            length = F.length(clean_text).cast(docs.schema["n_chars"].dataType)
            updates["n_chars"] = coalesce(length, "n_chars")
        return (
            self._scanned(docs, result_col, drop_contaminated)
            .withColumns(updates)
            .drop(result_col)
        )

    def _scanned(
        self,
        docs: DataFrame,
        result_col: str,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add match results as ``result_col``, applying ``filter_fn`` to the rows that may match."""
        if self._windows is None:
            return filter_fn(
                _with_match_results(docs, "text", result_col, self._indexes)
            )
        prefilter = apply_in_chunks(
            partial(_prefilter_texts, self._windows), _MATCH_RESULT_TYPE, col("text")
        )
        prefiltered_df = docs.withColumn(result_col, prefilter)
        is_candidate = col(result_col).isNull()
        candidates_df = materialize(
            prefiltered_df.filter(is_candidate).drop(result_col)
        )
        scanned_df = _with_match_results(
            candidates_df, "text", result_col, self._indexes
        )
        return prefiltered_df.filter(~is_candidate).union(filter_fn(scanned_df))


def _with_match_results(
    docs: DataFrame, text: str, result_col: str, indexes: list[Broadcast]
) -> DataFrame:
    first_scan, *other_scans = (partial(_find_matches, index) for index in indexes)
    docs = docs.withColumn(
        result_col, apply_in_chunks(first_scan, _MATCH_RESULT_TYPE, col(text))
    )
    for scan in other_scans:
        merged = apply_in_chunks(scan, _MATCH_RESULT_TYPE, col(text), col(result_col))
        docs = materialize(docs).withColumn(result_col, merged)
    return docs


def _prefilter_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Return empty match results for texts the Bloom filter rules out, and null for candidates."""
    words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
    is_candidate = WindowFilter(*shared.value).suspects(words)
    return pa.array(_empty_match_results(words), _MATCH_RESULT_TYPE, mask=is_candidate)


def _empty_match_results(words: TokenizedTexts) -> list[tuple]:
    return [
        (length, 0, [], [], None, False) for length in np.diff(words.bounds).tolist()
    ]


def _find_matches(
    shared: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    index = _ItemIndex(*shared.value)
    words = TokenizedTexts.of(texts, LETTERS_AND_DIGITS)
    word_counts = np.diff(words.bounds).tolist()
    spans = defaultdict(list)
    seen_windows = defaultdict(set)
    item_ids = defaultdict(set)
    for row, start, end, window_id in index.occurrences(words):
        _append_span(spans[row], start, end)
        if window_id not in seen_windows[row]:
            seen_windows[row].add(window_id)
            item_ids[row].update(index.item_ids[window_id])
    for row, previous in enumerate([] if earlier is None else earlier.to_pylist()):
        all_spans = [
            *spans.pop(row, []),
            *((span["start"], span["end"]) for span in previous["spans"]),
        ]
        for start, end in sorted(all_spans, key=lambda span: span[1]):
            _append_span(spans[row], start, end)
        item_ids[row].update(previous["item_ids"])

    clean_texts = {
        row: _remove_spans(*as_bytes(texts[row : row + 1]), hits)
        for row, hits in spans.items()
    }
    clean_words = TokenizedTexts.of(
        pa.array(clean_texts.values(), pa.string()), LETTERS_AND_DIGITS
    )
    rematched = {clean_idx for clean_idx, *_ in index.occurrences(clean_words)}
    results = _empty_match_results(words)
    for clean_idx, (row, hits) in enumerate(spans.items()):
        n_hit = sum(end - start for start, end in hits)
        matched_ids = sorted(item_ids[row])
        results[row] = (
            word_counts[row],
            n_hit,
            hits,
            matched_ids,
            clean_texts[row],
            clean_idx in rematched,
        )
    return pa.array(results, _MATCH_RESULT_TYPE)


def _append_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging overlapping or adjacent ones. Spans must be added in ``end`` order."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    words = _WORD_PATTERN.finditer(text.translate(LETTERS_AND_DIGITS))
    offsets = np.fromiter((word.span() for word in words), (np.int64, 2))
    boundaries = [
        offset
        for start, end in spans
        for offset in (offsets[start, 0], offsets[end - 1, 1])
    ]
    retained_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    return b"".join(text[start:end] for start, end in retained_ranges).decode(
        errors="replace"
    )
