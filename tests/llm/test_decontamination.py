import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from duebook.llm import decontamination
from duebook.llm.decontamination import Decontaminator, MatchThresholds
from duebook.llm.queries import benchmark_overlap
from duebook.llm.suffix_automaton import SuffixAutomaton
from duebook.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def reference_overlaps(
    texts: list, items: list, ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, matched word count and item IDs by brute-force n-gram lookup."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    sizes, results = set(map(len, ngram_index)), []
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results.append(
            (len(words), len(hit_positions), sorted(map(str, item_ids - {None})))
        )
    return results


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9)), st.text("abcd"), st.none() | st.integers(1, 4)
)
def test_automaton_returns_longest_match_at_each_position(items, text, limit):
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0 or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    matches = SuffixAutomaton.of(item.encode() for item in items).matches(
        text.encode(), limit
    )
    assert [length for _, length in matches] == [min(n, limit or n) for n in expected]


@pytest.mark.parametrize("automaton_bytes", [100, 1 << 20])
def test_overlapping_and_edge_case_items_match_brute_force(spark, automaton_bytes):
    items = [(n, random_text(n, 2 + n % 9, vocabulary=4)) for n in range(14)]
    items += [
        items[5],
        (5, "one"),
        (None, "two three"),
        (20, None),
        (21, ""),
        (22, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(100 + n, n, vocabulary=5) for n in range(60)),
    ]
    texts.append(f"{random_text(7, 200_000)} {items[8][1].upper()}")
    decontaminator = Decontaminator(
        make_df(spark, ITEM_SCHEMA, items), MatchThresholds(4), automaton_bytes
    )
    actual = (
        decontaminator.inspect(make_documents_df(spark, texts).coalesce(2))
        .orderBy("doc_id")
        .collect()
    )
    assert [(r.n_words, r.n_hit, r.item_ids) for r in actual] == reference_overlaps(
        texts, items, 4
    )
    for row in actual:
        assert (row.clean_text is None) == (row.n_hit == 0)
        assert not row.n_hit or len(words_of(row.clean_text)) == row.n_words - row.n_hit


def test_sample_data_overlaps_match_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    overlaps = reference_overlaps([row["text"] for row in docs], items, 10)
    assert any(n_hit for _, n_hit, _ in overlaps)
    assert collect_rows(benchmark_overlap(spark, sample_dir)) == [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row, (n_words, n_hit, ids) in zip(docs, overlaps)
    ]


def test_coverage_threshold_detects_partial_match_of_short_item(spark):
    decontaminator = Decontaminator(
        make_df(spark, ITEM_SCHEMA, [(1, "a b c d e f")]), MatchThresholds(10, 0.6)
    )
    result_df = decontaminator.inspect(
        make_documents_df(spark, ["x b c d e x", "x b c d x"])
    )
    assert collect_rows(result_df, "doc_id", "n_hit", "clean_text") == [
        (0, 4, "x  x"),
        (1, 0, None),
    ]


def test_clean_removes_matched_spans_and_preserves_other_data(spark):
    decontaminator = Decontaminator(make_df(spark, ITEM_SCHEMA, [(1, "red fox")]))
    texts = [
        "Él vió: RED, fox! ayer",
        "red fox ran",
        "a b red red fox fox c",
        "a red hen",
    ]
    texts += [None, ""]
    extra_columns = {"n_chars": lit(99), "n_hit": lit("x"), "_findings": lit("y")}
    docs_df = make_documents_df(spark, texts).withColumns(extra_columns)
    assert collect_rows(
        decontaminator.clean(docs_df.union(docs_df.filter("doc_id = 3")))
    ) == [
        (0, "Él vió: ! ayer", 14, "x", "y"),
        *[(3, "a red hen", 99, "x", "y")] * 2,
        (4, None, 99, "x", "y"),
        (5, "", 99, "x", "y"),
    ]


@pytest.mark.parametrize(("filter_bytes", "most_stored"), [(1, 54), (1 << 20, 4)])
def test_sharded_automata_match_single_automaton_and_materialize_only_candidates(
    spark, monkeypatch, filter_bytes, most_stored
):
    items = [random_text(n, 12) for n in range(6)]
    first_half, second_half = (
        " ".join(items[2].split()[start : start + 6]) for start in (0, 6)
    )
    texts = [f"{random_text(10, 40)} {items[0]} and {items[1]}", items[3]]
    texts += [
        f"{random_text(11, 40)} {first_half} {item} {second_half}" for item in items[4:]
    ]
    texts += [None, "", *(random_text(100 + n, 30) for n in range(50))]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"a.b": lit(1), "_findings": lit("mine")}
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, enumerate(items))
    materialized_dfs = []
    expected = collect_rows(Decontaminator(benchmark_df).clean(docs_df))
    assert [row[0] for row in expected] == [0, *range(4, len(texts))]

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    sharded = Decontaminator(
        benchmark_df, automaton_bytes=150, filter_bytes=filter_bytes
    )
    assert collect_rows(sharded.clean(docs_df)) == expected
    assert max(df.count() for df in materialized_dfs) == most_stored
    assert sharded.clean(docs_df.limit(0)).isEmpty()


def test_handles_empty_inputs(spark):
    decontaminator = Decontaminator(make_df(spark, ITEM_SCHEMA, []))
    assert collect_rows(decontaminator.clean(make_documents_df(spark, ["a b"]))) == [
        (0, "a b")
    ]
    assert decontaminator.inspect(make_documents_df(spark, [])).collect() == []
