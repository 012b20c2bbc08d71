import math
import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from duebook.llm.mixing import MixtureConfig
from duebook.llm.queries import source_mix
from duebook.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, spaced_words
from tests.support import assert_same_rows, configured, make_df, collect_rows

DOCUMENT_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}
MIXTURE = MixtureConfig((3, 1, 2), scale=1.5)


def reference_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sources, cycle([3, 1, 2]))),
        {},
        1.5 * source_sizes.total(),
    )
    while True:
        shares = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_balanced(actual: list, docs: list[tuple]) -> None:
    doc_sizes = {doc_id: len(spaced_words(text)) for doc_id, _, text in docs}
    assert {row.doc_id: row.size for row in actual} == doc_sizes and len(actual) == len(
        docs
    )
    source_sizes = Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += doc_sizes[doc_id]
    for source, target in reference_targets(source_sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.02
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-3 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-4)


@pytest.fixture(scope="module")
def uneven() -> list[tuple]:
    rng = random.Random(1)
    sources = ["a", "B", "é", "\U0001f600", "\uffee", "", None]
    rows = [
        (rng.choice(sources), "w " * int(rng.paretovariate(1) * 9)) for _ in range(400)
    ]
    rows += [("hot", "a copy of five words")] * 1500 + [
        ("long", "w " * 30_000),
        ("long", "w"),
    ]
    rows += [("a", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def test_source_mix_balances_sample_data(spark, sample_dir):
    docs = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_sample_rows(sample_dir, "documents")
    ]
    actual = source_mix(spark, sample_dir).collect()
    assert_balanced(actual, docs)
    assert all(row.taken == row.size * row.copies for row in actual)


def test_skewed_sources_are_balanced_regardless_of_partitioning(spark, uneven):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, uneven)
    assigned_df = MIXTURE.assign_copies(docs_df)
    assert_balanced(assigned_df.collect(), uneven)
    conf_overrides = {"spark.sql.shuffle.partitions": "3", BROADCAST_BYTES_SETTING: "0"}
    with configured(spark, conf_overrides):
        assert_same_rows(MIXTURE.assign_copies(docs_df.repartition(5)), assigned_df)


def test_mix_replicates_and_drops_whole_rows(spark):
    rows = [
        (1, "up", "a b"),
        (1, "up", "a b"),
        (2, "off", "c d"),
        (None, None, "e"),
        (3, "up", ""),
    ]
    extra_columns = {name: lit("x") for name in ("size", "row", "copies", "copy")}
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)
    mixed_df = MixtureConfig({"up": 12, None: 1}, scale=13 / 7, max_copies=3).mix(
        docs_df
    )
    assert mixed_df.columns == docs_df.columns
    assert collect_rows(mixed_df, "doc_id", "copy", "size", "copies") == [
        *((1, copy, "x", "x") for copy in (1, 1, 2, 2, 3, 3)),
        (None, 1, "x", "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert MIXTURE.mix(make_df(spark, DOCUMENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [((),), ((1, -1),), ((1,), math.nan), ((1,), 1, 0)]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MixtureConfig(*settings)
