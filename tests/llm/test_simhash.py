import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from duebook.llm.pivot_search import PivotSearch, block_masks, find_candidate_pairs
from duebook.llm.queries import near_duplicates
from duebook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from duebook.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_sample_rows,
    spaced_words,
)
from tests.support import configured, make_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = spaced_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints: list[int]) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    roots = np.arange(len(bits))
    while (
        (new_roots := np.where(adjacency, roots, len(bits)).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return roots.tolist()


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, among: int = 63
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_sample_data_matches_brute_force(spark, sample_dir):
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    fingerprints = [reference_fingerprint(row["text"]) for row in docs]
    assert collect_rows(near_duplicates(spark, sample_dir)) == [
        (row["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
        for row, fingerprint, root in zip(
            docs, fingerprints, reference_components(fingerprints)
        )
    ]


def test_edge_case_and_long_texts_match_brute_force(spark):
    long_text = random_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "one two THREE",
        long_text,
        f"{long_text} and more",
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    actual = collect_rows(
        near_duplicate_groups(make_documents_df(spark, texts).coalesce(1))
    )
    assert [fingerprint % 2**64 for _, fingerprint, _ in actual] == fingerprints
    assert [root for *_, root in actual] == reference_components(fingerprints)
    assert actual[-1][2] == len(texts) - 2


@pytest.mark.parametrize("tile_rows", [8, 1024])
def test_components_match_brute_force_for_chains_and_dense_clusters(spark, tile_rows):
    rng = random.Random(3)
    chain = [rng.getrandbits(63)]
    for step in range(30):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 8 == 7 else 4))
    cluster = [
        flip_random_bits(rng, chain[0], rng.randint(2, 8), among=24) for _ in range(500)
    ]
    fingerprints = sorted({*chain, *cluster})
    df = make_df(spark, {"fingerprint": "bigint"}, [(fp,) for fp in fingerprints])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        roots = dict(collect_rows(PivotSearch(tile_rows=tile_rows).components(df)))
    assert [roots.get(fp, fp) for fp in fingerprints] == [
        fingerprints[root] for root in reference_components(fingerprints)
    ]


def test_pivots_prune_nearly_all_distant_pairs():
    fingerprints, pivots = np.split(
        np.random.default_rng(4).integers(2**64, size=532, dtype="u8"), [500]
    )
    fingerprints[1] = fingerprints[0] ^ np.uint64(0b1111)
    pairs = np.hstack(
        list(find_candidate_pairs(np.zeros(500), fingerprints, pivots, 4))
    )
    assert [0, 1] in np.sort(pairs.T).tolist() and pairs.shape[1] < 125


@pytest.mark.parametrize("rows", [0, 10**7, 10**11])
def test_similar_fingerprints_share_a_bucket_at_any_row_count(rows):
    rng = random.Random(5)
    masks = block_masks(rows, 4)
    differences = [flip_random_bits(rng, 0, 4, among=64) for _ in range(2000)]
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )
    assert all(rows / 2 ** (mask % 2**64).bit_count() <= 512 for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_deduplication_keeps_exactly_one_row_per_group(spark, broadcast_bytes):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, "alone"), (None, "alone"), (9, None), (8, ""), (3, "single")]
    docs_df = make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    extra_columns = {
        name: lit(1) for name in ("fingerprint", "identity", "_identity", "row")
    }
    with configured(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        deduped_df = drop_near_duplicates(docs_df.withColumns(extra_columns))
    assert deduped_df.columns == ["doc_id", "text", *extra_columns]
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (2, text_a.upper()),
        (3, "single"),
        *sorted([(7, text_b), (7, text_c)]),
        (8, ""),
        (None, "alone"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
