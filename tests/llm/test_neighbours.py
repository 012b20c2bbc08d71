import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.llm.neighbours import MultiprobeSearch
from duebook.llm.queries import nearest_neighbours
from duebook.llm.stable_hashing import StableHashes
from tests.llm.support import read_sample_rows
from tests.support import collect_rows


def make_embeddings_df(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def brute_force_knn(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = {(q, v, s) for q, _, v, s in actual} & {(q, v, s) for q, _, v, s in expected}
    return len(hits) / len(expected)


def search(spark, vectors: dict, k: int, **settings) -> list[tuple]:
    df = make_embeddings_df(spark, vectors.items())
    return collect_rows(
        MultiprobeSearch(**settings).nearest(df.filter("vec_id % 20 = 0"), df, k)
    )


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(sample_dir, "embeddings")
    }
    assert (
        compute_recall(
            collect_rows(nearest_neighbours(spark, sample_dir)),
            brute_force_knn(vectors, 20),
        )
        >= 0.9
    )


@pytest.mark.parametrize("success", [0.9, 1])
def test_recall_with_varying_norms_and_skewed_cells(spark, success):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0] + 1e-3 * rng.standard_normal((1000, 16))
    matrix[1:900:3] = 3 * matrix[1]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    actual = search(spark, vectors, 10, success=success, bucket_rows=8, cell_rows=64)
    assert compute_recall(actual, brute_force_knn(vectors, 10)) >= success


def test_probes_are_ordered_by_probability_and_match_estimated_hit_rate():
    rng = np.random.default_rng(2)
    queries, orthogonal = rng.standard_normal((2, 2000, 48))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    orthogonal -= queries * (queries * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    hashes = StableHashes.draw(48, 8, 2000, width=3, seed=0)
    cosines = np.full(2000, 0.8)
    assert (np.diff(hashes.likeliest(queries[:9], cosines[:9], 50)[1]) <= 0).all()
    query_idx, tables, buckets = np.hstack(
        list(hashes.probes(queries, cosines, 0.9, 4096))
    )

    def compute_hit_rate(vectors: np.ndarray) -> float:
        return (
            len(set(query_idx[hashes.buckets(vectors)[query_idx, tables] == buckets]))
            / 2000
        )

    assert compute_hit_rate(0.8 * queries + 0.6 * orthogonal) == pytest.approx(
        0.9, abs=0.04
    )
    assert compute_hit_rate(orthogonal) < 0.15


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (3, [9.0, 9.0]),
    ]
    rows += [
        (4, [-1.0, 0.0]),
        (6, [0.5]),
        (None, [1.0, 1.0]),
        (20, None),
        (40, [0.0, 0.0]),
    ]
    rows += [
        (60, [1.0, None]),
        (80, [math.nan, 1.0]),
        (100, [math.inf, 1.0]),
        (120, []),
    ]
    df = make_embeddings_df(spark, rows).withColumns(
        {"id": lit("x"), "score": lit("y")}
    )
    result_df = MultiprobeSearch().nearest(df.filter("vec_id % 20 = 0"), df)
    assert collect_rows(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, 0.5),
        (0, 4, 4, -1.0),
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(0, [1.0])])
    for queries_df, candidates_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert MultiprobeSearch().nearest(queries_df, candidates_df).collect() == []
