"""Approximate nearest neighbours by inner product, using multiprobe p-stable hashing.

Vectors are hashed by direction, in separate bands of similar norm (Yan et al., "Norm-Ranging
LSH", 2018). Buckets are grouped into cells, the unit of Spark partitioning, and a query is shuffled
only to the cells whose buckets it probes. Candidates are scored exactly within each cell, and the
top results from all hash tables are merged.

A shallow first pass gives each query a lower bound on its k-th best score (column ``floor``). Any
better candidate must lie within a known angle, which sets the probe depth of the second pass, and
tasks emit only the candidates that reach the bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    desc,
    expr,
    lit,
    nvl,
    row_number,
    struct,
)

from duebook.llm.stable_hashing import StableHashes
from duebook.operators.skew import (
    broadcast_if_small,
    repartition_for_explode,
    lookup_join,
)
from duebook.storage import materialize

_BANDS_PER_DOUBLING = 2
_SHALLOW_COSINE = 0.9
_TILE_KEYS = ["cell", "member_part", "query_part"]

# Matrix product rounding is not reproducible, so products only shortlist, with this tolerance.
_MARGIN = 1e-12


@dataclass(frozen=True)
class _NormBand:
    """Vectors of similar norm. Each table has ``cells`` cells, numbered from ``first_cell``."""

    level: int
    longest: float
    hashes: StableHashes
    first_cell: int
    cells: int
    shallow_depth: int

    def cell_of(self, tables: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return self.first_cell + tables * self.cells + (buckets >> 16) % self.cells


@dataclass(frozen=True)
class MultiprobeSearch:
    """Multiprobe LSH index and search parameters. Nothing is fitted on a sample.

    Attributes:
        tables: the number of hash tables. More tables need fewer candidates, but each shuffles the
            vectors again.
        success: the estimated probability of finding a neighbour that scores exactly the query's
            lower bound. Closer ones are found more often, so recall is higher. 1 is exact search.
        width: the width of a hash slot, for unit vectors.
        bucket_rows: the target number of unrelated vectors per bucket.
        cell_rows: the target number of vectors, and of queries, that a task holds at a time.
        max_depth: the maximum probes per table. Queries that need more scan the band exhaustively.
        seed: the random seed for the projections.
    """

    tables: int = 8
    success: float = 0.95
    width: float = 3.0
    bucket_rows: int = 64
    cell_rows: int = 4096
    max_depth: int = 16_384
    seed: int = 0

    def nearest(
        self, queries: DataFrame, candidates: DataFrame, k: int = 20
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` found.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
        exact inner product in double precision, ties go to the smaller id, and a query never
        matches its own id. If there are fewer than ``k`` candidates, all are returned. Rows with a
        null id are dropped, as are vectors that are null, zero, or have null or non-finite
        components. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically
        smallest vector.
        """
        # Ties go to smaller ids, so only the first k + 1 duplicates of a vector can be returned.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        corpus = (
            _valid_embeddings(candidates)
            .withColumn("copy", duplicate_rank)
            .filter(f"copy <= {k + 1}")
        )
        corpus = materialize(corpus.drop("copy"))
        queries = materialize(_valid_embeddings(queries))
        dimensions = (
            corpus.union(queries).selectExpr("nvl(max(size(vector)), 1)").first()[0]
        )
        bands = self._bands(corpus, dimensions)
        index = corpus.mapInArrow(
            partial(_index_vectors, bands, dimensions),
            f"{corpus.schema.toDDL()}, cell long, bucket long",
        )
        cell_sizes = materialize(index.groupBy("cell").agg(count("*").alias("members")))

        def search(query_df: DataFrame, shallow: bool) -> DataFrame:
            schema = f"{query_df.schema.toDDL()}, cell long, buckets array<long>"
            probe_fn = partial(
                _generate_probes,
                bands,
                dimensions,
                shallow,
                self.success,
                self.max_depth,
            )
            probes = materialize(
                repartition_for_explode(query_df).mapInArrow(probe_fn, schema)
            )
            # A lower bound needs only about k candidates per table, across all the probed cells.
            cells_probed = max(
                (min(band.cells, band.shallow_depth) for band in bands), default=1
            )
            k_per_tile = math.ceil(k / cells_probed) if shallow else k
            return self._score_cells(index, cell_sizes, probes, dimensions, k_per_tile)

        neg_inf = lit(-math.inf)
        first_pass = materialize(
            _merge_top_k(search(queries.withColumn("floor", neg_inf), shallow=True), k)
        )
        lower_bounds = first_pass.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded_queries = queries.join(lower_bounds, "id", "left").withColumn(
            "floor", nvl("floor", neg_inf)
        )
        return _merge_top_k(
            first_pass.drop("rank").unionByName(search(bounded_queries, shallow=False)),
            k,
        )

    def _bands(self, corpus: DataFrame, dimensions: int) -> list[_NormBand]:
        """Build the norm bands.

        The range of a double bounds how many are collected; normalised vectors form a single band.
        """
        band_stats = corpus.groupBy("level").agg(F.max("length"), count("*")).collect()
        bands, first_cell = [], 0
        for level, max_norm, n_rows in sorted(band_stats):
            n_buckets = n_rows / self.bucket_rows
            hashes = StableHashes.draw(
                dimensions, self.tables, n_buckets, self.width, self.seed
            )
            n_cells = math.ceil(n_rows / self.cell_rows)
            # With more buckets, the shallow pass must probe deeper to get equally tight bounds.
            depth = math.ceil(math.sqrt(n_buckets) / 2)
            bands.append(_NormBand(level, max_norm, hashes, first_cell, n_cells, depth))
            first_cell += self.tables * n_cells
        return bands

    def _score_cells(
        self,
        index: DataFrame,
        cell_sizes: DataFrame,
        probes: DataFrame,
        dimensions: int,
        k: int,
    ) -> DataFrame:
        """Cogroup probes and vectors by cell and score them, salting skewed cells into tiles."""
        salt_factors = (
            probes.groupBy("cell")
            .count()
            .join(cell_sizes, "cell")
            .selectExpr(
                "cell",
                f"int(greatest(round(members / {self.cell_rows}), 1)) AS member_parts",
                f"int(greatest(round(count / {self.cell_rows}), 1)) AS query_parts",
            )
        )
        salt_factors = broadcast_if_small(materialize(salt_factors))

        def with_tile_keys(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return lookup_join(df, salt_factors, ["cell"], "inner").selectExpr(
                *df.columns,
                f"pmod(hash(id), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )

        return (
            with_tile_keys(index, "member", "query")
            .groupBy(_TILE_KEYS)
            .cogroup(with_tile_keys(probes, "query", "member").groupBy(_TILE_KEYS))
            .applyInArrow(
                lambda candidates, queries: _score_tile(
                    candidates, queries, dimensions, k
                ),
                "query_id long, vec_id long, score double",
            )
        )


def _valid_embeddings(embeddings: DataFrame) -> DataFrame:
    norm_sql = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    return (
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .withColumn("length", expr(norm_sql))
        .filter("id IS NOT NULL AND length > 0 AND length < double('inf')")
        .groupBy("id")
        .agg(F.min(struct("vector", "length")).alias("least"))
        .selectExpr("id", "least.*")
        .withColumn("level", expr(f"int(round(log2(length) * {_BANDS_PER_DOUBLING}))"))
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches, deduplicating those found by several tables."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(rank_window)).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    vectors = pa.chunked_array(pa.table(rows)["vector"]).combine_chunks()
    mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = vectors.flatten().to_numpy()
    return matrix


def _index_vectors(
    bands: list[_NormBand], dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for band in bands:
            rows = batch.filter(batch["level"].to_numpy() == band.level)
            unit_vectors = (
                _to_matrix(rows, dimensions) / rows["length"].to_numpy()[:, None]
            )
            for table, buckets in enumerate(band.hashes.buckets(unit_vectors).T):
                with_cell = rows.append_column(
                    "cell", pa.array(band.cell_of(table, buckets))
                )
                yield with_cell.append_column("bucket", pa.array(buckets))


def _generate_probes(
    bands: list[_NormBand],
    dimensions: int,
    shallow: bool,
    success: float,
    max_depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per query and cell with the buckets to probe; null means scan the whole cell."""
    for batch in batches:
        norms = batch["length"].to_numpy()
        unit_vectors = _to_matrix(batch, dimensions) / norms[:, None]
        for band in bands:
            if shallow:
                for probes in band.hashes.first_probes(
                    unit_vectors, _SHALLOW_COSINE, band.shallow_depth
                ):
                    yield _group_probes_by_cell(batch, band, *probes)
                continue
            min_cosines = batch["floor"].to_numpy() / norms / band.longest
            needs_scan = min_cosines <= 1 + _MARGIN
            eligible = np.flatnonzero(needs_scan & (min_cosines > 0) & (success < 1))
            for idx, *probes in band.hashes.probes(
                unit_vectors[eligible], min_cosines[eligible], success, max_depth
            ):
                needs_scan[eligible[idx]] = False
                yield _group_probes_by_cell(batch, band, eligible[idx], *probes)
            scan_queries = batch.filter(needs_scan)
            for cell in range(
                band.first_cell, band.first_cell + band.cells * needs_scan.any()
            ):
                with_cell = scan_queries.append_column(
                    "cell", pa.repeat(cell, len(scan_queries))
                )
                yield with_cell.append_column(
                    "buckets", pa.nulls(len(with_cell), pa.list_(pa.int64()))
                )


def _group_probes_by_cell(
    batch: pa.RecordBatch,
    band: _NormBand,
    query_idx: np.ndarray,
    tables: np.ndarray,
    buckets: np.ndarray,
) -> pa.RecordBatch:
    group_keys = band.cell_of(tables, buckets) * len(batch) + query_idx
    order = np.argsort(group_keys)
    starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    cells, rows = np.divmod(group_keys[order[starts]], len(batch))
    bucket_lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)), buckets[order]
    )
    return (
        batch.take(rows)
        .append_column("cell", pa.array(cells))
        .append_column("buckets", bucket_lists)
    )


def _iter_probed_buckets(
    candidates: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield each probed bucket's query indices and its slice of the bucket-sorted candidates."""
    bucket_lists = queries["buckets"].combine_chunks()
    candidate_buckets = candidates["bucket"].to_numpy()
    yield np.flatnonzero(bucket_lists.is_null()), slice(0, len(candidate_buckets))
    probed = bucket_lists.flatten().to_numpy()
    order = np.argsort(probed)
    probed, query_idx = (
        probed[order],
        bucket_lists.value_parent_indices().to_numpy()[order],
    )
    buckets, starts, sizes = np.unique(
        candidate_buckets, return_index=True, return_counts=True
    )
    lefts, rights = (
        np.searchsorted(probed, buckets, side) for side in ("left", "right")
    )
    for left, right, start, size in np.column_stack([lefts, rights, starts, sizes])[
        rights > lefts
    ]:
        yield query_idx[left:right], slice(start, start + size)


def _score_tile(
    candidates: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    candidates = candidates.sort_by("bucket")
    candidate_matrix = _to_matrix(candidates, dimensions)
    query_matrix = _to_matrix(queries, dimensions)
    margins = (
        _MARGIN
        * queries["length"].to_numpy()
        * candidates["length"].to_numpy().max(initial=0)
    )
    lower_bounds = queries["floor"].to_numpy() - margins
    shortlist = []
    for query_idx, bucket_slice in _iter_probed_buckets(candidates, queries):
        scores = query_matrix[query_idx] @ candidate_matrix[bucket_slice].T
        meets_bound = scores >= lower_bounds[query_idx, None]
        # Keep k + 1 candidates, since one may be the query itself.
        if np.count_nonzero(meets_bound) > (k + 1) * len(query_idx):
            cutoffs = np.partition(scores, -k - 1)[:, -k - 1] - margins[query_idx]
            lower_bounds[query_idx] = np.maximum(lower_bounds[query_idx], cutoffs)
            meets_bound = scores >= lower_bounds[query_idx, None]
        rows, columns = np.nonzero(meets_bound)
        shortlist.append([query_idx[rows], columns + bucket_slice.start])

    query_idx, candidate_idx = np.hstack(shortlist)
    query_ids = queries["id"].to_numpy()[query_idx]
    vec_ids = candidates["id"].to_numpy()[candidate_idx]
    scores = np.zeros(len(candidate_idx))
    for query_values, candidate_values in zip(
        query_matrix.T.copy(), candidate_matrix.T.copy()
    ):
        scores += query_values[query_idx] * candidate_values[candidate_idx]
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )
