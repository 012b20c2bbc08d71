"""Cluster 64-bit fingerprints within a Hamming distance threshold, using pivot distance tables.

Each fingerprint gets a row of distances to fixed reference fingerprints, the pivots. By the
triangle inequality, the largest coordinate difference between two rows is a lower bound on the
distance between their fingerprints. Pairs are pruned on this bound, and the rest are verified.

A task holds the table of one bucket at a time. Bucketing uses the pigeonhole principle, so it has
no false negatives: close fingerprints must agree on all but a few of their bit blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    xxhash64,
)

from duebook.operators.components import connected_components
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.storage import materialize

_FINGERPRINT_BITS = 64
_MEAN_BUCKET_ROWS = 128


@dataclass(frozen=True)
class PivotSearch:
    """Pivot-based Hamming distance search. Only ``max_distance`` affects the result.

    Attributes:
        max_distance: the maximum Hamming distance between linked fingerprints.
        pivots: the number of pivots, which is the width of the distance table.
        tile_rows: buckets with more fingerprints are split into parts of about this size.
    """

    max_distance: int = 4
    pivots: int = 32
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _FINGERPRINT_BITS:
            raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}.")

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` to ``root``, the smallest value in its connected component.

        The input must be materialized and distinct. Roots themselves have no output row. A bucket
        skewed by near-duplicates is first searched part by part, which already connects most of
        them. Only the fingerprints outside its largest component are then compared across parts.
        """
        bucketed = self._bucketed(fingerprints)
        hot_buckets = materialize(self._parts(bucketed, "bucket").filter("parts > 1"))
        bucketed = lookup_join(bucketed, broadcast_if_small(hot_buckets), ["bucket"])
        tile_expr = "xxhash64(bucket, pmod(hash(fingerprint, bucket), coalesce(parts, 1))) AS tile"
        roots = connected_components(
            self._links(bucketed.selectExpr(tile_expr, "fingerprint"))
        )
        if not hot_buckets.isEmpty():
            tiles = self._tiles_across_parts(
                bucketed.filter("parts > 1").drop("parts"), roots
            )
            roots = connected_components(roots.union(self._links(tiles)))
        return roots.toDF("fingerprint", "root")

    def _bucketed(self, fingerprints: DataFrame) -> DataFrame:
        masks = block_masks(fingerprints.count(), self.max_distance)
        keys = [
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
        ]
        return fingerprints.select("fingerprint", explode(array(keys)).alias("bucket"))

    def _parts(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / self.tile_rows).alias("parts"))

    def _tiles_across_parts(self, bucketed: DataFrame, roots: DataFrame) -> DataFrame:
        """Pair each part outside a bucket's largest component with every part of that bucket."""
        members = materialize(
            lookup_join(
                bucketed, roots.toDF("fingerprint", "root"), ["fingerprint"]
            ).withColumn("root", coalesce("root", "fingerprint"))
        )
        bucket_layout = (
            members.groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(
                max_by("root", struct("count", "root")).alias("largest"),
                ceil((F.sum("count") - F.max("count")) / self.tile_rows).alias(
                    "stray_parts"
                ),
                ceil(F.max("count") / self.tile_rows).alias("core_parts"),
            )
            .filter("stray_parts > 0")
        )
        part_expr = """if(root = largest,
            stray_parts + pmod(hash(fingerprint), core_parts),
            pmod(hash(fingerprint), stray_parts))"""
        paired_parts_expr = (
            "sequence(0, stray_parts + if(root = largest, 0, core_parts) - 1)"
        )
        return (
            lookup_join(members, bucket_layout, ["bucket"], "inner")
            .selectExpr(
                "bucket",
                "fingerprint",
                f"{part_expr} AS part",
                f"explode({paired_parts_expr}) AS other",
            )
            .selectExpr(
                "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
                "fingerprint",
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        pivots = np.random.default_rng(0).integers(
            2**_FINGERPRINT_BITS, size=self.pivots, dtype=np.uint64
        )
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(_search_tiles, pivots, self.max_distance),
                "one long, other long",
            )
        )


def block_masks(num_rows: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two close fingerprints match under at least one.

    Larger inputs get more and wider masks, which keeps the mean bucket size small.
    """
    required_bits = np.log2(max(num_rows / _MEAN_BUCKET_ROWS, 1))
    num_blocks = max_distance + 1
    while (
        num_blocks < _FINGERPRINT_BITS
        and _FINGERPRINT_BITS * (1 - max_distance / num_blocks) < required_bits
    ):
        num_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _search_tiles(
    pivots: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges with the same connectivity as the verified pairs, at most one per fingerprint."""
    for tiles, fingerprints in _rebatch_by_tile(batches):
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        bits = fingerprints.view(np.uint64)
        for left, right in find_candidate_pairs(tiles, bits, pivots, max_distance):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = _union_sets(
                roots, inverse[left[is_match]], inverse[right[is_match]]
            )
        non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"one": distinct[non_root], "other": distinct[roots[non_root]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input that is sorted by tile, so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_tiles, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield complete_tiles
    yield pending


def find_candidate_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-tile pairs whose pivot lower bound is at most ``max_distance``.

    The table is sorted by distance to the first pivot, so each row is compared only with the window
    of following rows that this pivot does not rule out. The scan is vectorized across all windows,
    one offset at a time.
    """
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    order = np.lexsort((distances[0], tiles))
    tiles = tiles[order]
    distances = distances.take(order, axis=1)
    rows = np.arange(len(order))
    for offset in range(1, len(order)):
        rows = rows[rows + offset < len(order)]
        in_window = distances[0, rows + offset] - distances[0, rows] <= max_distance
        rows = rows[in_window & (tiles[rows + offset] == tiles[rows])]
        if not len(rows):
            return
        lower_bound = abs(
            distances.take(rows + offset, axis=1) - distances.take(rows, axis=1)
        ).max(axis=0)
        candidates = rows[lower_bound <= max_distance]
        yield order[candidates], order[candidates + offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair, compressing every path to the set's smallest member."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
