"""LSH tables based on 2-stable projections (Datar et al., 2004), with query-directed probing.

Each hash function quantises a Gaussian projection into slots, and a bucket combines the slots of
several hash functions. A query probes its own and nearby buckets (Lv et al., "Multi-Probe LSH",
2007) in descending order of their estimated probability of containing a neighbour.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Parallel arrays with one entry per probe: query index, table index and bucket id.
Probes = tuple[np.ndarray, np.ndarray, np.ndarray]

_PROBE_OFFSETS = np.array([-1, 0, 1])
_INITIAL_PROBE_DEPTH = 64
_PROBE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class StableHashes:
    """The hash functions of all LSH tables. Inputs must be unit vectors.

    Attributes:
        directions: projection vectors divided by the slot width, shape (tables, hashes, dimensions).
        offsets: random shifts of the slot boundaries, shape (tables, hashes).
        multipliers: random coefficients that combine slots into a bucket id, one per hash function.
        width: the slot width.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    width: float

    @classmethod
    def draw(
        cls,
        dimensions: int,
        num_tables: int,
        num_buckets: float,
        width: float,
        seed: int,
    ) -> Self:
        """Sample random hash functions for every table.

        Each table gets enough of them that unrelated vectors collide with probability at most
        ``1 / num_buckets``.
        """
        ratio = width / math.sqrt(2)
        boundary_term = math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_term
        num_hashes = max(
            math.ceil(math.log(max(num_buckets, 1), 1 / collision_prob)), 1
        )
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((num_tables, num_hashes, dimensions)) / width,
            rng.random((num_tables, num_hashes)),
            rng.integers(2**63, size=num_hashes),
            width,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return (
            np.floor(self._project(vectors) + self.offsets).astype(np.int64)
            @ self.multipliers
        )

    def likeliest(
        self, vectors: np.ndarray, cosines: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``depth`` buckets and their probabilities per query and table, best first.

        Given a query's projection, a neighbour's projection is normally distributed, with mean
        equal to their cosine similarity times the query's projection and standard deviation equal
        to the sine. The hash functions are independent, so the top buckets can be built one hash
        at a time by extending only the top prefixes.
        """
        cosines = cosines[:, None, None]
        means = (cosines * self._project(vectors) + self.offsets)[..., None]
        stddevs = np.sqrt(np.maximum(1 - cosines**2, 1e-9))[..., None] / self.width
        slots = np.floor(means).astype(np.int64) + _PROBE_OFFSETS
        lower_cdf, upper_cdf = (
            _normal_cdf((edge - means) / stddevs) for edge in (slots, slots + 1)
        )

        shape = (len(vectors), len(self.offsets), -1)
        buckets, probs = np.zeros((*shape[:2], 1), np.int64), np.ones((*shape[:2], 1))
        for j, multiplier in enumerate(self.multipliers):
            slot_probs = upper_cdf[:, :, j, :, None] - lower_cdf[:, :, j, :, None]
            buckets = (
                buckets[:, :, None] + slots[:, :, j, :, None] * multiplier
            ).reshape(shape)
            probs = (probs[:, :, None] * slot_probs).reshape(shape)
            top_indices = np.argsort(-probs, kind="stable")[..., :depth]
            buckets, probs = (
                np.take_along_axis(arr, top_indices, -1) for arr in (buckets, probs)
            )
        return buckets, probs

    def first_probes(
        self, vectors: np.ndarray, cosine: float, depth: int
    ) -> Iterator[Probes]:
        """Yield the top ``depth`` buckets per table, assuming neighbours at the given cosine."""
        for queries in self._in_chunks(np.arange(len(vectors)), depth):
            buckets, _ = self.likeliest(
                vectors[queries], np.full(len(queries), cosine), depth
            )
            rows, tables, _ = np.indices(buckets.shape).reshape(3, -1)
            yield queries[rows], tables, buckets.ravel()

    def probes(
        self,
        vectors: np.ndarray,
        cosines: np.ndarray,
        target_recall: float,
        max_depth: int,
    ) -> Iterator[Probes]:
        """Yield the fewest probes needed to find a neighbour with probability ``target_recall``.

        Each query selects buckets across all tables in descending order of probability. A query
        that would need a probe depth greater than ``max_depth`` gets no probes.
        """
        pending = np.arange(len(vectors))
        depth = min(_INITIAL_PROBE_DEPTH, max_depth)
        while len(pending) and 0 < depth <= max_depth:
            unresolved = []
            for queries in self._in_chunks(pending, depth):
                buckets, probs = self.likeliest(
                    vectors[queries], cosines[queries], depth
                )
                probe_mask = _select_probes(probs, target_recall)
                unresolved.append(queries[~probe_mask.any(axis=(1, 2))])
                rows, tables, _ = np.nonzero(probe_mask)
                yield queries[rows], tables, buckets[probe_mask]
            pending = np.concatenate(unresolved)
            depth = depth * 4

    def _in_chunks(self, queries: np.ndarray, depth: int) -> list[np.ndarray]:
        chunk_size = max(_PROBE_BATCH_SIZE // (depth * len(self.offsets)), 1)
        return np.split(queries, range(chunk_size, len(queries), chunk_size))

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(vectors, self.directions, (1, 2))


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to about four decimal places (Page, 1977)."""
    return 0.5 + 0.5 * np.tanh(math.sqrt(2 / math.pi) * x * (1 + 0.044715 * x * x))


def _select_probes(probs: np.ndarray, target_recall: float) -> np.ndarray:
    """Return a mask of each query's most probable buckets that together reach ``target_recall``.

    No buckets are selected for a query that cannot reach the target. Probabilities are additive
    within a table, and a neighbour is missed only if every table misses it.
    """
    neg_log_miss = -np.log(np.maximum(1 - np.cumsum(probs, axis=-1), 1e-12))
    gains = np.diff(neg_log_miss, prepend=0).reshape(len(probs), -1)
    flat_probs = probs.reshape(len(probs), -1)
    order = np.argsort(-flat_probs, kind="stable")
    meets_target = (
        -np.expm1(-np.cumsum(np.take_along_axis(gains, order, 1), axis=1))
        >= target_recall
    )
    queries = np.arange(len(probs))
    cutoffs = np.where(
        meets_target[:, -1],
        flat_probs[queries, order[queries, meets_target.argmax(axis=1)]],
        np.inf,
    )
    return probs >= cutoffs[:, None, None]
