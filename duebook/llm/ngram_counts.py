"""Compute, for every token in a corpus, the global counts of the n-grams that end at it.

One row per token would be many times the size of the text, so documents are stored in blocks of
about a million tokens. A block sends each distinct n-gram once, with its local count, to the shard
that owns that hash range, and the shard responds with the global counts in the same order. Counts
are never pruned, collected or broadcast.

With a very large number of shards, requests would be tiny and each shard would receive one from
every block. In that case, intermediate relays pre-aggregate the requests of a few thousand blocks.
The counts are the same, and no task sees even the most frequent n-gram more than a few thousand
times.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from duebook.llm.texts import TokenizedTexts, as_bytes, segment_bounds, iter_chunks
from duebook.operators.skew import get_shuffle_partitions
from duebook.storage import materialize

_BLOCK_BYTES = 6 << 20
_SHARD_TOKENS = 1 << 20
_MAX_FAN_OUT = 8192
_BLOCK_SCHEMA = """doc_ids array<long>, trains array<boolean>, lengths array<long>,
    vocabulary binary, tokens binary, size long, training_size long, training_texts long"""
_REQUEST_SCHEMA = "block long, shard int, hashes binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard int, totals binary, types long"

# Sentinel hashes for the end-of-text token and the start-of-text context.
_END, _START = np.uint64(0), np.uint64(1)

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenBlock:
    """Whole documents concatenated into one token sequence, each followed by an end-of-text token.

    Attributes:
        doc_ids: the id of each document.
        trains: per-token mask, true for the training tokens that are counted.
        bounds: the start offset of each document, followed by the end offset of the last.
        vocabulary: the sorted, distinct 64-bit hashes of the tokens.
        tokens: each token's index into ``vocabulary``.
    """

    doc_ids: pa.Array
    trains: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Self:
        """Deserialize a block from its stored row."""
        return cls(
            pa.array(row["doc_ids"], pa.int64()),
            np.repeat(row["trains"], row["lengths"]),
            segment_bounds(row["lengths"]),
            _unpack_sorted(row["vocabulary"]),
            _unpack(row["tokens"]),
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, starting each with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram that ends at each token."""
        hashes = token_hashes = self.vocabulary[self.tokens]
        for _ in range(1, n):
            hashes = (
                self.preceding(hashes, _START) * _HASH_MULTIPLIERS[0] + token_hashes
            )
            hashes = (hashes ^ (hashes >> 31)) * _HASH_MULTIPLIERS[1]
        return hashes

    def places(self, n: int) -> np.ndarray:
        """Return each token's index into the block's sorted, distinct n-grams."""
        return (
            self.tokens if n == 1 else np.unique(self.ngrams(n), return_inverse=True)[1]
        )


@dataclass(frozen=True)
class CorpusTotals:
    """The number of tokens, distinct tokens and documents in the training split."""

    tokens: int
    types: int
    texts: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized token blocks and the shard responses that hold their global n-gram counts."""

    blocks: DataFrame
    answers: DataFrame
    totals: CorpusTotals

    def map_blocks(
        self, func: Callable[[TokenBlock, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts, one array per order starting at 1.

        ``TokenBlock.places`` gives each token's index into these arrays.
        """
        by_block = self.blocks.groupBy("block").cogroup(self.answers.groupBy("block"))
        return by_block.applyInArrow(
            lambda block, responses: func(*_assemble_block_counts(block, responses)),
            schema,
        )


def count_ngrams(docs: DataFrame, trains: Column, order: int) -> CountedCorpus:
    """Count the n-grams, up to ``order`` tokens long, of the rows for which ``trains`` is true."""
    texts = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        trains.eqNullSafe(True).alias("trains"),
    )
    encoded = texts.mapInArrow(_encode_blocks, _BLOCK_SCHEMA)
    blocks = materialize(encoded.withColumn("block", monotonically_increasing_id()))
    sums = (
        zeroifnull(F.sum(name)) for name in ("size", "training_size", "training_texts")
    )
    num_tokens, num_train_tokens, num_train_docs = blocks.select(*sums).first()
    num_shards = max(
        math.ceil(num_tokens / _SHARD_TOKENS), get_shuffle_partitions(docs)
    )
    num_splits = math.ceil(num_shards / _MAX_FAN_OUT)
    num_ranges = math.ceil(num_shards / num_splits)

    def compute_responses(n: int) -> DataFrame:
        requests = blocks.mapInArrow(
            partial(_emit_count_requests, n, num_ranges), _REQUEST_SCHEMA
        )
        responses = (
            _aggregate_by_shard(requests)
            if num_splits == 1
            else _aggregate_via_relays(requests, num_ranges, num_splits)
        )
        return materialize(responses.withColumn("n", lit(n)))

    responses_by_order = [compute_responses(n) for n in range(1, order + 1)]
    vocab_size = responses_by_order[0].select(zeroifnull(F.sum("types"))).first()[0]
    totals = CorpusTotals(num_train_tokens, vocab_size, num_train_docs)
    return CountedCorpus(blocks, reduce(DataFrame.union, responses_by_order), totals)


def _aggregate_by_shard(asked: DataFrame) -> DataFrame:
    return asked.groupBy("shard").applyInArrow(_aggregate_shard, _RESPONSE_SCHEMA)


def _aggregate_via_relays(
    asked: DataFrame, num_ranges: int, num_splits: int
) -> DataFrame:
    """Aggregate in two stages, with ``num_splits`` relays and as many shards per hash range.

    A relay sends its merged requests to the shards as if it were a block.
    """
    relay_id = expr(f"shard * {num_splits}L + pmod(xxhash64(block), {num_splits})")
    by_relay = materialize(asked.withColumn("relay", relay_id)).groupBy("relay")

    def forward_requests(requests: pa.Table) -> pa.Table:
        hashes, counts, _ = _merge_requests(requests)
        return pa.table(
            _build_request_batch(
                requests["relay"][0].as_py(), hashes, counts, num_ranges * num_splits
            )
        )

    def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        totals = np.concatenate(
            list(map(_unpack, as_bytes(responses.sort_by("shard")["totals"])))
        )
        return _build_responses(
            requests,
            _merge_requests(requests)[2],
            totals,
            responses["types"].to_numpy().sum(),
        )

    shard_responses = materialize(
        _aggregate_by_shard(by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA))
    )
    return by_relay.cogroup(shard_responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _pack(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.copy().view(f"u{packed[0]}").ravel()


def _pack_sorted(hashes: np.ndarray) -> bytes:
    return _pack(np.diff(hashes, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"], _BLOCK_BYTES):
            tokenized = TokenizedTexts.of(batch["text"][chunk])
            distinct_words, token_ids = tokenized.numbered()
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct_words), np.uint64)
            vocabulary, vocab_indices = np.unique(
                np.append(hashes, _END), return_inverse=True
            )
            lengths = np.diff(tokenized.bounds) + 1
            train_mask = batch["trains"][chunk].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_ids": pa.array(
                        [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                    ),
                    "trains": [train_mask],
                    "lengths": [lengths],
                    "vocabulary": [_pack_sorted(vocabulary)],
                    "tokens": [
                        _pack(
                            np.insert(
                                vocab_indices[token_ids],
                                tokenized.bounds[1:],
                                vocab_indices[-1],
                            )
                        )
                    ],
                    "size": [lengths.sum()],
                    "training_size": [lengths[train_mask].sum()],
                    "training_texts": [train_mask.sum()],
                }
            )


def _emit_count_requests(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = TokenBlock.of(row)
        ngrams = block.ngrams(n)
        hashes, counts = np.unique(ngrams, return_counts=True)
        held_out_hashes, held_out_counts = np.unique(
            ngrams[~block.trains], return_counts=True
        )
        counts[np.searchsorted(hashes, held_out_hashes)] -= held_out_counts
        yield _build_request_batch(row["block"], hashes, counts, shards)


def _build_request_batch(
    block: int, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    shard_ids, sizes = np.unique(
        (hashes >> 32) * np.uint64(shards) >> 32, return_counts=True
    )
    split_points = np.cumsum(sizes)[:-1]
    return pa.record_batch(
        {
            "block": np.full(len(shard_ids), block),
            "shard": shard_ids.astype(np.int32),
            "hashes": [_pack_sorted(part) for part in np.split(hashes, split_points)],
            "counts": [_pack(part) for part in np.split(counts, split_points)],
        }
    )


def _merge_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each request's indices into them."""
    hashes = [_unpack_sorted(packed) for packed in as_bytes(asked["hashes"])]
    counts = np.concatenate([_unpack(packed) for packed in as_bytes(asked["counts"])])
    distinct_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    split_points = np.cumsum([len(part) for part in hashes])[:-1]
    return (
        distinct_hashes,
        np.bincount(inverse, counts).astype(np.int64),
        np.split(inverse, split_points),
    )


def _aggregate_shard(asked: pa.Table) -> pa.Table:
    _, totals, request_indices = _merge_requests(asked)
    return _build_responses(asked, request_indices, totals, np.count_nonzero(totals))


def _build_responses(
    asked: pa.Table, request_indices: list[np.ndarray], totals: np.ndarray, types: int
) -> pa.Table:
    """Build one response per request. Only the first holds the distinct training n-gram count."""
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "totals": [_pack(totals[indices]) for indices in request_indices],
            "types": [types, *[0] * (len(request_indices) - 1)],
        }
    )


def _assemble_block_counts(
    block_table: pa.Table, responses: pa.Table
) -> tuple[TokenBlock, list[np.ndarray]]:
    responses = responses.sort_by([("n", "ascending"), ("shard", "ascending")])
    parts_by_order: dict[int, list[np.ndarray]] = {}
    for n, packed in zip(responses["n"].to_pylist(), as_bytes(responses["totals"])):
        parts_by_order.setdefault(n, []).append(_unpack(packed))
    counts = [
        np.concatenate(parts).astype(np.int64) for parts in parts_by_order.values()
    ]
    return TokenBlock.of(block_table.to_pylist()[0]), counts
