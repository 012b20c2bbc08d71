"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are computed in one pass over the texts and deduplicated before the similarity search,
so any number of exact duplicates is searched as a single row.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from duebook.llm.columns import unique_column_name
from duebook.llm.pivot_search import PivotSearch
from duebook.llm.texts import (
    TokenizedTexts,
    segment_bounds,
    apply_in_chunks,
    segment_sums,
)
from duebook.operators.skew import broadcast_if_small, lookup_join
from duebook.storage import materialize

_HASH_SEED = 42


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash: a bitwise majority vote over XXH64 hashes of word shingles.

    Ties give a 0 bit. A-Z is lower-cased, words are split on ASCII whitespace, and every occurrence
    of a shingle counts. A text with fewer than ``shingle_words`` words is a single shingle. Nulls
    and texts with no words return 0.
    """
    return apply_in_chunks(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, search: PivotSearch = PivotSearch()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the component) for
    every input row, including duplicate rows. Other columns are ignored. Texts with no words form
    one component. Rows with a null id are clustered like any other; ``component_id`` is null only
    if every id in the component is null.
    """
    hashed_df = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    grouped_df = _with_component_min_rank(hashed_df, col("doc_id"), search)
    return grouped_df.select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, search: PivotSearch = PivotSearch()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the smallest id, nulls last.

    Ties on the id, including duplicate rows, are broken by row content.
    """
    identity = struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("content"),
    )
    hashed_df = materialize(
        docs.select(
            identity.alias("identity"),
            fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    duplicates_df = materialize(
        _with_component_min_rank(hashed_df, col("identity"), search)
        .groupBy("identity")
        .agg(expr("bool_or(identity <=> first) AS stays"), count("*").alias("rows"))
        .filter("NOT stays OR rows > 1")
    )
    join_key = unique_column_name(docs, "_identity")

    def join_on_identity(keys_df: DataFrame, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(keys_df.select(col("identity").alias(join_key)))
        return docs.join(lookup_df, identity == col(join_key), how)

    unique_df = join_on_identity(duplicates_df, "left_anti")
    tied_keys_df = duplicates_df.filter("stays")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df = (
        join_on_identity(tied_keys_df, "left_semi")
        .select(identity, struct("*"))
        .toDF("identity", "row")
    )
    deduped_df = tied_df.groupBy("identity").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduped_df.select("row.*"))


def _with_component_min_rank(
    hashed_df: DataFrame, rank: Column, search: PivotSearch
) -> DataFrame:
    """Add ``first``, the minimum ``rank`` in each row's connected component of fingerprints."""
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    )
    components_df = lookup_join(
        distinct_df, search.components(distinct_df), ["fingerprint"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    min_ranks_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    lookup_df = lookup_join(components_df.drop("first"), min_ranks_df, ["root"]).drop(
        "root"
    )
    return lookup_join(hashed_df, lookup_df, ["fingerprint"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    bounds = segment_bounds(shingle_counts)
    first_word = np.arange(bounds[-1]) + np.repeat(
        words.bounds[:-1] - bounds[:-1], shingle_counts
    )
    starts = words.starts[first_word]
    ends = words.starts[first_word + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        words.joined.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )

    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = segment_sums(hashes.view(np.int64) >> bit & 1, bounds, np.int64)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)
