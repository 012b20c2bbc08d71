"""Vectorised text processing, in chunks small enough to limit Python worker memory usage."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 19
_BATCH_BYTES = 5 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _build_translation_table(is_word_char: Callable[[str], bool]) -> bytes:
    """Build a byte table that lower-cases A-Z and maps non-word ASCII characters to spaces."""
    return bytes(
        code if code > 127 or is_word_char(chr(code)) else SPACE for code in range(256)
    ).lower()


# Translation tables that define word characters. Non-ASCII characters are always word characters.
NON_SPACES = _build_translation_table(
    lambda character: character not in string.whitespace
)
LETTERS_AND_DIGITS = _build_translation_table(str.isalnum)
LETTERS = _build_translation_table(str.isalpha)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured. Results are unaffected.

    With Spark's default, a batch of documents is tens of megabytes, and each task holds several
    copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))


def iter_chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``size`` bytes excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    split_points = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_in_chunks(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column,
    *other_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` and the same rows of ``other_cols``."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(from_arrow_type(return_type))
    def chunked_udf(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in each filter on its result.
    return chunked_udf.asNondeterministic()(text.cast("string"), *other_cols)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def segment_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


@dataclass(frozen=True)
class TokenizedTexts:
    """The normalised words of a chunk of texts.

    Attributes:
        joined: the concatenated bytes of all words, each followed by one space.
        starts: the byte offset of each word in ``joined``, followed by the length of ``joined``.
        bounds: the index of each text's first word, followed by the total word count.
    """

    joined: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = NON_SPACES) -> Self:
        """Tokenize texts using the word characters of ``translation_table``. Nulls have no words."""
        raw_texts = as_bytes(texts)
        normalized = np.frombuffer(
            b" ".join([*raw_texts, b""]).translate(translation_table), np.uint8
        )
        in_word = normalized != SPACE
        prev_in_word = np.roll(in_word, 1)
        joined = normalized[in_word | prev_in_word]
        text_starts = segment_bounds([len(text) + 1 for text in raw_texts])
        return cls(
            joined.tobytes(),
            np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1]),
            np.searchsorted(np.flatnonzero(in_word & ~prev_in_word), text_starts),
        )

    def numbered(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it.

        Vocabulary entries include their trailing space.
        """
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)
        encoded = words.dictionary_encode()
        return as_bytes(encoded.dictionary), encoded.indices.to_numpy()
