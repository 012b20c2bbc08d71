"""A Bloom filter (Bloom, 1970) of word n-grams, used to rule out texts that contain none of them."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import xxhash

from duebook.llm.texts import TokenizedTexts

# Odd multipliers: _ROLL is the base of the rolling n-gram hash, and each of _PICKS derives one bit
# position from that hash.
_ROLL, *_PICKS = np.random.default_rng(0).integers(2**64, size=9, dtype=np.uint64) | 1


class WindowFilter(NamedTuple):
    """A Bloom filter of word n-grams. Overfilling it adds false positives, never false negatives.

    Attributes:
        bits: the bit array, packed eight bits per element.
        widths: the lengths, in words, of the n-grams that have been added.
    """

    bits: np.ndarray
    widths: set[int]

    @classmethod
    def empty(cls, num_bytes: int) -> Self:
        """Create an empty filter of ``num_bytes`` bytes."""
        return cls(np.zeros(max(num_bytes, 1), np.uint8), set())

    def add(self, words: TokenizedTexts, widths: np.ndarray) -> None:
        """Add every n-gram of each text, where n is that text's entry in ``widths``."""
        self.widths.update(widths.tolist())
        for width, text_indices, hashes in self._windows(words):
            hashes = hashes[widths[text_indices] == width]
            for multiplier in _PICKS:
                np.bitwise_or.at(self.bits, *self._bit_of(hashes * multiplier))

    def suspects(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an n-gram in the filter."""
        is_candidate = np.zeros(len(words.bounds) - 1, bool)
        for _, text_indices, hashes in self._windows(words):
            for multiplier in _PICKS:
                byte_indices, masks = self._bit_of(hashes * multiplier)
                is_set = (self.bits[byte_indices] & masks) > 0
                text_indices = text_indices[is_set]
                hashes = hashes[is_set]
            is_candidate[text_indices] = True
        return is_candidate

    def _windows(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the text indices and rolling hashes of all n-grams of that width."""
        vocabulary, word_ids = words.numbered()
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64)[
            word_ids
        ]
        text_indices = np.repeat(
            np.arange(len(words.bounds) - 1), np.diff(words.bounds)
        )
        hashes = np.zeros(len(text_indices) + 1, np.uint64)
        for offset in range(max(self.widths, default=0)):
            hashes = hashes[:-1] * _ROLL + word_hashes[offset:]
            if offset + 1 in self.widths:
                in_same_text = text_indices[: len(hashes)] == text_indices[offset:]
                yield offset + 1, text_indices[offset:][in_same_text], hashes[
                    in_same_text
                ]

    def _bit_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (hashes >> 24) % (8 * len(self.bits))
        return (bit_indices >> 3).astype(np.intp), (1 << (bit_indices & 7)).astype(
            np.uint8
        )
