"""Vectorized tokenization of text batches into NumPy arrays of characters, words and shingles."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.batches import sizes_to_offsets, to_bytes_and_offsets, expand_segments

# Two token patterns. Each matches identically in Python, Spark and DuckDB, on text or UTF-8 bytes.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The increment and the multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values to decorrelate similar inputs."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_uint64(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the pseudorandom 64-bit values at ``indices`` in the streams seeded by ``seeds``."""
    return mix64(seeds + indices.astype(np.uint64) * STRIDE)


def build_translation_table(word_pattern: str, fold_case: bool = True) -> bytes:
    """Build a ``bytes.translate`` table that maps non-word bytes to spaces.

    If ``fold_case`` is set, ASCII letters are lowercased before matching ``word_pattern``.
    """
    all_bytes = bytes(range(256)).lower() if fold_case else bytes(range(256))
    return bytes(
        byte if re.fullmatch(word_pattern, chr(byte)) else ord(" ")
        for byte in all_bytes
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the text offsets."""
    texts = _append_space(texts)
    utf32 = str(to_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


class Words:
    """A batch of texts tokenized into words with a table from ``build_translation_table``.

    ``counts`` holds the word count of each text. ``owners`` (text index), ``positions`` (zero-based
    index within the text), ``left`` (words remaining in the text, including this one) and
    ``hashes`` have one element per word.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        data, offsets = to_bytes_and_offsets(_append_space(texts))
        self._data = data.tobytes().translate(table) + b" " * 8
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.owners, self.positions = expand_segments(self.counts)
        self.left = self.counts[self.owners] - self.positions
        self.hashes = self._hash_words()

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        combined = self.hashes.copy()
        for offset in range(1, width):
            extended = combined[:-offset] * STRIDE + self.hashes[offset:]
            np.copyto(combined[:-offset], extended, where=self.left[:-offset] > offset)
        return mix64(combined)

    def starts_shingle(self, width: int) -> np.ndarray:
        """Return a mask of shingle starts. A text of fewer than ``width`` words is one shingle."""
        return (self.left >= width) | (self.positions == 0)

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Join the words in each inclusive index range ``first`` to ``last`` with single spaces."""
        spans = zip(self._starts[first].tolist(), self._ends[last].tolist())
        joined = [b" ".join(self._data[start:end].split()) for start, end in spans]
        return pa.array(joined, pa.string())

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte blocks."""
        lengths = self._ends - self._starts
        word_idx, block_idx = expand_segments((lengths + 7) // 8)
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        excess_bits = (
            8 * np.maximum(8 * (block_idx + 1) - lengths[word_idx], 0)
        ).astype(np.uint64)
        blocks = sliding_view[self._starts[word_idx] + 8 * block_idx] << excess_bits
        block_hashes = random_uint64(mix64(blocks) + excess_bits, block_idx + 1)
        return np.add.reduceat(block_hashes, np.flatnonzero(block_idx == 0))


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
