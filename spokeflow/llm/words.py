"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Sequence

import numpy as np

from spokeflow.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Translation tables that map word bytes to 1 and delimiters to 0.
NON_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Words:
    """Ordered word offsets for a batch of texts, where a word is a maximal run of ``word_bytes``.

    Word ``i`` is ``data[starts[i]:stops[i]]`` and belongs to text ``text_of[i]``; ``counts`` holds the
    word count of each text.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NON_SPACE) -> None:
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.counts = np.diff(
            np.searchsorted(
                self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
            )
        )
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def pieces(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Split each word into chunks of up to ``size`` bytes. ``size`` must not exceed 8.

        Returns a hash per chunk, covering its content and position in the word, and the chunk count per word.
        """
        n_chunks = (self.stops - self.starts + size - 1) // size
        positions = concat_ranges(0, n_chunks)
        starts = np.repeat(self.starts, n_chunks) + positions * size
        lengths = np.minimum(np.repeat(self.stops, n_chunks) - starts, size)
        packed_bytes = (
            sliding_uint64_view(self.data)[starts] & _PREFIX_BYTE_MASKS[lengths]
        )
        return (
            mix64(
                packed_bytes
                + (positions * 8 + lengths).view(np.uint64) * HASH_MULTIPLIER
            ),
            n_chunks,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunk_hashes, n_chunks = self.pieces(8)
        return np.diff(
            np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
        )

    def ngrams(self, word_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram. N-grams never span multiple texts."""
        n_windows = max(len(word_hashes) - n + 1, 0)
        ngram_hashes = word_hashes[:n_windows].copy()
        for offset in range(1, n):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[n - 1 : n - 1 + n_windows]
        )
        return ngram_hashes[start_indices], start_indices

    def count_by_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.text_of[selection], minlength=len(self.counts))
