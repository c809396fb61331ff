"""Shingle sets, their MinHash signatures, and the sequential test that compares two signatures."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import xxhash

from spokeflow.llm.arrays import lengths_to_offsets, distinct, mix64
from spokeflow.llm.words import Words

_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` consecutive
    words. A shorter text forms a single shingle, and a text without words has an empty shingle set.

    A pair exactly at the threshold shares no band with probability at most ``miss_probability``. A pair is pruned
    only if its posterior probability of reaching the threshold, summed over all batches, is also below that bound.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        return ceil(
            log(self.miss_probability)
            / log(1 - (self.min_percent / 100) ** self.band_rows)
        )

    @cached_property
    def n_hashes(self) -> int:
        """The signature length: enough hashes for all bands, rounded up to whole batches. Each is truncated to 16 bits."""
        return (
            ceil(self.n_bands * self.band_rows / self.batch_hashes) * self.batch_hashes
        )

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative hash matches required after each batch (Satuluri and Parthasarathy, "BayesLSH", 2012).

        Under a uniform prior, ``m`` matches among ``n`` hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass above ``t`` is the probability that a Binomial(n + 1, t) is at most ``m``.
        """
        t = self.min_percent / 100
        sample_sizes = range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes)
        tails = (
            accumulate(comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n))
            for n in sample_sizes
        )
        return [
            sum(mass < self.miss_probability / len(sample_sizes) for mass in tail)
            for tail in tails
        ]

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the full shingle set of a text."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[i:] for i in range(min(self.shingle_words, len(words))))),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)

    def sketch(self, texts: list[bytes]) -> dict[str, Sequence]:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        words = Words([text.lower() for text in texts])
        word_hashes = words.hashes()
        shingle_hashes, shingle_starts = words.ngrams(word_hashes, self.shingle_words)
        shingle_hashes = mix64(shingle_hashes)
        word_bounds = lengths_to_offsets(words.counts)
        bounds = np.searchsorted(shingle_starts, word_bounds)
        multipliers = mix64(np.arange(self.n_hashes)).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(texts), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        sizes, digests = [], []
        for i, signature in enumerate(min_hashes):
            shingle_set = distinct(shingle_hashes[bounds[i] : bounds[i + 1]])
            if 0 < words.counts[i] < self.shingle_words:
                shingle_set = np.array(
                    [
                        xxhash.xxh3_64_intdigest(
                            word_hashes[word_bounds[i] : word_bounds[i + 1]]
                        )
                    ],
                    np.uint64,
                )
            sizes.append(len(shingle_set))
            digests.append(xxhash.xxh3_128_digest(shingle_set))
            odd_hashes = shingle_set.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                np.minimum(
                    signature,
                    (odd_hashes[start : start + _SHINGLES_PER_BATCH] * multipliers).min(
                        axis=0
                    ),
                    out=signature,
                )
        signatures = [row.tobytes() for row in mix64(min_hashes).astype(np.uint16)]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return {
            "n_shingles": np.array(sizes),
            "digest_high": high,
            "digest_low": low,
            "signature": signatures,
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidate pairs one batch of hashes at a time, and return the row indices of those not pruned."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(
            np.hsplit(signatures, len(self.fewest_matches)), self.fewest_matches
        ):
            matches += np.count_nonzero(batch[left] == batch[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first matching band for each pair of rows. Assumes each pair shares a band."""
        banded = signatures[:, : self.n_bands * self.band_rows]
        matches = (banded[left] == banded[right]).reshape(
            len(left), self.n_bands, self.band_rows
        )
        return np.logical_and.reduce(
            [matches[:, :, row] for row in range(self.band_rows)]
        ).argmax(axis=1)
