"""Counts tokens per text within a task, without materializing token id lists."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokeflow.llm.arrays import lengths_to_offsets
from spokeflow.llm.tokenizer_files import encode_texts
from spokeflow.llm.words import WHITE_SPACE

_MEMO_WORDS = 1 << 21
_MAX_CACHED_WORD_BYTES = 32
_UNKNOWN = -1

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "\u0120"


def _sure_cuts(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of the byte pairs that a byte-level tokenizer always splits into separate words.

    Splits occur where whitespace begins and where an ASCII letter is followed by an ASCII non-letter, except
    inside added tokens.
    """
    byte_values = np.arange(256)
    is_space = np.isin(byte_values, list(WHITE_SPACE))
    is_letter = np.array([bytes([byte]).isalpha() for byte in byte_values])
    split_table = np.outer(~is_space, is_space) | np.outer(
        is_letter, ~is_letter & (byte_values < 128)
    )
    for added_token in tokenizer.get_added_tokens_decoder().values():
        for pair in pairwise(added_token.content.encode()):
            split_table[pair] = False
    return split_table.ravel()


def _split(texts: list[bytes], split_table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return a flat word array with each text's offsets into it."""
    joined = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    split_points = (
        np.flatnonzero(split_table[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
    )
    # Non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3, and whitespace runs must not be split.
    split_points = split_points[
        (data[split_points - 2] != 0xC2)
        & ~np.isin(data[split_points - 3], (0xE1, 0xE2, 0xE3))
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ), np.searchsorted(word_offsets, text_offsets)


class TokenCounter:
    """Counts tokens per text. With ``by_word`` (byte-level tokenizers only), sums per-word counts and caches recent ones."""

    def __init__(
        self, tokenizer: Tokenizer | SentencePieceProcessor, by_word: bool
    ) -> None:
        self._tokenizer = tokenizer
        self._sure_cuts = _sure_cuts(tokenizer) if by_word else None
        self._memo: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        if self._sure_cuts is None:
            return self._encode_and_count(texts)
        words, word_bounds = _split(texts, self._sure_cuts)
        dict_encoded = words.dictionary_encode()
        counts = self._count_words(dict_encoded.dictionary.to_pylist())
        return np.diff(
            lengths_to_offsets(counts[dict_encoded.indices.to_numpy()])[word_bounds]
        )

    def _encode_and_count(self, texts: list[bytes]) -> np.ndarray:
        encoded = encode_texts(
            self._tokenizer, [text.decode(errors="replace") for text in texts]
        )
        return np.fromiter(map(len, encoded), np.int64, len(texts))

    def _count_new(self, words: list[bytes]) -> list[int]:
        """Count tokens in uncached words. Words of ASCII letters with at most one leading space skip pre-tokenization."""
        alpha_mask = [word.removeprefix(b" ").isalpha() for word in words]
        tokenize = self._tokenizer.model.tokenize
        fallback_counts = iter(
            self._encode_and_count(
                [word for word, is_alpha in zip(words, alpha_mask) if not is_alpha]
            ).tolist()
        )
        return [
            (
                len(tokenize(word.decode().replace(" ", _BYTE_LEVEL_SPACE)))
                if is_alpha
                else next(fallback_counts)
            )
            for word, is_alpha in zip(words, alpha_mask)
        ]

    def _count_words(self, words: list[bytes]) -> np.ndarray:
        cache = self._memo
        if len(cache) > _MEMO_WORDS:
            cache.clear()
        counts = np.array([cache.get(word, _UNKNOWN) for word in words], np.int64)
        cache_misses = np.flatnonzero(counts == _UNKNOWN)
        new_words = [words[idx] for idx in cache_misses.tolist()]
        counts[cache_misses] = new_counts = self._count_new(new_words)
        cache.update(
            {
                word: n
                for word, n in zip(new_words, new_counts)
                if len(word) <= _MAX_CACHED_WORD_BYTES
            }
        )
        return counts
