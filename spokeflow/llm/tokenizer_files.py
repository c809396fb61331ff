"""Tokenizer files, read once on the driver and broadcast to the executors."""

import hashlib
import json
import os
import re
from collections.abc import Sequence
from importlib.metadata import version
from itertools import batched, chain
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Characters with the Unicode White_Space property, for use in Python and Java regex character classes.
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"

_SPACED_WORD_PATTERN = re.compile(
    f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++"
)
_MEMO_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_TEXTS_PER_BATCH = 4096


class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The path defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Only the driver
    needs access to the file. Truncation and padding are always disabled.
    """

    def __init__(self, path: str | None = None) -> None:
        file_path = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        if file_path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file_path} is too large to send to every task")
        self._content = file_path.read_bytes()
        self._settings = (
            json.loads(self._content) if file_path.suffix == ".json" else None
        )

    def load(self) -> Tokenizer | SentencePieceProcessor:
        """Create a new tokenizer using the library that matches the file format."""
        if self._settings is None:
            return SentencePieceProcessor(model_proto=self._content)
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the tokenizer so that each Python worker loads it only once."""
        return spark.sparkContext.broadcast(self.load())

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the file content and the tokenizer library's name and version."""
        library = "sentencepiece" if self._settings is None else "tokenizers"
        return hashlib.sha256(
            f"{library} {version(library)}\n".encode() + self._content
        ).hexdigest()

    def is_byte_level(self) -> bool:
        """Return whether this is plain byte-level BPE, where encoding a text word by word gives the same ids.

        Its tokens never cross from non-whitespace into whitespace, or from a letter into a non-letter.
        """
        if self._settings is None:
            return False
        pre_tokenizer, decoder = (
            self._settings[key] or {} for key in ("pre_tokenizer", "decoder")
        )
        return (
            self._settings["normalizer"] is None
            and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not self._settings["model"].get("dropout")
            and all(map(_starts_at_word_boundary, self._settings["added_tokens"]))
        )


def _starts_at_word_boundary(added_token: dict) -> bool:
    flags = added_token["lstrip"], added_token["rstrip"], added_token["single_word"]
    return bool(re.fullmatch(r"[<\[][!-~]*", added_token["content"])) and not any(flags)


def encode_texts(
    tokenizer: Tokenizer | SentencePieceProcessor, texts: Sequence[str]
) -> list[list[int]]:
    """Encode each text to token ids without adding special tokens. Runs single-threaded to use only the task's core."""
    if isinstance(tokenizer, SentencePieceProcessor):
        return tokenizer.encode(list(texts), num_threads=1)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, _TEXTS_PER_BATCH)
    )
    return [encoding.ids for encoding in chain.from_iterable(encoded_batches)]


class TextEncoder:
    """Encodes full texts. With ``by_word`` (byte-level tokenizers only), it caches the token ids of recent words."""

    def __init__(
        self, tokenizer: Tokenizer | SentencePieceProcessor, by_word: bool
    ) -> None:
        self._tokenizer = tokenizer
        self._memo: dict[str, tuple[int, ...]] | None = {} if by_word else None

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        word_cache = self._memo
        if word_cache is None:
            return encode_texts(self._tokenizer, texts)
        if len(word_cache) > _MEMO_WORDS:
            word_cache.clear()
        words_per_text = [_SPACED_WORD_PATTERN.findall(text) for text in texts]
        uncached_words = list(
            set(chain.from_iterable(words_per_text)).difference(word_cache)
        )
        word_cache.update(
            zip(
                uncached_words,
                map(tuple, encode_texts(self._tokenizer, uncached_words)),
            )
        )
        token_ids = [
            list(chain.from_iterable(map(word_cache.__getitem__, words)))
            for words in words_per_text
        ]
        for word in uncached_words:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del word_cache[word]
        return token_ids
