"""Token IDs and counts match the reference tokenizer libraries."""

import os
import sys
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokeflow.llm import bpe
from spokeflow.llm.token_counts import get_count_cache, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    make_random_text,
)
from tests.support import get_file_mtimes


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def encode_token_ids(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def rows():
    code_points = [*range(1, 0x3100), *range(0xE000, sys.maxunicode, 97)]
    unicode_text = "".join(
        f"a{char}'s {char}  1{char}\n" for char in map(chr, code_points)
    )
    base_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                unicode_text,
                make_random_text(1, 30_000),
                *(make_random_text(seed, 40) for seed in range(20)),
            ]
        )
    )
    return [
        *base_rows,
        base_rows[6],
        (3, "another text under a used id"),
        (None, "no id"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("in_one_step", [False, True])
def test_encoding_matches_library_and_decoding_restores_text(
    spark, library, rows, monkeypatch, in_one_step
):
    monkeypatch.setattr(bpe, "_ITEMS_AT_ONCE" if in_one_step else "_CHUNK_WORDS", 50)
    docs_df = make_documents_df(spark, rows)
    decoded_df = (
        bpe.round_trip(docs_df) if in_one_step else bpe.decode(bpe.encode(docs_df))
    )
    expected = Counter(
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    )
    assert to_multiset(decoded_df, "doc_id", "ids", "text") == expected


def test_null_and_empty_texts_produce_no_tokens(spark):
    decoded_df = bpe.decode(bpe.encode(make_documents_df(spark, [(1, None), (2, "")])))
    assert to_multiset(decoded_df, "doc_id", "ids", "text") == Counter(
        [(1, (), ""), (2, (), "")]
    )


def test_decoding_arbitrary_ids_matches_library(spark, library):
    id_lists = [list(range(50_257)), [8582], [8582, 25081, 222], [60_000, 13], []]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_lists), (9, None)], "doc_id bigint, ids array<int>"
    )
    expected = [
        *enumerate(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        (9, ""),
    ]
    assert to_multiset(bpe.decode(encoded_df), "doc_id", "text") == Counter(expected)


def test_rejects_tokenizer_that_normalizes_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), tokenizer_path("word_bpe_49k.json"))


def test_counts_match_library_and_each_distinct_text_is_cached_once(
    spark, library, rows, output_dir
):
    counts_df = count_tokens(make_documents_df(spark, rows), output_dir)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
        for doc_id, text in rows
    )
    assert to_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == expected
    assert get_count_cache(spark, output_dir).read().count() == len(
        {text or "" for _, text in rows}
    )


def test_reuses_cache_hits_and_writes_only_misses(spark, output_dir):
    count_tokens(make_documents_df(spark, [(1, "an old text")]), output_dir)
    cache = get_count_cache(spark, output_dir)
    cache.replace(
        cache.read().selectExpr("tokenizer_digest", "content_digest", "99L AS n_tokens")
    )

    docs_df = make_documents_df(
        spark, [(2, "an old text"), (3, "a new text"), (4, "a new text")]
    )
    assert to_multiset(
        count_tokens(docs_df, output_dir), "doc_id", "n_tokens"
    ) == Counter([(2, 99), (3, 3), (4, 3)])
    assert cache.read().count() == 2

    mtimes_before = get_file_mtimes(output_dir)
    assert count_tokens(docs_df, output_dir).count() == 3
    assert get_file_mtimes(output_dir) == mtimes_before


def test_counts_are_cached_per_tokenizer(spark, output_dir):
    text = "Unbelievably  SPACED text"
    docs_df = make_documents_df(spark, [(1, text)])
    sentencepiece_path = tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    expected = {
        sentencepiece_path: SentencePieceProcessor(sentencepiece_path).encode(text),
        word_bpe_path: encode_token_ids(Tokenizer.from_file(word_bpe_path), text),
    }
    for path, ids in expected.items():
        assert count_tokens(docs_df, output_dir, path).first().n_tokens == len(ids)
    assert get_count_cache(spark, output_dir).read().count() == 2
