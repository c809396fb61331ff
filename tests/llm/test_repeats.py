"""Suffix-array deduplication removes exactly the same bytes as a brute-force search."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from spokeflow.llm import prefix_doubling
from spokeflow.llm.repeat_screen import compute_minimizers
from spokeflow.llm.repeats import cut_repeats, without_repeats
from spokeflow.operators import broadcasts
from spokeflow.sources import scratch
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_random_text,
)


def brute_force(rows, length):
    """Compute expected results for rows in corpus order. Duplicate rows reuse the result of their first occurrence."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)


def actual(spark, rows, length):
    deduplicated_df = cut_repeats(make_documents_df(spark, rows[::-1]), length)
    return to_multiset(
        deduplicated_df.selectExpr("*", "size(spans) AS n_spans"),
        "doc_id",
        "n_bytes",
        "n_spans",
        "kept",
    )


def make_overlapping_texts(length):
    """Build texts from substrings of earlier ones, so that matches overlap and come from different sources."""
    rng = random.Random(length)
    texts = [
        make_random_text(1, 200),
        "".join(rng.choices("ab", weights=(30, 1), k=3000)),
        "xyz" * 200 + "w" + "xyz" * 90,
    ]
    for _ in range(60):
        sources = (
            (source := rng.choice(texts), rng.randrange(len(source))) for _ in range(8)
        )
        texts.append(
            "".join(
                text[start : start + rng.randrange(1, 3 * length)]
                for text, start in sources
            )
        )
    return texts


@pytest.mark.parametrize("length", [16, 100, 301])
def test_removed_bytes_match_brute_force(spark, length):
    ascii_text = make_random_text(7, 400).encode("ascii", "ignore").decode()
    boundary_texts = [
        ascii_text,
        f"<{ascii_text[50 : 49 + length]}>",
        f"<{ascii_text[500 : 500 + length]}>",
    ]
    boundary_texts += ["q" * length, "r" * (length + 1)]
    cross_doc_texts = [
        f"1{ascii_text[::-1][:length]}",
        f"{ascii_text[::-1][length : 2 * length]}2",
        ascii_text[::-1][5 : length + 5],
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *cross_doc_texts,
                *make_overlapping_texts(length),
                ascii_text,
                "short",
                "short",
            ],
            -5,
        )
    )
    rows += [rows[12], rows[20], (None, f"no id {ascii_text}")]
    assert actual(spark, rows, length) == brute_force(rows, length)


def test_deduplicates_texts_spanning_many_blocks(spark):
    long_text = make_random_text(1, 110_000)
    rows = [
        (1, long_text),
        (2, apply_random_edits(long_text, 2, 300)),
        (2**62, "ab" * 400_000),
    ]
    assert actual(spark, rows, 100) == brute_force(rows, 100)


def test_redistributing_skewed_minimizers_preserves_results(spark, monkeypatch):
    rows = list(enumerate(make_overlapping_texts(100)))
    skewed_minimizers = compute_minimizers(rows[0][1].encode(), 32)[0][::3].copy()
    skewed_minimizers.sort()
    monkeypatch.setattr(
        prefix_doubling, "_crowded_minimizers", lambda blocks, size: skewed_minimizers
    )
    assert actual(spark, rows, 100) == brute_force(rows, 100)


def test_deduplication_returns_valid_utf8_and_preserves_other_columns(spark):
    passage = make_random_text(3, 40)
    docs_df = make_documents_df(
        spark,
        [(1, f"a{passage}é"), (2, f"b{passage}è!"), (3, passage), (4, None), (5, "")],
    )
    deduplicated_df = without_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text", "spans") == Counter(
        [
            (1, f"a{passage}é", "extra"),
            (2, "b!", "extra"),
            (4, None, "extra"),
            (5, "", "extra"),
        ]
    )


@pytest.fixture
def text_shuffles(spark, monkeypatch, capsys):
    """Count the join shuffles of full texts in each materialized step, with automatic broadcast joins disabled."""
    shuffle_counts = []
    write_and_read = scratch._write_and_read

    def write_and_count_shuffles(frame, path, long_lists):
        frame.explain("formatted")
        plan = capsys.readouterr().out
        shuffle_counts.append(
            len(
                re.findall(
                    r"\) Exchange\nInput .*\b(?:text|bytes)#.*\n.*ENSURE_REQUIREMENTS",
                    plan,
                )
            )
        )
        return write_and_read(frame, path, long_lists)

    monkeypatch.setattr(scratch, "_write_and_read", write_and_count_shuffles)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield shuffle_counts
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("cut", [cut_repeats, without_repeats])
def test_joining_small_span_table_does_not_shuffle_texts(spark, text_shuffles, cut):
    passage = make_random_text(3, 40)
    scratch.materialize(
        cut(make_documents_df(spark, [(1, f"a{passage}"), (2, f"b{passage}!")]))
    )
    assert set(text_shuffles) == {0}


def test_texts_shuffle_at_most_once_per_step_when_spans_exceed_broadcast_limit(
    spark, text_shuffles, monkeypatch
):
    monkeypatch.setattr(broadcasts, "JOIN_SIDE_LIMIT_BYTES", 0)
    rows = list(enumerate([*make_overlapping_texts(100), None, ""]))
    rows += [rows[5], (None, f"no id {rows[0][1]}")]
    assert actual(spark, rows, 100) == brute_force(rows, 100)
    assert max(text_shuffles) == 1


def test_rejects_length_below_minimum(spark):
    with pytest.raises(ValueError, match="length"):
        cut_repeats(make_documents_df(spark, []), 8)
