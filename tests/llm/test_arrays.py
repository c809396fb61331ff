"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm.arrays import HASH_MULTIPLIER, first_occurrence_indices
from spokeflow.llm.batches import (
    iter_groups,
    make_group_boundary_finder,
    align_batches_to_groups,
)
from spokeflow.llm.words import Words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 2))))
def test_first_occurrence_indices_matches_list_index(rows):
    assert first_occurrence_indices(
        *np.array(rows, np.int64).reshape(-1, 2).T
    ).tolist() == [rows.index(row) for row in rows]


def test_first_occurrence_indices_handles_hash_collisions():
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    assert first_occurrence_indices(
        np.array([1, 2, 3, 2, 1, 3], np.uint64) * inverse
    ).tolist() == [0, 1, 2, 1, 0, 2]


@hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"abcdefgh", b" ", b"\n", b"\x0b", b"\xff"])
        ).map(b"".join)
    )
)
def test_words_match_bytes_split_and_hash_without_collisions(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:stop] for start, stop in zip(words.starts, words.stops)
    ] == expected
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert first_occurrence_indices(words.hashes()).tolist() == [
        expected.index(word) for word in expected
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    aligned_keys = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(batches, make_group_boundary_finder("key"))
    ]
    assert sum(aligned_keys, []) == keys
    assert all(
        left[-1] != right[0] for left, right in zip(aligned_keys, aligned_keys[1:])
    )
    assert {key: len(rows) for key, rows in iter_groups(batches, "key")} == {
        key: keys.count(key) for key in keys
    }
