"""NumPy building blocks for the work inside tasks."""

import numpy as np

# Multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of integers."""
    hashes = values.astype(np.uint64)
    hashes += HASH_MULTIPLIER
    for multiplier in _MIX_MULTIPLIERS:
        hashes ^= hashes >> 30
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one integer each. Nothing is copied."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ..., start + length - 1`` for each start and length in turn."""
    bounds = lengths_to_offsets(lengths)
    values = np.repeat(starts - bounds[:-1], lengths)
    values += np.arange(bounds[-1])
    return values


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of rows that agree in all columns."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order."""
    ordered = np.sort(values)
    return ordered[find_equal_runs(ordered)[0]]


def first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row of some integer columns, the number of the first row that equals it.

    One sort of hashes with the row number in their low bits brings equal rows together. They are then
    compared in full, and the few that only shared a hash are ranked again, so the answer is exact.
    """
    first = np.arange(len(columns[0]))
    if len(first) < 2:
        return first
    keys = np.zeros(len(first), np.uint64)
    for column in columns:
        keys ^= keys >> 29
        keys += column.astype(np.uint64, copy=False)
        keys *= HASH_MULTIPLIER
    row_bits = np.uint64((1 << len(first).bit_length()) - 1)
    keys &= ~row_bits
    keys |= first.view(np.uint64)
    keys.sort()
    rows = (keys & row_bits).view(np.int64)
    keys &= ~row_bits
    starts, lengths = find_equal_runs(keys)
    first[rows] = np.repeat(rows[starts], lengths)

    later = np.flatnonzero(first != np.arange(len(first)))
    earlier = first[later]
    unlike = later[
        np.logical_or.reduce([column[later] != column[earlier] for column in columns])
    ]
    first[unlike] = unlike[
        first_occurrence_indices(*(mix64(column[unlike]) for column in columns))
    ]
    return first


def duplicate_mask(first: np.ndarray) -> np.ndarray:
    """Which rows have an equal one, given the result of :func:`first_equal`."""
    return np.bincount(first, minlength=len(first))[first] > 1


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in the sorted ``keys``, or ``len(keys)`` where it is missing."""
    places = np.searchsorted(keys, wanted)
    if len(keys):
        places[keys.take(places, mode="clip") != wanted] = len(keys)
    return places


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut a list of items into slices that exceed ``budget`` by less than their last item."""
    starts, lengths = find_equal_runs(lengths_to_offsets(sizes)[:-1] // budget)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]
