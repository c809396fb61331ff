"""Prefilters text to spans that may contain a repeated substring, so that only their suffixes are sorted.

Every window of ``length`` bytes has a minimizer: the smallest hash among its substrings of half that
length (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows have equal minimizers, so a
window whose minimizer occurs nowhere else is unique. Adjacent windows usually share a minimizer, so
about one fingerprint is shuffled per ``length / 4`` bytes. The filter can produce false positives but
never false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeflow.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    find_equal_runs,
    first_occurrence_indices,
    duplicate_mask,
    sliding_uint64_view,
    mix64,
    slice_by_size,
)
from spokeflow.llm.batches import (
    Batches,
    iter_groups,
    flatten_columns,
    coalesce_batches,
    list_array,
    iter_text_chunks,
)
from spokeflow.session import task_count

_SEGMENT_BYTES = 1 << 16
_FINGERPRINTS_PER_BATCH = 1 << 19
_BUCKET_SCHEMA = (
    "bucket int, fingerprint array<bigint>, serial array<bigint>, start array<int>, n_windows array<int>, "
    "suspect array<boolean>"
)


def compute_minimizers(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each sliding window's minimizer and the hash of its first half. ``length`` must be at least 16."""
    half_hashes = sliding_uint64_view(data) * HASH_MULTIPLIER
    width = 8
    half_hashes ^= half_hashes >> 32
    while width < length // 2:
        step = min(width, length // 2 - width)
        left_hashes = half_hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * width))
        half_hashes = np.add(left_hashes, half_hashes[step:], out=left_hashes)
        width = width + step
    minimizers = half_hashes
    while width < length:
        step = min(width - length // 2 + 1, length - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    return minimizers, half_hashes[: len(minimizers)]


def _find_window_runs(
    serials: list[int], offsets: list[int], segments: list[bytes], length: int
) -> pa.RecordBatch:
    """Return one row per run of windows sharing a minimizer, flagged ``suspect`` if it recurs within the run."""
    bounds = lengths_to_offsets([len(segment) for segment in segments])
    minimizers, half_hashes = compute_minimizers(b"".join([*segments, b" "]), length)
    is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    is_run_start[bounds[:-1]] = is_run_start[bounds[1:] - length + 1] = True
    run_bounds = np.flatnonzero(is_run_start)
    starts = run_bounds[:-1]
    is_candidate = np.zeros(len(starts), bool)
    repeat_positions = np.flatnonzero(
        (half_hashes == minimizers)[:-1] & ~is_run_start[1:]
    )
    is_candidate[np.searchsorted(starts, repeat_positions, "right") - 1] = True
    segment = np.searchsorted(bounds, starts, "right") - 1
    runs = {
        "fingerprint": minimizers[starts].view(np.int64),
        "serial": np.array(serials)[segment],
        "start": (starts - bounds[segment] + np.array(offsets)[segment]).astype(
            np.int32
        ),
        "n_windows": np.diff(run_bounds).astype(np.int32),
        "suspect": is_candidate,
    }
    return pa.record_batch(runs).filter(starts + length <= bounds[segment + 1])


def _iter_window_runs(texts: Batches, length: int) -> Batches:
    """Yield window runs, splitting long texts into overlapping segments so each window is in exactly one."""
    for batch in texts:
        for rows, chunk in iter_text_chunks(batch["bytes"]):
            segments = [
                (serial, offset, text[offset : offset + _SEGMENT_BYTES + length - 1])
                for serial, text in zip(batch["serial"][rows].to_pylist(), chunk)
                for offset in range(0, len(text) - length + 1, _SEGMENT_BYTES)
            ]
            for segment_slice in slice_by_size(
                [len(segment) for _, _, segment in segments], _SEGMENT_BYTES
            ):
                yield _find_window_runs(*zip(*segments[segment_slice]), length)


def _bucket_fingerprints(texts: Batches, length: int, n_buckets: int) -> Batches:
    """Hash-partition fingerprints into buckets.

    Duplicates within a batch are flagged as candidates immediately. Only the first occurrence needs to be
    compared across batches, so a passage shared by much of the corpus does not skew one bucket.
    """
    for runs in coalesce_batches(
        _iter_window_runs(texts, length), _FINGERPRINTS_PER_BATCH
    ):
        columns = dict(
            zip(runs.schema.names, flatten_columns(runs, *runs.schema.names))
        )
        first_idx = first_occurrence_indices(columns["fingerprint"])
        is_first = first_idx == np.arange(len(first_idx))
        columns["suspect"] = columns["suspect"] | duplicate_mask(first_idx)
        columns["fingerprint"] = columns["fingerprint"] * is_first
        buckets = (
            mix64(np.where(is_first, columns["fingerprint"], columns["serial"]))
            % n_buckets
        ).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        starts, lengths = find_equal_runs(buckets[order])
        list_columns = {
            name: list_array(values[order], lengths_to_offsets(lengths))
            for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": buckets[order[starts]], **list_columns})


def _find_bucket_candidate_spans(buckets: Batches, length: int) -> Batches:
    for _, bucket in iter_groups(buckets, "bucket"):
        fingerprint, serial, start, n_windows, is_candidate = flatten_columns(
            bucket, *bucket.schema.names[1:]
        )
        spans = pa.record_batch(
            {"serial": serial, "start": start, "stop": start + n_windows + length - 1}
        )
        yield spans.filter(
            is_candidate | duplicate_mask(first_occurrence_indices(fingerprint))
        )


def find_candidate_spans(texts: DataFrame, length: int, n_bytes: int) -> DataFrame:
    """Return byte ranges ``(serial, start, stop)`` covering all occurrences of repeated ``length``-byte substrings.

    ``texts`` has the columns ``serial`` and ``bytes``, and ``n_bytes`` is its total size.
    """
    n_tasks = task_count(texts.sparkSession)
    n_buckets = n_tasks * (
        1 + 4 * n_bytes // (length * _FINGERPRINTS_PER_BATCH * n_tasks)
    )
    # Sort for a deterministic row order: a task retried after executor loss must produce the same batches.
    return (
        texts.sortWithinPartitions("serial")
        .mapInArrow(
            partial(_bucket_fingerprints, length=length, n_buckets=n_buckets),
            _BUCKET_SCHEMA,
        )
        .repartitionById(n_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_bucket_candidate_spans, length=length),
            "serial bigint, start int, stop int",
        )
    )
