"""Utilities for splitting and regrouping Arrow batches to keep task memory bounded."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.llm.arrays import find_equal_runs, slice_by_size

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row_slice, texts)`` chunks sized to fit the CPU cache. Individual texts are never split."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield row_slice, texts[row_slice].to_pylist()


def map_texts_to_struct(
    func: Callable[[list[bytes]], Mapping[str, Any]], schema: str
) -> Column:
    """Compute a struct from the ``text`` column with an Arrow UDF. ``func`` maps a chunk of texts to one array per field."""

    @F.arrow_udf(schema)
    def compute_struct(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.record_batch(func(chunk)).to_struct_array()
                for _, chunk in iter_text_chunks(texts)
            ]
        )

    return compute_struct(text_bytes())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_columns(batch: pa.RecordBatch, *col_names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays, flattening any list columns."""
    columns = (
        batch[name].flatten() if pa.types.is_list(batch[name].type) else batch[name]
        for name in col_names
    )
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Concatenate small batches until they have at least ``min_rows`` rows. The last batch may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Batches:
    """Rebatch rows so that no group spans batches. ``find_group_starts`` returns row indices known to start a group."""
    buffer = []
    for batch in batches:
        starts = find_group_starts(batch)
        if len(starts) and (buffer or starts[-1]):
            yield pa.concat_batches([*buffer, batch[: starts[-1]]])
            buffer = [batch[starts[-1] :]]
        elif len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def make_group_boundary_finder(key: str) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that finds the group boundaries in a batch sorted by the integer column ``key``."""
    return lambda batch: find_equal_runs(batch[key].to_numpy())[0][1:]


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a ``(key value, batch)`` pair per group. Rows must be sorted by the integer column ``key``."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(*find_equal_runs(keys)):
            if buffer and keys[start] != current_key:
                yield current_key, pa.concat_batches(buffer)
                buffer = []
            current_key = int(keys[start])
            buffer.append(batch.slice(start, length))
    if buffer:
        yield current_key, pa.concat_batches(buffer)
