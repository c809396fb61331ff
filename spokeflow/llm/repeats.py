"""Removes repeated passages with a suffix array (Lee et al., "Deduplicating Training Data", 2022)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.llm.arrays import lengths_to_offsets
from spokeflow.llm.batches import Batches, iter_groups, flatten_columns, text_bytes
from spokeflow.llm.corpus import join_on_doc_key, text_hash
from spokeflow.llm.prefix_doubling import (
    BLOCK_SIZE,
    MIN_LENGTH,
    partition_by_block,
    find_repeated_positions,
)
from spokeflow.llm.repeat_screen import find_candidate_spans
from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.session import task_count
from spokeflow.sources.scratch import materialize, scratch_tables

MAX_LENGTH = BLOCK_SIZE // 4

_BLOCKS_PER_TASK = 1 << 20
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "text": pa.binary(),
        "serial": pa.list_(pa.int64()),
        "start": pa.list_(pa.int32()),
        "length": pa.list_(pa.int32()),
    }
)


def _assign_text_serials(docs: DataFrame, length: int) -> DataFrame:
    """Assign increasing serial numbers, in corpus order, to distinct documents of at least ``length`` bytes."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").alias("n_bytes")
    texts = (
        docs.select("doc_id", text_hash(), digest, n_bytes)
        .filter(F.col("n_bytes") >= length)
        .distinct()
    )
    return texts.orderBy(F.asc_nulls_last("doc_id"), "digest").withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(start, stop)`` ranges into a sorted list for each ``serial``."""
    window = Window.partitionBy("serial").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("serial", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "range"
            )
        )
        .groupBy("serial")
        .agg(F.sort_array(F.collect_list("range")).alias("spans"))
    )


def _join_spans(docs: DataFrame, doc_spans: DataFrame, how: str) -> DataFrame:
    """Join materialized ``spans`` to their documents. Texts are shuffled only if the spans are too large to broadcast."""
    n_lists, n_spans = doc_spans.agg(F.count("*"), F.sum(F.size("spans"))).first()
    # For the size estimate, each span and each list header takes at most one row's worth of space.
    return join_on_doc_key(
        docs, with_join_hint(doc_spans, 2 * n_lists + (n_spans or 0)), how
    )


def _iter_candidate_passages(
    texts: Batches, length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (serial, start, bytes) per candidate passage, splitting long ones with an overlap so no window is lost."""
    prev_serial = None
    for batch in texts:
        for serial, starts, passages in zip(
            batch["serial"].to_pylist(), batch["starts"], batch["passages"]
        ):
            for start, passage in (
                zip(starts.as_py(), passages.as_py()) if serial != prev_serial else ()
            ):
                for offset in range(0, len(passage) - length + 1, MAX_LENGTH):
                    yield serial, start + offset, passage[
                        offset : offset + MAX_LENGTH + length - 1
                    ]
            prev_serial = serial


def _pack_blocks(texts: Batches, length: int) -> Batches:
    def build_block(
        buffer: list[tuple[int, int, bytes]], block_id: int
    ) -> pa.RecordBatch:
        serials, starts, passages = zip(*buffer)
        row = (
            block_id,
            b"\n".join([*passages, b""]),
            serials,
            starts,
            [len(passage) for passage in passages],
        )
        return pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)

    buffer, buffered_bytes, block_id = (
        [],
        0,
        TaskContext.get().partitionId() * _BLOCKS_PER_TASK,
    )
    for serial, start, passage in _iter_candidate_passages(texts, length):
        if buffered_bytes + len(passage) >= BLOCK_SIZE:
            yield build_block(buffer, block_id)
            buffer, buffered_bytes, block_id = [], 0, block_id + 1
        buffer.append((serial, start, passage))
        buffered_bytes += len(passage) + 1
    if buffer:
        yield build_block(buffer, block_id)


def _build_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Concatenate the passages covered by each text's ``spans`` into blocks, in corpus order."""
    passages = F.transform(
        "spans",
        lambda span: F.substring("bytes", span.start + 1, span.stop - span.start),
    )
    return (
        texts.withColumn("bytes", text_bytes())
        .select(
            "serial", F.col("spans.start").alias("starts"), passages.alias("passages")
        )
        .repartitionByRange(task_count(texts.sparkSession), "serial")
        .sortWithinPartitions("serial")
        .mapInArrow(
            partial(_pack_blocks, length=length),
            "block bigint, text binary, serial array<bigint>, start array<int>, length array<int>",
        )
    )


def _map_runs_to_spans(runs_and_layouts: Batches, length: int) -> Batches:
    for block_id, rows in iter_groups(runs_and_layouts, "block"):
        serial, start, lengths = flatten_columns(rows, "serial", "start", "length")
        position, run_lengths = flatten_columns(
            rows.select(["position", "n"]).drop_null(), "position", "n"
        )
        passage_offsets = block_id * BLOCK_SIZE + lengths_to_offsets(lengths + 1)
        passage_idx = np.searchsorted(passage_offsets, position, "right") - 1
        span_starts = (
            start[passage_idx] + position - passage_offsets[passage_idx]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "serial": serial[passage_idx],
                "start": span_starts,
                "stop": span_starts + run_lengths + length - 1,
            }
        )


def _resolve_text_spans(runs: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """Map runs of substring positions in the blocks back to byte ranges in the source texts."""
    layouts = blocks.select(
        (F.col("block") * BLOCK_SIZE).alias("position"), "serial", "start", "length"
    )
    runs_and_layouts = partition_by_block(
        runs.unionByName(layouts, allowMissingColumns=True)
    )
    return runs_and_layouts.mapInArrow(
        partial(_map_runs_to_spans, length=length), "serial bigint, start int, stop int"
    )


def find_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Find the byte ranges in each text covered by ``length``-byte substrings that also occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one. Matches may
    overlap but never cross documents. Returns ``doc_id``, ``text_hash`` and ``spans`` (sorted, merged
    ``(start, stop)`` ranges of UTF-8 bytes) for documents that contain repeats.

    Duplicate rows count as one document. Different texts with the same id are ordered by SHA-256, and null
    ids sort last. An exact duplicate of an earlier text is fully covered and adds no first occurrence, so
    it is excluded from the suffix array.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise ValueError(
            f"length must be from {MIN_LENGTH} to {MAX_LENGTH}, not {length}"
        )
    with scratch_tables(docs.sparkSession) as store:
        numbered = store(_assign_text_serials(docs, length))
        first_row_aggs = (
            F.min_by(name, "serial").alias(name)
            for name in ("doc_id", "text_hash", "serial", "n_bytes")
        )
        originals = store(
            numbered.groupBy("digest").agg(*first_row_aggs).drop("digest")
        )
        n_originals, n_bytes = originals.agg(F.count("*"), F.sum("n_bytes")).first()
        texts = join_on_doc_key(
            docs.select("doc_id", "text"),
            with_join_hint(originals, n_originals),
            "inner",
        )
        texts = texts.select("serial", text_bytes().alias("bytes"))

        candidates = store(
            _merge_spans(find_candidate_spans(texts, length, n_bytes or 0)).join(
                originals.drop("n_bytes"), "serial"
            )
        )
        blocks = store(
            _build_blocks(
                _join_spans(docs.select("doc_id", "text"), candidates, "inner"), length
            )
        )
        repeats = _resolve_text_spans(
            find_repeated_positions(blocks, length, store), blocks, length
        )

        duplicates = numbered.join(originals, "serial", "left_anti")
        spans = repeats.unionByName(
            duplicates.select(
                "serial", F.lit(0).alias("start"), F.col("n_bytes").alias("stop")
            )
        )
        return materialize(
            _merge_spans(spans)
            .join(numbered, "serial")
            .select("doc_id", "text_hash", "spans")
        )


def _trim_partial_utf8(piece: Column) -> Column:
    return F.when(F.is_valid_utf8(piece), piece).otherwise(
        F.btrim(F.make_valid_utf8(piece), F.lit("�"))
    )


def _substrings_outside_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans.getField("stop"), 0)
    stops = F.array_append(spans.getField("start"), F.octet_length(text))
    return F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(
            text.cast("binary"), start + 1, stop - start
        ).cast("string"),
    )


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the exact byte ranges found by :func:`find_repeated_spans` from each text. Null is treated as empty.

    Returns ``doc_id``, ``n_bytes`` of the input, the removed ``spans`` and the ``kept`` bytes.
    """
    docs_with_spans = _join_spans(
        docs.select("doc_id", "text"), find_repeated_spans(docs, length), "left"
    )
    remaining_bytes = F.array_join(
        _substrings_outside_spans(F.col("text"), F.col("spans")), ""
    ).cast("binary")
    return docs_with_spans.select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(remaining_bytes, text_bytes()).alias("kept"),
    )


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, preserving all columns.

    Characters split by a span boundary are removed entirely, so the text stays valid UTF-8. A row is dropped if
    removal leaves only whitespace. Rows with no repeated spans, including null texts, are unchanged.
    """
    docs_with_spans = _join_spans(docs, find_repeated_spans(docs, length), "left")
    fragments = F.transform(
        _substrings_outside_spans(F.col("docs.text"), F.col("findings.spans")),
        _trim_partial_utf8,
    )
    deduplicated = docs_with_spans.select(
        F.struct("docs.*").alias("row"), F.array_join(fragments, "").alias("rest")
    )
    filtered = deduplicated.filter(F.coalesce(F.col("rest").rlike(r"\S"), F.lit(True)))
    return filtered.select(
        F.col("row").withField("text", F.coalesce("rest", "row.text")).alias("row")
    ).select("row.*")
