"""Byte-level BPE implemented as joins: encoding uses a table of distinct words, and decoding a vocabulary table.

Both joins operate on *chunks* of many documents. Each chunk looks up its distinct words or token ids once and
maps the results back to every occurrence. This avoids join skew, even for a word that makes up a third of the
corpus, and the row count scales with the distinct values per chunk rather than the total number of tokens.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from spokeflow.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_equal_runs,
    slice_by_size,
)
from spokeflow.llm.batches import Batches, list_array, align_batches_to_groups
from spokeflow.llm.tokenizer_files import WHITE_SPACE, TokenizerFile, encode_texts
from spokeflow.session import spread_by, task_count
from spokeflow.sources.scratch import scratch_folder
from spokeflow.sources.upserts import BucketedTable

# A word is a run of letters with an optional leading space, or else any whitespace plus the text up to the next whitespace.
# The tokenizer also splits at all these boundaries. Code points that are unassigned in the JVM might be letters.
WORD_PATTERN = (
    rf" ?+\p{{L}}++(?!\p{{Cn}})|[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++"
)

_CHUNK_WORDS = 1 << 21
_ITEMS_AT_ONCE = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": _TOKEN_IDS_TYPE})
_WORD_LIST_SCHEMA = "letters binary, lengths binary"
_ENCODE_RESPONSE_SCHEMA = "struct<slot_steps binary, n_ids binary, ids binary>"


def _load_byte_level_file(path: str | None) -> TokenizerFile:
    tokenizer_file = TokenizerFile(path)
    if not tokenizer_file.is_byte_level():
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_file


def _pack_varints(values: np.ndarray) -> bytes:
    """Encode integers as varints grouped by byte plane, then compress them with Zstandard.

    The low seven bits of all values come first, then the next seven bits of those that need more, and so on.
    This layout lets a general-purpose compressor approach the entropy of the values.
    """
    planes = [len(values).to_bytes(4)]
    while len(values):
        has_more = values > 127
        planes.append(
            (values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        values = values[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def _unpack_varints(packed: bytes) -> np.ndarray:
    header, remaining = np.split(
        np.frombuffer(zstandard.decompress(packed), np.uint8), [4]
    )
    indices = np.arange(int.from_bytes(header), dtype=np.int32)
    values, shift = np.zeros_like(indices), 0
    while len(indices):
        plane, remaining = np.split(remaining, [len(indices)])
        values[indices] |= (plane & 127).astype(np.int32) << shift
        indices, shift = indices[plane > 127], shift + 7
    return values


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _split_batches(batches: Batches, column: str, n_items: int) -> Batches:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(_list_lengths(batch[column]), n_items)
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _index_words(split: Batches) -> Batches:
    """Dictionary-encode each chunk as one row: distinct words by descending frequency, and each occurrence's index (slot)."""
    for chunk in _split_batches(split, "words", _CHUNK_WORDS):
        dict_encoded = chunk["words"].flatten().cast(pa.binary()).dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        order = order[
            np.argsort(-np.bincount(dict_encoded.indices)[order], kind="stable")
        ]
        words = dict_encoded.dictionary.take(order)
        yield pa.record_batch(
            {
                "doc_ids": list_array(chunk["doc_id"], [0, len(chunk)]),
                "n_words": [_pack_varints(_list_lengths(chunk["words"]))],
                "slots": [
                    _pack_varints(
                        np.argsort(order).astype(np.int32)[dict_encoded.indices]
                    )
                ],
                "letters": [zstandard.compress(b"".join(words.to_pylist()))],
                "lengths": [_pack_varints(pc.binary_length(words).to_numpy())],
            }
        )


def _unpack_words(row: dict) -> list[bytes]:
    word_bytes = zstandard.decompress(row["letters"])
    offsets = lengths_to_offsets(_unpack_varints(row["lengths"])).tolist()
    return [word_bytes[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _build_encode_requests(chunks: Batches, n_parts: int) -> Batches:
    """Hash-partition each chunk's distinct words into one request per word table partition."""
    for row in _rows(chunks):
        words = np.array(_unpack_words(row), object)
        partition_ids = (
            np.fromiter(map(xxh32_intdigest, words), np.int64, len(words)) % n_parts
        )
        order = np.argsort(partition_ids, kind="stable")
        starts, _ = find_equal_runs(partition_ids[order])
        slots_by_partition = np.split(order, starts)[1:]
        if slots_by_partition:
            yield pa.record_batch(
                {
                    "part": partition_ids[order[starts]].astype(np.int32),
                    "chunk": [row["chunk"]] * len(slots_by_partition),
                    "slot_steps": [
                        _pack_varints(np.diff(slots, prepend=0))
                        for slots in slots_by_partition
                    ],
                    "letters": [
                        zstandard.compress(b"".join(words[slots]))
                        for slots in slots_by_partition
                    ],
                    "lengths": [
                        _pack_varints(np.fromiter(map(len, words[slots]), int))
                        for slots in slots_by_partition
                    ],
                }
            )


def _encode_requested_words(questions: Batches, tokenizer: Broadcast) -> Batches:
    """Process the requests for one word table partition, caching token ids so that each word is encoded only once."""
    cache: dict[bytes, list[int]] = {}
    for request in _rows(questions):
        words = _unpack_words(request)
        uncached_words = [word for word in words if word not in cache]
        cache.update(
            zip(
                uncached_words,
                encode_texts(
                    tokenizer.value, [word.decode() for word in uncached_words]
                ),
            )
        )
        encoded = pa.array([cache[word] for word in words], _TOKEN_IDS_TYPE)
        ids = encoded.values.to_numpy()
        packed = {
            "slot_steps": [request["slot_steps"]],
            "n_ids": [_pack_varints(_list_lengths(encoded))],
            "ids": [_pack_varints(ids)],
        }
        response = pa.record_batch(packed).to_struct_array()
        yield pa.record_batch(
            {"chunk": [request["chunk"]], "answer": response, "used": [distinct(ids)]}
        )


def _assemble_encoded_docs(chunk: dict) -> Batches:
    """Yield a chunk's encoded documents by replacing each word occurrence with its token ids."""
    slots = [np.zeros(0, int)]
    ids = [pa.array([], _TOKEN_IDS_TYPE)]
    for response in chunk["answers"] or []:
        slots.append(np.cumsum(_unpack_varints(response["slot_steps"])))
        ids.append(
            list_array(
                _unpack_varints(response["ids"]),
                lengths_to_offsets(_unpack_varints(response["n_ids"])),
            )
        )
    ids_by_slot = pa.concat_arrays(ids).take(np.argsort(np.concatenate(slots)))
    n_words = _unpack_varints(chunk["n_words"])
    remaining_slots = _unpack_varints(chunk["slots"])
    for doc_slice in slice_by_size(n_words, _ITEMS_AT_ONCE):
        batch_slots, remaining_slots = np.split(
            remaining_slots, [n_words[doc_slice].sum()]
        )
        ids_per_word = ids_by_slot.take(batch_slots)
        ids_per_doc = list_array(
            ids_per_word.values,
            ids_per_word.offsets.to_numpy()[lengths_to_offsets(n_words[doc_slice])],
        )
        yield pa.record_batch(
            [chunk["doc_ids"][doc_slice], ids_per_doc], schema=_ENCODED_SCHEMA
        )


def _encode_chunks(docs: DataFrame, tokenizer_path: str | None) -> DataFrame:
    """Return one row per chunk: ``documents`` (input to :func:`_assemble_encoded_docs`) and ``used`` (distinct token ids)."""
    spark = docs.sparkSession
    chunk_schema = (
        f"doc_ids array<bigint>, n_words binary, slots binary, {_WORD_LIST_SCHEMA}"
    )
    tokenizer = _load_byte_level_file(tokenizer_path).share(spark)
    n_parts = task_count(spark)
    words_df = docs.select(
        "doc_id", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    )
    indexed_df = words_df.mapInArrow(_index_words, chunk_schema).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    # Bucket the chunks by the join key so that only the responses are shuffled.
    chunks = BucketedTable(
        spark,
        scratch_folder(spark),
        f"chunk bigint, {chunk_schema}",
        "chunk",
        n_parts,
        few_keys_per_task=True,
    ).replace(indexed_df)
    responses_df = (
        chunks.select("chunk", "letters", "lengths")
        .mapInArrow(
            partial(_build_encode_requests, n_parts=n_parts),
            f"part int, chunk bigint, slot_steps binary, {_WORD_LIST_SCHEMA}",
        )
        .repartitionById(n_parts, "part")
        .mapInArrow(
            partial(_encode_requested_words, tokenizer=tokenizer),
            f"chunk bigint, answer {_ENCODE_RESPONSE_SCHEMA}, used array<int>",
        )
        .transform(spread_by, "chunk")
        .groupBy("chunk")
        .agg(
            F.collect_list("answer").alias("answers"),
            F.flatten(F.collect_list("used")).alias("used"),
        )
    )
    return chunks.join(responses_df.hint("merge"), "chunk", "left").select(
        F.struct("doc_ids", "n_words", "slots", "answers").alias("documents"),
        F.array_distinct("used").alias("used"),
    )


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, exactly matching the tokenizers library.

    Spark splits the texts into words, each distinct word in the corpus is encoded once, and its ids are joined
    back to every occurrence. The input is scanned once. The word table has one partition per shuffle partition and
    is never broadcast. Null and empty texts produce no ids, and duplicate rows are preserved.
    """

    def assemble_docs(chunks: Batches) -> Batches:
        return (
            batch
            for row in _rows(chunks)
            for batch in _assemble_encoded_docs(row["documents"])
        )

    return (
        _encode_chunks(docs, tokenizer_path)
        .drop("used")
        .mapInArrow(assemble_docs, "doc_id bigint, ids array<int>")
    )


def load_vocab_table(tokenizer_path: str | None = None) -> pa.Table:
    """Load a table mapping each token ``id`` to its bytes (``piece``). It is smaller than the tokenizer file."""
    vocabulary = (
        _load_byte_level_file(tokenizer_path).load().get_vocab(with_added_tokens=True)
    )
    # The tokenizer file maps visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    pieces = [
        token.translate(codepoint_to_byte).encode("latin-1") for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def _flatten_token_ids(chunk: pa.RecordBatch, unknown: int) -> np.ndarray:
    return np.minimum(
        chunk["ids"].flatten().fill_null(unknown).to_numpy().view(np.uint32), unknown
    ).view(np.int32)


def _index_token_ids(encoded: Batches, unknown: int) -> Batches:
    """Yield one row per chunk, containing its serialized documents and its distinct token ids."""
    for chunk in _split_batches(encoded, "ids", _ITEMS_AT_ONCE):
        packed_docs = zstandard.compress(chunk.serialize(), 1)
        distinct_ids = distinct(_flatten_token_ids(chunk, unknown))
        yield pa.record_batch(
            {
                "documents": [packed_docs],
                "used": list_array(distinct_ids, [0, len(distinct_ids)]),
            }
        )


def _unpack_documents(packed: bytes) -> Batches:
    yield pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(packed)), _ENCODED_SCHEMA
    )


def _find_chunk_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["documents"].is_valid())


def _assemble_decoded_docs(
    joined: Batches, read: Callable[[Any], Batches], unknown: int
) -> Batches:
    """Decode each chunk's documents using its joined vocabulary rows.

    Relies on the broadcast join keeping a chunk's rows contiguous, with ``documents`` set only on the first.
    """
    for batch in align_batches_to_groups(joined, _find_chunk_starts):
        starts = _find_chunk_starts(batch)
        for chunk_rows in (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        ):
            row_index_by_id = np.full(unknown + 1, len(chunk_rows), np.int32)
            pieces = chunk_rows["piece"].fill_null(b"")
            row_index_by_id[chunk_rows["id"].fill_null(unknown)] = np.arange(
                len(chunk_rows)
            )
            for encoded in read(chunk_rows["documents"][0].as_py()):
                token_bytes = pieces.take(
                    row_index_by_id[_flatten_token_ids(encoded, unknown)]
                )
                texts = pc.binary_join(
                    list_array(
                        token_bytes, lengths_to_offsets(_list_lengths(encoded["ids"]))
                    ),
                    b"",
                )
                yield encoded.append_column(
                    "text",
                    [text.decode(errors="replace") for text in texts.to_pylist()],
                )


def _get_unknown_id(vocab_table: pa.Table) -> int:
    return pc.max(vocab_table["id"]).as_py() + 1


def _decode_chunks(
    chunks: DataFrame, read: Callable[[Any], Batches], vocab_table: pa.Table
) -> DataFrame:
    """Decode chunks by joining their ``used`` ids to the vocabulary. ``read`` unpacks ``documents`` into token id lists."""
    assemble_docs = partial(
        _assemble_decoded_docs, read=read, unknown=_get_unknown_id(vocab_table)
    )
    return (
        chunks.select("documents", F.posexplode_outer("used").alias("place", "id"))
        .select(
            F.when(F.coalesce("place", F.lit(0)) == 0, F.col("documents")).alias(
                "documents"
            ),
            "id",
        )
        .join(
            F.broadcast(chunks.sparkSession.createDataFrame(vocab_table)), "id", "left"
        )
        .mapInArrow(assemble_docs, "doc_id bigint, ids array<int>, text string")
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens. Requires no shuffle.

    Null arrays and unknown or null ids decode to empty strings. Invalid UTF-8 is replaced with U+FFFD.
    """
    vocab_table = load_vocab_table(tokenizer_path)
    typed_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    chunks = typed_df.mapInArrow(
        partial(_index_token_ids, unknown=_get_unknown_id(vocab_table)),
        "documents binary, used array<int>",
    )
    return _decode_chunks(chunks, _unpack_documents, vocab_table)


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Compute ``decode(encode(docs))`` on the same chunks, using one Python worker per task instead of three."""
    return _decode_chunks(
        _encode_chunks(docs, tokenizer_path),
        _assemble_encoded_docs,
        load_vocab_table(tokenizer_path),
    )
