"""Preference pairs for reward models and direct preference optimisation: one prompt, two masked completions."""

from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import slice_by_size
from spokeflow.llm.batches import CHUNK_BYTES, Batches
from spokeflow.llm.corpus import broadcast_if_small
from spokeflow.llm.tokenizer_files import TextEncoder, TokenizerFile
from spokeflow.operators.broadcasts import with_join_hint
from spokeflow.operators.ordering import add_row_index
from spokeflow.session import spread_by
from spokeflow.sources.scratch import materialize

SEGMENT_TURNS = 1024

_SIDES = ("chosen", "rejected")
_PARTS = ("prompt", *_SIDES)
_RESULT_SCHEMA = (
    "conv_id bigint, segment bigint, n_prompt_turns int, usable boolean, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``header``, text, then ``end_of_turn``, which must be in the tokenizer's vocabulary."""

    header: str = "<|{role}|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def _union_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Union both sides into ``conv_id``, ``side`` (an index into ``_SIDES``) and a sortable ``turn`` struct."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.struct(
            F.coalesce("role", F.lit(template.missing_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    chosen_turns, rejected_turns = (
        df.filter(F.col("conv_id").isNotNull()).select(
            "conv_id", F.lit(side).alias("side"), turn.alias("turn")
        )
        for side, df in enumerate((chosen, rejected))
    )
    return chosen_turns.unionByName(rejected_turns)


def _with_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split each side into segments of ``segment_turns`` distinct turns, numbering the turns with a distributed sort."""
    keyed = turns.distinct().select(F.struct("conv_id", "side", "turn").alias("key"))
    indexed = add_row_index(keyed, "key", "serial").rows.select("key.*", "serial")
    starts = materialize(
        indexed.groupBy("conv_id", "side").agg(F.min("serial").alias("start"))
    )
    segment = F.floor((F.col("serial") - F.col("start")) / segment_turns)
    return indexed.join(broadcast_if_small(starts), ["conv_id", "side"]).withColumn(
        "segment", segment
    )


def _collect_paired_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """Collect both sides' turns for each group, with the length of their common prefix as ``n_prompt_turns``."""
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("turn"))))[
            "said"
        ].alias(name)
        for side, name in enumerate(_SIDES)
    )
    matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    first_mismatch = F.array_position(F.array_append(matches, False), False).cast("int")
    return (
        spread_by(turns, *keys)
        .groupBy(*keys)
        .agg(*sides)
        .withColumn("n_prompt_turns", first_mismatch - 1)
    )


def _split_prompt_and_completions(segments: DataFrame) -> DataFrame:
    n_shared = F.col("n_prompt_turns")
    return segments.select(
        "conv_id",
        "segment",
        n_shared,
        F.slice("chosen", 1, n_shared).alias("prompt"),
        *(F.slice(side, n_shared + 1, F.size(side)).alias(side) for side in _SIDES),
    )


def _has_trained_turn(side: str, template: ChatTemplate) -> Column:
    return F.array_contains(f"{side}.role", template.trained_role)


def _split_multi_segment_pairs(
    turns: DataFrame, template: ChatTemplate, segment_turns: int
) -> DataFrame:
    """Split pairs that span several segments. Once the sides diverge, later segments add nothing to the prompt."""
    segments = materialize(
        _collect_paired_turns(
            _with_segments(turns, segment_turns), "conv_id", "segment"
        ),
        long_lists=True,
    )
    diverged = segments.filter(
        F.col("n_prompt_turns") < F.greatest(*map(F.size, _SIDES))
    )
    divergence_points = materialize(
        diverged.groupBy("conv_id").agg(F.min("segment").alias("fork"))
    )
    n_shared = F.when(F.col("segment") > F.col("fork"), 0).otherwise(
        F.col("n_prompt_turns")
    )
    parts = _split_prompt_and_completions(
        segments.join(
            broadcast_if_small(divergence_points), "conv_id", "left"
        ).withColumn("n_prompt_turns", n_shared)
    )
    chosen_usable, rejected_usable = (
        F.bool_or(_has_trained_turn(side, template)) for side in _SIDES
    )
    usable_flags = materialize(
        parts.groupBy("conv_id").agg((chosen_usable & rejected_usable).alias("usable"))
    )
    return parts.join(broadcast_if_small(usable_flags), "conv_id")


def split_at_divergence(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Split each ``conv_id`` into the common prefix of both sides (``prompt``) and each side's completion.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number (nulls last), then
    role and text. Two turns match if role and text are equal. A null text is treated as empty and a null role as
    ``missing_role``. Rows are deduplicated, and those with a null ``conv_id`` are dropped. A missing side is an empty
    conversation. A pair is ``usable`` if both completions have a ``trained_role`` turn, which rules out identical sides.

    A row holds at most ``segment_turns`` turns per side, so no task has to hold an unbounded conversation in memory.
    A longer pair spans several rows, with ``segment`` counting from 0. Concatenate them in that order to rebuild each part.
    """
    turns = _union_turns(chosen, rejected, template)
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_ids = materialize(
        turn_counts.filter(F.col("count") > segment_turns).select("conv_id").distinct()
    )
    n_long = long_ids.count()
    short_convs, long_convs = (
        turns.join(with_join_hint(long_ids, n_long), "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    is_usable = _has_trained_turn("chosen", template) & _has_trained_turn(
        "rejected", template
    )
    single_segments = _collect_paired_turns(short_convs, "conv_id").withColumn(
        "segment", F.lit(0).cast("bigint")
    )
    pairs = _split_prompt_and_completions(single_segments).withColumn(
        "usable", is_usable
    )
    return (
        pairs.unionByName(
            _split_multi_segment_pairs(long_convs, template, segment_turns)
        )
        if n_long
        else pairs
    )


def _render_and_encode(
    conversations: list[list[dict]],
    template: ChatTemplate,
    encoder: TextEncoder,
    end_id: int,
) -> list[pa.Array]:
    """Return each conversation's rendered text, token ids and loss mask. Headers and bodies are encoded separately."""
    segments = [
        [(template.header.format(role=turn["role"]), turn["text"]) for turn in turns]
        for turns in conversations
    ]
    encoded = iter(
        encoder.encode(
            [text for turn in chain.from_iterable(segments) for text in turn]
        )
    )
    ids = [[] for _ in conversations]
    masks = [[] for _ in conversations]
    for turns, token_ids, mask in zip(conversations, ids, masks):
        for turn in turns:
            header, body = islice(encoded, 2)
            token_ids += [*header, *body, end_id]
            mask += [False] * len(header) + [turn["role"] == template.trained_role] * (
                len(body) + 1
            )
    texts = [
        "".join(header + body + template.end_of_turn for header, body in turns)
        for turns in segments
    ]
    return [
        pa.array(texts),
        pa.array(ids, pa.list_(pa.int32())),
        pa.array(masks, pa.list_(pa.bool_())),
    ]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render and encode the prompt and completions from :func:`split_at_divergence`, encoding the shared prompt once.

    Each part is returned as text and as ``<part>_ids``. A completion also has a loss mask, ``<part>_mask``, which
    is true for the text and end-of-turn tokens of ``trained_role`` turns. Special tokens inside a
    turn are encoded as ordinary text, so a message cannot inject an end-of-turn token.
    """
    tokenizer_file = TokenizerFile(tokenizer_path)
    tokenizer = tokenizer_file.share(chosen.sparkSession)
    by_word = tokenizer_file.is_byte_level()
    end_id = tokenizer.value.token_to_id(template.end_of_turn)
    if end_id is None:
        raise ValueError(f"the tokenizer has no token {template.end_of_turn!r}")

    def render_batches(pairs: Batches) -> Batches:
        tokenizer.value.encode_special_tokens = True
        encoder = TextEncoder(tokenizer.value, by_word)
        for batch in pairs:
            for rows in (
                batch[chunk]
                for chunk in slice_by_size(batch["n_bytes"].to_numpy(), CHUNK_BYTES)
            ):
                result = rows.select(["conv_id", "segment", "n_prompt_turns", "usable"])
                for part in _PARTS:
                    names = [part, f"{part}_ids"] + [f"{part}_mask"] * (part in _SIDES)
                    for name, column in zip(
                        names,
                        _render_and_encode(
                            rows[part].to_pylist(), template, encoder, end_id
                        ),
                    ):
                        result = result.append_column(name, column)
                yield result

    n_bytes = F.aggregate(
        F.concat(*_PARTS),
        F.lit(0).cast("bigint"),
        lambda acc, turn: acc + F.octet_length(turn.text),
    )
    pairs = split_at_divergence(chosen, rejected, template, segment_turns)
    return pairs.withColumn("n_bytes", n_bytes).mapInArrow(
        render_batches, _RESULT_SCHEMA
    )
