"""Format preference pairs for training as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from claimcast.llm.arrays import iter_block_ranges, to_byte_buffer, lengths_to_offsets
from claimcast.llm.frames import text_or_empty
from claimcast.llm.token_ids import build_text_encoder

_BLOCK_BYTES = 4 << 20
_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a message as ``start``, role, newline, text and ``end``.

    The two special tokens take the next two ids after the tokenizer's largest. They are inserted
    as ids, so text that contains one literally cannot inject a turn. Only the text and end token
    of ``trained_role`` messages contribute to the loss.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: str | Path,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1000,
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions with loss masks.

    The sides are paired by ``conv_id`` and compared by ``turn`` number. The prompt ends before the
    first turn that differs in role or text, or that exists on only one side. That turn is found
    from SHA-256 digests, so texts are shuffled only once and tokenized after the shuffle.

    A null role or text is treated as empty. Messages with a null ``conv_id`` or ``turn`` are
    dropped. Rows are deduplicated, and distinct messages in the same turn are ordered by role and
    text. A one-sided pair has an empty prompt, and identical sides have empty completions;
    neither is ``trainable``. Nothing is truncated, and empty input gives empty output.

    Args:
        chosen: The preferred conversations: rows with ``conv_id``, ``turn``, ``role`` and ``text``.
            Other columns are ignored.
        rejected: The rejected conversations, with the same required columns.
        tokenizer: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        template: See :class:`ChatTemplate`.
        turns_per_row: Size of the turn number range per output row, starting from 0. Longer pairs
            span several rows, to be concatenated in ``part`` order.

    Returns:
        ``conv_id``, ``part``, ``fork_turn`` (null if the sides are identical), ``trainable`` (both
        completions have tokens to train on); the texts ``prompt``, ``chosen`` and
        ``rejected``, each with its ``_ids``; and ``chosen_mask`` and ``rejected_mask``, which are
        1 for each token that contributes to the loss.
    """
    chosen_df, rejected_df = (
        _normalize_messages(df, side) for df, side in zip((chosen, rejected), _SIDES)
    )
    messages = chosen_df.unionByName(rejected_df).withColumn(
        "part", floor(col("turn") / turns_per_row)
    )
    grouped = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_set(struct("turn", "role", "text", "side"))).alias(
            "messages"
        )
    )

    def should_render(message: Column) -> Column:
        return (message["side"] == "chosen") | (_section_name(message) != "prompt")

    def get_segments(message: Column) -> Column:
        return array(concat(message["role"], lit("\n")), message["text"])

    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    start_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1

    def render(message: Column, index: Column) -> Column:
        header_ids = array_prepend(get("encoded", 2 * index), start_id)
        body_ids = array_append(get("encoded", 2 * index + 1), start_id + 1)
        loss_flag = (message["role"] == template.trained_role).cast("int")
        text = concat_ws(
            "", lit(template.start), get_segments(message), lit(template.end)
        )
        masks = array_repeat(lit(0), size(header_ids)), array_repeat(
            loss_flag, size(body_ids)
        )
        return struct(
            _section_name(message).alias("section"),
            text.alias("text"),
            concat(header_ids, body_ids).alias("ids"),
            concat(*masks).alias("mask"),
        )

    encoded = _tokenize_strings(
        flatten(transform("messages", get_segments)), tokenizer_json
    )
    rendered = (
        grouped.join(
            _find_fork_turns(messages, template.trained_role), ["conv_id", "part"]
        )
        .withColumn("messages", F.filter("messages", should_render))
        .withColumn("encoded", encoded)
        .withColumn("rendered", transform("messages", render))
    )
    sections = [
        column for name in ("prompt", *_SIDES) for column in _section_columns(name)
    ]
    return rendered.select("conv_id", "part", "fork_turn", "trainable", *sections).drop(
        "prompt_mask"
    )


def _normalize_messages(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        "conv_id",
        col("turn").cast("long"),
        *(
            make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
        lit(side).alias("side"),
    ).dropna()


def _find_fork_turns(messages: DataFrame, trained_role: str) -> DataFrame:
    """Return the pair-level ``fork_turn`` and ``trainable`` flag for each part of each pair."""
    turn = col("turn")
    is_trained_role = col("role") == trained_role
    parts = (
        messages.groupBy("conv_id", "part", turn, "role", unhex(sha2("text", 256)))
        .agg(*(bool_or(col("side") == side).alias(side) for side in _SIDES))
        .groupBy("conv_id", "part")
        .agg(
            F.min(when(col("chosen") != col("rejected"), turn)).alias("differs"),
            *(
                F.max(when(is_trained_role & col(side), turn)).alias(f"last_{side}")
                for side in _SIDES
            ),
        )
    )
    pair_window = Window.partitionBy("conv_id")
    fork_turn = F.min("differs").over(pair_window)
    chosen_trainable, rejected_trainable = (
        F.max(f"last_{side}").over(pair_window) >= fork_turn for side in _SIDES
    )
    trainable = (chosen_trainable & rejected_trainable).eqNullSafe(True)
    return parts.select(
        "conv_id", "part", fork_turn.alias("fork_turn"), trainable.alias("trainable")
    )


def _section_name(message: Column) -> Column:
    return when(message["turn"] >= col("fork_turn"), message["side"]).otherwise(
        "prompt"
    )


def _tokenize_strings(strings: Column, tokenizer_json: str) -> Column:
    @arrow_udf("array<array<int>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = build_text_encoder(tokenizer_json)
        for batch in batches:
            texts = batch.flatten()
            row_offsets = lengths_to_offsets(batch.value_lengths().to_numpy())
            for start, end in iter_block_ranges(
                to_byte_buffer(texts)[1][row_offsets], _BLOCK_BYTES
            ):
                offsets = row_offsets[start : end + 1]
                yield pa.ListArray.from_arrays(
                    offsets - offsets[0], encode(texts[offsets[0] : offsets[-1]])
                )

    return tokenize(strings)


def _section_columns(name: str) -> list[Column]:
    """Return the text, token id and loss mask columns for the prompt or one completion."""
    messages = F.filter("rendered", lambda message: message["section"] == name)
    return [
        array_join(messages["text"], "").alias(name),
        flatten(messages["ids"]).alias(f"{name}_ids"),
        flatten(messages["mask"]).alias(f"{name}_mask"),
    ]
