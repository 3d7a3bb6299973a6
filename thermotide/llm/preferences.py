"""Format chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form a
completion, with a loss mask that is 1 for assistant tokens and 0 for all others.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.llm.batches import apply_in_batches, broadcast
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.operators.joins import lookup_join
from thermotide.operators.skew import dispatch_by_group_size, rank_distinct_values

# Pre-tokenisation regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SIDES = ("chosen", "rejected")
_TOKEN_COLUMNS = (
    "prompt_ids",
    "chosen_ids",
    "chosen_mask",
    "rejected_ids",
    "rejected_mask",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format ``{opening}{role}\\n{text}{closing}\\n``. Loss applies only to ``trained_role``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def load_chat_encoding(
    ranks_path: str | Path, template: ChatTemplate = ChatTemplate()
) -> tiktoken.Encoding:
    """Load a byte-level BPE rank file, giving the template's two special tokens the next free ids."""
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    next_id = max(ranks.values()) + 1
    special_tokens = {template.opening: next_id, template.closing: next_id + 1}
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def split_at_divergence(
    turns: DataFrame, key_col: str = "conv_id", turns_per_row: int = 1024
) -> DataFrame:
    """Split each conversation pair into a shared prompt and chosen and rejected completions.

    Reads ``key_col``, ``is_chosen``, ``turn`` (position), ``role`` and ``text``; other columns are
    ignored. Returns ``key_col``, ``part`` and three arrays of turns: ``prompt``, the longest common
    prefix, and the remaining ``chosen`` and ``rejected`` turns. A pair is normally one row, part 0.
    To bound task size, turns beyond a side's first ``turns_per_row`` go into further parts, which
    should be concatenated in order.

    Turns are compared by role and text; positions only determine order. Duplicate rows are dropped,
    null positions sort first, and ties are broken by role and text. Null text is treated as empty,
    null is a valid key, and a turn with a null ``is_chosen`` belongs to both sides. A missing side
    has no turns.
    """
    position = F.col("turn").cast("long").alias("position")
    turn = F.struct(position, "role", text_or_empty("text").alias("text"))
    parts_df = dispatch_by_group_size(
        turns.select(F.col(key_col).alias("key"), "is_chosen", turn.alias("turn")),
        ["key"],
        ordinary=_group_single_part,
        crowded=lambda skewed_df: _group_multipart(skewed_df, turns_per_row),
        crowded_rows=turns_per_row,
    )

    matches = F.array_append(
        F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    prefix_length = F.when(F.col("fork") < F.col("part"), 0).otherwise(
        F.array_position(matches, False) - 1
    )
    return parts_df.withColumn("shared", prefix_length.cast("int")).select(
        F.col("key").alias(key_col),
        "part",
        F.slice("chosen", 1, F.col("shared")).alias("prompt"),
        *(
            F.slice(side, F.col("shared") + 1, F.size(side)).alias(side)
            for side in _SIDES
        ),
    )


def format_preferences(
    pairs: DataFrame,
    encoding: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render and tokenise the result of :func:`split_at_divergence`.

    Renders ``prompt``, ``chosen`` and ``rejected`` as text, so the prompt followed by a completion
    gives that full conversation. Adds or replaces ``prompt_turns``, an ``_ids`` column for all
    three, a ``_mask`` column for both completions, and ``is_trainable``, which is false if either
    mask contains no 1 (e.g. identical conversations). Special tokens that appear in a turn's text
    are tokenised as ordinary text.
    """
    broadcast_encoding = broadcast(pairs.sparkSession, encoding)

    def tokenise(batch: pa.Array) -> pa.Array:
        columns = {}
        for name in ("prompt", *_SIDES):
            turn_lists = batch.field(name).to_pylist()
            encoded = [
                _encode(turns, broadcast_encoding.value, template)
                for turns in turn_lists
            ]
            columns[f"{name}_ids"], columns[f"{name}_mask"] = zip(*encoded)
        arrays = [
            pa.array(columns[name], pa.list_(pa.int32())) for name in _TOKEN_COLUMNS
        ]
        return pa.StructArray.from_arrays(arrays, _TOKEN_COLUMNS)

    schema = ", ".join(f"{name} array<int>" for name in _TOKEN_COLUMNS)
    tokenised_df = expand_struct(
        pairs, apply_in_batches(tokenise, F.struct("prompt", *_SIDES), schema)
    )
    is_trainable = F.array_contains("chosen_mask", 1) & F.array_contains(
        "rejected_mask", 1
    )
    metadata = F.struct(
        F.size("prompt").alias("prompt_turns"), is_trainable.alias("is_trainable")
    )
    rendered_cols = {
        name: _render_turns(F.col(name), template) for name in ("prompt", *_SIDES)
    }
    return expand_struct(tokenised_df, metadata).withColumns(rendered_cols)


def _group_single_part(turns: DataFrame) -> DataFrame:
    first_part = F.lit(0).cast("long")
    return _collect_turns(turns.withColumn("part", first_part)).withColumn(
        "fork", first_part
    )


def _group_multipart(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Split each side into parts by turn rank. ``fork`` is the first part where the sides differ."""
    is_chosen = F.col("is_chosen")
    sides = F.when(is_chosen.isNull(), F.lit([True, False])).otherwise(
        F.array(is_chosen)
    )
    distinct_df = turns.withColumn("is_chosen", F.explode(sides)).distinct()
    ranked_df = rank_distinct_values(distinct_df, ["key", "is_chosen"], "turn")
    chunked_df = ranked_df.withColumn(
        "part", F.floor(F.col("rows_below") / turns_per_row)
    )
    parts_df = materialise(_collect_turns(chunked_df))
    divergent_df = parts_df.filter(F.col("chosen") != F.col("rejected"))
    return lookup_join(
        parts_df,
        divergent_df.groupBy("key").min("part").toDF("key", "fork"),
        ["key"],
        "left",
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    def collect_side(side: str) -> Column:
        belongs_to_side = ~F.col("is_chosen").eqNullSafe(side != "chosen")
        sorted_turns = F.sort_array(
            F.collect_set(F.when(belongs_to_side, F.col("turn")))
        )
        return F.transform(
            sorted_turns, lambda turn: turn.dropFields("position")
        ).alias(side)

    return turns.groupBy("key", "part").agg(*map(collect_side, _SIDES))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(template.missing_role))
        closing = F.lit(template.closing + "\n")
        return F.concat(F.lit(template.opening), role, F.lit("\n"), turn.text, closing)

    return F.array_join(F.transform(turns, render_turn), "")


def _encode(
    turns: list[dict], encoding: tiktoken.Encoding, template: ChatTemplate
) -> tuple[list[int], list[int]]:
    """Return the token ids and loss mask for the turns.

    Header and text are encoded separately so that no token spans a mask boundary.
    """
    opening_id, closing_id = map(
        encoding.encode_single_token, (template.opening, template.closing)
    )
    newline_id = encoding.encode_single_token("\n")
    ids, mask = [], []
    for turn in turns:
        role = template.missing_role if turn["role"] is None else turn["role"]
        header_ids = [opening_id, *encoding.encode_ordinary(role), newline_id]
        content_ids = [*encoding.encode_ordinary(turn["text"]), closing_id]
        ids += [*header_ids, *content_ids, newline_id]
        mask += (
            [0] * len(header_ids)
            + [int(role == template.trained_role)] * len(content_ids)
            + [0]
        )
    return ids, mask
