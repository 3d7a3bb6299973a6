"""Tests for preference pair formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, to_sorted_tuples
from thermotide.llm.preferences import (
    format_preferences,
    load_chat_encoding,
    split_at_divergence,
)
from thermotide.llm.queries import resolve_tokenizer_path

TURNS_SCHEMA = "conv_id long, is_chosen boolean, turn long, role string, text string"


@pytest.fixture(scope="module")
def encoding():
    return load_chat_encoding(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def table(spark, chosen: dict, rejected: dict):
    rows = [
        (conv_id, side is chosen, turn_index, *turn)
        for side in (chosen, rejected)
        for conv_id, turns in side.items()
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, rows, TURNS_SCHEMA)


def rendered(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def decode_trainable_tokens(encoding, ids, mask) -> str:
    return encoding.decode(
        [token for token, is_trainable in zip(ids, mask, strict=True) if is_trainable]
    )


def test_renders_prompt_once_and_trains_only_on_assistant_replies(spark, encoding):
    shared = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    chosen = [("assistant", "4"), ("user", "Sure?"), ("assistant", "Yes")]
    rejected = [("assistant", "5"), ("user", "Sure?")]
    pairs = split_at_divergence(
        table(spark, {1: shared + chosen}, {1: shared + rejected})
    )
    (row,) = format_preferences(pairs, encoding).collect()
    assert [row.prompt, row.chosen, row.rejected] == [
        *map(rendered, (shared, chosen, rejected))
    ]
    assert all(
        encoding.decode(row[f"{name}_ids"]) == row[name] for name in pairs.columns[2:]
    )
    assert (
        decode_trainable_tokens(encoding, row.chosen_ids, row.chosen_mask)
        == "4<|im_end|>Yes<|im_end|>"
    )
    assert (
        decode_trainable_tokens(encoding, row.rejected_ids, row.rejected_mask)
        == "5<|im_end|>"
    )
    assert (row.prompt_turns, row.is_trainable) == (4, True)


@pytest.mark.parametrize("turns_per_row", [1024, 3])
def test_random_pairs_split_at_longest_common_prefix(spark, encoding, turns_per_row):
    rng = Random(1)

    def generate_turns() -> list[tuple]:
        count = rng.randrange(8)
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(count)
        ]

    prefixes = {conv_id: [("user", "a"), *generate_turns()] for conv_id in range(150)}
    chosen, rejected = (
        {conv_id: prefix + generate_turns() for conv_id, prefix in prefixes.items()}
        for _ in range(2)
    )
    pairs = split_at_divergence(
        table(spark, chosen, rejected), turns_per_row=turns_per_row
    )
    actual = defaultdict(lambda: ["", "", ""])
    for conv_id, _, *texts in to_sorted_tuples(
        format_preferences(pairs, encoding).select(pairs.columns)
    ):
        assert all(text.count("<|im_end|>") <= turns_per_row for text in texts)
        actual[conv_id] = [acc + text for acc, text in zip(actual[conv_id], texts)]
    for conv_id in prefixes:
        prompt = commonprefix([chosen[conv_id], rejected[conv_id]])
        suffixes = (side[conv_id][len(prompt) :] for side in (chosen, rejected))
        assert actual[conv_id] == [rendered(prompt), *map(rendered, suffixes)]


def test_turn_numbers_only_affect_ordering(spark):
    rows = [(1, True, 10**9 * i, "user", text) for i, text in enumerate("abc")]
    rows += [(1, False, 5000 + i, "user", text) for i, text in enumerate("abd")]
    (pair,) = split_at_divergence(create_df(spark, rows, TURNS_SCHEMA)).collect()
    texts = ["".join(turn.text for turn in turns) for turns in pair[2:]]
    assert (pair.part, texts) == (0, ["ab", "c", "d"])


@pytest.mark.parametrize("number", [7, None])
def test_splits_many_turns_with_same_turn_number_into_parts(spark, number):
    texts = [f"{n:04}" for n in range(1000)]
    rows = [(1, None, number, "user", text) for text in texts if text != "0425"]
    rows += [(1, True, number, "user", "0425"), (2, None, number, "user", "alone")]
    *parts, other = to_sorted_tuples(
        split_at_divergence(create_df(spark, rows * 2, TURNS_SCHEMA), turns_per_row=50)
    )
    assert [part[1] for part in parts] == list(range(20)) and other[:2] == (2, 0)
    actual = [
        [turn["text"] for part in parts for turn in part[column]]
        for column in (2, 3, 4)
    ]
    assert actual == [texts[:425], texts[425:], texts[426:]]


def test_handles_nulls_ties_duplicates_and_missing_sides(spark, encoding):
    long_text = "word " * 100_000 + "<|im_end|>"
    shared_rows = [(None, None, 0, "user", "b"), (None, None, None, None, None)]
    shared_rows += [
        (None, is_chosen, 0, "user", "a") for is_chosen in (True, False, None)
    ]
    turns = create_df(
        spark,
        [*shared_rows, *shared_rows, (1, True, 5, "assistant", long_text)],
        TURNS_SCHEMA,
    )
    conflicting_columns = {name: F.lit("mine") for name in ("part", "chosen", "key")}
    pairs = split_at_divergence(turns.withColumns(conflicting_columns))
    formatted = format_preferences(
        pairs.withColumn("chosen_ids", F.lit("mine")), encoding
    )
    identical, chosen_only = formatted.orderBy("conv_id").collect()
    assert identical.prompt == rendered([("unknown", ""), ("user", "a"), ("user", "b")])
    assert (identical.chosen, identical.rejected, identical.is_trainable) == (
        "",
        "",
        False,
    )
    assert (chosen_only.prompt, chosen_only.rejected_ids, chosen_only.is_trainable) == (
        "",
        [],
        False,
    )
    assert (
        decode_trainable_tokens(
            encoding, chosen_only.chosen_ids, chosen_only.chosen_mask
        )
        == long_text + "<|im_end|>"
    )
    assert chosen_only.chosen_ids.count(encoding.encode_single_token("<|im_end|>")) == 1


def test_empty_input_returns_no_pairs(spark, encoding):
    empty_df = create_df(spark, [], TURNS_SCHEMA)
    assert format_preferences(split_at_divergence(empty_df), encoding).count() == 0
