"""Tests that closed syncmers match their definition and satisfy the guarantees it implies."""

from __future__ import annotations

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, to_sorted_tuples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from thermotide.llm.syncmers import (
    Syncmers,
    fingerprint_to_hex,
    jaccard_similarity,
    locate_passages,
    with_fingerprints,
)
from thermotide.operators import joins


def spark_hash(values: list[bytes]) -> int:
    """Reproduce Spark's ``xxhash64``, using each value's hash as the seed for the next."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - 2**64 * (state >= 2**63)


def brute_force_syncmer_positions(text: str | None, k: int, s: int) -> list[int]:
    tokens = re.findall(
        r"[^\s\u0E00-\u0EFF\u2E80-\u9FFF]{1,32}|\S", text or "", re.ASCII
    )
    padded = [token.encode() for token in [""] * (k - 1) + tokens + [""] * (k - 1)]
    smer_hashes = [spark_hash(padded[i : i + s]) for i in range(len(padded) - s + 1)]
    windows = (
        [smer_hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
        if tokens
        else []
    )
    return [
        i - k + 1
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 3), (2, 1)])
def test_anchors_are_closed_syncmers_and_cover_every_token(spark, k, s):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), generate_text(1, 20_000)]
    documents = create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).withColumn(
        "anchors", F.lit("mine")
    )
    result = with_fingerprints(documents, Syncmers(k, s)).select(
        "doc_id", "anchors.position"
    )
    assert not re.search("Python|Exchange", get_physical_plan(result))
    positions = [row[1] for row in to_sorted_tuples(result)]
    assert positions == [brute_force_syncmer_positions(text, k, s) for text in texts]
    covered = {start + offset for start in positions[-1] for offset in range(k)}
    assert covered >= set(range(20_000))
    assert len(positions[-1]) == pytest.approx(20_000 * 2 / (k - s + 1), rel=0.05)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(2, 2000)
    pairs = [
        (text, text.replace(" ", "\n")),
        (None, " "),
        (text, replace_random_words(text, 1, 10)),
    ]
    pairs += [
        (text, replace_random_words(text, 1, 200)),
        (text, generate_text(3, 2000)),
        (text, ""),
    ]
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_df(spark, rows, "n long, text string, b string")
    df = with_fingerprints(with_fingerprints(df), text="b", name="others")
    left, right = F.col("anchors"), F.col("others")
    actual = to_sorted_tuples(
        df.select(
            "n",
            jaccard_similarity(left, right),
            fingerprint_to_hex(left) == fingerprint_to_hex(right),
        )
    )
    _, scores, fingerprints_match = zip(*actual)
    assert (
        scores[0]
        == scores[1]
        == 1
        > scores[2]
        > 0.85
        > scores[3]
        > 0.1
        > scores[4]
        >= scores[5]
        == 0
    )
    assert fingerprints_match == (True, True, False, False, False, False)


@pytest.mark.parametrize(
    "limit", [10**6, -1], ids=["passages broadcast", "passages shuffled"]
)
def test_locates_passage_regardless_of_surrounding_text(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    passage = " ".join(f"word{number}" for number in range(13))
    texts = [
        f"{generate_text(1, 70)} {passage} {generate_text(2, 30)}",
        f"{passage} x {passage}",
    ]
    texts += [generate_text(3, 99), None]
    passages = create_df(spark, [(7, passage), (8, None)], DOCUMENTS_SCHEMA)
    matches = locate_passages(
        passages, create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    )
    assert [row[:3] for row in to_sorted_tuples(matches)] == [
        (7, 0, 70),
        (7, 1, 0),
        (7, 1, 14),
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(matches)) == (limit > 0)


def test_empty_input_returns_no_fingerprints(spark):
    assert with_fingerprints(create_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_smers_must_be_shorter_than_kmers():
    with pytest.raises(ValueError, match="s < k"):
        Syncmers(k=3, s=3)
