"""Tests for BPE and unigram encoding and decoding against the SentencePiece library."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.helpers import create_df, get_physical_plan, to_sorted_tuples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
)
from thermotide.llm import queries
from thermotide.llm.piece_model import load_piece_model
from thermotide.llm.sentence_pieces import decode, encode
from thermotide.llm.viterbi import Segmenter

ALPHABET = "aeinst .=-*é日\r\N{WATER WAVE}"


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


def test_sample_documents_match_library_ids_and_round_trip(spark, medium_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(medium_dir, "documents")
    }
    result = queries.piece_round_trip(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result)
    expected = [
        (doc_id, ids, len(ids), text, True)
        for (doc_id, text), ids in zip(
            texts.items(), library.encode(list(texts.values()))
        )
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_edge_case_and_duplicate_texts_match_library_ids_and_round_trip(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 75 + "x",
        "<s></s><unk><0x41>",
        "a;\r\n}\r\r\r",
        generate_text(1, 100_000),
    ]
    texts *= 2
    df = create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).withColumn(
        "token_ids", F.lit("mine")
    )
    encoded = encode(df, model)
    assert encoded.columns == ["doc_id", "text", "token_ids", "n_tokens"]
    actual = to_sorted_tuples(
        decode(encoded, model).select("doc_id", "token_ids", "decoded")
    )
    assert actual == [
        (n, library.encode(text or ""), text or "") for n, text in enumerate(texts)
    ]


def test_whitespace_marker_decodes_as_space(spark, model, library):
    row = encode(
        create_df(spark, [(1, "a▁b")], DOCUMENTS_SCHEMA), model, with_decoded=True
    ).first()
    assert (row.token_ids, row.decoded) == (library.encode("a▁b"), "a b")


@settings(max_examples=100, deadline=None, database=None)
@given(words=st.lists(st.text(ALPHABET, min_size=1, max_size=40), min_size=1))
def test_viterbi_segmentation_matches_bpe_merges(model, library, words):
    actual = Segmenter(model).segment(pa.array([" " + word for word in words]))
    assert actual.to_pylist() == library.encode(words)


def test_unigram_model_selects_most_likely_pieces(spark, path, tmp_path):
    proto = ModelProto.FromString(path.read_bytes())
    rng = Random(1)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(2**12, 2**14) / 2**10
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [generate_text(seed, 30) + " naïve \N{WATER WAVE}\n" for seed in range(50)]
    encoded = encode(
        create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        load_piece_model(tmp_path / "unigram.model"),
        with_decoded=True,
    )
    for row in encoded.collect():
        assert row.decoded == row.text
        assert sorted(row.token_ids) == sorted(processor.encode(row.text))


def test_decoding_arbitrary_ids_matches_library(spark, model, library):
    rng = Random(2)
    valid_ids = [
        [rng.randrange(rng.choice((259, 32_000))) for _ in range(8)] for _ in range(300)
    ]
    valid_ids += [[], [1, 2], [1, 272, 2], [0, 272], [35, 272], [28705, 272]]
    invalid_ids = [None, [None, -1, 32_000]]
    df = create_df(
        spark, enumerate(valid_ids + invalid_ids), "n long, token_ids array<int>"
    )
    actual = [text for _, text in to_sorted_tuples(decode(df, model).drop("token_ids"))]
    assert actual == library.decode([*valid_ids, [], [0, 0, 0]])


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode(encode(create_df(spark, [], DOCUMENTS_SCHEMA), model), model).count()
        == 0
    )


def test_rejects_lossy_model(path, tmp_path):
    proto = ModelProto.FromString(path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(tmp_path / "lossy.model")
