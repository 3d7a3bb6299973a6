"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import create_df, to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, read_input_rows
from tests.llm.test_jaccard_join import brute_force_similarity_classes
from thermotide.llm.columns import stored
from thermotide.llm.queries import LANGUAGE_WEIGHTS, read_table


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    filtered, deduplicated, mixed, tokenised = collect_stage_results(
        spark, docs_df, medium_dir
    )

    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_input_rows(medium_dir, "labels")
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    classes = brute_force_similarity_classes((row.doc_id, row.text) for row in filtered)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {class_id for _, class_id, _ in classes}
    )

    assert set(mixed) < set(deduplicated)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.lang] += len(row.text.split())
    shares = {lang: count / word_counts.total() for lang, count in word_counts.items()}
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)

    assert sorted(row.doc_id for row in tokenised) == sorted(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in tokenised
    )
    assert to_sorted_tuples(corpus_pipeline.run(spark, medium_dir)) == to_sorted_tuples(
        tokenised
    )


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, small_dir):
    source_df = read_table(spark, small_dir, "documents")
    edge_case_rows = [
        (doc_id, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for doc_id in (None, n)
    ]
    docs_df = source_df.union(source_df).union(
        create_df(spark, edge_case_rows, source_df.schema)
    )
    docs_df = docs_df.withColumns(
        {name: F.lit(0) for name in ("score", "class_id", "rate", "n_tokens")}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, small_dir)
        assert result_df.columns == docs_df.columns and set() < set(
            to_sorted_tuples(result_df)
        ) <= set(to_sorted_tuples(docs_df))
    tokenised_df = corpus_pipeline.tokenise(spark, docs_df, small_dir)
    assert tokenised_df.filter("round_trip").count() == docs_df.count()


def test_empty_tables_produce_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(Path(small_dir, name)).slice(0, 0), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
