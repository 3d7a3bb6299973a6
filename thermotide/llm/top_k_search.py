"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index is a DataFrame of segments that can be persisted and reused. Neither the index nor the
queries have to fit in memory: both are hash-partitioned into blocks, and each task searches one
block of segments for one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics
from thermotide.llm.batches import slices
from thermotide.llm.bit_slices import Segment

# Target sizes of a segment (measured as int64 vectors) and of each task's index and query blocks.
SEGMENT_BYTES = 16 * 1024**2
INDEX_BLOCK_BYTES = 16 * 1024**2
QUERY_BLOCK_BYTES = 4 * 1024**2

# Total 64-bit words per query batch, at one bitmap per query. Sized to fit the CPU cache.
_BATCH_WORDS = 1024

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantise(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component quantised to int64 as ``floor(scale * x)``.

    Rows are dropped if the key or vector is null, or the vector contains a null, NaN or infinity.
    """
    df = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    quantised = F.transform("vector", lambda value: F.floor(value * scale))
    return df.filter(F.col("id").isNotNull() & is_finite).withColumn(
        "vector", quantised
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Build a bit-sliced index of :func:`quantise` output, one row per segment, without a shuffle."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SEGMENT_BYTES):
            # Bucket vectors by length in powers of two, so padding at most doubles their size.
            length_buckets = np.frexp(pc.list_value_length(batch["vector"]).to_numpy())[
                1
            ]
            for bucket in np.unique(length_buckets):
                rows = batch.filter(length_buckets == bucket)
                max_length = pc.max(pc.list_value_length(rows["vector"])).as_py() or 1
                fields = vars(
                    Segment.of(
                        rows["id"].to_numpy(), _to_matrix(rows["vector"], max_length)
                    )
                )
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in fields.items()}
                )

    schema = "ids binary, floors binary, slices binary"
    return vectors.select("id", "vector").mapInArrow(build_segments, schema)


def search(
    index: DataFrame, queries: DataFrame, k: int = 5, exclude_self: bool = True
) -> DataFrame:
    """Find up to ``k`` matches with the highest inner product for each query from :func:`quantise`.

    Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``. Ties are broken by ascending id.
    ``exclude_self`` excludes candidates with the same id as the query.

    Shorter vectors are zero-padded, and scores are clamped to the int64 range. Duplicate index rows
    are separate candidates, while queries are deduplicated by id, keeping the lexicographically
    smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    index, index_metrics = materialise_with_metrics(
        index, size=F.sum(F.length("slices") + F.length("ids"))
    )
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries, query_metrics = materialise_with_metrics(
        queries, size=F.sum(8 * (F.size("vector") + 1))
    )

    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_index_blocks = math.ceil((index_metrics["size"] or 1) / INDEX_BLOCK_BYTES)
    n_query_blocks = math.ceil(
        max(
            (query_metrics["size"] or 1) / QUERY_BLOCK_BYTES,
            parallelism / n_index_blocks,
        )
    )

    def group_by_tile(df: DataFrame, index_block: Column, query_block: Column):
        tiled_df = df.withColumn("row", index_block).withColumn("column", query_block)
        return tiled_df.repartition(
            4 * n_index_blocks * n_query_blocks, "row", "column"
        ).groupBy("row", "column")

    segments = group_by_tile(
        index, _hash_block_id(n_index_blocks, "ids"), _explode_block_ids(n_query_blocks)
    )
    matches = segments.cogroup(
        group_by_tile(
            queries,
            _explode_block_ids(n_index_blocks),
            _hash_block_id(n_query_blocks, "id"),
        )
    ).applyInArrow(
        lambda tile_segments, tile_queries: _search_tile(
            tile_segments, tile_queries, k, exclude_self
        ),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = matches.select("query_id", rank.alias("rank"), "id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _hash_block_id(n_blocks: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _search_tile(
    segments: pa.Table, queries: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    top_matches = _MATCH_SCHEMA.empty_table()
    query_ids = queries["id"].to_numpy()
    vectors = queries["vector"].combine_chunks()
    for row in segments.to_pylist() if len(queries) else ():
        ids, floors = (np.frombuffer(row[name], np.int64) for name in ("ids", "floors"))
        n_words = math.ceil(len(ids) / 64)
        bitmaps = np.frombuffer(row["slices"], np.uint64).reshape(
            -1, len(floors), n_words
        )
        segment = Segment(ids, floors, bitmaps)
        matrix = _to_matrix(vectors, len(floors))

        match_tables = [top_matches]
        batch_size = max(_BATCH_WORDS // n_words, 1)
        for start in range(0, len(matrix), batch_size):
            batch_query_ids = query_ids[start : start + batch_size]
            is_candidate = (ids != batch_query_ids[:, None]) | (not exclude_self)
            query_indices, match_ids, scores = segment.top(
                matrix[start : start + batch_size], is_candidate, k
            )
            match_tables.append(
                pa.table(
                    [batch_query_ids[query_indices], match_ids, scores],
                    schema=_MATCH_SCHEMA,
                )
            )
        top_matches = _top_k_per_query(pa.concat_tables(match_tables), k)
    return top_matches


def _top_k_per_query(matches: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("id", "ascending"),
    ]
    ordered = matches.sort_by(sort_keys)
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )
