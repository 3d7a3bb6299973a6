"""Document fingerprinting with closed syncmers (Edgar, 2021), in pure Spark SQL.

A k-mer is a sequence of ``k`` consecutive tokens. It is a closed syncmer, or *anchor*, if its
smallest s-mer is the first or the last. Selection depends only on the k-mer itself, so a passage has
the same anchors wherever it occurs. About 2 in ``k - s + 1`` k-mers are anchors, with at least one
in any ``k - s`` consecutive k-mers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.columns import let, text_or_empty, expand_struct
from thermotide.operators.joins import lookup_join, materialise_lookup

# A token is a word of up to 32 characters, or one character of Thai, Lao, Chinese or Japanese.
_TOKEN_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]{1,32}|\S"


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor with k-mer length ``k`` and s-mer length ``s``, in tokens."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Closed syncmers need 0 < s < k.")

    def anchors(self, text: Column | str) -> Column:
        """Return the text's anchors in order, as structs of start token ``position`` and ``hash``.

        Both ends are padded with empty tokens so that every token is covered by an anchor, even in
        very short texts. The first positions are therefore negative. Null or blank text has no
        anchors.
        """
        padding = F.array_repeat(F.lit(""), self.k - 1)

        def extract_anchors(tokens: Column) -> Column:
            smer_hashes = let(F.concat(padding, tokens, padding), self._inner_hashes)
            return F.when(F.size(tokens) > 0, let(smer_hashes, self._closed)).otherwise(
                F.array()
            )

        return let(
            F.regexp_extract_all(text_or_empty(text), F.lit(_TOKEN_PATTERN), 0),
            extract_anchors,
        )

    def _inner_hashes(self, tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(tokens) - self.s)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *_elements_at_offsets(tokens, start, range(self.s))
            ),
        )

    def _closed(self, smer_hashes: Column) -> Column:
        max_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            first, *middle, last = _elements_at_offsets(
                smer_hashes, start, range(max_offset + 1)
            )
            return (
                F.least(first, last) <= F.least(first, *middle)
                if middle
                else F.lit(True)
            )

        def build_anchor(start: Column) -> Column:
            covering_hashes = _elements_at_offsets(
                smer_hashes, start, [*range(0, max_offset, self.s), max_offset]
            )
            position = start - (self.k - 1)
            return F.struct(
                position.alias("position"), F.xxhash64(*covering_hashes).alias("hash")
            )

        starts = F.sequence(F.lit(0), F.size(smer_hashes) - max_offset - 1)
        return F.transform(F.filter(starts, is_closed), build_anchor)


def _elements_at_offsets(
    values: Column, start: Column, offsets: range | list[int]
) -> list[Column]:
    return [values[start + offset if offset else start] for offset in offsets]


def with_fingerprints(
    documents: DataFrame,
    syncmers: Syncmers = Syncmers(),
    text: str = "text",
    name: str = "anchors",
) -> DataFrame:
    """Add or replace the column ``name`` with the :meth:`Syncmers.anchors` of each row's full text.

    Texts with the same tokens have the same anchors. No shuffle is required.
    """
    return expand_struct(documents, F.struct(syncmers.anchors(text).alias(name)))


def fingerprint_to_hex(anchors: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal hashes, in anchor order."""
    return F.array_join(F.transform(anchors["hash"], lambda value: F.hex(value)), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def locate_passages(
    passages: DataFrame, documents: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Find occurrences of ``passages`` in ``documents``. Both inputs have (id, text) columns.

    Matching anchors are grouped by ``offset``, the token position in the document where the passage
    would start. Each group yields one row of ``passage_id``, ``doc_id``, ``offset`` and
    ``n_anchors``. A shared sequence of ``2 * k - s - 1`` tokens is always detected.

    Only the first occurrence of an anchor in a passage is used, so repetitive texts produce no more
    rows than they have anchors. Document anchors are shuffled only if the passage anchors are too
    large to broadcast.
    """

    def explode_anchors(df: DataFrame, name: str) -> DataFrame:
        return df.toDF(name, "text").select(name, F.inline(syncmers.anchors("text")))

    passage_anchors = explode_anchors(passages, "passage_id").groupBy(
        "passage_id", "hash"
    )
    passage_anchors = passage_anchors.agg(F.min("position").alias("start")).filter(
        F.col("start") >= 0
    )
    matches = lookup_join(
        explode_anchors(documents, "doc_id"),
        materialise_lookup(passage_anchors),
        ["hash"],
    )
    offset = (F.col("position") - F.col("start")).alias("offset")
    return matches.groupBy("passage_id", "doc_id", offset).agg(
        F.count("*").alias("n_anchors")
    )
