"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A page is a sequence of words, with positive scores, and tags, with negative scores. A linear scan
finds the contiguous region with the highest sum. Spark estimates from labelled pages the
probability that each kind of token is in the main text. A word's score is that probability, and a
tag's score is twice its logarithm.

Tokens are counted by *zone*: inside or outside the article element (identified by its markup or by
containing the title), or unmarked where the markup gives no indication.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.llm.batches import apply_in_batches, slices
from thermotide.llm.columns import text_or_empty, sample_training_rows, expand_struct
from thermotide.llm.html_blocks import Block, parse_blocks

Weights = Mapping[tuple[str, str], float]

# Prior probability that each kind of token is in the main text.
# An "insert" is boilerplate between two blocks in the same container, and an "edge" is a paragraph
# tag between blocks in different containers.
_UNMARKED_PRIORS = {
    "word": 0.9,
    "link word": 0.1,
    "inline": 0.9,
    "paragraph": 0.9,
    "insert": 0.5,
    "box": 0.3,
    "edge": 0.3,
    "link tag": 0.3,
    "container": 0.002,
    "furniture": 0.002,
}
_ZONES = ("inside", "unmarked", "outside")
_PRIORS = {
    (zone, kind): probability
    for kind, unmarked_prior in _UNMARKED_PRIORS.items()
    for zone, probability in zip(_ZONES, (0.999, unmarked_prior, 0.001))
}

# Each prior's pseudo-count, and the margin used to clip probabilities away from 0 and 1.
_PRIOR_TOKENS = 50
_PROBABILITY_EPSILON = 1e-4

# Word count multiplier for an element containing the page title, and the minimum share of the
# page's words that an element needs, after weighting, to be selected as the article.
_TITLE_FACTOR = 8
_ARTICLE_SHARE = 0.25


def _weight(kind: str, probability: float) -> float:
    probability = min(max(probability, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)
    return probability if kind.endswith("word") else 2 * math.log(probability)


DEFAULT_WEIGHTS: Weights = {
    token: _weight(token[1], prior) for token, prior in _PRIORS.items()
}


def label_by_markup(
    pages: DataFrame, html: str = "html", sample_pages: int = 5000
) -> DataFrame:
    """Automatically label pages with unambiguous markup, returning ``html`` and ``main_text``.

    Labels are generated from a sample of about ``sample_pages`` pages.
    """

    def extract_marked_text(page: str) -> str:
        blocks = parse_blocks(page)
        zones = _assign_zones(blocks)
        article_texts = (
            block.text for block, zone in zip(blocks, zones) if zone == "inside"
        )
        return "" if "unmarked" in zones else " ".join(article_texts)

    def label_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_marked_text, batch.to_pylist()), pa.string())

    sample = sample_training_rows(
        pages.select(text_or_empty(html).alias("html")), sample_pages
    )
    label = apply_in_batches(label_batch, F.col("html"), "string").alias("main_text")
    return expand_struct(sample, F.struct(label)).filter(F.col("main_text") != "")


def fit_weights(
    labelled: DataFrame, html: str = "html", main_text: str = "main_text"
) -> Weights:
    """Fit token weights from pages labelled with their main text.

    Pages whose main text is null, empty or not a contiguous run of blocks are ignored. Returns
    ``DEFAULT_WEIGHTS`` if no page is usable.
    """
    pairs = labelled.select(text_or_empty(html), text_or_empty(main_text)).toDF(
        "html", "text"
    )
    token_counts = pairs.mapInArrow(
        _count_tokens, "zone string, kind string, is_main boolean, count long"
    )
    main_counts, total_counts = Counter(), Counter()
    for zone, kind, is_main, count in (
        token_counts.groupBy("zone", "kind", "is_main").sum().collect()
    ):
        main_counts[zone, kind] += count * is_main
        total_counts[zone, kind] += count

    def estimate_probability(token: tuple[str, str], prior: float) -> float:
        return prior + (main_counts[token] - prior * total_counts[token]) / (
            total_counts[token] + _PRIOR_TOKENS
        )

    return {
        token: _weight(token[1], estimate_probability(token, prior))
        for token, prior in _PRIORS.items()
    }


def with_main_text(
    pages: DataFrame, weights: Weights = DEFAULT_WEIGHTS, html: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with the highest-scoring region's blocks, joined by single spaces.

    Entities are decoded and whitespace is collapsed. Boilerplate and menus within the region are
    excluded. Ties go to the first region. Null HTML and pages without words give an empty string,
    and malformed markup is parsed on a best-effort basis. Rows are processed independently.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_main_text(page, weights) for page in batch.to_pylist()), pa.string()
        )

    text = apply_in_batches(extract_batch, text_or_empty(html), "string")
    return expand_struct(pages, F.struct(text.alias("text")))


def best_region(scores: Sequence[float]) -> range:
    """Return the first contiguous range with the maximum positive sum (Kadane's algorithm)."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, i + 1)
            best_sum = running_sum
    return best_range


def _main_text(html: str, weights: Weights) -> str:
    blocks = parse_blocks(html)
    segments = _tokenise_blocks(blocks, _assign_zones(blocks))
    region = best_region(
        [
            sum(weights[token] * count for token, count in segment)
            for segment in segments
        ]
    )
    return " ".join(
        block.text for block in blocks[region.start // 2 : region.stop // 2]
    )


def _select_marked_article(blocks: Sequence[Block]) -> int | None:
    """Return the main article's ID, if any. Teasers and comments are often marked as articles too."""
    word_counts = Counter()
    for block in blocks:
        word_counts[block.article] += block.words
    min_words = _ARTICLE_SHARE * word_counts.total()
    for title_article_id in {block.article for block in blocks if block.is_title}:
        word_counts[title_article_id] *= _TITLE_FACTOR
    candidates = (
        article_id
        for article_id, count in word_counts.most_common()
        if article_id and count >= min_words
    )
    return next(candidates, None)


def _assign_zones(blocks: Sequence[Block]) -> list[str]:
    """Return the zone of each block.

    The title's container is used only if it holds enough of the text and has no menu, since a menu
    suggests that it wraps the whole page.
    """
    article_id = _select_marked_article(blocks)
    title_blocks = [block for block in blocks if block.by_title]
    container_words, total_words = (
        sum(block.words for block in group) for group in (title_blocks, blocks)
    )
    has_menu = any(block.after_menu for block in title_blocks[1:])
    use_title_container = (
        container_words >= _ARTICLE_SHARE * total_words and not has_menu
    )

    def get_zone(block: Block) -> str:
        if article_id and block.article != article_id:
            return "outside"
        return (
            "inside"
            if (block.by_title if use_title_container else article_id)
            else "unmarked"
        )

    return list(map(get_zone, blocks))


def _tokenise_blocks(
    blocks: Sequence[Block], zones: Sequence[str]
) -> Iterator[list[tuple[tuple, int]]]:
    """Yield two segments of (token, count) pairs per block: its leading tags, then its content."""
    for block, previous_zone, zone in zip(blocks, ["unmarked", *zones], zones):
        boundary_zone = max(previous_zone, zone, key=_ZONES.index)
        replacement = (
            ("paragraph", "edge")
            if "container" in block.lead
            else ("furniture", "insert")
        )
        yield [((boundary_zone, kind.replace(*replacement)), 1) for kind in block.lead]
        yield [
            ((zone, "link word" if block.is_links else "word"), block.words),
            ((zone, "link tag" if block.is_links else "inline"), block.inline_tags),
        ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens inside and outside the main text. Each page is counted again as unmarked."""
    counts = Counter()
    for batch in slices(batches):
        for page in batch.to_pylist():
            blocks = parse_blocks(page["html"])
            region = _find_text_region(page["text"], blocks)
            for zones in (
                (_assign_zones(blocks), ["unmarked"] * len(blocks)) if region else ()
            ):
                for i, segment in enumerate(_tokenise_blocks(blocks, zones)):
                    for token, count in segment:
                        counts[*token, i in region] += count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, ["zone", "kind", "is_main", "count"])


def _find_text_region(text: str, blocks: Sequence[Block]) -> range:
    """Return the range of :func:`_tokenise_blocks` segments matching ``text``, empty if none do."""
    text = " ".join(text.split())
    page_text = " ".join(block.text for block in blocks)
    index_by_offset, offset = {}, 0
    for block_index, block in enumerate(blocks):
        index_by_offset[offset] = block_index
        offset += len(block.text) + 1
        start = offset - 1 - len(text)
        if start in index_by_offset and page_text.startswith(text, start):
            return range(2 * index_by_offset[start] + 1, 2 * block_index + 2)
    return range(0)
