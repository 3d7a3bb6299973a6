"""Split an HTML page into text blocks and their preceding tags in one error-tolerant pass.

Elements marked as boilerplate (adverts, forms, comments and so on) and runs of link-only blocks
have their text removed and count as a single tag.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, groupby, takewhile
from typing import NamedTuple

# HTML tag names grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set("article body center details div html main section".split())
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_WIDGET_TAGS = set("audio button canvas label object select svg template video".split())
_BLOCK_LEVEL_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())
_WRAPPER_TAGS = set("article div form section".split())
_LANDMARK_TAGS = ("main", "h1", "article")

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|adsense|advert\w*|banner|breadcrumbs?|comment(?:s|list)?|complementary|"
    r"consent|contentinfo|cookies?|copyright|dialog|discussion|foot|footer|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply|"
    r"share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_BOILERPLATE_ROLES = set("alertdialog menubar search tooltip".split())
_HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_HEADER_NAME = re.compile(r"(?:article|entry|post|story)[-_]+header")
_STATE_NAME = re.compile(
    r"(?<![a-z])(?:(?:has|no|with|without|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Adjacent link-only blocks with at least this many links count as a menu, regardless of markup.
_MENU_LINK_THRESHOLD = 3

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r"(?:[^<>]*+(?<=/)>|.*?(?:</\1\s*+>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSED = re.compile(r"""(?<![^\s"'])/\Z""")
_OVERLONG_NUMBER = re.compile(r"&#\d{100,}")


@dataclass
class Block:
    """Text between two block-level tags.

    Attributes:
        lead: Tag kinds since the previous block: ``paragraph``, ``furniture`` (boilerplate),
            ``container`` (a div-like element or cell with several blocks) or ``box`` (a div-like
            element with at most one).
        by_title: Whether the block is in the smallest container of the first ``h1``.
        after_menu: Whether a run of link-only blocks was removed just before this block.
        article: ID of the innermost enclosing ``article`` or ``main`` element, or 0 if none.
    """

    lead: list[str] = field(default_factory=list)
    text: str = ""
    inline_tags: int = 0
    links: int = 0
    has_plain_words: bool = False
    is_title: bool = False
    by_title: bool = False
    after_menu: bool = False
    article: int = 0

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def is_links(self) -> bool:
        return self.links > 0 and not self.has_plain_words and not self.is_title


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    name: str = ""
    number: int = 0
    hidden: bool = False
    article: int = 0
    in_link: bool = False
    in_byline: bool = False


class _Wrapper(NamedTuple):
    """A hidden element that encloses a ``landmark``, with its fraction of the page's text."""

    number: int
    landmark: str
    share: float


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    blocks, wrappers = _read(html, spared=set())
    if exempt_ids := _find_boilerplate_false_positives(wrappers, blocks):
        blocks, _ = _read(html, exempt_ids)

    content_blocks, pending_tags = [], []
    for is_links, run in groupby(blocks, lambda block: block.is_links):
        run = list(run)
        if is_links and sum(block.links for block in run) >= _MENU_LINK_THRESHOLD:
            pending_tags = [*run[0].lead, "furniture"]
        else:
            run[0].lead += pending_tags
            run[0].after_menu, pending_tags = bool(pending_tags), []
            content_blocks += run
    return content_blocks


def _find_boilerplate_false_positives(
    wrappers: list[_Wrapper], blocks: list[Block]
) -> set[int]:
    """Return the IDs of elements that were misclassified as boilerplate.

    Some pages are wrapped entirely in a form, or in an element named after its sidebar. The less
    content was found elsewhere on the page, the more wrappers are exempted.
    """
    has_article = any(block.is_title or block.article for block in blocks)
    return {
        tag_id
        for tag_id, landmark, share in wrappers
        if not blocks
        or landmark == "main"
        or (landmark == "h1" and share > 0.5 and not has_article)
    }


def _read(html: str, spared: set[int]) -> tuple[list[Block], list[_Wrapper]]:
    """Parse the page and return its blocks and any hidden elements that may contain the article."""
    blocks, block, fragments = [], Block(), []
    stack = [_Element()]
    open_counts = Counter()
    hidden_by_landmark = {tag: set() for tag in _LANDMARK_TAGS}
    first_block = {}
    end_block = {}
    end_tag = {}
    layout_tags = []
    parts = _MARKUP.split(html) + [None, "/", "html", ""]
    tags = zip(parts[::5], parts[2::5], parts[3::5], parts[4::5])
    for tag_id, (text, closing, tag, attributes) in enumerate(tags, 1):
        parent = stack[-1]
        if text and not parent.hidden and not parent.in_byline:
            text = unescape(_OVERLONG_NUMBER.sub("&#0", text)) if "&" in text else text
            fragments.append(text)
            block.article, block.is_title = parent.article, open_counts["h1"] > 0
            block.has_plain_words |= not parent.in_link and any(map(str.isalnum, text))
        if tag is None:
            continue

        tag = tag.lower()
        closed = [
            stack.pop()
            for _ in range(
                _count_closed_elements(tag, bool(closing), stack, open_counts)
            )
        ]
        for element in closed:
            open_counts[element.name] -= 1
            end_tag[element.number] = tag_id
        is_hidden = (closed if closing and closed else stack)[-1].hidden
        if (
            not closing
            and tag not in _VOID_TAGS
            and not _SELF_CLOSED.search(attributes)
        ):
            # Inside code, span classes such as "comment" are for syntax highlighting.
            is_exempt = tag_id in spared or (tag == "span" and open_counts["code"] > 0)
            stack.append(_create_element(tag, tag_id, attributes, stack[-1], is_exempt))
            open_counts[tag] += 1
            if tag in hidden_by_landmark:
                _collect_hidden_elements(stack, hidden_by_landmark[tag])
        if is_hidden and tag != "html":
            continue

        if tag not in _BLOCK_LEVEL_TAGS:
            block.inline_tags += 1
            block.links += tag == "a" and not closing
            continue
        block.text, fragments = " ".join("".join(fragments).split()), []
        if block.text:
            blocks.append(block)
            block = Block()
        kind = "paragraph" if tag in _PARAGRAPH_TAGS else "box"
        block.lead.append("furniture" if stack[-1].hidden else kind)
        first_block[tag_id] = len(blocks)
        for element in closed:
            end_block[element.number] = len(blocks)
        if (tag in _CONTAINER_TAGS or tag == "td") and not stack[-1].hidden:
            start_tag_id = closed[-1].number if closing and closed else tag_id
            layout_tags.append((start_tag_id, block.lead, len(block.lead) - 1))

    def get_block_range(tag_id: int) -> range:
        return range(
            first_block.get(tag_id, len(blocks)), end_block.get(tag_id, len(blocks))
        )

    _mark_containers(
        blocks,
        [(get_block_range(tag_id), *location) for tag_id, *location in layout_tags],
    )
    return blocks, (
        _find_wrappers(hidden_by_landmark, parts[::5], end_tag)
        if any(hidden_by_landmark.values())
        else []
    )


def _collect_hidden_elements(stack: list[_Element], visited: set[_Element]) -> None:
    """Add the hidden open elements to ``visited``, stopping at the first one already present."""
    visited.update(
        takewhile(
            lambda element: element.hidden and element not in visited, reversed(stack)
        )
    )


def _find_wrappers(
    hidden_by_landmark: dict[str, set[_Element]],
    texts: list[str],
    end_tag: dict[int, int],
) -> list[_Wrapper]:
    """Return the hidden elements that may wrap the main content.

    Boilerplate cannot validly contain ``main``, so any element that does is assumed to be unclosed.
    For other landmarks, only elements in ``_WRAPPER_TAGS`` qualify.
    """
    offsets = [0, *accumulate(len(text.strip()) for text in texts)]

    def get_text_share(tag_id: int) -> float:
        return (offsets[end_tag.get(tag_id, -1)] - offsets[tag_id]) / max(
            offsets[-1], 1
        )

    return [
        _Wrapper(element.number, landmark, get_text_share(element.number))
        for landmark, elements in hidden_by_landmark.items()
        for element in elements
        if landmark == "main" or element.name in _WRAPPER_TAGS
    ]


def _mark_containers(
    blocks: list[Block], layout_tags: list[tuple[range, list[str], int]]
) -> None:
    """Relabel tags that span several blocks as containers, and set ``by_title``, in place.

    Each layout tag is given as its block range, the ``lead`` list it is in, and its index there.
    """
    containers = [tag for tag in layout_tags if len(tag[0]) > 1]
    for _, leading_tags, tag_index in containers:
        leading_tags[tag_index] = "container"
    title_index = next((i for i, block in enumerate(blocks) if block.is_title), -1)
    for i in min(
        (span for span, *_ in containers if title_index in span), key=len, default=()
    ):
        blocks[i].by_title = True


def _count_closed_elements(
    tag: str, closing: bool, stack: list[_Element], open_counts: Counter
) -> int:
    """Count the open elements a tag closes, including implicitly closed paragraphs and items."""
    if not closing:
        if tag in _SIBLING_CLOSED_TAGS and stack[-1].name == tag:
            return 1
        tag = "p" if tag in _BLOCK_LEVEL_TAGS and tag != "br" else ""
    if not open_counts[tag]:
        return 0
    return next(
        depth for depth, element in enumerate(reversed(stack), 1) if element.name == tag
    )


def _create_element(
    tag: str, tag_id: int, attributes: str, parent: _Element, is_exempt: bool
) -> _Element:
    if parent.hidden or is_exempt:
        article_id = tag_id if tag == "article" else parent.article
        return parent._replace(name=tag, number=tag_id, article=article_id)
    attrs = {
        key.lower(): _CAMEL_CASE_BOUNDARY.sub("-", value).strip("\"'").lower()
        for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids (usually slugs of their text) and classes that describe the whole page.
    keys = ("class", "role") + (() if tag in _HEADING_TAGS else ("id",))
    names = " ".join(attrs[key] for key in keys if key in attrs)
    names = "" if tag in ("html", "body", "main") else _STATE_NAME.sub("", names)

    is_header = tag == "header" or bool(_HEADER_NAME.search(names))
    is_article_header = is_header and bool(
        parent.article or _ARTICLE_HEADER_NAME.search(names)
    )
    is_hidden = (
        (
            not is_article_header
            and (is_header or tag in _BOILERPLATE_TAGS or tag in _WIDGET_TAGS)
        )
        or bool(_BOILERPLATE_NAME.search(names))
        or "hidden" in attrs
        or attrs.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    is_article = tag in ("article", "main") or attrs.get("role") in ("article", "main")
    in_link = parent.in_link or (tag == "a" and "href" in attrs)
    # Within an article's header, keep only the heading text.
    in_byline = (parent.in_byline or is_header) and tag not in _HEADING_TAGS
    article_id = tag_id if is_article else parent.article
    return _Element(tag, tag_id, is_hidden, article_id, in_link, in_byline)
