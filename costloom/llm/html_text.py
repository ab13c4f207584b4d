"""Main text extraction from web pages using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalised for links. The article is the node with the highest
sum of child densities. The minimum density on the path from that node to the body is the threshold for
including further blocks. Elements that the page marks as menus, adverts, comments and the like are
boilerplate (`Node.furniture`): they count as link text and are never returned. Without such markup, the
headline's position distinguishes the article from notices above it and comments below it.
"""

import re
from itertools import pairwise, takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.batches import text_udf
from costloom.llm.corpus import sanitize_text
from costloom.llm.dom import (
    HEADING_TAGS,
    INLINE_TAGS,
    VOID_TAGS,
    WRAPPER_MARKERS,
    Node,
    Page,
)

# Prose elements can be part of an article, but never its container.
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "dl",
    "li",
    "figure",
}
_NON_CONTAINER_TAGS = _PROSE_TAGS | INLINE_TAGS | VOID_TAGS | {""}
# Outside the headline's element, a block below this fraction of the densest block's length is treated as a notice.
_MIN_SHARE = 0.2
# Density sums are multiplied by this inside the page's main element, and again inside an article with the headline.
# They are divided by it before the article root, the smallest element containing both the headline and prose.
_HEADLINE_WEIGHT = 4
# Minimum length of prose, maximum length of a comment's byline, and minimum number of links in a menu.
_MIN_PROSE_CHARS = 100
_SIGNATURE_CHARS = 40
_MENU_LINKS = 3
# Matches the full text of a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*((reader |user )?comments?|\d\s+(replies|responses)|leave a (comment|reply)"
    r"|(leser)?kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_LABEL_PIECES = 32


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article from `html`, in page order and with whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length or depth are parsed
    in full, and malformed markup is repaired. Density ties go to the first node. Rows are processed without
    a shuffle, so duplicates are preserved and empty input returns no rows. Other columns, null or not, pass
    through unchanged, but an existing `text` column is overwritten.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html) for html in documents.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", text_udf(extract, "string")(F.expr(sanitize_text("html")))
    )


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    _mark_comment_sections(page)
    _aggregate_node_counts(page.nodes)
    for node in page.nodes:
        node.density = composite_density(node, page.nodes[0])
    content = _strip_boilerplate(page)
    if not page.nodes[0].chars:
        return ""

    article_root = _find_article_root(content)
    comments = _find_comment_threads(article_root, content)
    path = _get_ancestor_path(
        _find_densest_container(
            [node for node in content if node not in comments], article_root
        )
    )
    threshold = min(node.density for node in path)

    container = next((node for node in path if node.tag == "article"), None)
    continuations = [
        node
        for node in _find_continuation_nodes(path, threshold)
        if node not in comments and node.last > article_root.first
    ]
    blocks = (
        [container]
        if container
        else sorted([path[0], *continuations], key=lambda node: node.first)
    )
    path_nodes = set(path)
    _clear_text(
        page,
        [
            node
            for node in content
            if node not in path_nodes and _is_link_list(node, threshold)
        ],
    )
    return " ".join(
        " ".join(
            "".join(page.pieces[block.first : block.last]) for block in blocks
        ).split()
    )


def _mark_comment_sections(page: Page) -> None:
    """Mark nodes as boilerplate from a heading like '12 comments' to the next heading of equal or higher rank."""
    for parent in page.nodes:
        comments_heading_tag = None
        for node in parent.children:
            if node.tag in HEADING_TAGS and (
                comments_heading_tag is None or node.tag <= comments_heading_tag
            ):
                comments_heading_tag = (
                    node.tag if _is_comments_heading(page, node) else None
                )
            node.furniture |= comments_heading_tag is not None


def _is_comments_heading(page: Page, heading: Node) -> bool:
    # An unclosed heading spans the rest of the page, so don't treat it as a section label.
    if heading.tag == "h1" or heading.last - heading.first > _LABEL_PIECES:
        return False
    return bool(
        _COMMENTS_HEADING.fullmatch("".join(page.pieces[heading.first : heading.last]))
    )


def _first_subheading_ancestors(nodes: list[Node]) -> set[Node]:
    """Return the fallback headline (the first h2) and its ancestors if the page has no h1."""
    headings = [
        node for node in nodes if node.tag in ("h1", "h2") and not node.furniture
    ]
    return (
        set(_get_ancestor_path(headings[0]))
        if {node.tag for node in headings} == {"h2"}
        else set()
    )


def _find_site_name(nodes: list[Node]) -> Node | None:
    """Return the first h1 if a menu follows it and most of the prose comes after a second h1."""
    h1_indices = [index for index, node in enumerate(nodes) if node.tag == "h1"][:2]
    if len(h1_indices) < 2:
        return None
    between = nodes[h1_indices[0] : h1_indices[1]]
    after = nodes[h1_indices[1] :]
    num_links = sum(
        node.link_tags
        for node in takewhile(lambda node: node.chars < _MIN_PROSE_CHARS, between)
    )
    in_article = any(
        node.tag == "article" or node.is_main for node in _get_ancestor_path(between[0])
    )
    if (
        num_links < _MENU_LINKS
        or in_article
        or any(node.furniture for node in _get_ancestor_path(after[0]))
    ):
        return None
    return (
        between[0] if _count_prose_chars(after) > _count_prose_chars(between) else None
    )


def _count_prose_chars(nodes: list[Node]) -> int:
    return sum(
        node.chars for node in nodes if not node.tag and node.chars >= _MIN_PROSE_CHARS
    )


def _find_article_root(content: list[Node]) -> Node:
    """Return the smallest element containing both the headline and prose, falling back to the body."""
    headline = next(
        (node for node in content if node.tag == "h1" and node.has_title), content[0]
    )
    min_chars = headline.chars - headline.link_chars + _MIN_PROSE_CHARS
    return next(
        (
            node
            for node in _get_ancestor_path(headline)
            if node.chars - node.link_chars >= min_chars
        ),
        content[0],
    )


def _find_comment_threads(article_root: Node, content: list[Node]) -> set[Node]:
    """Return all nodes in subtrees after the article root that consist mostly of two or more comment blocks.

    A comment block starts with a byline (short text outside a heading or paragraph), followed by more blocks.
    """
    candidates = [node for node in content if node.first >= article_root.last]
    byline_nodes = set()
    threads = set()
    for node in reversed(candidates):
        first_child = next((child for child in node.children if child.chars), None)
        has_byline = (
            first_child in byline_nodes
            if first_child
            else 0 < node.chars <= _SIGNATURE_CHARS
        )
        if has_byline and node.tag not in HEADING_TAGS and node.tag != "p":
            byline_nodes.add(node)
    for node in candidates:
        comment_lengths = [
            block.chars
            for block in node.children
            if block in byline_nodes
            and any(
                child.tag in ("p", "div", "blockquote") for child in block.children[1:]
            )
        ]
        if (
            node.parent in threads
            or len(comment_lengths) > 1
            and 2 * sum(comment_lengths) > node.chars
        ):
            threads.add(node)
    return threads


def _get_ancestor_path(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _contains_article(node: Node, page_chars: int, has_subheading: bool) -> bool:
    """Return whether an element is or wraps the article, even if it has boilerplate markers."""
    if node.has_title and (node.tag == "article" or node.is_main):
        return True
    has_heading = (
        node.has_title
        and "header" not in node.marks
        or has_subheading
        and node.marks <= WRAPPER_MARKERS
    )
    return has_heading and 2 * node.chars > page_chars


def _aggregate_node_counts(nodes: list[Node]) -> None:
    """Aggregate character, tag and link counts bottom-up."""
    page_chars = sum(node.chars for node in nodes)
    subheading_ancestors = _first_subheading_ancestors(nodes)
    site_name = _find_site_name(nodes)
    for node in reversed(nodes[1:]):
        node.has_title |= node.tag == "h1" and node is not site_name or node.is_main
        if node.marks and _contains_article(
            node, page_chars, node in subheading_ancestors
        ):
            node.furniture = False
        if node.furniture:
            node.link_tags, node.furniture_chars, node.has_title = (
                node.tags + 1,
                node.chars,
                False,
            )
        if node.furniture or node.tag == "a" and node.link_tags:
            node.link_chars = node.chars
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.furniture_chars += node.furniture_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
        parent.has_title |= node.has_title


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that is large without links and 0 for link-only text."""
    if node.chars == node.link_chars:
        return 0.0
    num_tags = max(node.tags, 1)
    link_penalty = node.chars / (node.chars - node.link_chars) * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * num_tags / max(node.link_tags, 1)
    )
    return (
        node.chars
        / num_tags
        * log(inverse_link_ratio)
        / log(log(link_penalty + max(expected_link_chars, 1) + e))
    )


def _find_densest_container(content: list[Node], article_root: Node) -> Node:
    """Return the container with the highest weighted sum of child densities, using only nodes in `content`."""
    densities = {
        node: node.density / _HEADLINE_WEIGHT ** (node.last <= article_root.first)
        for node in content
    }
    in_main, in_article = set(), set()
    for node in content:
        if node.is_main or node.parent in in_main:
            in_main.add(node)
        if node.tag == "article" and node.has_title or node.parent in in_article:
            in_article.add(node)

    def weighted_sum(node: Node) -> float:
        weight = _HEADLINE_WEIGHT ** ((node in in_main) + (node in in_article))
        return weight * sum(densities.get(child, 0) for child in node.children)

    return max(
        (node for node in content if node.tag not in _NON_CONTAINER_TAGS),
        key=weighted_sum,
    )


def _clear_text(page: Page, nodes: list[Node]) -> None:
    cleared_until = 0
    for node in nodes:
        if node.last > cleared_until:
            page.pieces[node.first : node.last] = [" "] * (node.last - node.first)
            cleared_until = node.last


def _strip_boilerplate(page: Page) -> list[Node]:
    """Clear the text of boilerplate nodes and return the remaining nodes."""
    for node in page.nodes[1:]:
        node.furniture |= node.parent.furniture
    _clear_text(page, [node for node in page.nodes if node.furniture])
    return [node for node in page.nodes if not node.furniture]


def _find_continuation_nodes(path: list[Node], threshold: float) -> list[Node]:
    """Return the siblings along `path` that belong with the densest node: its headline and similar blocks."""
    matches, body = [], path[-1]
    for node, parent in pairwise(path):
        siblings = [
            other
            for other in parent.children
            if other is not node and not other.furniture
        ]
        similar = [
            other
            for other in siblings
            if (other.tag, other.classes) == (node.tag, node.classes)
            and (
                other.density >= threshold or other.link_chars == other.furniture_chars
            )
        ]
        under_headline = body.has_title and not node.has_title
        if under_headline and parent is not body:
            matches += similar
        elif node.classes or node.tag == "section" or not node.has_title:
            matches += [
                other
                for other in similar
                if other.chars - other.link_chars >= _MIN_SHARE * path[0].chars
            ]
        if under_headline and parent.has_title:
            matches += [
                other
                for other in siblings
                if other.tag in _PROSE_TAGS or _is_heading_block(other, threshold)
            ]
    return list(dict.fromkeys(matches))


def _is_heading_block(node: Node, threshold: float) -> bool:
    return node.has_title and (
        node.link_chars == node.furniture_chars or node.density >= threshold
    )


def _is_link_list(node: Node, threshold: float) -> bool:
    if (
        node.tag in INLINE_TAGS
        or node.tag in HEADING_TAGS
        or node.tag in ("", "p", "li", "td", "th")
    ):
        return False
    mostly_links = (
        2 * (node.link_chars - node.furniture_chars) > node.chars - node.furniture_chars
    )
    return mostly_links and node.density <= threshold and not node.has_title
