"""A lenient HTML parser that builds a DOM tree with the counts needed to compute text density."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories: void (no end tag), invisible (never rendered as text) and inline.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class or id keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer
    disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    related replies reply respond share sharing side sidebar signup social subscribe toolbar topbar""".split()
)
# Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
WRAPPER_MARKERS = frozenset({"form", "sidebar"})
# Class names with these prefixes describe the article itself, e.g. has-sidebar or tag-cookies.
_QUALIFIERS = frozenset("category has no tag with without".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "option": {"option"}}
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{99,};?")


@dataclass(eq=False)
class Node:
    """A DOM element, or a text node if `tag` is empty. Its text is the page's `pieces[first:last]`."""

    tag: str
    parent: "Node | None"
    first: int
    last: int = 0
    classes: str = ""
    marks: Set[str] = frozenset()
    furniture: bool = False
    is_main: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    density: float = 0.0


def _get_boilerplate_markers(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> set[str]:
    markers = {tag} & BOILERPLATE_TAGS | {attributes.get("role")} & BOILERPLATE_ROLES
    # Match only ad keywords on inline elements and headings. Other names are mostly styling, e.g. a code comment.
    keywords = (
        ADVERT_WORDS if tag in INLINE_TAGS or tag in HEADING_TAGS else BOILERPLATE_WORDS
    )
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "itemprop")
    ).split():
        words = [word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(name)]
        if _QUALIFIERS.isdisjoint(words[:-1]) and not (
            tag in HEADING_TAGS and name == attributes.get("id")
        ):
            markers |= keywords.intersection(words)
        in_article |= not _ARTICLE_WORDS.isdisjoint(words)
    # A header inside an article contains the headline, so it is not boilerplate.
    return markers - {"header"} if in_article else markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class Page(HTMLParser):
    """A parsed HTML page.

    `nodes` is in document order, body first. `pieces` holds the visible text, with a space at each block boundary.
    """

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [Node("body", None, 0)]
        self.pieces = []
        self._open = [self.nodes[0]]
        self._open_tags = Counter()
        self._blocks, self._unseen = [0], None
        html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
        # HTML treats marked sections as comments, but HTMLParser raises an error on them.
        self.feed(html.replace("<![", "<! ["))
        # Drop an unterminated tag or comment, as browsers do. Otherwise the parser would retry from every later <.
        if not _TAG_START.match(self.rawdata):
            self.close()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        is_block = tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS
        if is_block and tag not in VOID_TAGS:
            while (
                self._open[self._blocks[-1]].tag
                in {"p", *_IMPLICITLY_CLOSED_BY.get(tag, ())}
                and self._unseen is None
            ):
                self._close_from(self._blocks[-1])
        elif tag == "a":
            self.handle_endtag(tag)
        if is_block:
            self.pieces.append(" ")

        parent = self._open[-1]
        node = Node(
            tag,
            parent,
            len(self.pieces),
            len(self.pieces),
            attributes.get("class") or "",
        )
        if (
            self._unseen is None
            and tag not in VOID_TAGS
            and (tag in INVISIBLE_TAGS or _is_hidden(attributes))
        ):
            self._unseen = node
        if self._unseen is None:
            node.marks = _get_boilerplate_markers(
                tag,
                attributes,
                self._open_tags["article"] + self._open_tags["main"] > 0,
            )
            node.furniture, node.is_main = bool(node.marks), "main" in (
                tag,
                attributes.get("role"),
            )
            node.link_tags = int(tag == "a" and "href" in attributes)
            parent.children.append(node)
            self.nodes.append(node)
        if tag not in VOID_TAGS:
            if is_block:
                self._blocks.append(len(self._open))
            self._open.append(node)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_from(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag == tag
                )
            )
        elif tag not in INLINE_TAGS:
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if self._unseen is None:
            self.pieces.append(data)
            if n_chars := len(data.strip()):
                node = Node(
                    "",
                    self._open[-1],
                    len(self.pieces) - 1,
                    len(self.pieces),
                    chars=n_chars,
                )
                self._open[-1].children.append(node)
                self.nodes.append(node)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            node.last = len(self.pieces)
            self._open_tags[node.tag] -= 1
            if self._blocks[-1] == len(self._open):
                self._blocks.pop()
                self.pieces.append(" ")
            if node is self._unseen:
                self._unseen = None
