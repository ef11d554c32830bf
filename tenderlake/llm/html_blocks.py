"""Parse an HTML page into text blocks and nodes of the site style tree.

A node's ID is the hash of its path from the root, so the same position has the same ID on every page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in text extraction. All other tags are treated as inline.
TEXT_BLOCKS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre summary ul".split()
)
CONTAINERS = frozenset(
    "address article aside center details dialog div fieldset figure footer form header hgroup main menu nav "
    "section table td th tr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object option script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NAMING_ATTRIBUTES = frozenset("class id itemprop role".split())
# Keywords in NAMING_ATTRIBUTES values that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe toolbar".split()
)
# Names such as ``has-sidebar`` describe the surrounding layout, not the element itself.
_LAYOUT_FLAG = re.compile(r"\b(?:has|with|no)[-_]\S+")
# Maps each tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}} | dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6".split(), TEXT_BLOCKS | CONTAINERS
)

# Deeper elements share the node of their ancestor at this depth; their text is still extracted.
MAX_DEPTH = 48


class Block(NamedTuple):
    """A block of text. ``plausibility`` is the likelihood (0 to 1) that it is article content, based on markup only."""

    text: str
    path: tuple[int, ...]
    plausibility: float
    in_article_flow: bool


@dataclass(slots=True)
class _Element:
    tag: str
    path: tuple[int, ...]
    is_hidden: bool = False
    is_furniture: bool = False
    in_article: bool = False
    in_article_flow: bool = False
    children: Counter[str] = field(default_factory=Counter)


def read_page(html: str | None) -> tuple[list[Block], dict[int, int]]:
    """Return the page's blocks in order and each node's style hash, computed from its ordered child signatures."""
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks
    if any(in_article and block.plausibility for block, in_article in blocks):
        return [
            block if in_article else block._replace(plausibility=0.0)
            for block, in_article in blocks
        ], parser.styles
    return [block for block, _ in blocks], parser.styles


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


class _PageParser(HTMLParser):
    """HTML parser that tracks open block elements and closes any left open by malformed markup."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[Block, bool]] = []
        self.styles: dict[int, int] = {}
        self._open = [_Element("", (0,))]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in NON_CONTENT_TAGS:
            self._push(_Element(tag, self._open[-1].path, is_hidden=True))
        elif tag in TEXT_BLOCKS or tag in CONTAINERS:
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._pop()
            self._end_block()
            self._push(self._child(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()

    def _child(
        self, parent: _Element, tag: str, attributes: dict[str, str | None]
    ) -> _Element:
        names = " ".join(
            value or ""
            for name, value in attributes.items()
            if name in NAMING_ATTRIBUTES
        )
        words = (
            set(re.findall("[a-z]+", _LAYOUT_FLAG.sub("", names.lower())))
            if names
            else set()
        )
        signature = " ".join([tag, *sorted(words)])
        parent.children[signature] += 1
        # Sibling containers with the same signature are distinguished by position; such text blocks share one node.
        node_id = _hash(
            (
                f"{signature} {parent.children[signature]}"
                if tag in CONTAINERS
                else signature
            ),
            parent.path[-1],
        )
        is_headline = parent.in_article_flow and tag == "header"
        is_boilerplate = not is_headline and (
            tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_KEYWORDS)
        )
        # Main content resets the boilerplate flag because some sites wrap the whole page in a form or layout class.
        # An <article> does not, because user comments can be marked up as articles too.
        is_main = "main" in (tag, attributes.get("role")) or "articlebody" in words
        is_article = is_main or tag == "article"
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        return _Element(
            tag,
            (*parent.path, node_id) if len(parent.path) < MAX_DEPTH else parent.path,
            is_hidden=parent.is_hidden or is_hidden,
            is_furniture=not is_main and (parent.is_furniture or is_boilerplate),
            in_article=parent.in_article or is_article,
            in_article_flow=is_article or (parent.in_article_flow and tag != "div"),
        )

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _pop(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if not element.is_hidden:
            self.styles[element.path[-1]] = _hash(",".join(element.children))
        return element.tag

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.is_hidden or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            non_link_ratio = (
                1.0
                if element.in_article_flow
                else max(0.0, 1 - self._link_chars / len(text))
            )
            block = Block(
                text,
                element.path,
                0.0 if element.is_furniture else non_link_ratio,
                element.in_article_flow,
            )
            self.blocks.append((block, element.in_article))
        self._pieces, self._link_chars = [], 0
