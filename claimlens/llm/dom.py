"""A small element tree of a page, and what its nodes look like to a classifier."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that may stand in a head; anything else ends one that is still open.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: An opening tag closes an open element of these kinds, up to the nearest container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("ul ol dl table tbody thead tfoot menu body html".split())

#: Words in tag names, classes, ids and roles that tell what an element is for.
TOKENS = {
    "content": "article main content post entry story body text page prose maincontent".split(),
    "navigation": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tabs skip".split(),
    "edge": "header footer masthead banner contentinfo copyright legal bottom top colophon".split(),
    "side": "aside sidebar side widget related recommended complementary rail promo popular trending".split(),
    "advert": "ad ads advert advertisement adverts sponsor sponsored promotion promoted commercial".split(),
    "notice": "cookie cookies consent notice alert popup modal gdpr banner dialog subscribe newsletter signup".split(),
    "form": "form search login signin register input contact".split(),
    "comment": "comment comments reply replies respond discussion disqus feedback reviews".split(),
    "share": "share social follow tags meta byline author tools print".split(),
}
_TOKEN = re.compile(r"[a-z]+")
#: Names such as has-sidebar tell what stands beside or within an element, not what it is.
_ABOUT_OTHERS = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z]+")
FEATURES = [
    *(f"own_{k}" for k in TOKENS), *(f"above_{k}" for k in TOKENS), "is_paragraph", "is_heading", "is_item", "depth",
    "text", "link_share", "density", "stops", "place", "siblings", "sibling_text", "parent_link_share", "parent_text_share"]


class Node:
    __slots__ = ("tag", "parent", "children", "tokens", "order", "text", "links", "tags", "stops", "inner", "paragraph")

    def __init__(self, tag: str, parent: Node | None, tokens: frozenset[str]):
        self.tag, self.parent, self.tokens = tag, parent, tokens
        self.children: list[Node | str] = []
        self.order = self.text = self.links = self.stops = self.inner = 0
        self.tags = 1
        #: The open paragraph that a block within this element would end.
        self.paragraph: Node | None = self if tag == "p" else parent.paragraph if parent and tag not in _CONTAINERS else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, frozenset())

    def handle_starttag(self, tag, attrs):
        if self.at.tag == "head" and tag not in _IN_HEAD:
            self.at = self.at.parent
        if tag in ("html", "body") and self.at.tag in ("html", "body"):
            if tag == self.at.tag:
                return
        elif tag in BLOCKS and self.at.paragraph:
            self.at = self.at.paragraph.parent
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _CONTAINERS - {"tbody", "thead", "tfoot"} if tag != "tr" else _CONTAINERS)
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        node = Node(tag, self.at, frozenset(_TOKEN.findall(f"{tag} {_ABOUT_OTHERS.sub(' ', words.lower())}")))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        node = self.at
        while node and node.tag != tag:
            # A stray end tag does not leave the block it stands in.
            if node.tag in BLOCKS and tag not in BLOCKS:
                return
            node = node.parent
        if node and node.parent:
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag == "head" and data.strip():
            self.at = self.at.parent
        self.at.children.append(data)

    def _close(self, tags, until):
        node = self.at
        while node and node.tag not in until:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent


def parse(html: str) -> Node:
    """The tree of a page; open elements end where browsers end them."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def elements(root: Node) -> list[Node]:
    """All nodes that may carry text of the page, parents first, with their sums filled in."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        node.order = len(found)
        found.append(node)
        stack += [c for c in reversed(node.children) if isinstance(c, Node) and c.tag not in SILENT]
    for node in reversed(found):
        for child in node.children:
            if isinstance(child, str):
                size = len(child) - child.count(" ")
                node.text += size
                node.stops += child.count(".") + child.count(",")
        if node.tag == "a":
            node.links = node.text
        if up := node.parent:
            up.text += node.text
            up.links += node.links
            up.tags += node.tags
            up.stops += node.stops
            up.inner += 1
    return found


_PAGE_PARTS = frozenset("article main header footer nav content".split())
_NONE = (0.0,) * len(TOKENS)
_KINDS = {word: {k for k, words in TOKENS.items() if word in words} for words in TOKENS.values() for word in words}


def _token_kinds(tokens: frozenset[str]) -> tuple[float, ...]:
    kinds = set().union(*(_KINDS[t] for t in tokens if t in _KINDS))
    return tuple(float(k in kinds) for k in TOKENS) if kinds else _NONE


def _is_page_frame(node: Node, whole: int) -> bool:
    """Whether a form holds the whole page, parts of a page included, as some server frameworks write it."""
    return node.tag == "form" and node.text == whole and any(
        isinstance(c, Node) and c.tokens & _PAGE_PARTS for c in node.children)


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row of ``FEATURES`` for each node, as ``elements`` orders them."""
    whole = max(1, nodes[0].text)
    rows, above, depth, before = [], [_NONE] * len(nodes), [0] * len(nodes), 0
    own = [_NONE if _is_page_frame(n, whole) else _token_kinds(n.tokens) for n in nodes]
    for i, node in enumerate(nodes):
        up = node.parent
        if up:
            above[i] = tuple(map(max, above[up.order], own[up.order])) if own[up.order] is not _NONE else above[up.order]
            depth[i] = depth[up.order] + 1
        around = up or node
        siblings = around.inner
        size = max(1, node.text)
        rows.append((
            *own[i], *above[i], node.tag in ("p", "blockquote", "pre"), node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
            node.tag in ("li", "td", "th", "dd", "dt"), depth[i], log1p(node.text), node.links / size,
            log1p(node.text / node.tags), node.stops / size, before / whole, siblings,
            log1p((around.text - node.text) / max(1, siblings - 1)), around.links / max(1, around.text),
            node.text / max(1, around.text)))
        before += sum(len(c) for c in node.children if isinstance(c, str))
    return np.array(rows, float)
