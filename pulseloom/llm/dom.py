"""Parse the block-level DOM of web pages into flat arrays, with one entry per node in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# In labelled pages, this attribute marks elements whose direct text is main content.
LABEL_ATTRIBUTE = "data-main-text"

# Block-level HTML tags, grouped by node kind.
BLOCK_TAGS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "box": "div section center figure figcaption details summary hgroup address",
    "article": "article",
    "main": "main",
    "header": "header",
    "margin": "nav menu aside footer dialog",
    "form": "form fieldset",
}
KINDS = ("page", "text", *BLOCK_TAGS)

# Common tokens in class, id and role attributes, grouped by the page section they suggest.
HINT_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "header head masthead topbar branding logo",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip search login",
    "side": "sidebar aside side rail widget widgets complementary related recommended popular trending teaser",
    "footer": "footer foot contentinfo copyright legal colophon",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo sponsor sponsored",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup disclaimer",
    "social": "share sharing social follow tags byline meta",
    "comment": "comment comments commentlist discussion reply replies respond responses feedback",
}

# Void elements, and elements whose content is not body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript iframe svg button select textarea object".split()
)

_KIND_BY_TAG = {
    tag: KINDS.index(kind) for kind, tags in BLOCK_TAGS.items() for tag in tags.split()
}
_HINT_MASK_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_WORDS.values())
    for word in words.split()
}
# Open elements that each start tag implicitly closes. Any block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class Forest:
    """Page, block and text nodes in preorder. A node's subtree spans the range ``[node, ends[node])``."""

    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    is_labelled: np.ndarray
    texts: list[str]

    @classmethod
    def of_pages(cls, pages: Iterable[str]) -> "Forest":
        """Parse pages, tolerating malformed HTML. Each page produces one root node, which is its own parent."""
        nodes: list[_Node] = []
        for html in pages:
            _PageParser(nodes).read(html)
        numeric_fields = [
            (n.parent, n.end, n.kind, n.hints, n.link_chars, n.controls, n.is_labelled)
            for n in nodes
        ]
        return cls(*np.array(numeric_fields, np.intp).T, [node.text for node in nodes])

    def is_kind(self, kind: str) -> np.ndarray:
        """Return a boolean mask of the nodes of the given kind."""
        return self.kinds == KINDS.index(kind)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


@dataclass
class _Node:
    parent: int
    kind: int
    end: int = 0
    hints: int = 0
    link_chars: int = 0
    controls: int = 0
    is_labelled: bool = False
    text: str = ""


class _PageParser(HTMLParser):
    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self._nodes = nodes
        self._open = [("", len(nodes))]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._unshown_tag = ""
        self._unshown_open = Counter()
        nodes.append(_Node(len(nodes), KINDS.index("page")))

    def read(self, html: str) -> None:
        # HTMLParser fails on unknown marked sections and on overly long numeric character references.
        html = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<! ["))
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}") + " ")
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._close_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown_tag:
            if tag != self._unshown_tag or not (tag == "p" or tag in _IMPLIED_END_TAGS):
                self._unshown_open[tag] += 1
                return
            self._unshown_tag = ""
        attributes = {name: value or "" for name, value in attrs}
        self._nodes[self._open[-1][1]].controls += tag in (
            "input",
            "button",
            "select",
            "textarea",
            "iframe",
        )
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
        elif tag in ("html", "body"):
            self._nodes[self._open[0][1]].is_labelled |= LABEL_ATTRIBUTE in attributes
        elif tag in NON_CONTENT_TAGS or (attributes and _is_hidden(attributes)):
            self._unshown_tag, self._unshown_open = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes
        elif tag in _KIND_BY_TAG:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_block()
            self._open_block(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self._unshown_tag:
            if self._unshown_open[tag]:
                self._unshown_open[tag] -= 1
                self._unshown_tag = (
                    self._unshown_tag if self._unshown_open[self._unshown_tag] else ""
                )
                return
            if not self._n_open[tag]:
                return
            self._unshown_tag = ""
        if tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._close_block() != tag:
                pass
        elif tag in _KIND_BY_TAG or tag == "br":
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unshown_tag:
            self._pieces.append(data)
            self._link_chars += self._in_link and len(data.strip())

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_text()
        node = _Node(
            self._open[-1][1],
            _KIND_BY_TAG[tag],
            is_labelled=LABEL_ATTRIBUTE in attributes,
        )
        for name in attributes.keys() & {"class", "id", "role", "itemprop"}:
            for token in _TOKEN.findall(attributes[name]):
                node.hints |= _HINT_MASK_BY_WORD.get(token.lower(), 0)
        self._open.append((tag, len(self._nodes)))
        self._n_open[tag] += 1
        self._nodes.append(node)

    def _close_block(self) -> str:
        self._end_text()
        tag, node_index = self._open.pop()
        self._n_open[tag] -= 1
        self._nodes[node_index].end = len(self._nodes)
        self._in_link &= tag not in ("li", "td", "nav", "header")
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._open[-1][1]
            end = len(self._nodes) + 1
            self._nodes.append(
                _Node(
                    parent,
                    KINDS.index("text"),
                    end,
                    link_chars=self._link_chars,
                    text=text,
                )
            )
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
