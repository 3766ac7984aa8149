"""Parse HTML into a tree with block elements as internal nodes and text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is not rendered as part of the page's prose.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to the open elements it implicitly closes. Every block tag also closes <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "tbody", "thead"}),
}

# Keywords in tags, roles, classes and ids that identify each type of page section.
CUES = {
    "article": "article articlebody blogpost entry post story",
    "main": "body content main text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topnav",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary rail side sidebar widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "extras": "byline meta popular recommended related share sharing social tags trending",
}
CONTENT_CUES = frozenset({"article", "main"})

_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
_CUE_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Classes such as has-sidebar or tag-social describe state or metadata, not the element's role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element, or a leaf if ``text`` is set. The root is node 0; parents precede children."""

    parent: int
    tag: str
    cues: frozenset[str]
    text: str = ""
    n_linked: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order.

    Unclosed tags are closed with their parents, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments, but HTMLParser rejects unknown ones.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.nodes


@lru_cache(maxsize=4_096)
def _extract_cues(names: str) -> frozenset[str]:
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", _STATE_CLASS.sub("", names))
    return frozenset(filter(None, (_CUE_BY_WORD.get(word.lower()) for word in words)))


class _OpenElement(NamedTuple):
    """An open element, with the node index and stack depth of its nearest block element."""

    tag: str
    node: int
    block_depth: int
    is_linked: bool
    is_unread: bool
    inline_cues: frozenset[str]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body", frozenset())]
        self._open = [_OpenElement("body", 0, 0, False, False, frozenset())]
        self._depths = defaultdict(list)
        self._pieces = []
        self._n_linked = 0
        self._shared_cues = None

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "hr") and not self._open[-1].is_unread:
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        cues = _extract_cues(
            " ".join(
                [
                    tag,
                    *(
                        attributes[name]
                        for name in _CUE_ATTRIBUTES
                        if name in attributes
                    ),
                ]
            )
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        is_skipped = parent.is_unread or is_hidden or tag in SKIPPED_TAGS
        node = parent.node
        depth = parent.block_depth
        inline_cues = parent.inline_cues | cues
        if tag in BLOCK_TAGS:
            depth = len(self._open)
            if not is_skipped:
                self.end_block()
                node, inline_cues = len(self.nodes), frozenset()
                self.nodes.append(Node(parent.node, tag, parent.inline_cues | cues))
        self._depths[tag].append(len(self._open))
        is_linked = parent.is_linked or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(tag, node, depth, is_linked, is_skipped, inline_cues)
        )

    def handle_endtag(self, tag):
        if depths := self._depths.get(tag):
            crosses_blocks = depths[-1] < self._open[-1].block_depth
            if (
                tag in BLOCK_TAGS
                or self._open[depths[-1]].is_unread
                or not crosses_blocks
            ):
                self._close_from(depths[-1])

    def handle_data(self, data):
        current = self._open[-1]
        if current.is_unread:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._n_linked += current.is_linked and len(data.strip())
            shared_cues = (
                current.inline_cues if self._shared_cues is None else self._shared_cues
            )
            self._shared_cues = shared_cues & current.inline_cues

    def end_block(self):
        """Flush buffered text to a leaf node, with the inline cues common to all of that text."""
        if text := " ".join("".join(self._pieces).split()):
            cues = self._shared_cues or frozenset()
            n_linked = min(self._n_linked, len(text))
            self.nodes.append(Node(self._open[-1].node, "", cues, text, n_linked))
        self._pieces, self._n_linked, self._shared_cues = [], 0, None

    def _end_implied(self, tag):
        while True:
            depth = self._open[-1].block_depth
            block = self._open[depth]
            in_skipped_inline = self._open[-1].is_unread and not block.is_unread
            if in_skipped_inline or (
                block.tag != "p" and block.tag not in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                return
            self._close_from(depth)

    def _close_from(self, depth):
        if self._open[depth - 1].node != self._open[-1].node:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
