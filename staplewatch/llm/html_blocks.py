"""Parse a page of possibly malformed HTML into text blocks with their DOM context."""

import json
import re
import sys
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash

# Tag names grouped by their role in the page layout.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th"
    " thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template"
    " video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role that mark an element as boilerplate or as article content.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog footer masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies share sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Attributes on these tags describe the whole page or repeat a heading such as "Related work".
KEYWORD_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?][^>]*(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z][a-z0-9]*|[A-Z][A-Z0-9]*")


class Element:
    """A DOM element with properties inherited from its ancestors and derived from its content.

    ``path`` is a hash of the DOM path, stable across pages with the same layout. ``box`` is the
    nearest div, section, or paragraph with a class, id or role. ``holder`` is the nearest container
    of multiple blocks, and ``furniture`` flags boilerplate. The element spans the block indices
    from ``first`` to ``last``.
    """

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        keywords, self.hidden = _parse_attributes(attributes)
        self.tag, self.parent, self.holder = tag, parent, self
        self.chars = 0
        self.has_headline = tag in ("h1", "main")
        self.first, self.last = sys.maxsize, -1
        if parent is None:
            self.path, self.article, self.block, self.container, self.box = (
                0,
                None,
                *[self] * 3,
            )
            self.in_link = self.in_code = self.in_main = self.suspect = (
                self.furniture
            ) = False
            return
        self.path = xxhash.xxh3_64_intdigest(
            " ".join((tag, *keywords)).encode(), parent.path
        )
        self.article = self if tag == "article" else parent.article
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = self if tag in CONTAINER_TAGS else parent.container
        self.box = (
            self if tag in ("div", "section") or tag == "p" and keywords else parent.box
        )
        self.in_link = parent.in_link or tag == "a"
        self.in_code = parent.in_code or tag in ("code", "pre")
        self.in_main = parent.in_main or tag in ("article", "main")
        self.hidden |= (
            parent.hidden or tag in BOILERPLATE_TAGS and tag not in BLOCK_TAGS
        )
        is_header = tag == "header" or "header" in keywords
        self.furniture = (
            tag in BOILERPLATE_TAGS
            or is_header
            and not self.in_main
            and ARTICLE_KEYWORDS.isdisjoint(keywords)
        )
        has_boilerplate_hint = not (
            BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            or tag in KEYWORD_EXEMPT_TAGS
            or self.in_code
        )
        self.suspect = (
            has_boilerplate_hint
            or tag == "form"
            or tag == "article"
            and parent.article is not None
        )

    def spans(self, index: int) -> bool:
        return self.first <= index <= self.last


class TextBlock(NamedTuple):
    """Text between block-level tags, along with the tags seen since the previous block."""

    markup: str
    text: str
    element: Element
    is_links: bool


def parse_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in order, excluding those whose markup indicates boilerplate."""
    elements, fragments = _parse_html(html)
    _mark_boilerplate(elements)
    blocks = _merge_text_fragments(fragments)
    for index, (_, _, element, _) in enumerate(blocks):
        element.first, element.last = min(element.first, index), index
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.first, parent.last = min(parent.first, element.first), max(
            parent.last, element.last
        )
    for element in elements[1:]:
        if element.container is not element or element.first >= element.last:
            element.holder = element.parent.holder
    return blocks


def pack_layout(blocks: list[TextBlock]) -> bytes:
    """Serialise block lengths and enclosing elements so that a page is parsed only once."""
    ids = {None: 0}
    for _, _, element, _ in blocks:
        while element not in ids:
            ids[element], element = len(ids), element.parent
    element_rows = [
        (node.tag, node.path, node.in_main, node.first, node.last)
        + tuple(
            map(
                ids.get,
                (node.parent, node.holder, node.article, node.container, node.box),
            )
        )
        for node in list(ids)[1:]
    ]
    block_rows = [
        (markup, len(text), ids[node], is_links)
        for markup, text, node, is_links in blocks
    ]
    return json.dumps([element_rows, block_rows], separators=(",", ":")).encode()


def pack_texts(blocks: list[TextBlock]) -> bytes:
    """Compress block texts separately from the layout, since they make up most of a page's size."""
    payload = "\n".join(block.text for block in blocks).encode()
    return len(payload).to_bytes(8, "little") + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpack_texts(texts: bytes) -> list[str]:
    """Decompress the block texts written by :func:`pack_texts`."""
    size = int.from_bytes(texts[:8], "little")
    return pa.decompress(texts[8:], size, "zstd", asbytes=True).decode().split("\n")


def unpack_blocks(layout: bytes, texts: bytes | None) -> list[TextBlock]:
    """Deserialise blocks. If ``texts`` is None, fill each with spaces to its original length."""
    element_rows, block_rows = json.loads(layout)
    lines = (
        [" " * length for _, length, _, _ in block_rows]
        if texts is None
        else unpack_texts(texts)
    )
    elements = [None, *(Element.__new__(Element) for _ in element_rows)]
    for node, row in zip(elements[1:], element_rows):
        node.tag, node.path, node.in_main, node.first, node.last = row[:5]
        node.parent, node.holder, node.article, node.container, node.box = [
            elements[i] for i in row[5:]
        ]
    return [
        TextBlock(markup, text, elements[element_id], is_links)
        for (markup, _, element_id, is_links), text in zip(block_rows, lines)
    ]


def _mark_boilerplate(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    for element in elements[1:]:
        if element.suspect:
            # Avoid dropping an article wrapped in a "with-sidebar" element or a page-wide form.
            has_most_text = 2 * element.chars > elements[0].chars
            is_wrapper = (
                element.tag in ("article", "form") and element.parent.article is None
            )
            element.furniture |= element.has_headline + has_most_text + is_wrapper < 2
        element.furniture |= element.parent.furniture


def _merge_text_fragments(
    fragments: list[tuple[str, Element | None]],
) -> list[TextBlock]:
    blocks, markup, parts = [], [], []
    for text, element in fragments:
        if element is not None:
            if not element.furniture:
                parts.append((text, element))
            continue
        if parts:
            joined = b" ".join(
                "".join(part for part, _ in parts).encode().split()
            ).decode()
            if joined and not joined.isspace():
                link_chars = sum(
                    len(part.strip()) for part, node in parts if node.in_link
                )
                is_links = 2 * link_chars > len(joined)
                blocks.append(
                    TextBlock(" ".join(markup), joined, parts[0][1].block, is_links)
                )
                markup = []
            parts = []
        markup.append(text)
    return blocks


def _parse_html(html: str) -> tuple[list[Element], list[tuple[str, Element | None]]]:
    """Return all elements, plus (text, element) and (block tag, None) pairs in document order."""
    current = Element("")
    elements, fragments, open_counts = [current], [], Counter()

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_counts[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                fragments.append((f"</{closed_tag}", None))

    # Each text fragment is followed by the four capture groups of the next markup match.
    fields = [*_MARKUP.split(html), None, None, None, None]
    for text, _, slash, tag, attributes in zip(*[iter(fields)] * 5):
        if text and not current.hidden:
            current.chars += len(text.strip())
            fragments.append((_decode_entities(text), current))
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append((" ", current))
        elif slash:
            # A misnested inline end tag must not close blocks opened after its start tag.
            if open_counts[tag] and (
                tag in BLOCK_TAGS or current is not current.block or current.hidden
            ):
                close_tag(tag)
            elif tag == "p":
                fragments.append(("</p", None))
        else:
            if tag in BLOCK_TAGS:
                while (
                    current.block.tag == "p"
                    or current.block.tag in IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_tag(current.block.tag)
            if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
                current = Element(tag, attributes, current)
                elements.append(current)
                open_counts[tag] += 1
            if tag in BLOCK_TAGS:
                fragments.append((f"<{tag}", None))
    return elements, [*fragments, ("", None)]


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return [], False
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [word.lower() for word in _NAME_WORD.findall(names)], is_hidden


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub("&#[0-9]{100,};?", "�", text))
