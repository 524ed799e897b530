"""Parse real-world HTML into elements and text blocks in a single linear pass that tolerates any malformed input."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INLINE_TAGS = frozenset(
    "a abbr acronym area audio b bdi bdo big button canvas cite code data datalist del dfn em embed font i img input "
    "ins kbd label link map mark meta meter nobr object output param picture progress q rp rt ruby s samp select small "
    "source span strike strong sub sup svg time track tt u var video wbr".split()
)
# These tags start a new line of text without closing the enclosing paragraph.
_IN_PARAGRAPH_TAGS = _VOID_TAGS | {"optgroup", "option"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Every block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{8,})")


class Element:
    __slots__ = ("tag", "attributes", "parent", "block", "in_link")

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = parent.block if tag in _INLINE_TAGS else self
        self.in_link = (
            tag == "a" and "href" in attributes or parent is not None and parent.in_link
        )


class TextRun(NamedTuple):
    """A run of decoded text and its parent element."""

    element: Element
    text: str


class Page(NamedTuple):
    """A parsed page. `elements` are in document order, root first. Each block holds the runs between two breaks."""

    title: str | None
    elements: list[Element]
    blocks: list[list[TextRun]]


def parse_html(source: str) -> Page:
    """Parse HTML, inferring omitted end tags and ignoring unmatched ones. Scripts, styles and comments are skipped."""
    current = Element("#root", {}, None)
    title = None
    elements = [current]
    blocks = [[]]
    open_tags = Counter()
    pos = 0

    def close_element(target: Element) -> Element:
        element = current
        while element is not target.parent:
            open_tags[element.tag] -= 1
            element = element.parent
        return element

    while markup := _MARKUP.search(source, pos):
        if markup.start() > pos:
            blocks[-1].append(
                TextRun(current, _decode_entities(source[pos : markup.start()]))
            )
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW_TEXT_END:
            if not is_end_tag and not attributes.endswith("/"):
                end_match = _RAW_TEXT_END[tag].search(source, pos)
                start = pos
                pos = end_match.start() if end_match else len(source)
                if tag == "title" and title is None:
                    title = normalize_whitespace(_decode_entities(source[start:pos]))
            continue

        if tag not in _INLINE_TAGS and not open_tags["svg"]:
            if blocks[-1]:
                blocks.append([])
            if not is_end_tag and tag not in _IN_PARAGRAPH_TAGS:
                while (
                    current.block.tag == "p"
                    or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    current = close_element(current.block)
        if not is_end_tag:
            elements.append(
                Element(
                    tag, _parse_attributes(attributes) if attributes else {}, current
                )
            )
            if tag not in _VOID_TAGS and not (
                attributes.endswith("/") and (tag == "svg" or open_tags["svg"])
            ):
                current = elements[-1]
                open_tags[tag] += 1
        elif open_tags[tag]:
            open_element = current
            while open_element.tag != tag:
                open_element = open_element.parent
            current = close_element(open_element)
    blocks[-1].append(TextRun(current, _decode_entities(source[pos:])))
    return Page(title, elements, blocks)


def normalize_whitespace(text: str) -> str:
    """Trim `text` and collapse each run of whitespace into a single space."""
    if text.isprintable() and "  " not in text:
        return text.strip()
    return " ".join(text.split())


def extract_visible_text(page: Page) -> str:
    """Return all the text of a page, one line per block."""
    return "\n".join(
        filter(
            None,
            (
                normalize_whitespace("".join([run.text for run in block]))
                for block in page.blocks
            ),
        )
    )


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric entities to stay under Python's int conversion limit. Eight digits already exceed any code point.
    return html.unescape(
        _LONG_NUMERIC_ENTITY.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }
