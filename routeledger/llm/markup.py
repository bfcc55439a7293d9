"""Parse a page's HTML into a tree of block elements and their text blocks.

An element's path lists the tag and classes of each block element from the body down. Digits are
stripped from class names so that pages built from the same template share the same paths.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_PARAGRAPHS = HEADINGS | {"p"}
_OTHER_BLOCKS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol pre"
    " summary table th tr ul".split()
)
_BLOCKS = (CONTAINERS | BOILERPLATE_TAGS | _PARAGRAPHS | _OTHER_BLOCKS) - {"body"}
_FORM_CONTROLS = frozenset("button input select".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Text under LINE_CHARS counts as a short line; text of at least PARAGRAPH_CHARS as a paragraph.
LINE_CHARS, PARAGRAPH_CHARS = 100, 200

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_OR_TOPIC = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
_PATH_EXCLUDED_CHARS = re.compile(r"[\d/]+")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_INPUT = re.compile(r"""type\s*=\s*["']?hidden""", re.IGNORECASE)
_MAX_SEGMENT_LENGTH = 80
_MAX_PATH_LENGTH = 240


@dataclass(eq=False, repr=False)
class Element:
    """A block element spanning the page's text blocks from `first` to `end` (exclusive).

    `paragraphs` counts direct children only. The fields from `chars` onward are subtree totals:
    `prose` counts non-link characters, and `digest` is a checksum of the text.
    """

    tag: str = "body"
    path: str = "body"
    parent: "Element | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    in_article: bool = False
    first: int = 0
    end: int = 0
    paragraphs: int = 0
    chars: int = 0
    prose: int = 0
    controls: int = 0
    headlines: int = 0
    digest: int = 0

    def upwards(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    text: str
    prose: int
    element: Element


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool = False
    is_unread: bool = False


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the last code point.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _shorten_with_checksum(path_part: str, max_length: int) -> str:
    """Replace a long path part with its checksum, since every descendant's path repeats it."""
    return (
        path_part
        if len(path_part) <= max_length
        else f"~{zlib.crc32(path_part.encode()):08x}"
    )


def _child_path(parent: Element, tag: str, classes: str) -> str:
    segment = (
        ".".join([tag, *sorted(set(_PATH_EXCLUDED_CHARS.sub("", classes).split()))])
        if classes
        else tag
    )
    return f"{_shorten_with_checksum(parent.path, _MAX_PATH_LENGTH)}/{_shorten_with_checksum(segment, _MAX_SEGMENT_LENGTH)}"


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    if "class" in attributes:
        attributes["class"] = _STATE_OR_TOPIC.sub("", attributes["class"])
    return attributes


class Page:
    """A parsed page with text `blocks` and block `elements` in document order, body element first.

    Accepts any input. Unclosed tags are closed where a browser would close them, and unmatched end
    tags are ignored. A self-closing script, style or title tag, as in XHTML and SVG, is treated as
    empty.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._open = [_OpenTag("body", self.elements[0])]
        self._places = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

        position = 0
        for match in _MARKUP.finditer(html):
            self._read(html[position : match.start()])
            position = match.end()
            if match["slash"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._read(html[position:])
        self._finish_block()
        self._close_down_to(1)
        self.elements[0].end = len(self.blocks)

    def _read(self, text: str) -> None:
        if text and not self._open[-1].is_unread:
            self._pieces.append(_decode_entities(text))
            if self._open[-1].in_link:
                self._linked += len(self._pieces[-1].strip())

    def _finish_block(self) -> None:
        if text := self._pieces and " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            prose_chars = max(len(text) - self._linked, 0)
            self.blocks.append(Block(text, prose_chars, element))
            element.chars += len(text)
            element.prose += prose_chars
            element.headlines += element.tag == "h1"
            element.digest += zlib.crc32(text.encode())
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _FORM_CONTROLS and not _HIDDEN_INPUT.search(raw_attributes):
            self._open[-1].element.controls += 1
        if tag in ("br", "hr"):
            self._finish_block()
        elif tag in _BLOCKS:
            self._finish_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block_tag := self._open[-1].element.tag
            ) in _PARAGRAPHS or block_tag in implied_end_tags:
                self._end(block_tag)
            self._push(tag, raw_attributes)
        elif tag not in _NO_CONTENT_TAGS and (
            tag == "a" or not raw_attributes.endswith("/")
        ):
            self._push(tag, raw_attributes)

    def _push(self, tag: str, raw_attributes: str) -> None:
        _, element, in_link, is_skipped = self._open[-1]
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_skipped |= tag in _SKIPPED_TAGS or "hidden" in attributes
        is_skipped |= "style" in attributes and bool(
            _INVISIBLE.search(attributes["style"])
        )
        if tag in _BLOCKS:
            path = _child_path(element, tag, attributes.get("class", ""))
            in_article = element.in_article or tag in ("article", "main")
            element = Element(
                tag, path, element, attributes, in_article, first=len(self.blocks)
            )
            self.elements.append(element)
        self._places[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, in_link or tag == "a", is_skipped))

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._finish_block()
        if self._places[tag]:
            open_tag = self._open[depth := self._places[tag][-1]]
            if (
                tag in _BLOCKS
                or open_tag.is_unread
                or open_tag.element is self._open[-1].element
            ):
                self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, *_ = self._open.pop()
            self._places[tag].pop()
            if tag in _BLOCKS:
                element.end, parent = len(self.blocks), element.parent
                parent.paragraphs += tag == "p" and element.prose > 0
                parent.chars += element.chars
                parent.prose += element.prose
                parent.controls += element.controls
                parent.headlines += element.headlines
                parent.digest += element.digest
