"""Detect user comments from page structure when no class or id attribute identifies them."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from routeledger.llm.markup import HEADINGS, LINE_CHARS, Block, Element, Page

# Comment section headings in English, German, French or Spanish, with or without a comment count.
_COMMENT_WORD_PATTERN = "comments?|kommentare?|commentaires?|comentarios?"
_HEADING_WITH_COUNT = re.compile(
    rf"\d+ (?:{_COMMENT_WORD_PATTERN}|replies|responses)(?: (?:on|to) [\"“].*)?:?|(?:{_COMMENT_WORD_PATTERN}) ?\(\d+\)",
    re.IGNORECASE,
)
_HEADING_WITHOUT_COUNT = re.compile(
    rf"(?:readers?'? |user )?(?:{_COMMENT_WORD_PATTERN}):?", re.IGNORECASE
)
# Matches the author or timestamp line of an entry.
_BYLINE = re.compile(
    r"\b(?:says:|wrote(?::| on \d)|posted by\b|\d+ \w+ ago$)", re.IGNORECASE
)

_ENTRY_TAGS = ("article", "div", "li")
_AUTHOR_CONTENT_TAGS = ("blockquote", "p", "pre", "table")


def find_comment_elements(page: Page) -> set[Element]:
    """Return comment elements, identified by a shared trailing link, bylines or a heading."""
    entries = [
        element
        for element in page.elements
        if element.tag in _ENTRY_TAGS
        and element.end - element.first > 1
        and element.prose
        if page.blocks[element.first].element.tag not in ("h1", "h2", "h3")
    ]
    threads = [
        *_group_by_trailing_link(page, entries),
        *_find_byline_groups(page, entries),
    ]
    return {entry for thread in threads if len(thread) > 1 for entry in thread}.union(
        _find_comment_sections(page)
    )


def _group_by_trailing_link(page: Page, entries: list[Element]) -> list[list[Element]]:
    """Group sibling entries that end with the same link text, such as "Reply"."""
    groups = defaultdict(list)
    for entry in entries:
        if not (last_block := page.blocks[entry.end - 1]).prose:
            groups[entry.parent, last_block.text].append(entry)
    return list(groups.values())


def _is_byline(block: Block) -> bool:
    return len(block.text) < LINE_CHARS and bool(_BYLINE.search(block.text))


def _find_byline_groups(page: Page, entries: list[Element]) -> list[list[Element]]:
    """Group sibling entries that share a path and each have a byline.

    A group must follow article text; otherwise it is treated as the page's main content.
    """
    groups = defaultdict(list)
    for entry in entries:
        if _is_byline(page.blocks[entry.first]) or _is_byline(
            page.blocks[entry.end - 1]
        ):
            groups[entry.parent, entry.path].append(entry)
    if not groups:
        return []
    cumulative_prose = [
        0,
        *accumulate(block.prose * (block.element.tag == "p") for block in page.blocks),
    ]
    return [
        thread
        for thread in groups.values()
        if cumulative_prose[thread[0].first] >= LINE_CHARS
    ]


def _find_comment_sections(page: Page) -> Iterator[Element]:
    """Yield each comment section heading and all of its following siblings.

    An article may have its own section about comments. To avoid false positives, a heading without
    a count only matches if it is the last with its path and is followed by containers or lists
    rather than paragraphs.
    """
    headings = [
        e for e in page.elements if e.tag in HEADINGS and e.tag != "h1" and e.chars
    ]
    last_heading_by_path = {heading.path: heading for heading in headings}
    sections = {}
    for heading in headings:
        text = page.blocks[heading.first].text
        is_last = last_heading_by_path[heading.path] is heading
        if (
            _HEADING_WITH_COUNT.fullmatch(text)
            or is_last
            and _HEADING_WITHOUT_COUNT.fullmatch(text)
        ):
            sections.setdefault(heading.parent, [heading])
    for element in page.elements if sections else ():
        if (section := sections.get(element.parent)) and element.first >= section[
            0
        ].end:
            section.append(element)
    for heading, *siblings in sections.values():
        has_count = _HEADING_WITH_COUNT.fullmatch(page.blocks[heading.first].text)
        if has_count or not any(
            element.tag in _AUTHOR_CONTENT_TAGS for element in siblings
        ):
            yield from (heading, *siblings)
