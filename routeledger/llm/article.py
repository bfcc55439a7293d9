"""Article extraction from a single HTML page, optionally guided by host-level hints."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from routeledger.llm.furniture import PageLayout
from routeledger.llm.markup import (
    CONTAINERS,
    HEADINGS,
    LINE_CHARS,
    Block,
    Element,
    Page,
)

# A path's relation to the best container: the container itself, ancestor, descendant or other.
BEST = "best"
AROUND = "around"
WITHIN = "within"
BESIDE = "beside"

_PARENT_SCORE_WEIGHT = 0.7
_MIN_PROSE_RATIO = 0.3
# A hinted path is preferred only if it reaches this fraction of the page's top score.
_MIN_SCORE_RATIO = 0.3


class HostHints(NamedTuple):
    """A host's article `paths`, non-article paths (`beside`) and notice digests (`notices`)."""

    paths: Sequence[str] = ()
    beside: Sequence[str] = ()
    notices: Sequence[int] = ()


class PathVote(NamedTuple):
    """A path's position relative to the article on one page.

    A candidate notice inside the article also carries its text `digest` and, in `story`, a digest
    that identifies the article.
    """

    path: str
    place: str
    digest: int | None = None
    story: int | None = None


def _is_menu_line(block: Block) -> bool:
    is_prose = block.element.in_article or block.element.tag not in (
        "body",
        "div",
        "li",
        "td",
    )
    return block.prose < _MIN_PROSE_RATIO * len(block.text) and not is_prose


def _is_template_candidate(element: Element) -> bool:
    """Return whether the element may be template-generated. Excludes plain paragraphs and cells."""
    is_styled_paragraph = element.tag == "p" and "class" in element.attributes
    return is_styled_paragraph or element.tag in ("div", "section", "center")


class ScoredPage:
    """A page with boilerplate removed. `scores` maps each remaining container path to its score."""

    def __init__(self, html: str, hints: HostHints = HostHints()):
        self._page = page = Page(html)
        self._layout = PageLayout(page)
        self._advised = {element.path for element in page.elements}.intersection(
            hints.paths
        )
        self._furniture = self._layout.furniture()
        # The host's non-article paths do not apply to pages that use a different template.
        excluded_paths = set(hints.beside if self._advised else ())
        notices = set(hints.notices)
        for element in page.elements:
            is_boilerplate = (
                element.path in excluded_paths
                or element.digest in notices
                and _is_template_candidate(element)
            )
            if (
                element.parent in self._furniture
                or is_boilerplate
                and not element.headlines
            ):
                self._furniture.add(element)
        self._kept = [
            element for element in page.elements if element not in self._furniture
        ]
        self.scores = self._scores()

    def best_path(self) -> str | None:
        """Return the top hinted path, unless another scores much higher. Ties go to the first."""
        top_path = max(self.scores, key=self.scores.get, default=None)
        hinted_paths = (path for path in self.scores if path in self._advised)
        top_hint = max(hinted_paths, key=self.scores.get, default=top_path)
        return (
            top_hint
            if self.scores[top_hint] >= _MIN_SCORE_RATIO * self.scores[top_path]
            else top_path
        )

    def text_at(self, path: str | None) -> str:
        """Return the text at `path`, excluding nested boilerplate."""
        containers = self._parts_at(path)
        blocks = [
            block for container in containers for block in self._blocks_in(container)
        ]
        if blocks and all(block.element.tag != "h1" for block in blocks):
            blocks[:0] = self._opening_before(containers[0])
        return "\n".join(block.text for block in blocks)

    def votes(self) -> list[PathVote]:
        """Classify each path that has text by its position relative to the best container."""
        if not (best_path := self.best_path()):
            return []
        container = self._parts_at(best_path)[0]
        relations = {element.path: AROUND for element in container.upwards()} | {
            best_path: BEST
        }
        longest = max(
            self._page.blocks[container.first : container.end],
            key=lambda block: block.prose,
        )
        article_digest, votes = longest.element.digest, {}
        for element in self._kept:
            if element.path not in relations:
                is_descendant = relations[element.parent.path] in (BEST, WITHIN)
                relations[element.path] = WITHIN if is_descendant else BESIDE
            relation = relations[element.path]
            if relation == WITHIN and self._may_be_notice(element, container):
                votes[element.path] = PathVote(
                    element.path, relation, element.digest, article_digest
                )
            elif element.chars and element.tag in CONTAINERS:
                votes.setdefault(element.path, PathVote(element.path, relation))
        return list(votes.values())

    def _parts_at(self, path: str | None) -> list[Element]:
        """Return the elements at `path` that belong to the same article as the longest one.

        Teasers can share the article's path, as can a footer when neither has a class.
        """
        matches = [
            element for element in self._kept if element.path == path and element.chars
        ]
        main = max(matches, key=lambda element: element.prose, default=None)
        if len(matches) < 2 or main.end - main.first < 2:
            return matches
        if main.tag == "article":
            return [
                element for element in matches if not self._is_teaser(element, main)
            ]
        if "class" in main.attributes or main.in_article:
            return matches
        indices = [
            i for i, element in enumerate(matches) if not self._is_stray(element, main)
        ]
        excluded = matches[: indices[0]] + matches[indices[-1] + 1 :]
        can_trim = sum(element.prose for element in excluded) < main.prose
        return matches[indices[0] : indices[-1] + 1] if can_trim else matches

    def _is_teaser(self, element: Element, main: Element) -> bool:
        if (
            not self._page.blocks[element.first].prose
            and self._page.blocks[main.first].prose
        ):
            return True
        return main.headlines > element.headlines and 2 * element.prose < main.prose

    def _is_stray(self, element: Element, main: Element) -> bool:
        """Return whether the element is a short line, not an article heading or paragraph."""
        if element is main or element.prose >= LINE_CHARS:
            return False
        is_heading = self._page.blocks[element.first].element.tag in HEADINGS
        if main.headlines:
            return not (is_heading and element.first > main.first)
        return element.controls > 0 or not (is_heading or element.paragraphs)

    def _may_be_notice(self, element: Element, container: Element) -> bool:
        if not (
            _is_template_candidate(element) and 0 < 2 * element.chars < container.chars
        ):
            return False
        return self._page.blocks[element.end - 1].element.tag not in HEADINGS

    def _scores(self) -> Counter:
        """Score containers by prose length, decayed by depth and boosted for article markup.

        Sections and descendants of an article element propagate their score without decay, since
        they are parts of a larger text.
        """
        prose_scores = Counter()
        article_descendants = set()
        for block in self._page.blocks:
            prose_scores[block.element] += block.prose
        for element in self._kept[1:]:
            if element.parent.tag == "article" or element.parent in article_descendants:
                article_descendants.add(element)
        for element in reversed(self._kept[1:]):
            is_part = (
                element in article_descendants
                or element.tag == "section"
                and element.parent.parent
            )
            weight = (
                _PARENT_SCORE_WEIGHT if element.tag in CONTAINERS and not is_part else 1
            )
            prose_scores[element.parent] += prose_scores[element] * weight
        scores = Counter()
        for element in self._kept:
            if element.tag in CONTAINERS and prose_scores[element]:
                has_article_name = self._layout.is_named_article(element)
                boost = (
                    4 if element.tag == "article" else 1.4 if has_article_name else 1
                )
                scores[element.path] += prose_scores[element] * boost
        return scores

    def _is_text(self, block: Block) -> bool:
        return block.element not in self._furniture and not _is_menu_line(block)

    def _blocks_in(self, container: Element) -> list[Block]:
        """Return the content blocks, dropping a trailing heading followed only by boilerplate."""
        all_blocks = self._page.blocks[container.first : container.end]
        blocks = list(filter(self._is_text, all_blocks))
        if (
            len(blocks) > 1
            and blocks[-1] is not all_blocks[-1]
            and blocks[-1].element.tag in HEADINGS
        ):
            blocks.pop()
        return blocks

    def _opening_before(self, container: Element) -> list[Block]:
        """Return the headline and lead paragraphs that many templates put before the container."""
        parent = container.parent
        if not (parent and parent.parent):
            return []
        intro_blocks = []
        for block in filter(
            self._is_text, self._page.blocks[parent.first : container.first]
        ):
            if block.element.tag == "h1":
                intro_blocks = [block]
            elif (
                intro_blocks
                and block.element.tag == "p"
                and block.element.parent is parent
            ):
                intro_blocks.append(block)
        return intro_blocks


def extract_article(
    html: str, hints: HostHints = HostHints()
) -> tuple[str, str | None]:
    """Return the article text and its path, or `("", None)` if the page has no prose."""
    page = ScoredPage(html, hints)
    path = page.best_path()
    return page.text_at(path), path
