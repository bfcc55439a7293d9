"""Detect page boilerplate: menus, sidebars, notices, ads, forms and comments.

Tags, roles, names and structure only mark an element as a boilerplate candidate. The candidates
split the page into regions, and the region with the highest content score is kept along with its
ancestors. This preserves the text of a page wrapped in a form or a layout named after its sidebar.
"""

import re
from collections import Counter
from enum import IntEnum

from routeledger.llm.markup import (
    HEADINGS,
    LINE_CHARS,
    BOILERPLATE_TAGS,
    PARAGRAPH_CHARS,
    Element,
    Page,
)
from routeledger.llm.threads import find_comment_elements

# Class and id keywords that indicate user comments, other boilerplate, the main content, a single
# article, and generic layout.
_COMMENT_WORDS = "comment disqus replies reply".split()
_BOILERPLATE_WORDS = (
    "ad advert advertisement advertising alert banner breadcrumb consent cookie footer header"
    " masthead menu modal nav navigation newsletter notice pagination popup promo related share"
    " sharing sidebar social sponsor sponsored subscribe toolbar widget"
).split()
_ARTICLE_WORDS = "article content entry main post story".split()
_POST_WORDS = frozenset("article entry post".split())
_LAYOUT_WORDS = (
    "area bar block body bottom box button container form inner item left link list outer page"
    " panel right section site slot text thread top unit user wrap wrapper"
).split()
# ARIA roles of elements outside the main content.
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WORDS = _COMMENT_WORDS + _BOILERPLATE_WORDS + _ARTICLE_WORDS + _LAYOUT_WORDS
_COMPOUND = re.compile("({0})s?(?:({0})s?)?(?:({0})s?)?".format("|".join(_WORDS)))

# Content score bonuses for landmarks and the penalty for candidates and form controls, in characters.
_NAMED_CLAIM = 100
_ARTICLE_CLAIM = 400
_HEADED_ARTICLE_CLAIM = 800
_HANDICAP = 20


class _BoilerplateReason(IntEnum):
    """Why an element is a boilerplate candidate, in increasing order of severity."""

    NONE, FORM, NAMED, MARGIN, COMMENTS = range(5)


# Weight applied to non-link text when scoring a region without a headline.
_WEIGHT_BY_REASON = dict(zip(_BoilerplateReason, (1, 0.5, 0.3, 0.05, 0)))


def _extract_known_words(name: str) -> list[str | None]:
    """Extract the known keywords from a class or id, including concatenated ones.

    Unknown words become None, except those of up to two letters, which are dropped as prefixes.
    """
    words = []
    for part in _NAME_PART.findall(name):
        if compound := _COMPOUND.fullmatch(part.lower()):
            words += filter(None, compound.groups())
        elif len(part) > 2:
            words.append(None)
    return words


def _element_names(element: Element) -> list[str]:
    """Return the element's `aria-label`, `class`, `id` and `itemprop` values."""
    attributes = element.attributes
    label = "-".join(attributes.get("aria-label", "").split())
    return " ".join(
        [label, *(attributes.get(key, "") for key in ("class", "id", "itemprop"))]
    ).split()


class PageLayout:
    """Classifies elements as content or boilerplate using only the page's own structure."""

    def __init__(self, page: Page):
        self._page = page
        self._names = {
            element: list(map(_extract_known_words, names))
            for element in page.elements
            if element.attributes and (names := _element_names(element))
        }
        self._comments = find_comment_elements(page)

    def is_named_article(self, element: Element) -> bool:
        return "main" in (element.tag, element.attributes.get("role")) or any(
            not set(words).isdisjoint(_ARTICLE_WORDS)
            and not self._hints(element, words)
            for words in self._names.get(element, ())
        )

    def furniture(self) -> set[Element]:
        """Return candidates that do not contain the article. Their whole subtrees are boilerplate."""
        candidates = {
            e: reason
            for e in self._page.elements
            if e.chars and (reason := self._doubt(e))
        }
        scores = self._claims(candidates)
        return candidates.keys() - max(scores, key=scores.get).upwards()

    @staticmethod
    def _hints(element: Element, words: list[str | None]) -> set[str]:
        hints = set(words).intersection(_COMMENT_WORDS + _BOILERPLATE_WORDS)
        # An article's header contains its headline, so it is not boilerplate.
        belongs_to_article = element.in_article or not _POST_WORDS.isdisjoint(words)
        return hints - {"header"} if belongs_to_article else hints

    def _doubt(self, element: Element) -> _BoilerplateReason:
        tag = element.tag
        is_article_header = tag == "header" and (
            element.in_article or self._heads_story(element)
        )
        is_attribution = tag == "footer" and element.parent.tag in (
            "blockquote",
            "figure",
        )
        if tag in BOILERPLATE_TAGS and not (is_article_header or is_attribution):
            return _BoilerplateReason.MARGIN
        if (
            element.attributes.get("role") in _BOILERPLATE_ROLES
            or element in self._comments
        ):
            return _BoilerplateReason.MARGIN
        if tag in HEADINGS or tag in ("td", "th", "tr") and element.in_article:
            return _BoilerplateReason.NONE
        name_reasons = (
            self._doubt_by_name(element, words)
            for words in self._names.get(element, ())
        )
        if element.attributes.get("aria-hidden") == "true":
            return max([_BoilerplateReason.NAMED, *name_reasons])
        return max(
            [
                _BoilerplateReason.FORM if tag == "form" else _BoilerplateReason.NONE,
                *name_reasons,
            ]
        )

    def _heads_story(self, header: Element) -> bool:
        """Check that the header has the only h1, mostly non-link text and an article-like parent."""
        parent = header.parent
        body = self._page.elements[0]
        has_headline = (
            header.headlines == body.headlines == 1 and 2 * header.prose > header.chars
        )
        return (
            has_headline
            and parent is not body
            and (parent.paragraphs > 0 or self._is_post(parent))
        )

    def _is_post(self, element: Element) -> bool:
        return any(
            not _POST_WORDS.isdisjoint(words) for words in self._names.get(element, ())
        )

    def _doubt_by_name(
        self, element: Element, words: list[str | None]
    ) -> _BoilerplateReason:
        """Classify by name, also checking structure if the name could be a topic or state."""
        if not (hints := self._hints(element, words)):
            return _BoilerplateReason.NONE
        if hints.isdisjoint(_COMMENT_WORDS):
            reason = _BoilerplateReason.NAMED
            is_unambiguous = None not in words and not self._is_chapter(element)
        else:
            has_keyword_suffix = words[-1] and not self._is_chapter(element)
            reason = _BoilerplateReason.COMMENTS
            is_unambiguous = None not in words or has_keyword_suffix
        if is_unambiguous and not self.is_named_article(element):
            return reason
        return (
            _BoilerplateReason.NONE
            if self._reads_as_content(element)
            else _BoilerplateReason.NAMED
        )

    def _opens_with_heading(self, element: Element) -> bool:
        return self._page.blocks[element.first].element.tag in HEADINGS

    def _is_chapter(self, element: Element) -> bool:
        """Check for a classless section that starts with a heading, whose id is just a link anchor."""
        is_plain_section = (
            element.tag == "section" and "class" not in element.attributes
        )
        return is_plain_section and self._opens_with_heading(element)

    def _reads_as_content(self, element: Element) -> bool:
        if (
            element.controls * PARAGRAPH_CHARS > element.prose
            or 2 * element.prose < element.chars
        ):
            return False
        is_short_div = element.tag == "div" and element.prose < PARAGRAPH_CHARS
        return not is_short_div or self._opens_with_heading(element)

    def _landmark(self, element: Element) -> int:
        if element.tag == "article":
            return _HEADED_ARTICLE_CLAIM if element.headlines else _ARTICLE_CLAIM
        return _NAMED_CLAIM * self.is_named_article(element)

    def _claims(
        self, candidates: dict[Element, _BoilerplateReason]
    ) -> dict[Element, float]:
        """Compute content scores for the body and each candidate, excluding nested candidates' text.

        A single short line in the body, such as a copyright, scores zero. If the body has a full
        article (a headline with sibling paragraphs), a named candidate cannot win on length alone.
        """
        body, *descendants = self._page.elements
        context = {body: (body, _BoilerplateReason.NONE, 0)}
        for element in descendants:
            region, reason, bonus = context[element.parent]
            if element in candidates:
                region, reason = element, max(reason, candidates[element])
            context[element] = region, reason, max(bonus, self._landmark(element))

        prose_chars = Counter({body: 0})
        line_counts = Counter()
        bonuses = Counter()
        headline_regions = set()
        body_has_article = False
        for block in self._page.blocks:
            region, _, bonus = context[block.element]
            prose_chars[region] += block.prose
            line_counts[region] += block.prose > 0
            bonuses[region] = max(bonuses[region], bonus)
            if block.element.tag == "h1":
                headline_regions.add(region)
                body_has_article |= (
                    region is body and block.element.parent.paragraphs > 1
                )
        body_has_article &= prose_chars[body] >= 2 * PARAGRAPH_CHARS

        def score_region(region: Element) -> float:
            reason = context[region][1]
            bonus = bonuses[region]
            if (
                body_has_article
                and reason >= _BoilerplateReason.NAMED
                and not bonus
                and region not in headline_regions
            ):
                return 0
            if reason >= _BoilerplateReason.MARGIN and not (
                region in headline_regions and bonus > _ARTICLE_CLAIM
            ):
                return prose_chars[region] * _WEIGHT_BY_REASON[reason] - _HANDICAP
            if (
                region is body
                and not bonus
                and line_counts[body] < 2
                and prose_chars[body] < LINE_CHARS
            ):
                return 0
            penalty_count = (
                min(region.controls, 2)
                if reason == _BoilerplateReason.FORM
                else bool(reason)
            )
            weight = 1 if region in headline_regions else _WEIGHT_BY_REASON[reason]
            return prose_chars[region] * weight + bonus - _HANDICAP * penalty_count

        return {region: score_region(region) for region in prose_chars}
