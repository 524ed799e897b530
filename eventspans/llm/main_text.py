"""Extract the main article from a web page by scoring its element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each container's score
is discounted by its link density. The highest-scoring container is kept, along with its related siblings.

Class names and ids are only hints, since some sites wrap the whole page in a form or an element named after its
sidebar. A boilerplate-like name lowers the score, but ancestors of the best container are never removed by name.
"""

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from eventspans.llm.columns import map_text_chunks
from eventspans.llm.html_tree import (
    HEADING_TAGS,
    Element,
    Page,
    parse_html,
    normalize_whitespace,
)

# Tags and ARIA roles that by definition contain no article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class and id keywords that indicate reader comments, boilerplate and article content, respectively.
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Keywords for an element's position or layout. A word in none of these sets may refer to a topic.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global icons inline inner item left links list page "
    "panel posts right section site slot stories top unit wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's context or state, not its purpose.
_MODIFIER_CLASS_NAME = re.compile(
    r"(?:has|no|with|without|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
# Fraction of a paragraph's score propagated to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers inside boilerplate candidates. Comments get a lower one because they are prose and can be numerous.
_SUSPECT_SHARE, _COMMENT_SHARE = 0.15, 0.002
_SIBLING_SCORE_RATIO = 0.2
# Typical score and minimum length of a paragraph of one or two sentences.
_PROSE_POINTS, _PROSE_CHARS = 3, 50
_MOSTLY_LINKS, _FEW_LINKS = 0.5, 0.25
_RESULT_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


class _Paragraph(NamedTuple):
    element: Element
    text: str
    linked_chars: int


class _BoilerplateHint(NamedTuple):
    """An element's boilerplate keywords. `doubtful` is set if they may be part of a topic, as in "related-work"."""

    words: frozenset[str]
    doubtful: bool


def extract_main_text(
    pages: DataFrame, html: str = "html", into: str = "article"
) -> DataFrame:
    """Add a struct column with each page's `title` and article `text`, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, hidden elements and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. If containers tie, the first is used. Null, empty and boilerplate-only pages get an empty text, and
    pages without a title get a null title. Malformed, very long and deeply nested markup is supported.
    """
    return pages.withColumn(into, map_text_chunks(_extract_chunk, _RESULT_TYPE, html))


def score_containers(page: Page) -> dict[Element, float]:
    """Return the content score of every element that a paragraph's score propagates to."""
    return _compute_scores_and_penalties(
        page,
        _extract_paragraphs(page, _find_boilerplate(page)),
        _find_boilerplate_candidates(page),
    )[0]


def _extract_chunk(sources: pa.Array) -> dict:
    pages = [parse_html(source) for source in sources.to_pylist()]
    return {
        "title": [page.title for page in pages],
        "text": [_extract_article(page) for page in pages],
    }


def _extract_article(page: Page) -> str:
    boilerplate = _find_boilerplate(page)
    candidates = _find_boilerplate_candidates(page)
    paragraphs = _extract_paragraphs(page, boilerplate)
    scores, penalties = _compute_scores_and_penalties(page, paragraphs, candidates)
    net_scores = {
        element: scores[element] - penalties[element]
        for element in page.elements
        if element in scores
    }
    best = max(net_scores, key=net_scores.get, default=None)
    if best is None or net_scores[best] <= 0:
        return ""

    paragraphs = _extract_paragraphs(
        page, boilerplate | _confirm_boilerplate(page, paragraphs, candidates, best)
    )
    text_lengths, link_density = _text_lengths_and_link_densities(page, paragraphs)
    container = _outermost_wrapper(best, text_lengths)
    content_elements = {container}
    for element in page.elements:
        if element.parent in content_elements:
            if not _is_link_list(element, link_density.get(element, 0)):
                content_elements.add(element)
        elif (
            element.parent is container.parent
            and link_density.get(element, 1) < _MOSTLY_LINKS
        ):
            if _should_include_sibling(
                element, container, scores.get(element, 0), scores[best]
            ):
                content_elements.add(element)
    return "\n".join(p.text for p in paragraphs if p.element in content_elements)


def _class_and_id_words(element: Element) -> list[set[str]]:
    """Return a set of lowercase words for each of the element's class names and its id, skipping modifiers."""
    if not element.attributes or element.tag in ("html", "body"):
        return []
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    word_lists = (
        _NAME_WORD.findall(name)
        for name in names
        if not _MODIFIER_CLASS_NAME.fullmatch(name)
    )
    return [set(map(str.lower, words)) for words in word_lists if words]


def _has_tag_or_role(element: Element, name: str) -> bool:
    return element.tag == name or element.attributes.get("role") == name


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    style = attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_link_list(element: Element, link_density: float) -> bool:
    """Check whether an element is mostly links. Headings are exempt, and <p> has a higher limit for link-rich prose."""
    return element.tag not in HEADING_TAGS and link_density > (
        0.9 if element.tag == "p" else _MOSTLY_LINKS
    )


def _subtree_totals(page: Page, amounts: Iterable[tuple[Element, int]]) -> Counter:
    """Sum (element, amount) pairs over each element's subtree, omitting subtrees with no entries."""
    totals = Counter()
    for element, amount in amounts:
        totals[element] += amount
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _text_lengths_and_link_densities(
    page: Page, paragraphs: list[_Paragraph]
) -> tuple[Counter, dict[Element, float]]:
    """Return the text length and link density of every element whose subtree contains text."""
    text_lengths = _subtree_totals(page, ((p.element, len(p.text)) for p in paragraphs))
    link_lengths = _subtree_totals(
        page, ((p.element, p.linked_chars) for p in paragraphs)
    )
    return text_lengths, {
        element: link_lengths[element] / total
        for element, total in text_lengths.items()
    }


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that are hidden or have a boilerplate tag or role, along with their descendants."""
    boilerplate = set()
    for element in page.elements[1:]:
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or (
                element.attributes
                and (
                    element.attributes.get("role") in _BOILERPLATE_ROLES
                    or _is_hidden(element)
                )
            )
        ):
            boilerplate.add(element)
    return boilerplate


def _find_boilerplate_candidates(page: Page) -> dict[Element, _BoilerplateHint]:
    """Find forms, headers and elements with boilerplate keywords in their class names or id."""
    candidates = {}
    for element in page.elements:
        if element.tag in ("form", "header"):
            candidates[element] = _BoilerplateHint(
                frozenset([element.tag]), doubtful=False
            )
        elif element.tag not in HEADING_TAGS and (
            names := [
                name
                for name in _class_and_id_words(element)
                if name & _BOILERPLATE_WORDS
            ]
        ):
            words = _BOILERPLATE_WORDS & set().union(*names)
            has_topic = all(
                name - _BOILERPLATE_WORDS - _CONTENT_WORDS - _LAYOUT_WORDS
                for name in names
            )
            candidates[element] = _BoilerplateHint(
                words, doubtful=has_topic and not words & _COMMENT_WORDS
            )
    return candidates


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> list[_Paragraph]:
    paragraphs = []
    for block in page.blocks:
        runs = [run for run in block if run.element not in boilerplate]
        if text := normalize_whitespace("".join([run.text for run in runs])):
            linked_chars = sum(
                len(normalize_whitespace(run.text))
                for run in runs
                if run.element.in_link
            )
            paragraphs.append(_Paragraph(runs[0].element.block, text, linked_chars))
    return paragraphs


def _compute_scores_and_penalties(
    page: Page,
    paragraphs: list[_Paragraph],
    candidates: dict[Element, _BoilerplateHint],
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Return each container's content score and boilerplate penalty.

    The penalty prevents a lone advert from being selected as the article or outranking a very short one. Scores do not
    propagate out of a boilerplate candidate unless it contains an <h1> or <main> and enough text. An element with an
    article tag or role receives the full score of its paragraphs at any depth.
    """
    text_lengths, link_density = _text_lengths_and_link_densities(page, paragraphs)
    landmarks = _subtree_totals(
        page,
        ((element, 1) for element in page.elements if element.tag in ("h1", "main")),
    )
    confidence = {None: 1.0}
    penalties = {None: 0.0}
    article = {None: None}
    for element in page.elements:
        confidence[element], penalties[element] = (
            confidence[element.parent],
            penalties[element.parent],
        )
        article[element] = (
            element
            if _has_tag_or_role(element, "article") and element.block is element
            else article[element.parent]
        )
        if element in candidates and not (
            element in landmarks and text_lengths[element] >= 2 * _PROSE_CHARS
        ):
            weight = (
                _COMMENT_SHARE
                if candidates[element].words & _COMMENT_WORDS
                else _SUSPECT_SHARE
            )
            confidence[element], penalties[element] = (
                confidence[element] * weight,
                confidence[element],
            )

    raw_scores = Counter()
    for element, text, _ in paragraphs:
        # Short fragments get less than the base score of 1 that a full paragraph receives.
        score = (
            min(len(text) / 25, 1) ** 2
            + min(len(text) / 100, 3)
            + sum(map(text.count, ",،、，"))
        )
        weights = {}
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            weights[container.block] = weight
            if (container := container.block.parent) is None:
                break
        if article[element] is not None:
            weights[article[element]] = 1
        for container, weight in weights.items():
            raw_scores[container] += (
                score
                * weight
                * confidence[element]
                * (confidence[element] >= confidence[container])
            )

    def get_boost(element: Element) -> float:
        return (
            3
            if _has_tag_or_role(element, "article")
            else (
                1.5
                if any(name & _CONTENT_WORDS for name in _class_and_id_words(element))
                else 1
            )
        )

    scores = {
        element: total * get_boost(element) * (1 - link_density[element])
        for element, total in raw_scores.items()
    }
    return scores, penalties


def _confirm_boilerplate(
    page: Page,
    paragraphs: list[_Paragraph],
    candidates: dict[Element, _BoilerplateHint],
    best: Element,
) -> set[Element]:
    """Return the candidates confirmed as boilerplate, along with their descendants.

    A candidate is exempt if it contains `best`, or if its name is ambiguous and it has prose with low link density.
    Headings in a header inside `best` are preserved.
    """
    ancestors, ancestor = set(), best
    while ancestor is not None:
        ancestors.add(ancestor)
        ancestor = ancestor.parent
    _, link_density = _text_lengths_and_link_densities(page, paragraphs)
    prose_lengths = _subtree_totals(
        page,
        (
            (p.element, len(p.text))
            for p in paragraphs
            if p.element.tag in _PARAGRAPH_TAGS
        ),
    )

    boilerplate = set()
    headers = set()
    headings = set()
    best_subtree = {best}
    for element in page.elements[1:]:
        if element in candidates and element not in ancestors:
            words, is_ambiguous = candidates[element]
            if not (
                is_ambiguous
                and prose_lengths[element] >= _PROSE_CHARS
                and link_density[element] < _FEW_LINKS
            ):
                (headers if words == {"header"} else boilerplate).add(element)
        if element.tag in HEADING_TAGS and element.parent in best_subtree:
            headings.add(element)
        for group in (boilerplate, headers, headings, best_subtree):
            if element.parent in group:
                group.add(element)
    return boilerplate | headers - headings


def _outermost_wrapper(element: Element, text_lengths: Counter) -> Element:
    """Return the outermost wrapper that adds no text to `element`. Its siblings are then considered for inclusion."""
    while (
        element.parent is not None
        and not _has_tag_or_role(element, "article")
        and not _has_tag_or_role(element, "main")
    ):
        if (
            text_lengths[element.parent] > text_lengths[element]
            and element.tag not in _PARAGRAPH_TAGS
        ):
            break
        element = element.parent
    return element


def _should_include_sibling(
    sibling: Element, container: Element, score: float, best_score: float
) -> bool:
    """Check whether a sibling of `container` belongs to the article.

    An article or main container accepts only an <h1> or a high-scoring sibling with the same tag. Other containers
    accept high-scoring siblings, siblings with the same class and standalone paragraphs.
    """
    meets_threshold = score >= max(
        _SIBLING_SCORE_RATIO * best_score, min(_PROSE_POINTS, best_score / 2)
    )
    if _has_tag_or_role(container, "article") or _has_tag_or_role(container, "main"):
        return sibling.tag == "h1" or (sibling.tag == container.tag and meets_threshold)
    same_class = (
        "class" in container.attributes
        and sibling.attributes.get("class") == container.attributes["class"]
    )
    return meets_threshold or same_class or sibling.tag in _PARAGRAPH_TAGS
