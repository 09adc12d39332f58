"""Main content extraction: select the slots of a page's expression that contain the article.

The body is the container whose own slots have the most non-link text that varies between pages, averaged over
the host. The article is the ``ARTICLE`` element enclosing the body or, as a fallback, the body plus its sibling
sections and headline. Menus, elements marked as boilerplate and the host's static text are excluded.
"""

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from tallylake.llm.markup import ARTICLE, FURNITURE, HEADER, HEADINGS, UNSEEN
from tallylake.llm.wrappers import LINK, TEXT, Slot, Term

# Elements treated as body text of their enclosing container.
_BODY_TEXT_TAGS = frozenset("blockquote dl figure hgroup ol table tr ul".split())
_PROSE_TAGS = (
    frozenset("blockquote dd dt figcaption li p pre td th tr".split()) | HEADINGS
)
_NON_ARTICLE_WRAPPER_TAGS = frozenset("aside dialog footer header menu nav".split())
_COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:readers?'? )?comments?|replies|leave a (?:comment|reply))[\W\d]*"
)
# Minimum number of pages needed to classify text as static.
_MIN_EVIDENCE_PAGES = 3
_MARKED_BONUS, _HEADLINE_BONUS = 10, 3


class LocatedSlot(NamedTuple):
    """A non-boilerplate slot with its ancestor elements, ordered from the page root down."""

    term: Term
    path: tuple[Term, ...]
    container: Term
    in_header: bool

    @property
    def is_heading(self) -> bool:
        return self.path[-1].tag.name in HEADINGS

    @property
    def is_headline(self) -> bool:
        return self.path[-1].tag.name == "h1"

    @property
    def position(self) -> int:
        return min(self.term.blocks).position

    @property
    def last_position(self) -> int:
        return max(self.term.blocks).position


def measure_slots(page: Term) -> list[LocatedSlot]:
    """Set this page's text statistics on every slot in place, and return the non-boilerplate slots.

    Character counts are averaged over the container's occurrences, so a long comment list scores like one comment.
    """
    located_slots = list(_locate_slots(page, (page,), page, False))
    occurrences = {slot.term: slot.container.times for slot in located_slots}
    for term in page.slots():
        text = "\n".join([block.text for block in term.blocks])
        digest = zlib.crc32(text.encode(errors="replace"))
        term.slot = Slot(1, len(text) // occurrences.get(term, 1), digest, digest)
    return located_slots


def extract_article_blocks(located_slots: list[LocatedSlot]) -> list[str]:
    """Return the text of each article block in document order."""
    body = _find_article_body(located_slots)
    if body is None:
        return []
    path = next(
        slot.path[: slot.path.index(body) + 1]
        for slot in located_slots
        if slot.container is body
    )
    article_element = next((term for term in path if term.tag.role == ARTICLE), None)
    regions = {article_element} if article_element else _expand_to_sections(path)
    article_slots = [
        slot
        for slot in located_slots
        if not regions.isdisjoint(slot.path) and (slot.is_heading or not slot.in_header)
    ]
    article_slots = _remove_reader_comments(article_slots, path)
    if not article_element:
        article_slots = _trim_to_article(article_slots, path)
    if article_slots and not any(slot.is_headline for slot in article_slots):
        article_slots += _find_article_intro(
            located_slots, path, min(slot.position for slot in article_slots)
        )

    varying_pages = max(
        (slot.term.slot.pages for slot in article_slots if slot.term.slot.varies),
        default=0,
    )
    min_pages = max(_MIN_EVIDENCE_PAGES, varying_pages / 2)

    def is_static_text(slot: LocatedSlot) -> bool:
        is_title = slot.is_heading and not (slot.in_header and not article_element)
        return (
            varying_pages > 0
            and not (slot.term.slot.varies or is_title)
            and slot.term.slot.pages >= min_pages
        )

    blocks = sorted(
        block
        for slot in article_slots
        if not is_static_text(slot)
        for block in slot.term.blocks
    )
    end = _find_comments_start(article_slots)
    return [block.text for block in blocks if block.position < end]


def _locate_slots(
    element: Term, path: tuple[Term, ...], container: Term, in_header: bool
) -> Iterator[LocatedSlot]:
    for child in element.parts():
        if not child.terms:
            yield LocatedSlot(child, path, container, in_header)
        elif child.tag.role != UNSEEN:
            wraps_article = child.tag.role in (HEADER, FURNITURE) and _wraps_article(
                child, path[0]
            )
            if wraps_article or not (child.tag.role == FURNITURE or _is_menu(child)):
                is_container = child.tag.name not in _BODY_TEXT_TAGS and any(
                    term.terms for term in child.terms
                )
                child_container = (
                    child
                    if is_container
                    or child.tag.role == ARTICLE
                    or child.tag.name == "main"
                    else container
                )
                yield from _locate_slots(
                    child,
                    (*path, child),
                    child_container,
                    in_header or (child.tag.role == HEADER and not wraps_article),
                )


def _text_length(element: Term) -> int:
    return sum(
        len(block.text)
        for term in element.walk()
        if term.label == TEXT
        for block in term.blocks
    )


def _wraps_article(element: Term, page: Term) -> bool:
    """Check whether an element that looks like boilerplate, such as a page-wide form, contains the article."""
    if element.tag.name in _NON_ARTICLE_WRAPPER_TAGS:
        return False
    has_content_tag = any(
        term.tag and term.tag.name in ("h1", "main") for term in element.walk()
    )
    return has_content_tag and 2 * _text_length(element) > _text_length(page)


def _is_menu(element: Term) -> bool:
    """Check whether a non-prose element contains only links, ignoring headings other than ``h1``."""

    def iter_labels(term: Term) -> Iterator[str]:
        for child in term.parts():
            if not child.terms or child.tag.name == "h1":
                yield child.label
            elif child.tag.name not in HEADINGS:
                yield from iter_labels(child)

    return element.tag.name not in _PROSE_TAGS and set(iter_labels(element)) == {LINK}


def _find_article_body(located_slots: list[LocatedSlot]) -> Term | None:
    scores: dict[Term, float] = {}
    headline_containers = {
        term
        for slot in located_slots
        if slot.is_headline and not slot.in_header
        for term in slot.path[-2:]
    }
    for slot in located_slots:
        in_main_content = any(
            term.tag.role == ARTICLE or term.tag.name == "main" for term in slot.path
        )
        if (slot.term.label == TEXT or slot.is_headline) and (
            in_main_content or not slot.in_header
        ):
            stats = slot.term.slot
            # Static text counts once per host, so its score decays as more pages repeat it.
            score = (
                stats.characters / stats.pages / (1 if stats.varies else stats.pages)
            )
            score *= (_MARKED_BONUS if in_main_content else 1) * (
                _HEADLINE_BONUS if slot.container in headline_containers else 1
            )
            scores[slot.container] = scores.get(slot.container, 0) + score
    return max(scores, key=scores.get, default=None)


def _has_child_tag(element: Term, name: str) -> bool:
    return any(child.terms and child.tag.name == name for child in element.parts())


def _expand_to_sections(path: tuple[Term, ...]) -> set[Term]:
    """Expand the body (the last element of ``path``) to its enclosing content element or its sibling sections."""
    *ancestors, body = path
    while len(ancestors) > 1 and not _has_child_tag(body, "h1"):
        is_section = body.tag.name in (
            "li",
            "section",
            *_BODY_TEXT_TAGS,
        ) and body.tag.name not in ("table", "tr")
        if not (
            is_section
            or (
                _has_child_tag(ancestors[-1], "h1")
                and _has_child_tag(ancestors[-1], "p")
            )
        ):
            break
        body = ancestors.pop()
    # Elements without a class can share a label without being related.
    siblings = (
        ancestors[-1].parts()
        if ancestors and (body.label != body.tag.name or body.label == "section")
        else []
    )
    return {
        body,
        *(
            term
            for term in siblings
            if term.label == body.label and _has_child_tag(term, "p")
        ),
    }


def _remove_reader_comments(
    article_slots: list[LocatedSlot], path: tuple[Term, ...]
) -> list[LocatedSlot]:
    """Drop reader comments not identified by a CSS class: nested articles and containers with a comments heading."""
    comment_headings = (
        slot
        for slot in article_slots
        if slot.is_heading and _COMMENTS_HEADING.fullmatch(slot.term.blocks[0].text)
    )
    comment_containers = {slot.container for slot in comment_headings}
    for slot in article_slots:
        comment_containers.update(
            [term for term in slot.path if term.tag.name == "article"][1:]
        )
    comment_containers.difference_update(path)
    return [slot for slot in article_slots if comment_containers.isdisjoint(slot.path)]


def _find_comments_start(article_slots: list[LocatedSlot]) -> float:
    """Find where comments without a container start: the first comments heading after body text begins, or infinity."""
    body_start = min(
        (slot.position for slot in article_slots if not slot.is_heading),
        default=math.inf,
    )
    later_headings = (
        block
        for slot in article_slots
        if slot.is_heading
        for block in slot.term.blocks
        if block.position > body_start
    )
    return min(
        (
            block.position
            for block in later_headings
            if _COMMENTS_HEADING.fullmatch(block.text)
        ),
        default=math.inf,
    )


def _trim_to_article(
    article_slots: list[LocatedSlot], path: tuple[Term, ...]
) -> list[LocatedSlot]:
    """Trim an unmarked article to start at its headline and, if it has no container, end at its last prose block."""
    start = min(
        (slot.position for slot in article_slots if slot.is_headline), default=0
    )
    prose_ends = [
        slot.last_position
        for slot in article_slots
        if slot.term.label == TEXT and slot.path[-1].tag.name in _PROSE_TAGS
    ]
    is_root_level = len(path) == 1 and _has_child_tag(path[0], "p")
    end = max(prose_ends, default=math.inf) if is_root_level else math.inf
    return [
        slot
        for slot in article_slots
        if start <= slot.last_position and slot.position <= end
    ]


def _find_article_intro(
    located_slots: list[LocatedSlot], path: tuple[Term, ...], start: int
) -> list[LocatedSlot]:
    """Return a nearby headline before the body and the slots between them, or else a heading right before the body."""
    nearby_elements = set(path[-3:])
    preceding_slots = [slot for slot in located_slots if slot.position < start]
    headings = [
        slot
        for slot in preceding_slots
        if slot.is_heading and not nearby_elements.isdisjoint(slot.path[-3:])
        if slot.term.slot.varies
        or not (slot.in_header or slot.term.slot.pages >= _MIN_EVIDENCE_PAGES)
    ]
    headlines = [slot for slot in headings if slot.is_headline] or [
        slot for slot in headings if slot is preceding_slots[-1]
    ]
    if not headlines:
        return []
    intro_slots = (
        slot
        for slot in located_slots
        if headlines[-1].position < slot.position < start and not slot.in_header
    )
    return [headlines[-1], *intro_slots]
