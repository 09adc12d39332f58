"""Union-free regular expressions over a page's tokens, generalised by alignment (RoadRunner; Crescenzi et al., 2001).

A term is a text slot, an element containing a sequence of terms, or an untagged group of terms. Any term may be
optional or repeated; alternation is not supported. Aligning two expressions resolves their mismatches: consecutive
repeats of a sequence become a repeated group, a term missing from one side becomes optional, and differing texts
become a variable slot.
"""

import json
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from operator import attrgetter
from typing import NamedTuple

from tallylake.llm.markup import END, FURNITURE, PLAIN, Block, Tag, Token

TEXT, LINK, GROUP = "#text", "#link", "()"

# Elements beyond this depth are flattened; their blocks are attached to the deepest retained ancestor.
_MAX_DEPTH = 60
_MAX_GROUP_LENGTH = 4


class Slot(NamedTuple):
    """Content statistics for a text slot, aggregated over a host's pages."""

    pages: int
    characters: int
    least_digest: int
    greatest_digest: int

    @property
    def varies(self) -> bool:
        return self.least_digest != self.greatest_digest

    def merged(self, other: "Slot") -> "Slot":
        least = min(self.least_digest, other.least_digest)
        greatest = max(self.greatest_digest, other.greatest_digest)
        return Slot(
            self.pages + other.pages,
            self.characters + other.characters,
            least,
            greatest,
        )


class Term:
    """An expression node. For a single page, it also tracks its ``tag``, ``blocks`` and occurrence count (``times``)."""

    is_optional = is_repeated = False
    slot: Slot | None = None
    times = 1

    def __init__(self, label: str, terms: list["Term"], tag: Tag | None = None):
        self.label = label
        self.terms = terms
        self.tag = tag
        self.blocks: list[Block] = []
        # Structural signature that ignores the order and multiplicity of child terms.
        self.kind = (label, frozenset([term.kind for term in terms]))

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.terms)

    def slots(self) -> list["Term"]:
        return [term for term in self.walk() if term.label in (TEXT, LINK)]

    def parts(self) -> list["Term"]:
        """Return the direct child elements and slots, flattening groups."""
        return [
            part
            for term in self.terms
            for part in (term.parts() if term.label == GROUP else (term,))
        ]

    def __str__(self) -> str:
        children = " ".join(map(str, self.terms))
        body = (
            f"({children})"
            if self.label == GROUP
            else f"<{self.label}>[{children}]" if self.terms else self.label
        )
        return body + ["", "?", "+", "*"][self.is_optional + 2 * self.is_repeated]


def build_expression(tokens: Iterable[Token]) -> Term:
    """Build a single page's expression, collapsing repetitions and dropping elements without text."""
    root = Tag("page", "page", PLAIN)
    tag, terms, depth, stack = root, [], 0, []
    for token in tokens:
        if token is END:
            closed_tag, children = tag, terms
            tag, terms, depth = stack.pop()
            if children and children is not terms:
                _append_or_merge(
                    terms,
                    Term(closed_tag.label, _fold_repeated_groups(children), closed_tag),
                )
        elif isinstance(token, Block):
            slot = Term(LINK if token.is_link else TEXT, [])
            slot.blocks.append(token)
            _append_or_merge(terms, slot)
        else:
            stack.append((tag, terms, depth))
            if depth < _MAX_DEPTH + (token.role >= FURNITURE):
                tag, terms, depth = token, [], depth + 1
    return Term(root.label, _fold_repeated_groups(terms), root)


def generalise(wrapper: Term, other: Term) -> None:
    """Update ``wrapper`` in place to also match everything ``other`` matches. ``other`` must not be reused."""
    wrapper.is_optional |= other.is_optional
    wrapper.is_repeated |= other.is_repeated
    wrapper.times += other.times
    if not wrapper.terms and not other.terms:
        wrapper.blocks += other.blocks
        wrapper.slot = wrapper.slot and wrapper.slot.merged(other.slot)
        return
    merged = []
    for left, right in _align_terms(
        _apply_known_groups(wrapper.terms, other.terms),
        _apply_known_groups(other.terms, wrapper.terms),
    ):
        if left and right:
            generalise(left, right)
        else:
            (left or right).is_optional = True
        merged.append(left or right)
    wrapper.terms = merged


def bind_slots(page: Term, wrapper: Term) -> None:
    """Assign each page slot the statistics of the wrapper slot it aligns with.

    The page's own digest is included, so a slot is constant only if this page has the same text there.
    """
    page.slot = wrapper.slot and wrapper.slot.merged(
        page.slot._replace(pages=0, characters=0)
    )
    if page.terms:
        for page_term, wrapper_term in _align_terms(page.parts(), wrapper.parts()):
            if page_term and wrapper_term:
                bind_slots(page_term, wrapper_term)


def drop_elements(expression: Term, labels: set[str]) -> Term:
    """Return the expression without the elements that have these labels, pruning any ancestors left empty."""
    if not (labels and expression.terms):
        return expression
    children = (
        drop_elements(term, labels)
        for term in expression.terms
        if term.label not in labels
    )
    pruned = Term(
        expression.label,
        [term for term in children if term.terms or term.label in (TEXT, LINK)],
    )
    pruned.is_optional, pruned.is_repeated = (
        expression.is_optional,
        expression.is_repeated,
    )
    return pruned


def serialise_shape(expression: Term) -> str:
    """Serialise the expression's structure to JSON, excluding slot contents."""

    def encode_term(term: Term) -> list:
        return [
            term.label,
            term.is_optional + 2 * term.is_repeated,
            *map(encode_term, term.terms),
        ]

    return json.dumps(encode_term(expression), separators=(",", ":"))


def deserialise_shape(shape: str, slots: Iterable[Slot]) -> Term:
    def decode_term(label: str, flags: int, *terms: list) -> Term:
        term = Term(label, [decode_term(*child) for child in terms])
        term.is_optional, term.is_repeated = bool(flags & 1), bool(flags & 2)
        return term

    expression = decode_term(*json.loads(shape))
    for term, slot in zip(expression.slots(), slots, strict=True):
        term.slot = slot
    return expression


def _append_or_merge(terms: list[Term], term: Term) -> None:
    if terms and terms[-1].kind == term.kind:
        generalise(terms[-1], term)
        terms[-1].is_repeated = True
    else:
        terms.append(term)


def _fold_repeated_groups(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a multi-term sequence, such as ``dt dd dt dd``, into a repeated group."""
    for length in range(2, min(_MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        kinds = [term.kind for term in terms]
        collapsed = []
        pos = 0
        while pos < len(terms):
            end = pos + length
            while kinds[end : end + length] == kinds[pos : pos + length]:
                end += length
            if end == pos + length:
                collapsed.append(terms[pos])
                pos += 1
                continue
            for start in range(pos, end, length):
                _append_or_merge(collapsed, Term(GROUP, terms[start : start + length]))
            pos = end
        terms = collapsed
    return terms


def _apply_known_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group sequences that match a group in ``other_terms``, as a single-item list has no repetition to detect."""
    for group in other_terms:
        if group.label == GROUP:
            labels, pos = [term.label for term in group.terms], 0
            while (end := pos + len(labels)) <= len(terms):
                if (
                    terms[pos].label == labels[0]
                    and [term.label for term in terms[pos:end]] == labels
                ):
                    terms = [*terms[:pos], Term(GROUP, terms[pos:end]), *terms[end:]]
                pos += 1
    return terms


def _align_terms(
    left: list[Term], right: list[Term], key_attrs: tuple[str, ...] = ("kind", "label")
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences in order by kind, then by label within the gaps. Unmatched terms are paired with None."""
    if not (key_attrs and left and right):
        return [*((term, None) for term in left), *((None, term) for term in right)]
    left_keys, right_keys = (
        list(map(attrgetter(key_attrs[0]), terms)) for terms in (left, right)
    )
    if left_keys == right_keys:
        return list(zip(left, right))
    pairs = []
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        pairs += (
            zip(*segments)
            if opcode == "equal"
            else _align_terms(*segments, key_attrs[1:])
        )
    return pairs
