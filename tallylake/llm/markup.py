"""Tokenise HTML, even if malformed, into a balanced stream of block-level tags and text blocks."""

import html
import re
from collections import Counter
from string import digits
from typing import NamedTuple

PLAIN, ARTICLE, HEADER, FURNITURE, UNSEEN = range(5)

# HTML elements grouped by their effect on text extraction. All others are inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("body head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_ANY_BLOCK = HEADINGS | {"p"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer gdpr menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe "
    "widget".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe) (?=[\s>]) (?![^>]*/>) .*? (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ( (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z][a-z\d]*|[A-Z][A-Z\d]*(?![a-z])")
# Classes such as "has-sidebar" or "tag-cookies" describe the page's layout or topic, not the element.
_PAGE_MODIFIER_CLASS = re.compile(
    r"^(?:has|no|tag|category)[-_]|(?:^|[-_])with(?:out)?[-_]"
)
_OVERLONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Tag(NamedTuple):
    """A start tag. ``label`` combines the tag name and its classes, excluding page-specific numbers."""

    name: str
    label: str
    role: int


class Block(NamedTuple):
    position: int
    text: str
    is_link: bool


END = None
Token = Tag | Block | None


def _parse_tag(name: str, attributes: str) -> Tag:
    attr_values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    if name in HEADINGS:
        # Ignore a heading's id: it is an anchor generated from the heading text, such as "related-work".
        attr_values.pop("id", None)
    identifiers = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    parts = [
        part.lower()
        for ident in identifiers
        if not _PAGE_MODIFIER_CLASS.search(ident)
        for part in _NAME_PART.findall(ident)
    ]
    words = {part.rstrip(digits) for part in parts}
    is_article = (
        name == "article"
        or attr_values.get("role") == "article"
        or "articleBody" in identifiers
    )
    if (
        name in _HIDDEN_TAGS
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    ):
        role = UNSEEN
    elif name in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
        role = FURNITURE
    elif name == "header" or not _HEADER_WORDS.isdisjoint(words):
        role = HEADER
    else:
        role = ARTICLE if is_article else PLAIN
    return Tag(name, ".".join([name, *parts, *["hidden"] * (role == UNSEEN)]), role)


_RELEVANT_ATTRIBUTE = re.compile(
    r"(?:class|id|role|itemprop|style)\s*=|hidden", re.IGNORECASE
)
_BARE_TAGS = {name: _parse_tag(name, "") for name in (*_BLOCK_TAGS, *_HIDDEN_TAGS)}


def tokens(page: str) -> list[Token]:
    """Return the page's start tags, text blocks and end markers in document order.

    Inline markup is flattened into its enclosing block; scripts, styles and controls are dropped.
    A single ``<br>`` becomes a space, and two in a row end the block.
    """
    tokenizer = _HtmlTokenizer()
    segments = _MARKUP.split(page)
    for text, name, attributes in zip(
        segments[::4], [*segments[2::4], "/html"], [*segments[3::4], ""]
    ):
        if text and not tokenizer.muted_by:
            tokenizer.add_text(text)
        if name:
            (
                tokenizer.end(name[1:].lower())
                if name[0] == "/"
                else tokenizer.start(name.lower(), attributes)
            )
    return tokenizer.tokens + [END] * len(tokenizer.open_names)


class _HtmlTokenizer:
    def __init__(self):
        self.tokens: list[Token] = []
        self.open_names: list[str] = []
        self.muted_by: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length = 0
        self._ends_in_line_break = False
        # Nesting depths at which the current link and the suppressed inline element were opened.
        self._link_depth: int | None = None
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._texts.append(text)
        self._ends_in_line_break &= text.isspace()
        if self._link_depth is not None:
            self._link_length += len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        if name in _BREAK_TAGS or (name == "br" and self._ends_in_line_break):
            self._end_block()
        elif name == "br":
            self._texts.append(" ")
            self._ends_in_line_break = True
        elif name not in _VOID_TAGS:
            has_relevant_attribute = attributes and _RELEVANT_ATTRIBUTE.search(
                attributes
            )
            tag = (
                _parse_tag(name, attributes)
                if has_relevant_attribute
                else _BARE_TAGS.get(name)
            )
            (
                self._start_element(tag)
                if name in _BLOCK_TAGS
                else self._start_inline(name, tag, attributes)
            )

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS or name in _BREAK_TAGS:
            self._end_block()
            if self._open_counts[name]:
                while self._end_element() != name:
                    pass
        elif self.muted_by and self.muted_by[-1] == name:
            self.muted_by.pop()
        elif name == "a":
            self._link_depth = None

    def _start_inline(self, name: str, tag: Tag | None, attributes: str) -> None:
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        min_suppressed_role = UNSEEN if self._open_counts["pre"] else FURNITURE
        if self.muted_by:
            self.muted_by += [name] * (name == self.muted_by[-1])
        elif tag and tag.role >= min_suppressed_role and not attributes.endswith("/"):
            self.muted_by, self._muted_depth = [name], len(self.open_names)
        elif name == "a" and "href" in attributes.lower():
            self._link_depth = len(self.open_names)

    def _start_element(self, tag: Tag) -> None:
        self._end_block()
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag.name, ())
        while self.open_names and (
            self.open_names[-1] in _CLOSED_BY_ANY_BLOCK
            or self.open_names[-1] in tags_to_close
        ):
            self._end_element()
        self.tokens.append(tag)
        self.open_names.append(tag.name)
        self._open_counts[tag.name] += 1

    def _end_element(self) -> str:
        """Close the innermost block element, including any unclosed inline elements in it, and return its name."""
        if self._link_depth == len(self.open_names):
            self._link_depth = None
        if self._muted_depth == len(self.open_names):
            self.muted_by = []
        self.tokens.append(END)
        name = self.open_names.pop()
        self._open_counts[name] -= 1
        return name

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.tokens.append(
                    Block(len(self.tokens), text, 2 * self._link_length > len(text))
                )
            self._texts, self._link_length = [], 0
