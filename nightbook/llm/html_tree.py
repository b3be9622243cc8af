"""A lenient HTML parser that splits a page into text fragments and the hashed subtrees containing them."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_TAG_BITS = {tag: 2**bit for bit, tag in enumerate(sorted(_BLOCK_TAGS))}
_HEADING_MASK = sum(_TAG_BITS[tag] for tag in HEADING_TAGS)
# HTML void elements, which have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither markup nor visible text, mapped to their end tag patterns.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open blocks that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "li": {"p", "li"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "br": set(),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
# A numeric character reference long enough to risk hitting Python's integer string conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{4000,};?")
_WORD_CHAR_PATTERN = re.compile(r"\w")


def compute_digest(parts: Iterable[str]) -> int:
    return xxhash.xxh3_64_intdigest("<".join(parts).encode()) >> 1


@dataclass(slots=True, eq=False)
class Subtree:
    """An element spanning text fragments ``first`` to ``end`` (exclusive), inside the block ``container``.

    ``digest`` covers tags and text but excludes attributes, which often vary between pages. Prose is non-link
    text that contains a letter or digit; ``own_chars`` counts a block's prose outside its nested blocks.
    """

    tag: str
    attributes: str
    first: int
    parent: "Subtree | None"
    container: "Subtree | None"
    is_block: bool
    depth: int = 0
    in_main: bool = False
    in_header: bool = False
    end: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    own_chars: int = 0
    tags: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def shape(self) -> int:
        """A structural digest of the element's position and the block tags it contains, ignoring text."""
        return compute_digest(
            ("", self.container.tag, self.tag, str(self.depth), str(self.tags))
        )

    @property
    def has_heading(self) -> bool:
        return self.tags & _HEADING_MASK > 0

    @property
    def has_paragraph(self) -> bool:
        return self.tags & _TAG_BITS["p"] > 0

    @property
    def has_article(self) -> bool:
        return self.tags & (_TAG_BITS["article"] | _TAG_BITS["main"]) > 0

    def holds(self, other: "Subtree") -> bool:
        return self.first <= other.first and other.end <= self.end


class ParsedPage:
    """A page's text fragments (``pieces``), with a space between blocks, and its ``subtrees`` that contain text."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.subtrees: list[Subtree] = []
        self.root = Subtree("", "", 0, None, None, True)
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
            if tag in _BLOCK_TAGS:
                self.pieces.append(" ")
        self._add_text(html[pos:])
        while len(self._open) > 1:
            self._close_innermost()
        self.root.end = len(self.pieces)

    def _add_text(self, text: str) -> None:
        text = (
            unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
            if "&" in text
            else text
        )
        self.pieces.append(text)
        if text := text.strip():
            self._open[-1].content.append(text)
            if self._open_tags["a"]:
                self._open[-1].link_chars += len(text)
            elif _WORD_CHAR_PATTERN.search(text):
                self._open[-1].prose_chars += len(text)
                self._innermost_block().own_chars += len(text)

    def _innermost_block(self) -> Subtree:
        return self._open[-1] if self._open[-1].is_block else self._open[-1].container

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        while is_block and self._innermost_block().tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._close(self._innermost_block().tag)
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._open_tags[tag] += 1
            position_fields = (
                len(self.pieces),
                self._open[-1],
                self._innermost_block(),
                is_block,
                len(self._open),
            )
            context_flags = self._open_tags["main"] > 0, self._open_tags["header"] > 0
            self._open.append(
                Subtree(tag, attributes, *position_fields, *context_flags)
            )

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _close_innermost(self) -> str:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        if element.content:
            element.end = len(self.pieces)
            element.digest = compute_digest([element.tag, *element.content])
            element.tags |= _TAG_BITS.get(element.tag, 0)
            parent.content.append(str(element.digest))
            parent.tags |= element.tags
            parent.link_chars += element.link_chars
            parent.prose_chars += element.prose_chars
            self.subtrees.append(element)
        return element.tag
