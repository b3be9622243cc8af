"""Article extraction for a single page, based on how often each of its subtrees recurs on its host.

Recurring text is down-weighted, and the block with the most remaining prose is the article's *main block*.
The main block and its ancestors are never removed. Other blocks are removed if they belong to the site's
template. Recurrence cannot detect reader comments, one-off adverts or boilerplate on hosts with few pages,
so elements that the markup itself labels as boilerplate are removed too.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate, compress
from typing import NamedTuple

from nightbook.llm.html_tree import HEADING_TAGS, ParsedPage, Subtree, compute_digest

# Elements that contain boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# A class, id or role marks boilerplate if it contains one of these words and otherwise only layout words.
_COMMENT_WORDS = frozenset({"comment", "comments"})
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container form item left links list main page post "
    "posts primary reader right section signup site slot text top unit user widget wrap wrapper".split()
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Blocks whose text is credited to the enclosing block, and blocks that templates use as widget containers.
_PARAGRAPH_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_WIDGET_CONTAINER_TAGS = frozenset({"center", "div", "section"})
# Some sites wrap the article in a form or label it sponsored. Such prose gets this weight in main block scoring.
_LABELLED_WEIGHT = 0.1


class HostTemplate(NamedTuple):
    """A host's page count per recurring digest, its ``total`` pages, and the ``pervasive`` page count threshold."""

    pages: Mapping[int, int]
    total: int
    pervasive: float


class ArticleExtractor:
    """Extracts articles page by page, caching the classification of common attribute strings."""

    def __init__(self):
        self._furniture_words = lru_cache(4096)(_furniture_words)

    def outline(self, page: ParsedPage) -> tuple[int, list[int]]:
        """Return a content digest shared by copies of the same story, and the page's block and widget digests."""
        weights = self._weights(page)
        prose_blocks = [
            subtree
            for subtree in page.subtrees
            if weights[subtree] and subtree.own_chars
        ]
        paragraphs = (
            [block for block in prose_blocks if block.tag in _PARAGRAPH_TAGS]
            if page.root.has_paragraph
            else []
        )
        block_digests = {
            subtree.digest for subtree in page.subtrees if subtree.is_block
        }
        shape_digests = {
            subtree.shape for subtree in page.subtrees if _may_be_widget(subtree)
        }
        return compute_digest(
            str(block.digest) for block in paragraphs or prose_blocks
        ), list(block_digests | shape_digests)

    def main_text(self, page: ParsedPage, template: HostTemplate) -> tuple[str, int]:
        """Return the page's article text and the number of characters that belong to the template."""
        weights = self._weights(page)
        main_block = _find_main_block(page, weights, template)
        ancestors = list(_self_and_ancestors(main_block))
        article = _find_article_element(ancestors)
        protected = set(ancestors)

        def is_template(subtree: Subtree) -> bool:
            page_count = template.pages.get(subtree.digest, 0)
            in_main_block = subtree.container is main_block
            if (article and article.holds(subtree)) or (
                in_main_block and subtree.tag in _PARAGRAPH_TAGS
            ):
                return page_count >= template.pervasive
            beside_main_block = subtree.container in protected and not in_main_block
            is_widget = (
                beside_main_block
                and main_block.has_paragraph
                and _may_be_widget(subtree)
            )
            return page_count > 0 or (
                is_widget and 2 * template.pages.get(subtree.shape, 0) > template.total
            )

        removable = [subtree for subtree in page.subtrees if subtree not in protected]
        template_blocks = [
            subtree
            for subtree in removable
            if subtree.is_block and is_template(subtree)
        ]
        boilerplate = [
            subtree
            for subtree in removable
            if weights[subtree] < weights[subtree.parent]
            or _is_navigation(subtree, article)
        ]
        scope = article or page.root
        removal_mask = _count_covering_subtrees(page, template_blocks + boilerplate)[
            scope.first : scope.end
        ]
        text = "".join(
            piece
            for piece, is_removed in zip(
                page.pieces[scope.first : scope.end], removal_mask
            )
            if not is_removed
        )
        template_pieces = compress(
            page.pieces, _count_covering_subtrees(page, template_blocks)
        )
        return " ".join(text.split()), sum(
            len(piece.strip()) for piece in template_pieces
        )

    def _weights(self, page: ParsedPage) -> dict[Subtree, float]:
        """Compute each subtree's prose weight from its own boilerplate labels and those of its ancestors."""
        weights = {page.root: 1.0}
        for subtree in reversed(page.subtrees):
            tag, weight = subtree.tag, weights[subtree.parent]
            skip_labels = (
                tag in HEADING_TAGS
                or tag in ("html", "body", "main")
                or not subtree.attributes
            )
            boilerplate_words = (
                frozenset()
                if skip_labels or not weight
                else self._furniture_words(subtree.attributes)
            )
            if tag in _BOILERPLATE_TAGS or boilerplate_words & _COMMENT_WORDS:
                weight = 0.0
            elif boilerplate_words or tag == "form":
                weight *= _LABELLED_WEIGHT * (
                    subtree.has_heading or subtree.has_article
                )
            weights[subtree] = weight
        return weights


def _furniture_words(attributes: str) -> frozenset[str]:
    """Return the boilerplate words in an element's class, id and role attributes.

    The whole name must match: ``cookie-bar`` is boilerplate, but ``has-sidebar`` and ``related-work`` are not.
    """
    names = " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes.lower())).split()
    word_sets = (
        frozenset(re.findall("[a-z]+", name)) - _LAYOUT_WORDS for name in names
    )
    return frozenset().union(
        *(words for words in word_sets if words <= _BOILERPLATE_WORDS)
    )


def _find_main_block(
    page: ParsedPage, weights: Mapping[Subtree, float], template: HostTemplate
) -> Subtree:
    """Return the block with the most prose that does not recur on its host, preferring blocks inside ``main``."""
    prose_scores: Counter[Subtree] = Counter()
    for block in (page.root, *page.subtrees):
        if block.own_chars and weights[block]:
            rarity = 1 - template.pages.get(block.digest, 0) / (template.total + 0.001)
            candidate = block.container if block.tag in _PARAGRAPH_TAGS else block
            prose_scores[candidate] += block.own_chars * weights[block] * rarity
    return max(
        prose_scores,
        key=lambda block: (block.in_main, prose_scores[block]),
        default=page.root,
    )


def _self_and_ancestors(subtree: Subtree | None) -> Iterator[Subtree]:
    while subtree:
        yield subtree
        subtree = subtree.parent


def _find_article_element(ancestors: list[Subtree]) -> Subtree | None:
    """Return the nearest ``article`` or ``main`` element enclosing the main block, preferring one with a heading."""
    candidates = [
        subtree for subtree in ancestors if subtree.tag in ("article", "main")
    ]
    return max(candidates, key=lambda subtree: subtree.has_heading, default=None)


def _may_be_widget(subtree: Subtree) -> bool:
    return subtree.tag in _WIDGET_CONTAINER_TAGS and not (
        subtree.has_paragraph or subtree.has_heading
    )


def _is_navigation(subtree: Subtree, article: Subtree | None) -> bool:
    """Return whether ``subtree`` is a header or link list. With an ``article`` element, only header links match."""
    if not article and subtree.tag == "header":
        return True
    if subtree.has_heading or (article and not subtree.in_header):
        return False
    if subtree.tag == "a":
        return subtree.container.tag == "header" and not subtree.container.own_chars
    return subtree.is_block and subtree.link_chars > 9 * subtree.prose_chars


def _count_covering_subtrees(
    page: ParsedPage, subtrees: Iterable[Subtree]
) -> list[int]:
    """Count how many of ``subtrees`` contain each text fragment."""
    deltas = [0] * (len(page.pieces) + 1)
    for subtree in subtrees:
        deltas[subtree.first] += 1
        deltas[subtree.end] -= 1
    return list(accumulate(deltas))
