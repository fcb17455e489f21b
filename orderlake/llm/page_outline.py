"""Correct markup-derived block flags using the position of the page's headline.

Markup can mislabel both content and boilerplate. A ``form`` or a ``sidebar-right`` may wrap the
whole page, and a ``main`` may contain teasers and reader comments alongside the article. The
headline's position resolves both cases.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# Elements are numbered from 1 in document order.
NO_ELEMENT = 0


class MarkedBlock(NamedTuple):
    """A text block with markup-derived flags.

    ``furniture`` and ``article`` identify the innermost enclosing boilerplate and article elements.
    """

    text: str
    words: int
    link_words: int
    heading: int
    in_article: bool
    in_header: bool
    furniture: int
    article: int

    @property
    def is_body(self) -> bool:
        return not (self.heading or self.in_header) and self.words > self.link_words

    @property
    def may_be_headline(self) -> bool:
        """Whether the block is a headline candidate.

        Excludes site names (in a header outside any article) and teaser titles (linked ``h2``).
        """
        is_prominent = self.heading == 1 or (self.heading == 2 and not self.link_words)
        return is_prominent and (self.in_article or not self.in_header)


def resolve_block_flags(
    blocks: Sequence[MarkedBlock], boilerplate_parents: Mapping[int, int]
) -> list[dict]:
    """Return each block with its corrected flags.

    ``boilerplate_parents`` maps each boilerplate element to the one that encloses it.
    """
    wrappers = _find_wrappers(blocks, boilerplate_parents)
    content_indices = [
        i for i, block in enumerate(blocks) if block.furniture in wrappers
    ]
    article_flags = _in_main_article([blocks[i] for i in content_indices])
    corrected_flags = dict(zip(content_indices, article_flags))
    return [
        {
            "text": block.text,
            "words": block.words,
            "link_words": block.link_words,
            "heading": block.heading,
            "in_article": int(corrected_flags.get(i, block.in_article)),
            "in_header": int(block.in_header),
            "in_furniture": int(i not in corrected_flags),
        }
        for i, block in enumerate(blocks)
    ]


def _find_wrappers(
    blocks: Sequence[MarkedBlock], boilerplate_parents: Mapping[int, int]
) -> set[int]:
    """Return the ids of content wrappers mislabeled as boilerplate, plus :data:`NO_ELEMENT`.

    A wrapper encloses an ``h1`` and more article text than the rest of the page, which must have
    no ``h1`` of its own.
    """
    wrappers = {NO_ELEMENT}
    h1_containers = {
        block.furniture
        for block in blocks
        if block.heading == 1 and block.may_be_headline
    }
    if not h1_containers or NO_ELEMENT in h1_containers:
        return wrappers

    article_words, body_words = Counter(), Counter()
    for block in blocks:
        if block.is_body:
            body_words[block.furniture] += block.words - block.link_words
            article_words[block.furniture] += block.in_article * (
                block.words - block.link_words
            )
    element = max(
        [NO_ELEMENT, *sorted(h1_containers)],
        key=lambda el: (article_words[el], body_words[el]),
    )
    while element != NO_ELEMENT:
        wrappers.add(element)
        element = boilerplate_parents[element]
    return wrappers


def _in_main_article(blocks: Sequence[MarkedBlock]) -> list[bool]:
    """Return whether each non-boilerplate block belongs to the page's main article.

    An ``article`` element with a headline and a body is treated as the entire main article: nested
    articles are comments, per the HTML standard, and siblings are teasers. If there is none, all
    blocks flagged ``in_article`` are included, along with a headline directly before the first of
    them, unless that block is itself a heading.
    """
    headlines = [block for block in blocks if block.may_be_headline]
    top_level = min((block.heading for block in headlines), default=0)
    titled_articles = {
        block.article for block in headlines if block.heading == top_level
    }
    main_articles = titled_articles.intersection(
        block.article for block in blocks if block.is_body
    ) - {NO_ELEMENT}
    if main_articles:
        return [block.article in main_articles for block in blocks]

    article_flags = [block.in_article for block in blocks]
    first_index = article_flags.index(True) if any(article_flags) else 0
    if (
        first_index
        and blocks[first_index - 1].may_be_headline
        and not blocks[first_index].heading
    ):
        article_flags[first_index - 1] = True
    return article_flags
