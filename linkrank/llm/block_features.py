"""Block features for main-text extraction, derived from a block's ancestors, text and position on the page."""

import re
from collections import Counter

from linkrank.llm.html_blocks import CONTENT, FURNITURE, Block, Element

MAX_TREE_DISTANCE = 3
NUM_TRANSITION_TYPES = 2 * MAX_TREE_DISTANCE

# Phrases typical of notices, adverts, forms and comment threads.
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|privacy|rights reserved|subscribe|newsletter|sign (?:in|up)|log in|advertisement|sponsored|share this"
    r"|read more|related|comment|reply|posted by|wrote:|says:"
)
_BOILERPLATE_MAX_LENGTH = 300
# Headings of sections that follow an article, such as comments and related links.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader )?comments?|responses|replies|discussion|leave a \w+|related(?: \w+)?)[\d\W]*",
    re.IGNORECASE,
)
_HEADLINE_WEIGHT = 1e12
_MIN_PROSE_LENGTH = 20
_LONG_STORY_THRESHOLD = 150
_HEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
_SENTENCE_END_CHARS = ".!?…。\"'”»)"


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the names of the active features for each block."""
    prose_container = _find_prose_container(blocks)
    headline_container = _find_headline_container(blocks)
    article = _find_main_article(blocks)
    has_marked_content = any(_is_marked_content(block.element) for block in blocks)
    # A site name and tagline also look like a headline and its story, so use the length to tell them apart.
    is_long_story = (
        headline_container is not None
        and sum(
            map(
                _prose,
                blocks[
                    headline_container.first : min(headline_container.end, len(blocks))
                ],
            )
        )
        > _LONG_STORY_THRESHOLD
    )
    features, appendix_end = [], 0
    for index, block in enumerate(blocks):
        element, text = block.element, block.text
        if element.tag in _HEADING_TAGS and _APPENDIX_HEADING_PATTERN.fullmatch(text):
            appendix_end = max(appendix_end, element.parent.end)
        is_boilerplate = FURNITURE in element.marks or index < appendix_end
        zone = (
            FURNITURE
            if is_boilerplate
            else element.landmark or ("beside" if has_marked_content else "unmarked")
        )
        prose_position = _relative_position(index, prose_container)
        headline_position = _relative_position(index, headline_container)
        length_bucket = min(len(text).bit_length(), 10)
        link_bucket = round(block.linked * 3)
        block_features = [
            f"tag={element.tag}",
            f"tag={element.tag},{zone},{CONTENT in element.marks}",
            f"zone={zone}",
            f"core={prose_position},{zone}",
            f"story={headline_position},{zone}",
            f"story={headline_position},core={prose_position},{is_long_story},{is_boilerplate}",
            f"article={_relative_position(index, article)},{zone}",
            f"length={length_bucket},{zone}",
            f"links={link_bucket}",
            f"links={link_bucket},{zone}",
            f"sentence={text[-1] in _SENTENCE_END_CHARS},{zone}",
            *sorted(element.marks),
        ]
        if prose_position == "in":
            block_features.append(
                f"below_core={min(element.depth - prose_container.depth, 3)},{element.parent and element.parent.tag}"
            )
        if len(text) <= _BOILERPLATE_MAX_LENGTH and _BOILERPLATE_PATTERN.search(
            text.lower()
        ):
            block_features.append(f"stock_phrase,{zone}")
        features.append(block_features)
    return features


def get_transition_types(blocks: list[Block]) -> list[int]:
    """Encode, for each block, its tree distance from the previous block and whether they share a region."""
    headline_container = _find_headline_container(blocks)
    regions = [
        (block.element.landmark, _relative_position(index, headline_container))
        for index, block in enumerate(blocks)
    ]
    return [
        2 * (min(max(block.gap, 1), MAX_TREE_DISTANCE) - 1) + (region == prev_region)
        for block, region, prev_region in zip(blocks, regions, regions[:1] + regions)
    ]


def find_marked_content_blocks(blocks: list[Block]) -> list[int]:
    """Return the indices of blocks marked up as the page's article, excluding boilerplate and link-heavy blocks."""
    return [
        index
        for index, block in enumerate(blocks)
        if "article" in block.element.marks
        and (
            block.element.tag == "h1"
            or (_is_marked_content(block.element) and block.linked < 0.8)
        )
    ]


def _is_marked_content(element: Element) -> bool:
    return CONTENT in element.marks and FURNITURE not in element.marks


def _relative_position(block_index: int, element: Element | None) -> str:
    if element is None:
        return "none"
    return (
        "before"
        if block_index < element.first
        else "in" if block_index < element.end else "after"
    )


def _prose(block: Block) -> float:
    """Return the length of a block's non-link text, or 0 if the block is marked as boilerplate."""
    return (
        0 if FURNITURE in block.element.marks else len(block.text) * (1 - block.linked)
    )


def _find_prose_container(blocks: list[Block]) -> Element | None:
    """Return the element whose direct blocks contain the most prose. Blocks one level deeper get a lower weight."""
    weights: Counter = Counter()
    for block in blocks:
        element = block.element
        container = (
            element
            if element.end - element.first > 1 and element.tag != "p"
            else element.parent
        )
        weights[container] += _prose(block)
        weights[container.parent or container] += _prose(block) / 4
    return max(+weights, key=weights.get, default=None)


def _find_main_article(blocks: list[Block]) -> Element | None:
    """Return the ``<article>`` with the most prose. A headline outweighs any amount of prose."""
    weights: Counter = Counter()
    for block in blocks:
        if block.element.article:
            weights[block.element.article] += (
                _HEADLINE_WEIGHT if block.element.tag == "h1" else _prose(block)
            )
    return max(+weights, key=weights.get, default=None)


def _find_headline_container(blocks: list[Block]) -> Element | None:
    """Return the lowest common ancestor of the headline and the first prose block after it."""
    headline_indices = [
        index
        for index, block in enumerate(blocks)
        if block.element.tag == "h1" and block.linked < 1
    ]
    if not headline_indices:
        return None
    headline_index = max(
        headline_indices, key=lambda index: (_prose(blocks[index]) > 0, index)
    )
    element = blocks[headline_index].element
    if FURNITURE in element.marks and CONTENT not in element.marks:
        return None
    prose_indices = (
        index
        for index in range(headline_index + 1, len(blocks))
        if _prose(blocks[index]) > _MIN_PROSE_LENGTH
    )
    first_prose_index = next(prose_indices, headline_index)
    while element.end <= first_prose_index or element.tag == "h1":
        element = element.parent
    return element
