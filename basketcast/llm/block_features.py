"""Features for the block classifier, based on a leaf block's ancestors, text and page position."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import numpy as np

from basketcast.llm.html_blocks import Element, Page

# HTML tags that indicate each page region.
_TAG_REGIONS = {
    "article": "article main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset button label",
    "list": "ul ol dl",
    "table": "table",
    "quote": "blockquote pre figure",
}
# Keywords in a class, id or role attribute that indicate each page region.
_NAME_REGIONS = {
    "article": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination "
    "skip toolbar topnav",
    "header": "head header hdr logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad adbox ads adsbygoogle adsense adslot adv advert advertisement advertising "
    "adverts banner promo promoted promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
}
_REGION_BY_TAG = {
    tag: region for region, tags in _TAG_REGIONS.items() for tag in tags.split()
}
_REGION_BY_NAME = {
    name: region for region, names in _NAME_REGIONS.items() for name in names.split()
}
_BOILERPLATE_REGIONS = frozenset(_NAME_REGIONS) - {"article"}
_REGIONS = list(dict.fromkeys([*_NAME_REGIONS, *_TAG_REGIONS]))

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-social" describe a layout or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|(?i:all rights reserved|uses? cookies|privacy policy|terms of use)"
)
_SENTENCE_ENDS = tuple('.?!:"”。')
_HEADINGS = ("h2", "h3", "h4", "h5", "h6")

FEATURES = (
    *(f"in_{region}" for region in _REGIONS),
    "in_any_aside",
    "constant",
    "in_core",
    "outside_marked_article",
    "is_title",
    "is_heading",
    "is_paragraph",
    "link_share",
    "link_share_outside_article",
    "all_linked",
    "very_short",
    "length",
    "ends_sentence",
    "legal_wording_outside_core",
)


def extract_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``FEATURES`` order."""
    regions = _assign_regions(page)
    main_content = _find_main_content_elements(page, regions)
    region_sets = {regions[block.element] for block in page.blocks}
    region_flags = {
        region_set: [
            *(region in region_set for region in _REGIONS),
            bool(region_set & _BOILERPLATE_REGIONS),
            True,
        ]
        for region_set in region_sets
    }
    has_article = any(
        "article" in region_set and not region_set & _BOILERPLATE_REGIONS
        for region_set in region_sets
    )
    rows = []
    for block in page.blocks:
        region_set, tag, text = (
            regions[block.element],
            block.element.holder.tag,
            block.text,
        )
        in_main_content = (
            block.element in main_content and not region_set & _BOILERPLATE_REGIONS
        )
        rows.append(
            [
                *region_flags[region_set],
                in_main_content,
                has_article and "article" not in region_set,
                tag == "h1" and not region_set & _BOILERPLATE_REGIONS,
                tag in _HEADINGS,
                tag == "p",
                block.link_share,
                block.link_share * ("article" not in region_set),
                block.link_share > 0.9,
                len(text) < 25,
                min(len(text) / 200, 1.0),
                text.endswith(_SENTENCE_ENDS),
                not in_main_content and bool(_LEGAL_NOTICE_PATTERN.search(text)),
            ]
        )
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _assign_regions(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to its page regions, using its own and its ancestors' tags and names."""
    wrappers = _find_page_wrappers(page)
    root, *elements = page.elements
    regions = {root: frozenset()}
    for element in elements:
        region_set = regions[element.parent]
        if (element.names or element.tag in _REGION_BY_TAG) and element.tag not in (
            "html",
            "body",
        ):
            words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", element.names))
            own_regions = {
                _REGION_BY_TAG.get(element.tag),
                *(_REGION_BY_NAME.get(word.lower()) for word in words),
            }
            if element in wrappers:
                own_regions -= _BOILERPLATE_REGIONS
            # An article's own header contains its title, so it is not boilerplate.
            if "article" in region_set or (
                "article" in own_regions and "main" not in words
            ):
                own_regions.discard("header")
            if own_regions & _BOILERPLATE_REGIONS:
                own_regions.discard("article")
            region_set = region_set | (own_regions - {None})
        regions[element] = region_set
    return regions


def _find_page_wrappers(page: Page) -> set[Element]:
    """Find elements that wrap every ``h1`` and ``main`` and most of the text, regardless of name."""
    text_lengths: dict[Element | None, float] = defaultdict(float)
    landmark_counts: dict[Element | None, int] = defaultdict(int)
    for block in page.blocks:
        if block.element.holder.tag != "h1":
            text_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        landmark_counts[element.parent] += landmark_counts[element] + (
            element.tag in ("h1", "main")
        )
    return {
        element
        for element in page.elements
        if 0 < landmark_counts[element] == landmark_counts[None]
        and text_lengths[element] > 0.6 * text_lengths[None]
        and element.tag != "header"
    }


def _find_main_content_elements(
    page: Page, regions: dict[Element, frozenset[str]]
) -> set[Element]:
    """Return the subtree of the article, or fallback container, with the most body text."""
    scores: dict[Element, float] = defaultdict(float)
    title_containers = set()
    paragraph_divs = _find_paragraph_divs(page)
    for block in page.blocks:
        region_set = regions[block.element]
        holder = block.element.holder
        if region_set & _BOILERPLATE_REGIONS:
            continue
        container = _find_container(
            holder.parent.holder if holder in paragraph_divs else holder
        )
        weight = 4 if "article" in region_set else 1
        scores[container] += weight * len(block.text) * (1 - block.link_share) ** 2
        if holder.tag == "h1" and container.tag not in ("", "body"):
            title_containers.add(container)

    # Map each element to its nearest ancestor (or itself) that is an article or title container.
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        is_article_root = element.tag == "article" or element in title_containers
        nearest_article[element] = (
            element if is_article_root else nearest_article[element.parent]
        )
    totals: dict[Element, float] = defaultdict(float)
    for container, score in scores.items():
        totals[nearest_article[container] or container] += score * (
            4 if nearest_article[container] else 1
        )
    main_content = {max(totals, key=totals.get)} if any(totals.values()) else set()
    for element in page.elements:
        if element.parent in main_content:
            main_content.add(element)
    return main_content


def _find_paragraph_divs(page: Page) -> set[Element]:
    """Find divs used as paragraphs: consecutive single-block siblings with the same names."""
    holders = [block.element.holder for block in page.blocks]
    block_counts = Counter(holders)
    return {
        holder
        for previous, current in itertools.pairwise(holders)
        if previous.tag == current.tag == "div"
        and (previous.parent, previous.names) == (current.parent, current.names)
        and block_counts[previous] == block_counts[current] == 1
        and previous.parent.tag != "body"
        for holder in (previous, current)
    }


def _find_container(element: Element) -> Element:
    """Find the container of a block and its siblings, skipping a few levels of list nesting."""
    for _ in range(4):
        if element.tag in ("", "article", "body", "div", "main", "td"):
            break
        element = element.parent.holder
    return element
