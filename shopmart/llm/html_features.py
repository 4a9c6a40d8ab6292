"""Extract feature vectors for HTML text blocks and infer their labels from semantic markup."""

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shopmart.llm.arrays import parent_indices
from shopmart.llm.html_blocks import Element, Page
from shopmart.llm.words import Words

# Tags and class, id and role tokens that identify each page region. If an element matches several
# regions, the first one listed takes precedence.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus reply replies respond responses",
    "advert": "ad ads adv advert advertisement adsense adslot promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay paywall popup",
    "form": "form button fieldset label login newsletter search signup subscribe",
    "menu": "nav breadcrumb breadcrumbs menu navbar navigation pager pagination share social tags",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "footer": "footer bottom colophon contentinfo copyright foot legal",
    "header": "header banner brand byline logo masthead top topbar",
    "article": "article entry post story",
    "main": "main content",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
_CONTENT_REGIONS = ("article", "main")
# These tags and the regions have dedicated slots in a path vector; other names are feature-hashed.
_TAGS = """
    article aside blockquote body div figcaption footer form h1 h2 h3 header li main nav p pre
    section td"""
_FEATURE_SLOTS = {
    name: slot
    for slot, name in enumerate([*(f"<{t}>" for t in _TAGS.split()), *REGION_KEYWORDS])
}
_PATH_SLOTS, _WORD_SLOTS, _MEASURES = 40, 32, 9
NUM_FEATURES = 3 * _PATH_SLOTS + _WORD_SLOTS + _MEASURES


@lru_cache(maxsize=4096)
def _encode_element(tag: str, names: tuple[str, ...]) -> tuple[int, str | None]:
    """Return an element's feature bitmask and the page region its markup declares, if any."""
    # Page-level classes like "has-sidebar" describe the regions inside an element, not its own.
    names = (
        () if tag in ("html", "body") or {"has", "with", "no"} & set(names) else names
    )
    matches = {_REGION_BY_KEYWORD.get(word) for word in (tag, *names)}
    region = (
        "main"
        if tag == "main"
        else next((region for region in REGION_KEYWORDS if region in matches), None)
    )
    mask = 0
    for name in (f"<{tag}>", *([region] if region else (f".{name}" for name in names))):
        hashed_slot = len(_FEATURE_SLOTS) + zlib.crc32(name.encode()) % (
            _PATH_SLOTS - len(_FEATURE_SLOTS)
        )
        mask |= 1 << _FEATURE_SLOTS.get(name, hashed_slot)
    return mask, region


def _compute_path_features(
    page: Page,
) -> dict[Element | None, tuple[int, int, int, int]]:
    """Map each element to its (path bitmask, innermost region bitmask, own bitmask, depth)."""
    paths = {None: (0, 0, 0, 0)}
    for element in page.elements:
        (mask, region), (path_mask, region_mask, _, depth) = (
            _encode_element(element.tag, element.names),
            paths[element.parent],
        )
        paths[element] = (
            path_mask | mask,
            mask if region else region_mask,
            mask,
            depth + 1,
        )
    return paths


def _compute_structural_features(page: Page) -> tuple[list[bytes], list[tuple]]:
    """Return each block's packed path bitmasks and its length, link density and context metrics."""
    paths = _compute_path_features(page)
    subtree_chars = Counter()
    child_chars = Counter()
    for block in page.blocks:
        for counter, node in (
            (subtree_chars, block.element),
            (child_chars, block.element.parent),
        ):
            counter[node] += len(block.text) - block.link_chars
    for element in reversed(page.elements):
        subtree_chars[element.parent] += subtree_chars[element]
    masks = []
    metrics = []
    total_chars = subtree_chars[None] or 1
    previous = page.elements[0]
    for position, block in enumerate(page.blocks):
        element, text_length = block.element, len(block.text)
        path_mask, region_mask, element_mask, depth = paths[element]
        combined_mask = (
            path_mask << _PATH_SLOTS | region_mask
        ) << _PATH_SLOTS | element_mask
        masks.append(combined_mask.to_bytes(3 * _PATH_SLOTS // 8))
        ratios = (
            n / total_chars
            for n in (subtree_chars[element], subtree_chars[element.parent])
        )
        metrics.append(
            (
                min(math.log(text_length) / 6, 1.2),
                block.link_chars / text_length,
                *ratios,
                child_chars[element.parent] / total_chars,
                element is previous,
                element.parent is previous.parent,
                math.tanh((depth - paths[previous][3]) / 2),
                position / len(page.blocks),
            )
        )
        previous = element
    return masks, metrics


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return one feature row per block: tag path, hashed bag of words and structural metrics."""
    structures = [_compute_structural_features(page) for page in pages]
    packed = np.frombuffer(
        b"".join(mask for masks, _ in structures for mask in masks), np.uint8
    )
    metrics = np.array(
        [row for _, page_metrics in structures for row in page_metrics], np.float32
    )
    words = Words.of(
        pa.array([b.text for page in pages for b in page.blocks], pa.large_string())
    )
    slots = parent_indices(words.counts) * _WORD_SLOTS + (
        words.hashes(True) % _WORD_SLOTS
    ).astype(int)
    term_counts = np.bincount(slots, minlength=len(metrics) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    feature_groups = [
        np.unpackbits(packed).reshape(-1, 3 * _PATH_SLOTS),
        term_counts / words.counts.clip(1)[:, None],
        metrics.reshape(-1, _MEASURES),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _resolve_region(
    inherited: str | None, declared: str | None, tag: str
) -> str | None:
    """Resolve an element's region from its parent's region and the one its markup declares."""
    if inherited == "article" and declared == "header":
        return "heading"
    if inherited == "heading":
        return (
            "article"
            if tag == "h1"
            else inherited if declared in (None, *_CONTENT_REGIONS) else declared
        )
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    overrides_parent = tag == "main" or tag == "article" and inherited == "form"
    if (
        declared is None
        or inherited not in (None, *_CONTENT_REGIONS)
        and not overrides_parent
    ):
        return inherited
    return inherited if (inherited, declared) == ("article", "main") else declared


def infer_labels_from_markup(page: Page) -> np.ndarray:
    """Label each block from its markup: 1 for main content, 0 for boilerplate, NaN if ambiguous."""
    regions = {None: None}
    for element in page.elements:
        declared = _encode_element(element.tag, element.names)[1]
        regions[element] = _resolve_region(
            regions[element.parent], declared, element.tag
        )
    block_regions = [regions[block.element] for block in page.blocks]
    label_by_region = {"article": 1, "main": 1, "heading": np.nan, None: np.nan}
    if "article" in block_regions:
        label_by_region |= {"main": np.nan, None: 0}
    elif "main" not in block_regions:
        return np.full(len(block_regions), np.nan, np.float32)
    return np.array(
        [label_by_region.get(region, 0) for region in block_regions], np.float32
    )
