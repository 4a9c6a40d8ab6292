"""Augment the labeller's training data by rendering page text in random synthetic layouts.

Labels can be inferred for pages with semantic markup, but those pages do not cover sites that name
their regions differently or not at all. Synthetic pages have known labels regardless of markup, so
the labeller also learns to recognise an article from its structure and context.
"""

import random
from collections.abc import Sequence
from html import escape

import numpy as np

from shopmart.llm.html_blocks import Page, split_page
from shopmart.llm.html_features import REGION_KEYWORDS

# Marks main content until the page is parsed. This Unicode noncharacter is not used in real text.
_MAIN_TEXT_MARKER = "\ufdd0"
_SEMANTIC_TAGS = {
    "comments": "section",
    "advert": "div",
    "notice": "div",
    "form": "form",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
    "article": "article",
    "main": "main",
}
# Typical phrases for each boilerplate region.
_BOILERPLATE_PHRASES = {
    "comments": ["Comments", "Leave a reply", "Reply", "wrote:", "says:", "2 days ago"],
    "advert": ["Advertisement", "Sponsored", "Buy now"],
    "notice": [
        "We use cookies.",
        "This site uses cookies. Accept",
        "By continuing you agree.",
    ],
    "form": ["Subscribe to our newsletter", "Email", "Search", "Sign in"],
    "sidebar": ["Related articles", "Most read", "Read more", "Archive"],
    "footer": ["© All rights reserved.", "©", "Privacy · Terms · Contact"],
}
_GENERIC_CLASS_NAMES = (
    "block box col container grid inner item page row section text wrap wrapper".split()
)


class _RandomLayout:
    """Generates a random page using semantic tags, descriptive class names or generic markup."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._style = self._random.choice(["tags", "tags", "names", "names", "vague"])

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(self, max_words: int, region: str = "") -> str:
        start = self._random.randrange(len(self._words))
        text = escape(
            " ".join(self._words[start : start + self._random.randint(1, max_words)])
        )
        if region in _BOILERPLATE_PHRASES and self._maybe(0.5):
            return f"{self._random.choice(_BOILERPLATE_PHRASES[region])} {text * self._maybe(0.5)}"
        return text

    def _plain(self, content: str, tag: str = "div") -> str:
        class_attr = (
            f' class="{self._random.choice(_GENERIC_CLASS_NAMES)}"' * self._maybe(0.6)
        )
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _part(self, region: str, content: str) -> str:
        if (
            self._style == "vague"
            and region != "form"
            or region != "advert"
            and self._maybe(0.04)
        ):
            return self._plain(content)
        tag = (
            _SEMANTIC_TAGS[region]
            if self._style != "names" or self._maybe(0.15)
            else "div"
        )
        if tag in ("div", "section") or self._maybe(0.3):
            return f'<{tag} class="{self._random.choice(REGION_KEYWORDS[region].split())}">{content}</{tag}>'
        return self._plain(content, tag)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._maybe(0.3):
            return self._several(
                lambda: self._link(max_words) + "| " * self._maybe(0.5), 2, 7
            )
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 2, 7)}</ul>"

    def _remark(self, max_words: int, region: str) -> str:
        tag = self._random.choice(["p", "p", "div", "span", "span"])
        return f"<{tag}>{self._text(max_words, region)} {self._link() * self._maybe(0.3)}</{tag}>"

    def _title(self, region: str) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._text(3, region)}</{tag}>" * self._maybe(0.7)

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_byline = self._maybe(0.7)

        def build_comment() -> str:
            byline = self._remark(3, "comments") * has_byline
            return self._plain(
                byline + self._several(lambda: self._remark(60, ""), 1, 2), tag
            )

        return self._title("comments") + self._several(build_comment, 1, 6)

    def _furniture(self, region: str) -> str:
        builders = {
            "comments": self._comments,
            "advert": lambda: self._remark(40, region),
            "notice": lambda: self._remark(40, region)
            + "<button>OK</button>" * self._maybe(0.5),
            "form": lambda: f"{self._remark(20, region)}<label>{self._text(3, region)}</label>",
            "menu": self._links,
            "sidebar": lambda: (
                self._title(region)
                + self._several(lambda: self._remark(50, region), 0, 2)
                + self._links(10) * self._maybe(0.8)
            ),
            "footer": lambda: self._links() * self._maybe(0.4)
            + self._remark(30, region),
            "header": lambda: (
                self._plain(
                    self._link() if self._maybe(0.5) else self._text(4),
                    self._any_title(),
                )
                + self._remark(10, region) * self._maybe(0.5)
                + self._furniture("menu") * self._maybe(0.4)
            ),
        }
        return self._part(region, builders[region]())

    def _any_title(self) -> str:
        return self._random.choice(["h1", "h1", "h2", "div"])

    def _some(self, probability: float, *regions: str) -> str:
        return "".join(
            self._furniture(region) for region in regions if self._maybe(probability)
        )

    def _prose(self, max_words: int) -> str:
        return f"{_MAIN_TEXT_MARKER}{self._text(max_words)} {self._link(5) * self._maybe(0.15)}"

    def _passage(self) -> str:
        def render(tag: str, max_words: int, max_count: int = 1) -> str:
            return self._several(
                lambda: f"<{tag}>{self._prose(max_words)}</{tag}>", 1, max_count
            )

        weighted_builders = [
            (12, lambda: render("p", self._random.choice([5, 30, 90, 200]))),
            (2, lambda: render(self._random.choice(["h2", "h3", "h4"]), 8)),
            (
                1,
                lambda: render(
                    self._random.choice(["blockquote", "pre", "div", "dd"]), 50
                ),
            ),
            (1, lambda: f"<ul>{render('li', 20, 5)}</ul>"),
            (
                1,
                lambda: f"<p>{self._several(lambda: self._prose(40) + '<br>', 1, 4)}</p>",
            ),
            (
                1,
                lambda: self._plain(
                    render("p", 60, 3), self._random.choice(["section", "div"])
                ),
            ),
            (0.5, lambda: f"<blockquote>{render('p', 40, 2)}</blockquote>"),
            (
                0.5,
                lambda: f"<table><tr>{render('th', 2, 3)}<tr>{render('td', 9, 4)}</table>",
            ),
            (0.5, lambda: f"<figure>{render('figcaption', 15)}</figure>"),
        ]
        weights, builders = zip(*weighted_builders)
        aside_regions = ("advert", "advert", "sidebar", "form", "notice", "menu")
        aside = self._some(0.02, *aside_regions) if self._style != "vague" else ""
        return self._random.choices(builders, weights)[0]() + aside

    def _article(self) -> str:
        title = self._plain(self._prose(12), self._any_title()) * self._maybe(0.9)
        body = self._several(self._passage, 1, self._random.choice([2, 8, 16]))
        if self._maybe(0.08):
            body = self._several(lambda: self._prose(90) + "<br><br>", 1, 10)
        if self._maybe(0.3):
            body = (
                self._plain(body) if self._maybe(0.5) else self._part("article", body)
            )
        if self._style == "vague":
            return self._plain(title + body, "td" if self._maybe(0.2) else "div")
        title = self._part("header", title) if self._maybe(0.15) else title
        footer = self._some(0.12, "menu", "footer", "comments")
        return self._part(
            "article" if self._maybe(0.8) else "main", title + body + footer
        )

    def html(self) -> str:
        column = self._some(0.2, "menu", "advert") + self._article()
        column += self._some(0.2, "advert", "sidebar") + self._some(0.5, "comments")
        column += self._some(0.15, "form")
        if self._maybe(0.5):
            column = (
                self._part("main", column) if self._maybe(0.7) else self._plain(column)
            )
        page = self._some(0.25, "notice") + self._some(0.7, "header", "menu")
        page += (
            self._some(0.25, "advert", "sidebar") + column + self._some(0.4, "sidebar")
        )
        page += self._some(0.9, "footer") + self._some(0.15, "notice")
        if self._maybe(0.04):
            page = (
                self._several(self._passage, 1, 6)
                if self._maybe(0.8)
                else self._prose(90)
            )
        page = self._plain(page) if self._maybe(0.3) else page
        return f"<html><body>{page}</body></html>" if self._maybe(0.9) else page


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[Page, np.ndarray]:
    """Generate a random page from spans of ``words``, labelling article blocks 1 and others 0."""
    page = split_page(_RandomLayout(words, seed).html())
    labels = np.array(
        [block.text.startswith(_MAIN_TEXT_MARKER) for block in page.blocks], np.float32
    )
    for block in page.blocks:
        block.text = block.text.removeprefix(_MAIN_TEXT_MARKER) or _MAIN_TEXT_MARKER
    return page, labels
