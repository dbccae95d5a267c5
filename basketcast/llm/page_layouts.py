"""Generate synthetic pages to train the block model when no hand-labelled data is available.

Each page is built from common site layouts: semantic tags, ``div`` elements with or without class
names, and tables. The words are random because the model only uses their surface features. Each
page is generated around its article, so the ground-truth main text is known exactly.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag (if any) and commonly used class names.
_PAGE_SECTIONS = {
    "article": ("article", "content post entry-content story main article-body"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related-posts share-bar"),
    "footer": ("footer", "footer site-footer copyright"),
    "form": ("form", "newsletter search-box signup"),
    "notice": ("", "cookie-notice consent alert"),
    "advert": ("", "ad ad-slot advert sponsored promo"),
    "comments": ("", "comments comment-list discussion"),
}
_ALT_PARAGRAPH_TEMPLATES = ("<div>{}</div>", "{}<br><br>")
_SYLLABLES = "ba de fi go ku la me ni po ra se ti vo".split()


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``html`` and ``main_text``, deterministic for each seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [generate_synthetic_page(seed) for seed in batch["id"].to_pylist()]
            yield pa.record_batch(
                list(map(list, zip(*pages))), names=["html", "main_text"]
            )

    seeds = spark.range(first_seed, first_seed + num_pages)
    return seeds.mapInArrow(generate_batches, "html string, main_text string")


def generate_synthetic_page(seed: int) -> tuple[str, str]:
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = self._random.choice(["semantic", "named", "nameless"])
        self._paragraph_markup = self._random.choice(
            [*["<p>{}</p>"] * 3, *_ALT_PARAGRAPH_TEMPLATES]
        )
        self._clutter = self._random.choice([0.1, 0.5, 0.7])
        self.main_text: list[str] = []

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._unnamed_box
        )
        article = (
            self._article() if self._style == "nameless" or self._chance(0.98) else ""
        )
        middle = article + self._some(
            self._advert, self._sidebar, self._comments, self._form
        )
        if self._style == "semantic" and self._chance(0.4):
            middle = f"<main>{middle}</main>"
        columns = self._random.sample(
            [middle, self._some(self._sidebar, self._menu)], 2
        )
        bottom = self._some(self._unnamed_box, self._menu, self._footer, self._notice)
        body = top + "".join(columns) + bottom
        if self._chance(0.2):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        wrapper = self._random.choice(
            ["{}", "{}", "<div>{}</div>", '<div id="page">{}</div>']
        )
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        title = self._kept("h1", self._words(2, 10)) if self._chance(0.7) else ""
        num_blocks = self._random.choice([0, 2, 4, 6, 12])
        body = self._paragraph() + "".join(
            self._article_block() for _ in range(num_blocks)
        )
        if self._chance(0.25):
            body = self._random.choice(
                ["<div>{}</div>", "<section>{}</section>"]
            ).format(body)
        if self._style != "nameless" and self._chance(0.4):
            body += self._some(self._sidebar, self._footer, self._comments)
        if self._chance(0.1):
            return title + self._part("article", body)
        if self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        return self._part("article", title + body)

    def _article_block(self) -> str:
        block_type = self._random.choice(
            "p p p p p p heading list quote table inset".split()
        )
        if block_type == "heading":
            return self._kept("h2", self._words(1, 6)) + self._paragraph()
        if block_type == "list":
            return f"<ul>{self._several(lambda: self._kept('li', self._words(1, 14)))}</ul>"
        if block_type == "quote":
            return self._kept(
                self._random.choice(["blockquote", "pre"]), self._sentence()
            )
        if block_type == "table":
            cells = self._several(lambda: self._kept("td", self._words(1, 3)))
            return f"<table><tr>{cells}</tr></table>"
        if block_type == "inset" and self._style != "nameless":
            return self._random.choice(
                [self._advert, self._form, self._sidebar, self._notice]
            )()
        return self._paragraph()

    def _paragraph(self) -> str:
        text = " ".join(
            self._sentence() for _ in range(self._random.choice([1, 1, 2, 4, 6]))
        )
        text = self._words(1, 4) if self._chance(0.1) else text
        self.main_text.append(text)
        words = text.split()
        if len(words) > 3 and self._chance(0.3):
            link_end = self._random.randint(1, min(len(words) // 2, 8))
            text = f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        return self._paragraph_markup.format(text)

    def _header(self) -> str:
        site_name = self._random.choice([self._link(), self._words(1, 3)])
        tag = self._random.choice(
            ["div", "div", "h1" if self._style != "nameless" else "b"]
        )
        extra_html = self._some(lambda: f"<p>{self._sentence()}</p>", self._menu)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extra_html}")

    def _menu(self) -> str:
        if self._chance(0.3):
            return self._part("menu", self._several(lambda: f"{self._link()} | "))
        return self._part("menu", self._link_list(2))

    def _sidebar(self) -> str:
        blurb = self._some(self._heading, self._prose)
        return self._part(
            "sidebar", blurb + (self._link_list(9) if self._chance(0.7) else "")
        )

    def _footer(self) -> str:
        legal_text = self._random.choice(["&copy; ", "&copy; ", ""]) + self._phrase()
        return self._part("footer", self._some(self._menu, self._prose) + legal_text)

    def _notice(self) -> str:
        message = self._random.choice(["We use cookies. ", ""]) + self._sentence()
        message = self._random.choice(["<p>{}</p>", "{}"]).format(message)
        return self._part("notice", message + self._some(lambda: "<button>OK</button>"))

    def _advert(self) -> str:
        ad_content = self._random.choice([self._phrase(), self._link(8), self._prose()])
        return self._part("advert", ad_content)

    def _unnamed_box(self) -> str:
        """Generate a notice or ad with an uninformative class name."""
        inner_html = self._random.choice(
            [self._phrase(), self._phrase(), self._prose()]
        )
        return f'<div class="c{self._random.randrange(99)}">{inner_html}</div>'

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part("form", self._some(self._prose) + fields)

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._some(lambda: f"<b>{self._words(1, 2)}</b>")
            return f"<div>{author}{self._prose()}</div>"

        return self._part(
            "comments", self._some(self._heading) + self._several(generate_comment)
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "nameless":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and tag and self._chance(0.85):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self._random.choice(class_names.split())}">{inner_html}</div>'

    def _kept(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _prose(self) -> str:
        return f"<p>{' '.join(self._sentence() for _ in range(self._random.randint(1, 3)))}</p>"

    def _link_list(self, max_words: int) -> str:
        items = self._several(lambda: f"<li>{self._link(max_words)}</li>")
        return f"<ul>{items}</ul>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _phrase(self) -> str:
        return self._random.choice(
            [self._sentence(), self._words(1, 3), self._words(3, 12)]
        )

    def _sentence(self) -> str:
        return f"{self._words(3, 18)}."

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = self._random.randint(min_words, max_words)
        words = (
            "".join(self._random.choices(_SYLLABLES, k=3)) for _ in range(num_words)
        )
        return " ".join(words).capitalize()

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(self._clutter))

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._random.randint(2, 6)))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
