"""Synthetic labelled pages in common layouts, for training when no labelled data is available.

A third of the pages use semantic elements, a third use descriptive class names, and a third use
neither, so the model learns to classify blocks both with and without markup hints.
"""

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Page section -> (semantic tags, common class names).
_PAGE_SECTIONS = {
    "header": (["header"], ["header", "site-header", "masthead", "top"]),
    "menu": (["nav"], ["nav", "menu", "navbar", "breadcrumb"]),
    "story": (
        ["article", "article", "main"],
        ["content", "post", "entry-content", "story"],
    ),
    "sidebar": (["aside"], ["sidebar", "widget", "related"]),
    "advert": ([], ["ad", "advert", "sponsored", "promo"]),
    "notice": ([], ["cookie-notice", "consent", "alert", "newsletter"]),
    "comments": ([], ["comments", "comment-list", "discussion"]),
    "sharing": (["footer"], ["share", "social"]),
    "footer": (["footer"], ["footer", "site-footer", "legal"]),
}


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 1200) -> DataFrame:
    """Generate ``num_pages`` rows of labelled ``html``. The output is deterministic."""

    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [PageGenerator(seed).page() for seed in seeds.to_pylist()], pa.string()
        )

    return spark.range(num_pages).select(
        F.arrow_udf(generate_batch, "string")("id").alias("html")
    )


class PageGenerator:
    """Generates a random labelled page from a seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = ("semantic", "named", "bare")[seed % 3]
        self._paragraph = "div" if self._chance(0.15) else "p"
        self._in_table = self._style != "semantic" and self._chance(0.15)
        letters = (
            self._random.choices(ascii_lowercase, k=2 + n % 7) for n in range(40)
        )
        self._vocabulary = ["".join(word) for word in letters]

    def page(self) -> str:
        """Generate the page's HTML, with ``data-label`` attributes on its sections."""
        above = self._some(self._notice, 0.3) + self._some(self._header, 0.6)
        above += self._some(self._menu, 0.85) + self._some(self._advert, 0.4)
        sidebar = self._some(self._sidebar, 0.5)
        middle = (
            self._story()
            + self._some(self._comments, 0.4)
            + self._some(self._form, 0.2)
        )
        middle = sidebar + middle if self._chance(0.3) else middle + sidebar
        if self._chance(0.3):
            tag = "main" if self._style == "semantic" else "div"
            class_name = (
                "x"
                if self._style == "bare"
                else self._random.choice(["main", "wrap", "row"])
            )
            middle = f'<{tag} class="{class_name}">{middle}</{tag}>'
        below = self._some(self._advert, 0.2) + self._some(self._footer, 0.9)
        below += self._some(self._notice, 0.1)
        body = self._story() if self._chance(0.07) else above + middle + below
        return f'<html><body data-label="main">{body}</body></html>'

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, generate: Callable[[], str], probability: float) -> str:
        return generate() if self._chance(probability) else ""

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._vocabulary, k=self._random.randint(min_words, max_words)
            )
        )

    def _several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _paragraphs(
        self, min_count: int, max_count: int, min_words: int, max_words: int
    ) -> str:
        return self._several(
            min_count, max_count, lambda: f"<p>{self._words(min_words, max_words)}.</p>"
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(max_words))
        return f"<ul>{self._several(2, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _part(self, section: str, inner: str) -> str:
        tags, class_names = _PAGE_SECTIONS[section]
        label = "main" if section == "story" else "other"
        tag = self._random.choice(
            ["div", "div", "div", "section" if "<" in inner else "p"]
        )
        class_name = self._random.choice(class_names)
        if self._style == "semantic" and tags:
            tag = self._random.choice(tags)
            class_name = class_name if self._chance(0.2) else ""
        elif self._style == "bare":
            class_name = "x"
        if self._in_table and section in ("header", "menu", "story", "footer"):
            return f'<table><tr><td class="{class_name}" data-label="{label}">{inner}</td></tr></table>'
        return f'<{tag} class="{class_name}" data-label="{label}">{inner}</{tag}>'

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "p"])
        title = self._link() if self._chance(0.5) else self._words(1, 4)
        return self._part(
            "header", f"<{tag}>{title}</{tag}>{self._paragraphs(0, 1, 3, 12)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _advert(self) -> str:
        text = f"{self._words(2, 30)}. {self._some(self._link, 0.4)}"
        return self._part("advert", f"<p>{text}</p>" if self._chance(0.3) else text)

    def _notice(self) -> str:
        text = f"{self._words(5, 30)} {self._random.choice(['cookies', ''])} {self._words(1, 9)}."
        button = self._some(lambda: f"<button>{self._words(1, 2)}</button>", 0.5)
        return self._part(
            "notice", (f"<p>{text}</p>" if self._chance(0.5) else text) + button
        )

    def _sidebar(self) -> str:
        heading = self._some(lambda: f"<h3>{self._words(1, 3)}</h3>", 0.7)
        links = self._some(lambda: self._links(9), 0.8)
        return self._part(
            "sidebar", heading + self._paragraphs(not links, 2, 8, 50) + links
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "article" if self._style == "semantic" else "div"]
        )
        inline = self._chance(0.3)

        def generate_comment() -> str:
            author = self._link(2) if self._chance(0.5) else self._words(1, 4)
            if inline:
                return f"<{tag}><b>{author}</b> {self._words(3, 90)}.</{tag}>"
            return f"<{tag}><div>{author}</div>{self._paragraphs(1, 2, 3, 90)}</{tag}>"

        heading = self._some(lambda: f"<h3>{self._words(1, 2)}</h3>", 0.7)
        if self._style != "bare" and self._chance(0.3):
            return self._part("comments", heading + self._paragraphs(1, 6, 3, 120))
        thread = self._several(1, 5, generate_comment)
        return self._part(
            "comments", heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        )

    def _form(self) -> str:
        inner = (
            f"{self._paragraphs(0, 1, 4, 25)}<label>{self._words(1, 3)}</label><input>"
        )
        return f'<form data-label="other">{inner}<button>{self._words(1, 2)}</button></form>'

    def _footer(self) -> str:
        text = f"{self._random.choice(['&copy; ', '&copy; ', ''])}{self._words(3, 30)}."
        text = f"<p>{text}</p>" if self._chance(0.5) else text
        return self._part("footer", self._some(self._links, 0.4) + text)

    def _story(self) -> str:
        level, suffix = self._random.choice("1112"), "." * self._chance(0.2)
        headline = self._some(
            lambda: f"<h{level}>{self._words(1, 12)}{suffix}</h{level}>", 0.9
        )
        if self._style == "semantic" and self._chance(0.2):
            byline = f'<p data-label="other">{self._words(2, 6)}</p>'
            headline = f"<header>{headline}{byline}</header>"
        body = self._prose() + self._several(
            0, self._random.choice([1, 5, 14]), self._story_block
        )
        if self._chance(0.25):
            tag = self._random.choice(["div", "section"])
            body = f"<{tag}>{body}</{tag}>"
        suffix = self._some(lambda: self._part("sharing", self._links()), 0.2)
        if self._style != "bare":
            suffix += self._some(self._comments, 0.15)
        article = headline + body + suffix
        return article if self._chance(0.12) else self._part("story", article)

    def _prose(self) -> str:
        text = self._words(1, self._random.choice([4, 20, 60, 150]))
        text += " cookies" * self._chance(0.02)
        link_fragment = self._some(lambda: f" {self._link()}{self._words(2, 20)}", 0.15)
        return f"<{self._paragraph}>{text}{link_fragment}{'.' * self._chance(0.85)}</{self._paragraph}>"

    def _story_block(self) -> str:
        if self._chance(0.72):
            return self._prose()
        choices = [
            lambda: f"<h2>{self._words(1, 8)}</h2>{self._prose()}",
            lambda: f"<h3>{self._words(1, 8)}</h3>{self._prose()}",
            lambda: f"<ul>{self._several(2, 5, lambda: f'<li>{self._words(1, 20)}</li>')}</ul>",
            lambda: f"<ol>{self._several(2, 4, lambda: f'<li>{self._words(1, 20)}.</li>')}</ol>",
            lambda: f"<table><tr>{self._several(2, 6, lambda: f'<td>{self._words(1, 4)}')}</table>",
            lambda: f"<blockquote>{self._prose()}</blockquote>",
            lambda: f"<pre>{self._words(3, 40)}</pre>",
            lambda: f"<div>{self._words(20, 120)}.</div>",
            self._form,
        ]
        if self._style != "bare":
            choices += [self._advert, self._advert, self._sidebar, self._notice]
        return self._random.choice(choices)()
