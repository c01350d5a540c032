"""Synthetic labelled pages for training the default content model.

Like real pages, they vary in markup (semantic tags, descriptive class names, plain `div`s or a table), in
article length (one line to many sections), and in the boilerplate around and inside the article, which may
be longer than the article. If you have your own annotated pages, pass them to `fit_content_model` instead
of, or together with, these.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an be co di el fa go hi in jo ka lu me no or pa ri su ta ve".split()
_NEUTRAL_NAMES = (
    "",
    "",
    "row",
    "col",
    "box",
    "wrap",
    "c1",
    "x7f",
    "container",
    "inner",
)

# Semantic tags and typical class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "form": ("form", ("newsletter", "search", "login")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo", "ad-content")),
    "notice": ("div", ("cookie-notice", "consent", "alert")),
    "share": ("div", ("share", "social", "tags")),
    "byline": ("div", ("byline", "post-meta")),
    "comments": ("section div", ("comments", "discussion", "replies")),
    "comment": ("article div div", ("comment", "comment-body", "reply")),
    "main": ("main", ("main", "content", "page-content")),
    "article": ("article", ("post", "article", "story", "entry")),
    "title": ("header", ("entry-header", "post-title")),
    "body": ("div", ("entry-content", "article-body", "text")),
}
# Relative frequency of each passage type in an article.
_PASSAGE_WEIGHTS = {
    "long": 9,
    "short": 3,
    "section": 2,
    "list": 1,
    "table": 1,
    "quote": 1,
    "intruder": 4,
}
_NAME_DEPENDENT_SECTIONS = ("advert", "notice", "share", "byline", "comments")


def generate_example_pages(
    spark: SparkSession, num_pages: int = 500, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with their `html` and expected main `text`."""
    pages = [
        _PageGenerator(random.Random(f"{seed}:{index}")) for index in range(num_pages)
    ]
    columns = {
        "html": [page.html for page in pages],
        "text": ["\n".join(page.main_blocks) for page in pages],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._draw = rng
        self._style = rng.choice(["semantic", "named", "bare"])
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        middle = self._some(0.2, self._menu, self._advert) + self._article()
        middle += self._some(
            0.35, self._share, self._advert, self._sidebar, self._comments, self._form
        )
        middle = self._part("main", middle) if self._chance(0.5) else self._nest(middle)
        left, right = self._some(0.2, self._sidebar), self._some(0.4, self._sidebar)
        bottom = self._some(0.8, self._footer) + self._some(0.2, self._notice)
        if self._style == "bare" and self._chance(0.25):
            top, right, bottom = (
                self._draw.choice([cell, self._filler(40)])
                for cell in (top, right, bottom)
            )
            body = f"<table><tr><td>{top}<tr><td>{left}<td>{middle}<td>{right}<tr><td>{bottom}</table>"
        else:
            body = self._nest(top + self._nest(left + middle + right) + bottom)
        if self._chance(0.03):
            body = f"<form>{body}</form>"
        if self._chance(0.04):
            self.main_blocks = []
            body = self._draw.choice(
                [
                    self._article,
                    self._menu,
                    self._footer,
                    self._plain_text,
                    self._plain_text,
                ]
            )()
        self.html = f"<html><head><title>{self._words(2, 6)}</title></head><body>{body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _words(self, min_words: int, max_words: int) -> str:
        words = (
            "".join(self._draw.choices(_SYLLABLES, k=3))
            for _ in range(self._draw.randint(min_words, max_words))
        )
        return " ".join(words).capitalize()

    def _nest(self, html: str) -> str:
        while self._chance(0.3):
            html = f'<div class="{self._draw.choice(_NEUTRAL_NAMES)}">{html}</div>'
        return html

    def _part(self, section: str, html: str, unnamed: bool = False) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        needs_name = section in _NAME_DEPENDENT_SECTIONS or (
            self._style == "named" and section != "comment"
        )
        is_named = (
            self._style != "bare" and not unnamed and (needs_name or self._chance(0.3))
        )
        tag = (
            self._draw.choice(tag.split())
            if self._style == "semantic" or section == "form"
            else "div"
        )
        return f'<{tag} class="{self._draw.choice(class_names if is_named else _NEUTRAL_NAMES)}">{html}</{tag}>'

    def _filler(self, max_words: int, prefix: str = "") -> str:
        text = f"{prefix if self._chance(0.5) else ''} {self._words(2, max_words)}."
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._draw.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _header(self) -> str:
        template = self._draw.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<div>{}</div>",
                '<a href="/">{}</a>',
            ]
        )
        banner = template.format(self._words(1, 3))
        return self._part(
            "header", banner + self._some(0.4, lambda: self._filler(9), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        widgets = self._some(
            0.6, lambda: f"<h3>{self._words(1, 3)}</h3>", lambda: self._filler(50)
        )
        return self._part(
            "sidebar", self._nest(widgets + self._some(0.8, lambda: self._links(8)))
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._filler(40, "&copy;") + self._some(0.5, lambda: self._links(2)),
        )

    def _form(self) -> str:
        return self._part(
            "form", self._filler(20, "Subscribe") + "<input><button>Send</button>"
        )

    def _advert(self) -> str:
        text = self._filler(30, "Sponsored")
        return self._part(
            "advert",
            (
                f'<a href="/">{text}</a>'
                if self._style == "bare" or self._chance(0.2)
                else text
            ),
        )

    def _notice(self) -> str:
        return self._part("notice", self._filler(30, "We use cookies"))

    def _share(self) -> str:
        return self._part("share", self._links(1))

    def _comments(self, allow_unnamed: bool = True) -> str:
        def build_comment() -> str:
            author = f'<div><a href="/">{self._words(1, 2)}</a> {self._draw.choice(["wrote:", "2 days ago", ""])}</div>'
            return self._part(
                "comment", self._some(0.7, lambda: author) + self._filler(70)
            )

        def build_paragraph_comment() -> str:
            return f"<p><b>{self._words(1, 2)}</b> {self._words(2, 70)}.</p>"

        build = build_paragraph_comment if self._chance(0.25) else build_comment
        thread = "".join(build() for _ in range(self._draw.randint(1, 6)))
        heading = self._some(
            0.6,
            lambda: f"<h3>{self._draw.choice(['Comments', self._words(1, 2)])}</h3>",
        )
        return self._part(
            "comments", heading + thread, allow_unnamed and self._chance(0.3)
        )

    def _main_block(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + self._draw.choice(
            [".", ".", ".", ""]
        )
        text += (
            self._draw.choice([" related", " © 2020", " long ago"])
            if self._chance(0.02)
            else ""
        )
        link = self._words(1, 3) if tag == "p" and self._chance(0.15) else ""
        self.main_blocks.append(f"{text} {link}".strip())
        return f'<{tag}>{text} <a href="/">{link}</a></{tag}>'

    def _plain_text(self) -> str:
        return self._main_block(self._draw.choice(["p", "span"]), 1, 60)

    def _passage(self, paragraph_tag: str) -> str:
        match self._draw.choices(list(_PASSAGE_WEIGHTS), _PASSAGE_WEIGHTS.values())[0]:
            case "long":
                return self._main_block(paragraph_tag, 15, 120)
            case "short":
                return self._main_block(paragraph_tag, 1, 12)
            case "section":
                section = self._main_block("h2", 1, 7) + self._main_block(
                    paragraph_tag, 10, 90
                )
                return self._draw.choice(
                    ["{}", "{}", "<section>{}</section>", "<div>{}</div>"]
                ).format(section)
            case "list":
                return f"<ul>{''.join(self._main_block('li', 1, 15) for _ in range(3))}</ul>"
            case "table":
                rows = (
                    f"<tr>{self._main_block('td', 1, 4)}{self._main_block('td', 1, 9)}</tr>"
                    for _ in range(2)
                )
                return f"<table>{''.join(rows)}</table>"
            case "quote":
                return f"<blockquote>{self._main_block('p', 4, 40)}</blockquote>"
        markup_dependent_builders = (
            [] if self._style == "bare" else [self._sidebar, self._notice, self._menu]
        )
        return self._draw.choice(
            [self._advert, self._share, self._form, *markup_dependent_builders]
        )()

    def _article(self) -> str:
        is_bare = self._style == "bare"
        paragraph_tag = "div" if self._chance(0.1) else "p"
        title = self._some(
            0.9,
            lambda: self._main_block(
                self._draw.choice(["h1", "h1", "h1", "h2"]), 1, 12
            ),
        )
        title += self._some(
            0 if is_bare else 0.3, lambda: self._part("byline", self._words(2, 6))
        )
        if title and self._chance(0.25):
            title = self._part(
                "title", title + self._some(0.3, lambda: self._main_block("p", 5, 25))
            )
        num_passages = (
            self._draw.randint(2, 9)
            if is_bare
            else self._draw.choice([0, 0, 1, 2, 4, 6, 9])
        )
        body = self._main_block(
            paragraph_tag, *((20, 120) if is_bare or self._chance(0.7) else (1, 6))
        )
        passages = [self._passage(paragraph_tag) for _ in range(num_passages)]
        if self._chance(0.15):
            # Page builders wrap each passage in its own container and put the title in the first one.
            wrapper_tag = self._draw.choice(["div", "section"])
            title, body = "", "".join(
                f"<{wrapper_tag}>{passage}</{wrapper_tag}>"
                for passage in [title + body, *passages]
            )
        else:
            body += "".join(passages)
        body = self._part("body", body) if self._chance(0.35) else body
        trailing_boilerplate = self._some(
            0 if is_bare else 0.15,
            self._share,
            self._footer,
            lambda: self._comments(False),
        )
        article = self._nest(title + body) + trailing_boilerplate
        return article if self._chance(0.12) else self._part("article", article)
