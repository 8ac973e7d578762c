"""Generate synthetic pages in common web layouts to train an extractor when no hand-labelled pages exist.

Words are random letters because the model uses only structural features. The article and the boilerplate each
use one of three markup styles: semantic elements, descriptive class names, or opaque class names.
"""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

_SEMANTIC, _NAMED, _UNNAMED = range(3)


class _PageBuilder:
    """Builds one page and records its article's text blocks in ``main_text``."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.style, self.article_style = self.random.choices(
            [_SEMANTIC, _NAMED, _UNNAMED], k=2
        )
        self.has_title = self.sometimes(0.7)
        # Without a title or descriptive markup, an article can be identified only as the page's longest text.
        self.is_announced = self.has_title or self.article_style != _UNNAMED
        self.main_text: list[str] = []

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(2, 9), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices(ascii_lowercase, k=length))
            for length in lengths
        )

    def box(
        self, tag: str, class_names: str, inner: str, of_article: bool = False
    ) -> str:
        """Wrap ``inner`` in ``tag`` or a ``div`` with a descriptive or opaque class, depending on the markup style."""
        style = self.article_style if of_article else self.style
        if style == _SEMANTIC and tag != "div":
            return f"<{tag}>{inner}</{tag}>"
        class_name = (
            f"x{self.random.randrange(99)}"
            if style == _UNNAMED
            else self.random.choice(class_names.split())
        )
        return f'<div class="{class_name}">{inner}</div>'

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self.sometimes(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def snippet(self, max_words: int = 25) -> str:
        template = self.random.choice(
            ["{}", "<p>{}</p>", '<p>{} <a href="/">more</a></p>']
        )
        return template.format(self.words(2, max_words))

    def menu(self) -> str:
        return self.box("nav", "nav menu main-menu breadcrumbs", self.links(2))

    def header(self) -> str:
        template = self.random.choice(
            [
                "{}",
                "<p>{}</p>",
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<h2>{}</h2>",
            ]
        )
        inner = template.format(self.words(1, 6)) + self.snippet(15) * self.sometimes(
            0.4
        )
        inner += self.menu() * self.sometimes(0.6)
        return self.box("header", "header site-header masthead", inner)

    def footer(self) -> str:
        return self.box(
            "footer",
            "footer site-footer",
            self.snippet() + self.links(2) * self.sometimes(0.5),
        )

    def sidebar(self) -> str:
        about = self.snippet(
            90 if self.is_announced or self.style != _UNNAMED else 25
        ) * self.sometimes(0.6)
        return self.box(
            "aside",
            "sidebar related widget",
            f"<h3>{self.words(1, 3)}</h3>{about}{self.links(8)}",
        )

    def notice(self) -> str:
        if self.sometimes(0.3):
            return self.random.choice(
                ["<div>{}</div>", "<section>{}</section>", "<hr>{}<hr>"]
            ).format(self.snippet())
        if self.is_announced and self.sometimes(0.2):
            return f"<div>{''.join(f'<p>{self.words(5, 70)}' for _ in range(self.random.randint(1, 4)))}</div>"
        return self.box(
            "div",
            "ad cookie-notice promo",
            self.snippet() + "<button>ok</button>" * self.sometimes(0.3),
        )

    def form(self) -> str:
        return f"<form>{self.snippet()}<label>{self.words(1, 3)}</label><input><button>go</button></form>"

    def comments(self) -> str:
        max_comments, max_words = (
            (8, 120) if self.is_announced or self.style != _UNNAMED else (6, 30)
        )
        entries = []
        for _ in range(self.random.randint(1, max_comments)):
            comment_html = f"<b>{self.words(1, 2)}</b><p>{self.words(3, max_words)}</p>"
            entries.append(
                self.box("article", "comment comment-body item", comment_html)
            )
        return self.box(
            "div",
            "comments discussion",
            f"<h3>{self.words(1, 2)}</h3>{''.join(entries)}",
        )

    def interruption(self) -> str:
        """Generate boilerplate to embed in the article."""
        choices = [
            self.form(),
            f"<div>{self.links(6)}</div>",
            f"<div hidden>{self.snippet()}</div>",
        ]
        if self.style != _UNNAMED:
            named = [
                self.box("div", "ad share post-meta", self.snippet()),
                f"<p class=byline>{self.words(2, 20)}</p>",
            ]
            choices += [*named, self.sidebar(), self.footer(), self.comments()]
        return self.random.choice(choices)

    def block(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_text.append(self.words(min_words, max_words))
        words = self.main_text[-1].split()
        n_linked = self.random.randint(0, len(words) // 2) * self.sometimes(0.25)
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def table_row(self) -> str:
        return "<tr>" + self.block("td", 1, 4) + self.block("td", 1, 9)

    def passage(self) -> str:
        repeats = range(self.random.randint(1, 4))
        builders = [
            lambda: self.block("p", 10, 90),
            lambda: self.block("p", 1, 4),
            lambda: self.block(
                self.random.choice(["div", "pre", "blockquote"]), 1, 300
            ),
            lambda: self.block("span", 1, 60) + "<br>",
            lambda: self.block("h2", 1, 8),
            lambda: f"<ul>{''.join(self.block('li', 1, 20) for _ in repeats)}</ul>",
            lambda: f"<table>{''.join(self.table_row() for _ in repeats)}</table>",
            lambda: f"<section>{''.join(self.block('p', 3, 80) for _ in repeats)}</section>",
            self.interruption,
        ]
        return self.random.choices(builders, weights=[8, 2, 2, 1, 1, 1, 1, 1, 3])[0]()

    def story(self) -> str:
        title = self.block("h1", 1, 12) if self.has_title else ""
        if title and self.sometimes(0.25):
            title = self.box("header", "entry-header headline", title, of_article=True)
        long_ranges = [(30, 90)] * self.random.randint(1, 4)
        length_ranges = (
            [(1, self.random.choice([1, 5, 80]))] if self.is_announced else long_ranges
        )
        body = "".join(self.block("p", *length_range) for length_range in length_ranges)
        body += "".join(
            self.passage() for _ in range(self.random.choice([0, 1, 3, 6, 12]))
        )
        if self.sometimes(0.3):
            body = self.box(
                "div", "entry-content article-body inner", body, of_article=True
            )
        return title + body

    def article(self) -> str:
        tag = "main" if self.sometimes(0.3) else "article"
        return self.box(tag, "post story content", self.story(), of_article=True)

    def page(self) -> str:
        def sample_sections(*builders) -> str:
            return "".join(build() for build in builders if self.sometimes(0.55))

        if self.sometimes(0.12):
            build_main = self.random.choice(
                [
                    self.article,
                    self.story,
                    self.story,
                    lambda: self.block("span", 1, 60),
                ]
            )
            return (
                sample_sections(self.menu)
                + build_main()
                + sample_sections(self.footer) * (self.style != _UNNAMED)
            )
        if self.article_style == _UNNAMED and self.sometimes(0.2):
            cells = f"<tr><td>{self.snippet(8)}<tr><td>{self.links(2)}<td>{self.story()}<tr><td>{self.snippet()}"
            return f"<table>{cells}</table>"
        content = (
            sample_sections(self.notice)
            + self.article()
            + sample_sections(self.notice, self.comments, self.form)
        )
        if self.sometimes(0.4):
            content = self.box("main", "main column", content, of_article=True)
        columns = self.random.sample([content, sample_sections(self.sidebar)], 2)
        layouts = [
            "{}{}",
            "{}{}",
            "<div>{}{}</div>",
            "<div>{}</div><div>{}</div>",
            "<table><tr><td>{}<td>{}</table>",
        ]
        body = sample_sections(
            self.notice, self.header, self.menu
        ) + self.random.choice(layouts).format(*columns)
        body += sample_sections(self.footer, self.notice)
        wrappers = ["{}", "{}", '<div id="page">{}</div>']
        if self.style != _UNNAMED and self.sometimes(0.2):
            wrappers = ["<form>{}</form>", '<div class="sidebar-layout">{}</div>']
        return f"<html><body>{self.random.choice(wrappers).format(body)}</body></html>"


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    builder = _PageBuilder(seed)
    return builder.page(), "\n".join(builder.main_text)


def generate_labelled_pages(spark: SparkSession, n_pages: int = 1_000) -> DataFrame:
    """Generate a deterministic DataFrame of page ``html`` and main ``text``."""
    return spark.createDataFrame(
        map(labelled_page, range(n_pages)), "html string, text string"
    )
