"""Synthetic labelled training pages, built from common page components and random words.

The model does not use word content, so these pages cover layouts that a corpus's own labelled data
may lack: components marked by semantic tags, by CSS classes or not at all, and boilerplate inside
the article.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywatch.llm.extraction.dom import CONTENT_CUES, CUES

# Semantic HTML tag for each page component that has one.
TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def starter_pages(spark: SparkSession, n_pages: int = 600, seed: int = 0) -> DataFrame:
    """Generate ``n_pages`` synthetic pages with ``html`` and ``main_text`` columns."""
    rng = random.Random(seed)
    pages = [_SyntheticPage(rng).compose() for _ in range(n_pages)]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


class _SyntheticPage:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.naming = rng.choices(["tags", "classes", "none"], [4, 4, 2])[0]
        self.lines = []

    def compose(self) -> dict[str, str]:
        if self.chance.random() < 0.06:
            html = self.chance.choice([self.body, lambda: self.line(1, 80)])()
        else:
            content = self.maybe(0.2, self.menu) + self.maybe(0.93, self.article)
            content += self.maybe(0.3, self.extras) + self.maybe(0.4, self.comments)
            if self.chance.random() < 0.5:
                content = self.part("main", content)
            columns = [
                content,
                self.maybe(0.5, self.sidebar),
                self.maybe(0.4, self.advert),
            ]
            self.chance.shuffle(columns)
            if self.chance.random() < 0.1:
                columns = [
                    "<table><tr>",
                    *(f"<td>{col}</td>" for col in columns),
                    "</tr></table>",
                ]
            top = [self.maybe(0.3, self.notice), self.maybe(0.6, self.header)]
            bottom = [self.maybe(0.2, self.form), self.maybe(0.85, self.footer)]
            body = [
                *top,
                self.maybe(0.8, self.menu),
                self.wrapped("".join(columns)),
                *bottom,
            ]
            html = self.wrapped("".join(body) + self.maybe(0.2, self.notice))
            if self.chance.random() < 0.04:
                html = self.chance.choice(
                    [f"<form>{html}</form>", f'<div id="side">{html}</div>']
                )
        return {"html": html, "main_text": "\n".join(self.lines)}

    def maybe(self, probability: float, builder) -> str:
        return builder() if self.chance.random() < probability else ""

    def several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )

    def wrapped(self, inner: str) -> str:
        return f"<div>{inner}</div>" if self.chance.random() < 0.4 else inner

    def part(self, cue: str, inner: str) -> str:
        if self.naming == "none":
            return f"<div>{inner}</div>"
        if cue not in CONTENT_CUES and self.chance.random() < 0.15:
            inner = self.part(self.chance.choice(["article", "main"]), inner)
        if self.naming == "tags" and cue in TAGS and self.chance.random() < 0.85:
            return f"<{TAGS[cue]}>{inner}</{TAGS[cue]}>"
        class_name = self.chance.choice(CUES[cue].split())
        if "<" not in inner and self.chance.random() < 0.5:
            return f'<br><span class="{class_name}">{inner}</span><br>'
        return f'<div class="{class_name}">{inner}</div>'

    def words(self, min_words: int, max_words: int) -> str:
        n_words = self.chance.randint(min_words, max_words)
        return " ".join(self.chance.randbytes(3).hex() for _ in range(n_words))

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 3) -> str:
        if self.chance.random() < 0.3:
            return self.several(2, 8, lambda: f"{self.link(max_words)} | ")
        return (
            f"<ul>{self.several(2, 8, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def blurb(self, max_words: int = 40) -> str:
        text = f"{self.words(2, max_words)} {self.maybe(0.4, self.link)}"
        return self.chance.choice([text, f"<p>{text}</p>"])

    def caption(self) -> str:
        return self.maybe(0.6, lambda: f"<h3>{self.words(1, 3)}</h3>")

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        tag = self.chance.choice(
            ["div", "p"] if self.naming == "none" else ["div", "p", "h1"]
        )
        site_name = (
            f"<{tag}>{self.chance.choice([self.link(), self.words(1, 8)])}</{tag}>"
        )
        return self.part("header", site_name + self.maybe(0.5, self.menu))

    def footer(self) -> str:
        return self.part(
            "footer", self.several(1, 3, self.blurb) + self.maybe(0.5, self.links)
        )

    def notice(self) -> str:
        return self.part("notice", self.blurb(60))

    def advert(self) -> str:
        return self.part(
            "advert", self.link(12) if self.naming == "none" else self.blurb()
        )

    def form(self) -> str:
        return f"<form>{self.caption()}{self.blurb(25)}<input></form>"

    def extras(self) -> str:
        inner = (
            self.blurb(12)
            if self.naming != "none" and self.chance.random() < 0.3
            else ""
        )
        return self.part("extras", inner or self.caption() + self.links(10))

    def sidebar(self) -> str:
        def build_widget() -> str:
            inner = self.caption() + self.chance.choice([self.links(8), self.blurb(70)])
            return self.wrapped(inner)

        return self.part("sidebar", self.several(1, 3, build_widget))

    def comments(self) -> str:
        tag = self.chance.choice(
            ["div", "li", "article"] if self.naming == "tags" else ["div"]
        )

        def build_comment() -> str:
            body = self.several(1, 2, lambda: f"<p>{self.words(3, 70)}</p>")
            body = self.part("main", body) if self.chance.random() < 0.3 else body
            return f"<{tag}><div>{self.link()} {self.words(0, 3)}</div>{body}</{tag}>"

        thread = self.several(1, self.chance.choice([3, 3, 20]), build_comment)
        return self.part(
            "comments", self.caption() + thread + self.maybe(0.4, self.form)
        )

    def line(self, min_words: int, max_words: int) -> str:
        """Generate and record a line of article text. Its first words may be rendered as a link."""
        start = self.words(1, 3)
        rest = self.words(min_words - 1, max_words)
        self.lines.append(f"{start} {rest}".strip())
        return (
            f'<a href="/">{start}</a> {rest}'
            if self.chance.random() < 0.2
            else self.lines[-1]
        )

    def block(self, template: str, max_words: int) -> str:
        def build_row() -> str:
            return (
                f"<tr>{self.several(2, 3, lambda: f'<td>{self.line(1, 3)}</td>')}</tr>"
            )

        boilerplate_builders = [self.advert, self.extras, self.form]
        if self.naming != "none":
            boilerplate_builders += [self.notice, self.sidebar, self.menu]
        weighted_builders = [
            (24, lambda: template.format(self.line(1, max_words))),
            (2, lambda: f"<p>{self.line(1, 2)}</p>"),
            (3, lambda: f"<h2>{self.line(1, 6)}</h2>"),
            (
                2,
                lambda: f"<ul>{self.several(2, 6, lambda: f'<li>{self.line(1, 14)}</li>')}</ul>",
            ),
            (1, lambda: f"<blockquote><p>{self.line(4, 40)}</p></blockquote>"),
            (
                1,
                lambda: f"<figure><img><figcaption>{self.line(2, 14)}</figcaption></figure>",
            ),
            (1, lambda: f"<table>{self.several(1, 4, build_row)}</table>"),
            (3, self.chance.choice(boilerplate_builders)),
        ]
        weights, builders = zip(*weighted_builders)
        return self.chance.choices(builders, weights)[0]()

    def body(self) -> str:
        template = self.chance.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"], [8, 1, 1]
        )[0]
        max_words = self.chance.choice([10, 40, 90])

        def build_blocks() -> str:
            first = template.format(self.line(4, 90))
            max_extra = self.chance.choice([0, 3, 6, 14])
            return first + self.several(
                0, max_extra, lambda: self.block(template, max_words)
            )

        if self.chance.random() < 0.2:
            return self.several(2, 4, lambda: f"<section>{build_blocks()}</section>")
        return build_blocks()

    def article(self) -> str:
        title = self.maybe(0.85, lambda: f"<h1>{self.line(1, 10)}</h1>")
        has_cue = self.naming != "none" and self.chance.random() < 0.85
        if title and has_cue and self.chance.random() < 0.3:
            title = self.part("header", title + self.maybe(0.6, lambda: self.blurb(8)))
        body = (
            self.part("main", self.body())
            if self.chance.random() < 0.3
            else self.body()
        )
        if not has_cue:
            return self.chance.choice(
                [title + body, *[f"<div>{title}{body}</div>"] * 3]
            )
        ending = self.maybe(0.15, self.footer) + self.maybe(0.15, self.comments)
        return self.part(
            self.chance.choice(["article", "article", "main"]), title + body + ending
        )
