"""Synthetic labelled pages for ``html_text``, for users without their own training data.

Each page surrounds an article with typical boilerplate in a random layout. Sites use semantic HTML
tags, descriptive class names, or neither, and names are often misleading. Words are random letters,
so a model can learn only from structure and markup, which makes it language-independent.
"""

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pinpost.llm.html_blocks import LAYOUT_KEYWORDS, SECTION_KEYWORDS
from pinpost.llm.html_text import BLOCK_SEPARATOR

EXAMPLE_PAGES = 2_000


def generate_example_pages(
    spark: SparkSession, count: int = EXAMPLE_PAGES
) -> DataFrame:
    """Generate deterministic rows of page ``html`` and its main ``text``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*map(example_page, batch["id"].to_pylist()))
            yield pa.record_batch(list(map(list, columns)), ["html", "text"])

    return spark.range(count).mapInArrow(generate_batches, "html string, text string")


def example_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    site = _SyntheticSite(seed)
    return site.page(), BLOCK_SEPARATOR.join(site.kept)


class _SyntheticSite(random.Random):
    """Page generator for a site with randomly chosen markup conventions."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.kept: list[str] = []
        self._tagged, self._named = self.choice((0, 0.5, 1, 1)), self.choice(
            (0, 0.4, 0.7, 1)
        )
        self._paragraph_tag = self.choice(("p",) * 6 + ("div",))
        self._uses_tables = not self._tagged and self._chance(0.3)
        self._stops = self.choice(("....?!", "....?!", ". ", " "))

    def page(self) -> str:
        if self._chance(0.02):
            return self._keep(self._prose())
        if self._chance(0.06):
            parts = (
                self._menu,
                self._footer,
                self._advert,
                self._notice,
                self._sidebar,
            )
            self._tagged = self._named = 1
            return "".join(part() for part in self.sample(parts, self.randint(1, 3)))
        density = self.choice((0, 0.15, 0.3, 0.5))
        before = (self._notice, self._header, self._menu, self._advert, self._sidebar)
        after = (self._advert, self._teasers, self._comments, self._form, self._sidebar)
        html = self._article()
        for part in ("content", "layout", "layout"):
            html = (
                self._some(density / 2, *before)
                + html
                + self._some(density / 2, *after)
            )
            if part == "content" and self._chance(0.4):
                html = self._box(html, "main", part)
            elif self._chance(0.3):
                html = self._wrapper(html)
        top = self._some(density, *before)
        bottom = self._some(2 * density, self._footer)
        return f"<body>{top}{html}{self._some(density / 2, self._menu)}{bottom}"

    def _chance(self, probability: float) -> bool:
        return self.random() < probability

    def _some(self, probability: float, *parts) -> str:
        return "".join(part() for part in parts if self._chance(probability))

    def _several(self, max_count: int, part) -> str:
        return "".join(part() for _ in range(self.randint(1, max_count)))

    def _words(self, max_words: int) -> str:
        sizes = self.choices(range(2, 10), k=self.randint(1, max_words))
        return " ".join(
            "".join(self.choices(string.ascii_lowercase, k=size)) for size in sizes
        )

    def _prose(self, max_words: int = 70) -> str:
        words = self._words(self.choice((max_words // 6, max_words, max_words)))
        if self._chance(0.04):
            words = words.replace(" ", f" {self.choice('||·»©')} ", 1)
        return (words + self.choice(self._stops)).strip()

    def _link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self._words(max_words)}</a>"

    def _keep(self, text: str) -> str:
        self.kept.append(text)
        return text

    def _name(self, part: str) -> str:
        keyword = self.choice(SECTION_KEYWORDS[part])
        affix = self._words(1)
        variants = (
            keyword,
            f"{keyword}-{self.choice(LAYOUT_KEYWORDS)}",
            f"{affix}-{keyword}",
            f"{keyword}-{affix}",
        )
        return self.choices(variants, (5, 2, 2, 2))[0]

    def _box(
        self, inner: str, tag: str = "div", part: str = "furniture", sure: bool = False
    ):
        """Wrap ``inner`` in an element that may have a semantic tag or name (always if ``sure``)."""
        if tag != "div" and self._chance(self._tagged):
            is_named = self._chance(self._named / 3)
        else:
            tag = self.choice(("div", "div", "div", "div", "section"))
            is_named = sure or self._chance(self._named)
        semantic_attr = f"{self.choice(('class', 'class', 'id'))}={self._name(part)}"
        attr = (
            semantic_attr if is_named else self.choice(("", f"class={self._words(1)}"))
        )
        if self._uses_tables:
            return f"<table {attr}><tr><td>{inner}</table>"
        return f"<{tag} {attr}>{inner}</{tag}>"

    def _wrapper(self, inner: str) -> str:
        """Wrap a whole page in an element whose class name may be misleading."""
        misleading_name = self._name(
            self.choice(("furniture", "furniture", "comments", "header"))
        )
        start_tags = (
            "div",
            f"div class='{self._words(1)} {misleading_name}'",
            "form",
            "table><tr><td",
        )
        (start_tag,) = self.choices(start_tags, (4, 3, 1, 1))
        return f"<{start_tag}>{inner}</{start_tag.replace('>', ' ').split()[0]}>"

    def _article(self) -> str:
        level = self.choice((1, 1, 1, 1, 2))
        title = self._some(
            0.85, lambda: f"<h{level}>{self._keep(self._prose(14))}</h{level}>"
        )
        if self._chance(0.15):
            title += self._paragraph(12)
        has_container = self._chance(0.85)
        is_title_separate = self._chance(0.05)
        if has_container and not is_title_separate and self._chance(0.3):
            attr = self.choice(
                ("", f" class={self.choice(SECTION_KEYWORDS['article'])}-header")
            )
            tag = "header" if self._tagged else "div"
            title = f"<{tag}{attr}>{title}</{tag}>"
        body = self._several(self.choice((1, 2, 5)), self._passage)
        body += self._some(0.35, *[self._section] * 3)
        if self._chance(0.3):
            body = self._box(body, "div", self.choice(("content", "article")))
        if not has_container:
            return title + body
        body += self._some(
            0.1, lambda: self._footer(True), lambda: self._comments(True)
        )
        if is_title_separate:
            return f"<div>{title}{self._box(body, 'div', 'article')}</div>"
        html = self._box(
            title + body, "article", self.choice(("article", "article", "content"))
        )
        if self._chance(0.15):
            misleading_name = self._name(self.choice(("comments", "furniture")))
            html = html.replace(
                ">", f" class='{self._name('article')} {misleading_name}'>", 1
            )
        return self._some(0.07, self._stray) + html + self._some(0.15, self._stray)

    def _section(self) -> str:
        """Generate an article section whose id or class may resemble boilerplate."""
        keyword = self.choice(
            SECTION_KEYWORDS[self.choices(("furniture", "comments"), (12, 1))[0]]
        )
        attr = f"{self.choice(('id', 'id', 'id', 'class'))}={keyword}-{self._words(1)}"
        container_attr, heading_attr = self.choice(((attr, ""), ("", attr), ("", "")))
        heading = self._some(
            0.85, lambda: f"<h2 {heading_attr}>{self._keep(self._words(6))}</h2>"
        )
        inner = heading + self._several(3, self._passage)
        tag = self.choice(("section", "div", ""))
        return f"<{tag} {container_attr}>{inner}</{tag}>" if tag else inner

    def _paragraph(self, max_words: int = 90) -> str:
        prefix = self._words(6)
        link_text = self._words(4)
        body = self._prose(max_words)
        if self._chance(0.75):
            inner = self._keep(body)
        else:
            self._keep(f"{prefix} {link_text} {body}")
            inner = f"{prefix} <a href=/>{link_text}</a> {body}"
        return f"<{self._paragraph_tag}>{inner}</{self._paragraph_tag}>"

    def _passage(self) -> str:
        def make_item(tag: str, max_words: int, link_prob: float = 0.1) -> str:
            text = self._keep(self._words(max_words))
            return f"<{tag}>{f'<a href=/>{text}</a>' if self._chance(link_prob) else text}</{tag}>"

        def make_row() -> str:
            return f"<tr>{make_item('td', 2)}{make_item('td', 3)}"

        link_prob = self.choice((0, 0, 0, 0.2, 0.5, 0.9))
        content = self._paragraph() + self._some(
            0.05,
            lambda: f"<ul>{self._several(5, lambda: make_item('li', self.choice((2, 12)), link_prob))}</ul>",
            lambda: f"<table>{self._several(3, make_row)}</table>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<figure><img>{make_item('figcaption', 12)}</figure>",
            lambda: make_item(self.choice(("pre", "div", "p")), 20),
        )
        boilerplate = (
            self._advert,
            self._menu,
            self._form,
            self._sidebar,
            self._teasers,
        )
        return content + self._some(
            0.15, lambda: self.choices(boilerplate, (3, 2, 1, 1, 1))[0](True)
        )

    def _stray(self) -> str:
        tag = self.choice(("p", "div"))
        return f"<{tag}>{self._prose(self.choice((12, 60)))}</{tag}>"

    def _links(self) -> str:
        if self._chance(0.3):
            links = [self._link() for _ in range(self.randint(2, 6))]
            return self.choice((" ", " | ", " » ")).join(links)
        text_item = self._some(0.15, lambda: f"<li>{self._prose(12)}")
        first, rest = (
            self._several(4, lambda: f"<li>{self._link()}") for _ in range(2)
        )
        return f"<ul>{first}{text_item}{rest}</ul>"

    def _heading(self) -> str:
        return self._some(0.5, lambda: f"<h3>{self._words(3)}</h3>")

    def _blurb(self) -> str:
        """Generate non-article prose, as plain text or paragraphs."""
        if self._chance(0.5):
            return self._prose() + self._some(0.3, lambda: f" {self._link()}")
        tag = self.choice(("p",) * 10 + ("blockquote", "figure"))
        return self._several(2, lambda: f"<{tag}>{self._prose()}</{tag}>")

    def _menu(self, sure: bool = False) -> str:
        links = self._links()
        if links.startswith("<ul>") and not sure and self._chance(0.2):
            return links
        return self._box(self._some(0.3, self._heading) + links, "nav", sure=sure)

    def _header(self) -> str:
        name = self.choice((self._link(), self._words(4)))
        tag, text = self.choice((("h1", name), ("div", name), ("div", self._blurb())))
        logo = f"<{tag}>{text}</{tag}>"
        return self._box(
            logo + self._some(0.3, self._stray, self._menu), "header", "header"
        )

    def _notice(self) -> str:
        return self._box(self._blurb() + self._some(0.6, lambda: "<button>x</button>"))

    def _advert(self, sure: bool = False) -> str:
        if self._chance(0.1):
            return f"<p class={self.choice(SECTION_KEYWORDS['furniture'])}>{self._prose(30)}</p>"
        return self._box(self._blurb(), sure=sure or self._chance(0.7))

    def _form(self, sure: bool = False) -> str:
        inner = f"{self._heading()}{self._stray()}<input><button>x</button>"
        return (
            f"<form>{inner}</form>"
            if self._chance(0.7)
            else self._box(inner, sure=sure)
        )

    def _teasers(self, sure: bool = False) -> str:
        level = self.choice((1, 2, 3, 3))
        is_linked = self._chance(0.8)

        def make_teaser() -> str:
            title = self._link(8) if is_linked else self._words(8)
            inner = f"<h{level}>{title}</h{level}><p>{self._prose(40)}</p>"
            return (
                self._box(inner, "article", "article") if self._chance(0.5) else inner
            )

        inner = self._heading() + self._several(3, make_teaser)
        return self._box(
            inner, self.choice(("aside", "div")), sure=sure or not is_linked
        )

    def _sidebar(self, sure: bool = False) -> str:
        def make_widget() -> str:
            inner = self.choice(
                (self._links, self._links, self._blurb, self._teasers)
            )()
            return f"<div>{self._heading()}{inner}</div>"

        inner = self._blurb() if self._chance(0.3) else self._several(2, make_widget)
        return self._box(inner, "aside", sure=sure)

    def _comments(self, sure: bool = False) -> str:
        has_author, has_reply_link, has_container = (
            self._chance(prob) for prob in (0.6, 0.4, 0.8)
        )
        tag = self.choice(("article", "div", "div"))

        def make_comment() -> str:
            inner = (
                f"<div>{self._words(4)}</div>" * has_author + f"<p>{self._prose()}</p>"
            )
            inner += f"<div>{self._link(1)}</div>" * has_reply_link
            if not has_container:
                return inner
            return self.choice(
                (self._box(inner, tag, "comments"), f"<{tag}>{inner}</{tag}>")
            )

        inner = (
            self._heading()
            + self._several(5, make_comment)
            + self._some(0.3, self._form)
        )
        return self._box(inner, part="comments", sure=sure)

    def _footer(self, sure: bool = False) -> str:
        owner = (
            f"{self.choice(('© ', ''))}{self._words(4)}{self._some(0.4, lambda: ' · ')}"
        )
        inner = self.choice((owner + self._prose(40), f"<p>{owner}</p>", self._blurb()))
        return self._box(self._some(0.3, self._menu) + inner, "footer", sure=sure)
