"""Synthetic labelled pages for training the extractor when a crawl has no article labels.

Each page is generated from a seed: filler text in a random layout. Some layouts use semantic
tags, some only class names and some neither, so that the model cannot rely on a single signal.
"""

from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_WORDS = (
    "the of and a to in is that for it with as was on by river council harbour winter market "
    "engine garden letter museum report valley teacher bridge season village measured opened "
    "quietly northern ancient several between development particularly"
).split()

# Page section -> (semantic tags, commonly used class names).
_PAGE_SECTIONS = {
    "header": ("header", "site-header masthead topbar header"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs"),
    "notice": ("div dialog", "cookie-banner notice consent alert"),
    "advert": ("div aside", "ad advert ad-slot sponsored promo-content"),
    "sidebar": ("aside", "sidebar widget related-posts right-rail"),
    "form": ("form", "newsletter search-form subscribe"),
    "comments": ("section div", "comments comment-list discussion replies"),
    "footer": ("footer", "footer site-footer legal"),
    "extras": ("div footer", "share-tools byline post-meta tags"),
    "article": ("article", "post entry-content story article-body content main-text"),
    "main": ("main", "main content page has-sidebar"),
}
_BOILERPLATE_PHRASES = {
    "notice": ("We use cookies.", "See our privacy policy.", ""),
    "advert": ("Advertisement", "Sponsored:", "", ""),
    "form": ("Subscribe to our newsletter.", "Sign up", ""),
    "footer": ("© 2020", "All rights reserved.", ""),
    "extras": ("Share", "By", "Posted"),
}


def generate_synthetic_pages(spark: SparkSession, count: int) -> DataFrame:
    """Generate deterministic rows of ``html`` and ``article`` (the main-content text blocks)."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(made_up_page, batch["id"].to_pylist()))
            )

    return spark.range(count).mapInArrow(
        generate_batches, "html string, article array<string>"
    )


def made_up_page(seed: int) -> dict:
    generator = _PageGenerator(seed)
    return {"html": generator.page(), "article": generator.article}


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.article: list[str] = []
        # Probabilities that a section gets (a semantic tag, a descriptive class name).
        styles = ((1, 0.2), (1, 1), (0.6, 0.7), (0, 1), (0, 0.8), (0, 0), (0, 0))
        self.tagged, self.named = self.random.choice(styles)
        self.is_flat = not (self.tagged or self.named) and self._chance(0.15)
        self.sentences = self.random.choice((1, 2, 4, 4, 8))

    def page(self) -> str:
        if self._chance(0.02):
            return self.random.choice(("", "<body>", "<p>", "<div>")) + self._kept(
                self._prose()
            )
        banners = self._some(self._notice, self._advert, chance=0.4)
        header = self._some(self._header, self._menu, chance=0.75)
        article = self._story() if self._chance(0.96) else ""
        after = self._some(
            self._comments, self._advert, self._form, self._sidebar, chance=0.3
        )
        main = (
            self._some(self._advert, self._notice, self._menu, chance=0.15)
            + article
            + after
        )
        if self._chance(0.4):
            main = self._part("main", main)
        columns = [main, self._some(self._sidebar, chance=0.4)]
        self.random.shuffle(columns)
        bottom = self._some(self._footer, chance=0.85) + self._some(
            self._notice, chance=0.15
        )
        top = banners + header if self._chance(0.5) else header + banners
        if not self.tagged and self._chance(0.2):
            top = f"<table><tr><td>{top}<tr>"
            bottom = f"<tr><td>{bottom}</table>"
            columns = [f"<td>{column}</td>" for column in columns]
        body = article if self._chance(0.05) else top + "".join(columns) + bottom
        wrapper = self.random.choice(
            ("",) * 6 + ("<div>", "<div>", "<div><div>", "<form>")
        )
        return f"<html><body>{wrapper}{body}</body></html>"

    def _story(self) -> str:
        if self._chance(0.08):
            lines = self._repeat(lambda: f"{self._prose()}<br>", 9)
            self._kept(lines.replace("<br>", " "))
            return self._part("article", lines) if self._chance(0.6) else lines
        heading = self.random.choice(("h1",) * 7 + ("h2", "p", ""))
        title = (
            f"<{heading}>{self._kept(self._phrase(1, 12))}</{heading}>"
            if heading
            else ""
        )
        title += self._some(self._extras, chance=0.2 * self.named)
        if self._chance(0.2 * self.tagged):
            title = f"<header>{title}</header>"
        tag = self.random.choice(("p",) * 4 + ("div",))
        widgets = (self._advert, self._sidebar, self._form, self._extras, self._notice)
        widget_chance = self.random.choice((0, 0, 0.05)) * max(
            self.named, self.tagged, 0.2
        )
        sections = [
            "".join(
                self._passage(tag) + self._some(*widgets, chance=widget_chance)
                for _ in range(self.random.choice((1, 1, 2, 3, 5, 8)))
            )
            for _ in range(self.random.choice((1, 1, 1, 2, 3)))
        ]
        if self._chance(0.4):
            sections = [
                html.replace(f"<{tag}>", f'<{tag} class="c100">') for html in sections
            ]
        wrapper = self.random.choice(("", "", "", "section", "div"))
        body = "".join(
            f"<{wrapper}>{html}</{wrapper}>" if wrapper else html for html in sections
        )
        body += self._some(self._comments, self._extras, chance=0.1 * self.named)
        if self._chance(0.1):
            return title + self._part("article", body)
        return (
            self._part("article", title + body) if self._chance(0.9) else title + body
        )

    def _passage(self, tag: str) -> str:
        variant = self.random.randrange(24)
        if variant < 2:
            heading = (
                f"<h{variant + 2}>{self._kept(self._phrase(1, 7))}</h{variant + 2}>"
            )
            return heading + self._passage(tag)
        if variant == 2:
            return f"<ul>{self._repeat(lambda: f'<li>{self._kept(self._phrase(1, 14))}', 5)}</ul>"
        if variant == 3:
            return f"<blockquote><p>{self._kept(self._prose())}</p></blockquote>"
        if variant == 4:
            return f"<pre>{self._kept(self._phrase(2, 20))}</pre>"
        if variant == 5:
            cells = self._repeat(lambda: f"<td>{self._kept(self._phrase(1, 3))}", 6)
            return f"<table><tr>{cells}</table>"
        if variant == 6:
            return f"<figure><img><figcaption>{self._kept(self._phrase(3, 9))}</figure>"
        if variant == 7:
            boilerplate_like_text = self._stock(
                self.random.choice(list(_BOILERPLATE_PHRASES))
            )
            return f"<{tag}>{self._kept(boilerplate_like_text)}</{tag}>"
        if variant < 12:
            prefix = self._prose()
            link_text = self._phrase(1, 5)
            self._kept(f"{prefix} {link_text}.")
            return f'<{tag}>{prefix} <a href="/">{link_text}</a>.</{tag}>'
        return f"<{tag}>{self._kept(self._phrase(1, 40) if variant == 12 else self._prose())}</{tag}>"

    def _header(self) -> str:
        tag = self.random.choice(("h1", "div", "div", "p"))
        site_name = self._link() if self._chance(0.5) else self._phrase(1, 4)
        tagline = f"<p>{self._phrase(3, 12)}</p>" if self._chance(0.4) else ""
        menu = self._some(self._menu, chance=0.4)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{tagline}{menu}")

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._blurb("notice")

    def _advert(self) -> str:
        return self._blurb("advert")

    def _form(self) -> str:
        return self._blurb("form")

    def _extras(self) -> str:
        return self._part("extras", f"{self._stock('extras', 3)} {self._link()}")

    def _footer(self) -> str:
        return self._blurb("footer", self._some(self._links, chance=0.4))

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._chance(0.3 * self.tagged) else "div"
            return f"<{tag}><h4>{self._link()}</h4><p>{self._prose()}</p></{tag}>"

        heading = f"<h3>{self._phrase(1, 3)}</h3>" if self._chance(0.7) else ""
        builders = (
            self._links,
            lambda: self._repeat(build_teaser, 3),
            lambda: f"<p>{self._prose()}</p>",
        )
        return self._part("sidebar", heading + self.random.choice(builders)())

    def _comments(self) -> str:
        tag = self.random.choice(
            ("div", "div", "li", "article" if self.tagged else "div")
        )
        byline = self.random.choice(
            ("<b>{} says:</b>", '<div><a href="/">{}</a></div>', "{}", "")
        )
        reply = self.random.choice(('<a href="/">Reply</a>', ""))

        def build_comment() -> str:
            author = byline.format(self._phrase(1, 2))
            return f"<{tag}>{author}<p>{self._prose()}</p>{reply}</{tag}>"

        heading = self.random.choice(
            ("<h2>Comments</h2>", "<h3>Leave a reply</h3>", "")
        )
        return self._part("comments", heading + self._repeat(build_comment, 7))

    def _blurb(self, section: str, prefix: str = "") -> str:
        text = (
            f"{self._stock(section)} {self._some(self._prose, self._link, chance=0.3)}"
        )
        return self._part(
            section, prefix + (f"<p>{text}</p>" if self._chance(0.5) else text)
        )

    def _part(self, section: str, inner_html: str) -> str:
        tags, class_names = (options.split() for options in _PAGE_SECTIONS[section])
        tag = self.random.choice(tags) if self._chance(self.tagged) else "div"
        # Pages that use semantic tags also give their generic containers descriptive class names.
        if self._chance(max(self.named, self.tagged * (tag in ("div", "section")))):
            return (
                f'<{tag} class="{self.random.choice(class_names)}">{inner_html}</{tag}>'
            )
        if self.is_flat:
            return (
                inner_html
                if section in ("article", "main")
                else f"<hr><p>{inner_html}<hr>"
            )
        opaque_class = (
            f' class="c{self.random.randrange(99)}"' if self._chance(0.5) else ""
        )
        return f"<{tag}{opaque_class}>{inner_html}</{tag}>"

    def _links(self) -> str:
        if self._chance(0.7):
            return f"<ul>{self._repeat(lambda: f'<li>{self._link()}</li>', 7)}</ul>"
        return self._repeat(lambda: f"{self._link()} | ", 7)

    def _link(self) -> str:
        return f'<a href="/">{self._phrase(1, self.random.choice((1, 2, 8)))}</a>'

    def _stock(self, section: str, max_words: int = 14) -> str:
        phrase = self.random.choice(_BOILERPLATE_PHRASES[section])
        return f"{phrase} {self._phrase(1, max_words)}{self.random.choice(('.', ''))}".strip()

    def _prose(self) -> str:
        return self._repeat(lambda: f"{self._phrase(1, 22)}. ", self.sentences).strip()

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self.random.choices(_WORDS, k=self.random.randint(min_words, max_words))
        return " ".join(words).capitalize()

    def _kept(self, text: str) -> str:
        self.article.append(text)
        return text

    def _repeat(self, builder: Callable[[], str], max_count: int) -> str:
        return "".join(builder() for _ in range(self.random.randint(1, max_count)))

    def _some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _chance(self, chance: float) -> bool:
        return self.random.random() < chance
