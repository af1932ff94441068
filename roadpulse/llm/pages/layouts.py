"""Training data augmentation: synthetic pages in varied layouts, built from a crawl's vocabulary.

A model trained only on pages that use ``<article>`` learns little beyond that tag. These layouts
add what such pages lack: nested ``<div>`` elements with descriptive or opaque class names,
sidebars, notices and comment threads. Each page's main text is known by construction.
"""

from collections.abc import Sequence
from html import escape
from random import Random

# Maps each page section to its semantic tag and the class names that sites commonly give it.
_PAGE_SECTIONS = {
    "header": ("header", ("header", "site-header", "masthead", "topbar")),
    "menu": ("nav", ("nav", "menu", "breadcrumbs", "main-nav")),
    "notice": ("div", ("cookie-banner", "notice", "consent", "newsletter")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo")),
    "sidebar": ("aside", ("sidebar", "related", "widget")),
    "thread": ("section", ("comments", "discussion", "responses")),
    "comment": ("article", ("comment", "reply", "post", "item")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "article": ("article", ("content", "post", "entry-content", "story", "main")),
    "column": ("main", ("container", "wrapper", "page", "main", "content")),
    "section": ("section", ("text", "article-body", "section")),
}


class SyntheticPageGenerator:
    """Generates random pages. Output is deterministic for a given vocabulary and seed."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words, self._random = words, Random(seed)
        self._style, self._main_text = "", []

    def compose(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self._style, self._main_text = (
            self._random.choice(("tags", "names", "opaque")),
            [],
        )
        html = self._bare_text() if self._chance(0.2) else self._furnished_page()
        return html, "\n".join(self._main_text)

    def _furnished_page(self) -> str:
        column = self._maybe(0.2, self._menu()) + self._article()
        column += self._some(0.4, self._advert(), self._thread(), self._form())
        if self._chance(0.5):
            column = self._part("column", column)
        middle = self._some(1, column, self._maybe(0.6, self._sidebar()))
        top = self._some(
            0.6, self._header(), self._menu(), self._notice(), self._advert()
        )
        footer = (
            self._footer()
            if self._chance(0.7)
            else self._part("footer", self._rights())
        )
        bottom = self._maybe(0.8, footer) + self._maybe(0.2, self._notice())
        if self._style == "opaque" and self._chance(0.3):
            middle = self._some(1, f"<td>{column}</td>", f"<td>{self._sidebar()}</td>")
            return f"<table><tr><td>{top}<tr>{middle}<tr><td>{self._rights()}{bottom}</table>"
        return f"<html><body>{top}{middle}{bottom}</body></html>"

    def _bare_text(self) -> str:
        tag = self._random.choice(("p", "p", "div", "span"))
        num_blocks = 1 if tag == "span" else self._random.randint(1, 4)
        html = self._said("h1", 1, 9) if self._chance(0.5) else ""
        html += "".join(
            self._said(tag, 1, self._random.choice((4, 60))) for _ in range(num_blocks)
        )
        if tag == "p" and self._chance(0.5):
            notice = self._notice() if html.startswith("<h1>") else ""
            footer = self._part("footer", self._rights())
            html = self._some(0.8, notice, self._menu()) + html + footer
        return f"<body>{html}</body>" if self._chance(0.5) else html

    def _article(self) -> str:
        headline = self._said(self._random.choice(("h1", "h1", "h1", "h2")), 2, 12)
        if self._chance(0.15):
            headline, self._main_text = "", []
        elif self._style == "tags" and self._chance(0.3):
            headline = f"<header>{headline}</header>"
        paragraph_tag = "div" if self._chance(0.15) else "p"
        body = self._said(paragraph_tag, 8, 120)
        for _ in range(self._random.randint(0, 9)):
            body += self._passage(paragraph_tag)
            body += self._maybe(0.1, self._random.choice((self._advert, self._menu))())
        if self._chance(0.3):
            body = self._part("section", body)
        if self._style != "opaque":
            body += self._some(
                0.15, self._sidebar(), self._thread(), self._form(), self._footer()
            )
        elif self._chance(0.25):
            body += self._part("thread", self._comments(signed=1))
        return self._part("article", headline + body)

    def _passage(self, paragraph_tag: str) -> str:
        kind = self._random.choice(
            ("list", "table", "h2", "h3", "quote", "pre", *["text"] * 12)
        )
        if kind == "list":
            return (
                "<ul>"
                + "".join(self._said("li", 1, 20) for _ in self._several(2, 5))
                + "</ul>"
            )
        if kind == "table":
            rows = (
                self._said("td", 1, 4) + self._said("td", 1, 9)
                for _ in self._several(1, 3)
            )
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if kind == "quote":
            quote = self._said(self._random.choice(("p", "span")), 4, 50)
            return f"<blockquote>{quote}</blockquote>"
        if kind == "text":
            return self._said(paragraph_tag, 1, self._random.choice((8, 60, 150)))
        passage = self._said(kind, 1, 8) + self._said(paragraph_tag, 5, 90)
        return self._part("section", passage) if self._chance(0.2) else passage

    def _said(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an element, sometimes containing a link, and record its text as main text."""
        text = self._text(
            min_words,
            max_words,
            is_sentence=self._chance(0.2 if tag[0] in "ht" else 0.8),
        )
        self._main_text.append(text)
        words = escape(text).split(" ")
        if len(words) > 4 and tag[0] != "h" and self._chance(0.25):
            link_end = self._random.randint(2, min(len(words) * 2 // 3, 9))
            words[1:link_end] = ['<a href="/">' + " ".join(words[1:link_end]) + "</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        link = self._link()
        site_name = self._random.choice(
            (link, f"<h1>{link}</h1>", self._filler("div", 1, 4))
        )
        return self._part(
            "header",
            site_name + self._some(0.4, self._filler("p", 3, 12), self._menu()),
        )

    def _menu(self) -> str:
        links = [self._link() for _ in self._several(2, 7)]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._part("menu", list_html if self._chance(0.7) else " | ".join(links))

    def _notice(self) -> str:
        return self._part("notice", self._loose(6, 45) + self._maybe(0.5, self._link()))

    def _advert(self) -> str:
        is_link = self._style == "opaque" or self._chance(0.3)
        return self._part("advert", self._link(12) if is_link else self._loose(3, 40))

    def _sidebar(self) -> str:
        teasers = "".join(f"<li>{self._link(10)}</li>" for _ in self._several(2, 5))
        body = self._some(
            0.7, self._filler("p", 8, 70), f"<ul>{teasers}</ul>", self._advert()
        )
        return self._part("sidebar", self._maybe(0.7, self._heading()) + body)

    def _thread(self) -> str:
        comments = self._comments(signed=0.6)
        if self._chance(0.2):
            comments = "".join(self._filler("p", 5, 90) for _ in self._several(2, 12))
        return self._part("thread", self._maybe(0.6, self._heading()) + comments)

    def _comments(self, signed: float) -> str:
        def generate_comment() -> str:
            author = self._random.choice(
                (f"<div>{self._link()}</div>", self._filler("div", 1, 4))
            )
            return self._part(
                "comment", self._maybe(signed, author) + self._loose(3, 90)
            )

        return "".join(generate_comment() for _ in self._several(1, 5))

    def _form(self) -> str:
        label = self._filler("label", 1, 5)
        hint = self._maybe(0.6, self._loose(4, 30))
        return f"<form>{label}<input>{hint}</form>"

    def _footer(self) -> str:
        copyright_html = (
            self._rights() if self._chance(0.4) else f"<p>{self._rights()}</p>"
        )
        return self._part(
            "footer", self._some(0.6, self._menu(), self._loose(4, 40), copyright_html)
        )

    def _rights(self) -> str:
        return f"&copy; {escape(self._text(2, 15, self._chance(0.5)))}"

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._style == "opaque":
            return f'<div class="x{self._random.randrange(1000)}">{inner_html}</div>'
        class_name = self._random.choice(class_names)
        if self._style == "names" or self._chance(0.15):
            return f'<div class="{class_name}">{inner_html}</div>'
        has_class = tag in ("div", "section") or self._chance(0.3)
        return f'<{tag} class="{class_name if has_class else ""}">{inner_html}</{tag}>'

    def _heading(self) -> str:
        return self._filler(self._random.choice(("h2", "h3", "h4")), 1, 4)

    def _loose(self, min_words: int, max_words: int) -> str:
        return self._filler(
            self._random.choice(("p", "p", "span")), min_words, max_words
        )

    def _filler(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(self._text(min_words, max_words, is_sentence=max_words > 10))}</{tag}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{escape(self._text(1, max_words, self._chance(0.2)))}</a>'

    def _text(self, min_words: int, max_words: int, is_sentence: bool) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + "." * is_sentence

    def _several(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _some(self, probability: float, *parts: str) -> str:
        """Concatenate the parts in random order, including each with the given probability."""
        return "".join(
            self._maybe(probability, p) for p in self._random.sample(parts, len(parts))
        )
