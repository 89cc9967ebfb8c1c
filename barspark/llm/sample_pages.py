"""Labelled web pages to learn from: made-up words in the layouts that news sites, blogs, shops and forums use.

Each page is a list of parts of HTML with a label, so every block of text is
known to be main text or not.  Names of classes come from small word lists or,
on a share of the pages, mean nothing, so that a model must also learn from tags
and from the text's form.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

_AROUND = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toolbar tabs pager pagination links topbar toc skip",
    "header": "header masthead branding banner top logo site-title tagline",
    "footer": "footer bottom copyright colophon legal credits site-info",
    "aside": "sidebar aside widget related recommended popular trending rail secondary more-stories promo tags",
    "ad": "ad ads advert advertisement sponsored sponsor promo banner-ad adsbygoogle outbrain taboola",
    "notice": "cookie consent notice alert gdpr privacy banner popup modal overlay paywall subscribe message",
    "form": "form newsletter search signup subscribe login contact-form searchform poll",
    "comments": "comments comment comment-list discussion replies respond disqus reactions reviews responses",
    "share": "share social sharing share-buttons follow print tools actions",
}
_MAIN = (
    "article content post entry story main body text article-body post-content entry-content story-body page-content main-content "
    "article-text rich-text prose"
).split()
_SYLLABLES = "an ber co du en fi gor ha in jo ka lum mi ne or pa que ra sti tu un ver wi xa yo ze th ing er on".split()


class _Writer:
    """One page being written: ``parts`` holds (HTML, whether its text is main text)."""

    def __init__(self, seed: int) -> None:
        self.r = random.Random(seed)
        self.plain = self.r.random() < 0.25  # names of classes say nothing
        self.semantic = self.r.random() < 0.6  # elements say what they are for
        self.parts: list[tuple[str, bool]] = []

    def words(self, least: int, most: int) -> str:
        r = self.r
        n = int(least * (most / least) ** r.random())
        words = ["".join(r.choices(_SYLLABLES, k=r.choice((1, 1, 2, 3)))) for _ in range(n)]
        for i in range(n):
            if i == 0 or words[i - 1][-1] == ".":
                words[i] = words[i].capitalize()
            if r.random() < 0.12:
                words[i] += r.choice(".,.,;:?")
        return " ".join(words)

    def sentence(self, least: int, most: int) -> str:
        text = self.words(least, most)
        return text if text[-1] in ".?" or self.r.random() < 0.1 else text + "."

    def marks(self, names: list[str] | str) -> str:
        if self.plain or self.r.random() < 0.1:
            name = self.r.choice(("c", "x", "s", "el")) + str(self.r.randrange(99))
        else:
            name = self.r.choice(names if isinstance(names, list) else names.split())
        kind = self.r.random()
        return f' class="{name}"' if kind < 0.7 else f' id="{name}"' if kind < 0.9 else ""

    def put(self, html: str, main: bool = False) -> None:
        self.parts.append((html, main))

    def around(self, kind: str, tag: str, fill: Callable[[], None]) -> None:
        """An element around the main text, named for its kind."""
        tag = tag if self.semantic or tag in ("form", "ul") else "div"
        marks = self.marks(_AROUND[kind])
        self.put(f"<{tag}{marks}>")
        fill()
        self.put(f"</{tag}>")

    def link_list(self) -> None:
        tag = self.r.choice(("li", "li", "li", "div", "span"))
        self.put("<ul>" if tag == "li" else "<div>")
        for _ in range(self.r.randrange(3, 12)):
            self.put(f'<{tag}><a href="/{self.words(1, 2)}">{self.words(1, 9)}</a></{tag}>')
        self.put("</ul>" if tag == "li" else "</div>")

    def note(self) -> None:
        for _ in range(self.r.choice((1, 1, 2))):
            text = self.sentence(2, 40)
            self.put(self.r.choice((f"<p>{text}</p>", text, f'<p>{text} <a href="#">{self.words(1, 3)}</a></p>', f"<h4>{self.words(1, 5)}</h4><p>{text}</p>")))

    def site_header(self) -> None:
        self.put(self.r.choice((f"<h1>{self.words(1, 4)}</h1>", f'<a href="/">{self.words(1, 3)}</a>', f"<p>{self.words(2, 9)}</p>")))
        if self.r.random() < 0.5:
            self.link_list()

    def site_footer(self) -> None:
        if self.r.random() < 0.4:
            self.link_list()
        self.put(self.r.choice(("", "<p>", "<div>")) + self.r.choice(("&copy; ", "© 2019 ", "Copyright ", "")) + self.sentence(2, 40))

    def entries(self) -> None:
        """A form: labels beside controls."""
        for _ in range(self.r.randrange(1, 4)):
            self.put(f'<label>{self.words(1, 4)}</label><input name="q"><button>{self.words(1, 2)}</button>')
        if self.r.random() < 0.5:
            self.put(f"<p>{self.sentence(3, 25)}</p>")

    def comments(self) -> None:
        self.put(f"<h3>{self.words(1, 4)}</h3>")
        tag = self.r.choice(("li", "div", "article"))
        for _ in range(self.r.randrange(1, 7)):
            self.put(f"<{tag}{self.marks('comment reply comment-body review')}><b>{self.words(1, 2)}</b> <time>{self.r.randrange(60)} min</time>")
            for _ in range(self.r.choice((1, 1, 2))):
                self.put(f"<p>{self.sentence(1, 120)}</p>")
            self.put(f'<a href="#">{self.words(1, 1)}</a></{tag}>')

    def related(self) -> None:
        self.put(f"<h3>{self.words(1, 4)}</h3>")
        if self.r.random() < 0.6:
            self.link_list()
        else:
            self.note()

    def aside(self) -> None:
        kind = self.r.choice(("aside", "aside", "ad", "notice", "share", "form"))
        fill = {"aside": self.related, "ad": self.note, "notice": self.note, "share": self.link_list, "form": self.entries}[kind]
        self.around(kind, {"aside": "aside", "form": "form"}.get(kind, "div"), fill)

    def main_text(self) -> None:
        r = self.r
        longest = r.choice((6, 40, 200))
        if r.random() < 0.85:
            title = f"<h1{self.marks('title headline entry-title')}>{self.words(1, 12)}</h1>"
            self.put(f"<header>{title}</header>" if r.random() < 0.15 else title, True)
        for _ in range(int(1.3 ** r.randrange(1, 14)) + r.randrange(2)):
            kind = r.random()
            if kind < 0.06:
                tag = r.choice(("h2", "h2", "h3", "h4"))
                self.put(f"<{tag}>{self.words(1, 8)}</{tag}>", True)
            elif kind < 0.09:
                self.put("<ul>" + "".join(f"<li>{self.words(1, 25)}</li>" for _ in range(r.randrange(2, 6))) + "</ul>", True)
            elif kind < 0.12:
                self.put(f"<blockquote><p>{self.sentence(3, 60)}</p></blockquote>", True)
            elif kind < 0.14:
                self.put(f"<figure><img src='a.png'><figcaption>{self.words(2, 20)}</figcaption></figure>", True)
            elif kind < 0.16:
                self.put(f"<table><tr><th>{self.words(1, 3)}<th>{self.words(1, 3)}<tr><td>{self.words(1, 5)}<td>{r.randrange(999)}</table>", True)
            elif kind < 0.18:
                self.put(f"<pre>{self.words(3, 40)}</pre>", True)
            elif kind < 0.28:
                self.aside()
            else:
                text = self.sentence(1, longest)
                if r.random() < 0.15:
                    text += f' <a href="/x">{self.words(1, 6)}</a> ' + self.words(1, 20)
                if r.random() < 0.1:
                    text = text.replace(" ", r.choice((" | ", "*** ", " 7 ")))
                self.put(r.choice(("<p>{}</p>",) * 8 + ("<p><b>{}<br>", "<div>{}</div>", "<p><em>{}</em></p>", "<p>{}", "{}<br><br>")).format(text), True)

    def write(self) -> list[tuple[str, bool]]:
        r = self.r
        self.put("<!DOCTYPE html><html><head><title>x</title><style>p{}</style></head><body>")
        if r.random() < 0.3:
            self.around("notice", "div", self.note)
        if r.random() < 0.7:
            self.around("header", "header", self.site_header)
        if r.random() < 0.85:
            self.around("nav", "nav", self.link_list)
        for _ in range(r.choice((0, 1, 1, 2))):
            self.aside()
        outer = r.choice(("main", "div", ""))
        inner = r.choice(("article", "article", "section", "div")) if self.semantic else "div"
        self.put((f"<{outer}{self.marks('wrapper container page site main content')}>" if outer else "") + f"<{inner}{self.marks(_MAIN)}>")
        if r.random() < 0.97:
            self.main_text()
        self.put(f"</{inner}>")
        if r.random() < 0.35:
            self.around("comments", "section", self.comments)
        for _ in range(r.choice((0, 0, 1, 2))):
            self.aside()
        self.put(f"</{outer}>" if outer else "")
        for _ in range(r.choice((0, 0, 1))):
            self.aside()
        if r.random() < 0.9:
            self.around("footer", "footer", self.site_footer)
        if r.random() < 0.9:
            self.put("</body></html>")
        return self.parts


def sample_pages(pages: int, seed: int = 0) -> Iterator[list[tuple[str, bool]]]:
    """Made-up pages as parts of HTML with their labels; equal arguments give equal pages."""
    for page in range(pages):
        yield _Writer(seed * 1_000_003 + page).write()
