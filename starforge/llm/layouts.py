"""Web pages put together from common layouts, for training: it is known which of their text is main text.

Each page draws its parts (menus, notices, adverts, sidebars, comments, forms and a main part) and
how they are marked up, from elements made for the purpose to anonymous ``div``s, at random from a
fixed seed. The words are random letters, so nothing is learnt about language.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Begins every piece of main text; a character for private use, which no page has by chance.
MAIN_MARK = "\ue000"
PAGES = 500

#: Elements that hold a part, as written in its start tag. ``box`` tells nothing.
WRAPPERS = {
    "main": ["article", "main", 'div class="content"', 'div id="main"', 'div class="post-body"', 'section class="story"',
             'div class="entry-content"', 'div class="box"', "div", 'div role="main"', 'td class="text"'],
    "menu": ["nav", 'ul class="menu"', 'div id="nav"', 'div class="navbar"', 'div class="breadcrumbs"', "div", 'div class="box"'],
    "header": ["header", 'div class="site-header"', 'div id="header"', 'div class="masthead"', 'div class="top-bar"'],
    "footer": ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div class="legal"'],
    "advert": ['div class="ad"', 'div class="advert"', 'div class="ad-slot"', 'aside class="promo"', 'div class="sponsored"',
               'div id="banner-ad"', 'section class="advertisement"'],
    "notice": ['div class="cookie-notice"', 'div class="notice"', 'div id="consent"', 'div class="popup"', 'div role="banner"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"'],
    "comments": ['section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div id="respond"', 'div class="comment"'],
    "form": ["form", 'form class="search"', 'div class="newsletter"', 'div class="login"', 'div class="subscribe"'],
}


class PageWriter:
    def __init__(self, seed: int) -> None:
        self.rng = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        rng = self.rng
        text = " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 11))) for _ in range(rng.randint(least, most)))
        return text.capitalize() + rng.choice([".", ".", ".", "", "!", "&amp;"])

    def wrap(self, part: str, inside: str) -> str:
        start = self.rng.choice(WRAPPERS[part])
        if self.rng.random() < 0.2:
            inside = f"<div>{inside}</div>"
        return f"<{start}>{inside}</{start.split()[0]}>"

    def links(self, part: str) -> str:
        items = [f'<a href="/x">{self.words(1, 5)}</a>' for _ in range(self.rng.randint(2, 12))]
        form = self.rng.choice(["<ul><li>{}</li></ul>", "{}", "<p>{}</p>"])
        return self.wrap(part, form.format(("</li><li>" if "li" in form else " | ").join(items)))

    def prose(self, part: str, paragraphs: int, longest: int) -> str:
        """Text that is no main text although it may read like it."""
        tag = self.rng.choice(["p", "p", "div", "li", None])
        texts = [self.words(2, longest) for _ in range(paragraphs)]
        return self.wrap(part, "".join(f"<{tag}>{t}</{tag}>" for t in texts) if tag else " ".join(texts))

    def main(self) -> str:
        rng, mark = self.rng, MAIN_MARK
        out = [f"<h1>{mark}{self.words(2, 12)}</h1>"] if rng.random() < 0.85 else []
        longest = rng.choice([10, 40, 90, 200])
        for _ in range(rng.choice([1, 2, 4, 8, 16, 40])):
            kind = rng.random()
            if kind < 0.8:
                start = "<p><b>" if rng.random() < 0.1 else "<p>"
                link = f' <a href="/y">{self.words(1, 4)}</a> ' if rng.random() < 0.15 else ""
                out.append(f"{start}{mark}{self.words(1, longest)}{link}" + rng.choice(["</p>", "</p>", "<br>"]))
            elif kind < 0.87:
                out.append(f"<h2>{mark}{self.words(1, 8)}</h2>")
            elif kind < 0.92:
                out.append("<ul>" + "".join(f"<li>{mark}{self.words(1, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote><p>{mark}{self.words(5, 40)}</p></blockquote>")
            elif kind < 0.97:
                cells = "".join(f"<tr><td>{mark}{self.words(1, 4)}</td><td>{mark}{self.words(1, 4)}</td></tr>" for _ in range(3))
                out.append(f"<table>{cells}</table>")
            else:
                out.append(rng.choice([self.prose("advert", 1, 20), self.prose("form", 1, 8), self.links("sidebar")]))
        inside = "".join(out)
        return self.wrap("main", inside) if rng.random() < 0.92 else inside

    def page(self) -> str:
        rng = self.rng

        def some(chance: float, *parts) -> list[str]:
            return [make() for make in parts if rng.random() < chance]

        before = some(0.5, lambda: self.prose("header", 1, 8), lambda: self.links("menu"), lambda: self.links("header"),
                      lambda: self.prose("notice", rng.randint(1, 2), 40), lambda: self.prose("advert", 1, 40))
        after = some(0.4, lambda: self.links("sidebar"), lambda: self.prose("sidebar", rng.randint(1, 4), 30),
                     lambda: self.prose("comments", rng.randint(1, 12), 80), lambda: self.prose("form", 1, 15),
                     lambda: self.prose("advert", 1, 40), lambda: self.prose("notice", 1, 30))
        rng.shuffle(before)
        rng.shuffle(after)
        if rng.random() < 0.3:
            before.append(after.pop() if after else "")
        after += some(0.8, lambda: self.prose("footer", 1, 12)) + some(0.2, lambda: self.links("footer"))
        body = "".join([*before, self.main(), *after])
        return f"<html><body>{f'<div>{body}</div>' if rng.random() < 0.3 else body}</body></html>"


def training_pages() -> Iterator[str]:
    for seed in range(PAGES):
        yield PageWriter(seed).page()
