"""Made-up page layouts with known articles, as examples for learning to tell an article from the rest of a page.

They vary what sites vary: elements and class names, the order of parts, how long they are, and whether
menus, adverts, notices, forms and readers' comments stand beside the article or within it.
"""

from __future__ import annotations

import random

#: Class names by the part of a page that sites use them for.
PARTS = {
    "article": "article content post entry story body text main-content post-body article-text entry-content page-content",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs site-menu topnav tabs pagination pager toc",
    "header": "header masthead site-header top banner-top logo brand page-header",
    "footer": "footer site-footer bottom copyright legal colophon imprint page-footer",
    "sidebar": "sidebar side aside related recommended more-stories widget rail teaser popular trending",
    "notice": "notice cookie cookies consent cookie-banner gdpr privacy-notice popup modal overlay alert paywall notification disclaimer",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner adslot ad-container outbrain",
    "form": "form newsletter subscribe signup login search search-form contact-form poll feedback",
    "comments": "comments comment comment-list reader-comments discussion replies reply responses disqus thread respond",
    "share": "share social share-bar sharing tags meta byline author-box follow",
}
#: Elements that stand for a part, besides plain ones.
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section", "notice": "dialog", "advert": "aside"}
SYLLABLES = "an be do el fi go ha in ka lo mi na or pe ra so ti um ve wa".split()


class Layout:
    """One page in the making, and the lines of its article so far."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.lines: list[str] = []

    def words(self, low: int, high: int) -> str:
        chosen = ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(self.random.randint(low, high))]
        return " ".join(chosen).capitalize()

    def paragraph(self, article: bool) -> str:
        text = self.words(*self.random.choice([(1, 3), (4, 20), (20, 120)])) + self.random.choice([".", ".", ".", "!", "?", ""])
        if article:
            self.lines.append(text)
        return text

    def wrapped(self, part: str, inner: str) -> str:
        """`inner` in an element that names its part by its tag, its class or both."""
        tag = self.random.choice(["div", "div", "section", ELEMENTS.get(part, "div")])
        name = self.random.choice(PARTS[part].split())
        name = self.random.choice([name, name, name.title().replace("-", ""), f"{name}-{self.random.randint(1, 9)}", f"c{self.random.randint(1, 99)} {name}"])
        bare = tag == ELEMENTS.get(part) and self.random.random() < 0.5
        return f"<{tag}>{inner}</{tag}>" if bare else f'<{tag} {self.random.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(self.random.randint(2, 9))]
        return self.random.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", " ".join(items), "".join(f"<p>{x}</p>" for x in items)])

    def other(self, part: str) -> str:
        """A part that is not the article."""
        text = f"<p>{self.paragraph(False)}</p>"
        plain = self.random.choice([self.paragraph(False), text, text * 2])
        inner = {
            "menu": self.links,
            "sidebar": lambda: f"<h3>{self.words(1, 4)}</h3>" + self.random.choice([self.links(), plain]),
            "footer": lambda: self.random.choice(["&copy; ", "", ""]) + plain + self.random.choice([self.links(), ""]),
            "share": lambda: self.random.choice([self.links(), plain]),
            "form": lambda: f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>" + self.random.choice([plain, ""]),
            "comments": lambda: f"<h3>{self.words(1, 3)}</h3>" + "".join(self.wrapped("comments", f"<p>{self.paragraph(False)}</p>") for _ in range(self.random.randint(1, 5))),
        }.get(part, lambda: plain)()
        return self.wrapped(part, inner)

    def article(self) -> str:
        """The article with its headline, mostly paragraphs, and sometimes other parts in between."""
        parts = []
        for i in range(self.random.randint(1, 12)):
            kind = self.random.random()
            if not i and kind < 0.8:
                parts.append(f"<h1>{self.paragraph(True)}</h1>")
            elif kind < 0.75:
                parts.append(f"<p>{self.paragraph(True)}</p>")
            elif kind < 0.85:
                tag = self.random.choice(["h2", "h3", "blockquote", "figcaption", "pre"])
                parts.append(f"<{tag}>{self.paragraph(True)}</{tag}>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{self.paragraph(True)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.93:
                parts.append("<table><tr>" + "".join(f"<td>{self.paragraph(True)}</td>" for _ in range(3)) + "</tr></table>")
            else:
                parts.append(self.other(self.random.choice(["advert", "share", "sidebar", "form", "notice", "menu"])))
        if self.random.random() < 0.2:
            parts.append(self.other(self.random.choice(["comments", "share", "footer"])))
        inner = "".join(parts)
        tag = self.random.choice(["article", "main", "div", "div", "section"])
        name = self.random.choice(PARTS["article"].split())
        return f"<{tag}>{inner}</{tag}>" if tag in ("article", "main") and self.random.random() < 0.6 else f'<{tag} class="{name}">{inner}</{tag}>'


def labelled_page(seed: int) -> tuple[str, str]:
    """A page and its article's text."""
    page = Layout(seed)
    pick = page.random
    before = [page.other(p) for p in ("notice", "header", "menu", "advert", "sidebar") if pick.random() < 0.5]
    middle = page.article()
    after = [page.other(p) for p in ("share", "comments", "form", "sidebar", "advert", "footer", "notice") if pick.random() < 0.4]
    if pick.random() < 0.5:
        middle = f'<div class="{pick.choice(["wrapper", "container", "page", "row", "layout"])}">{middle}{"".join(after[:2])}</div>'
        after = after[2:]
    return f"<html><head><title>{page.words(2, 8)}</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>", "\n".join(page.lines)
