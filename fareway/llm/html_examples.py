"""Labelled pages to train the extractor of main text on.

Pages are put together from parts whose role is known: article text on one
side; menus, adverts, notices, forms, comments and the like on the other. The
words are made up. Layouts and names vary as they do on the web, so that no
single tag gives an article away.
"""

from __future__ import annotations

import random

#: Marks a block of the article; taken out again before anything is learned.
MAIN = "\x01"

_ARTICLE = ["article", "post", "entry", "content", "story", "main", "text", "body", "page", ""]
#: Names of the parts around an article, by what they are.
_AROUND = {
    "menu": ["menu", "nav", "navigation", "navbar", "breadcrumb", "tabs", "topbar"],
    "header": ["header", "masthead", "banner", "top", "logo", "site header"],
    "footer": ["footer", "bottom", "copyright", "legal", "imprint", "colophon"],
    "sidebar": ["sidebar", "widget", "related", "recommended", "popular", "trending", "tags", "archive", "more"],
    "notice": ["cookie", "consent", "notice", "alert", "popup", "modal", "gdpr", "paywall", "message", "warning"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "promotion", "sponsor", "adsbox"],
    "form": ["newsletter", "subscribe", "signup", "search", "login", "contact", "form", "feedback"],
    "comments": ["comments", "comment", "replies", "discussion", "respond", "disqus", "thread", "reply"],
    "share": ["share", "social", "follow", "buttons", "toolbar", "pagination", "pager"],
}
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section", "notice": "div", "advert": "div", "share": "div"}


def _words(r: random.Random, low: int, high: int) -> str:
    return " ".join("".join(r.choice(("ka", "lo", "mi", "tu", "re", "sa", "ne", "o")) for _ in range(r.randint(1, 4))) for _ in range(r.randint(low, high)))


def _sentences(r: random.Random, low: int, high: int) -> str:
    return " ".join(_words(r, 2, 16).capitalize() + r.choice("...!?") for _ in range(r.randint(low, high)))


def _links(r: random.Random, tag: str) -> str:
    items = "".join(f"<{tag}><a href='/{_words(r, 1, 1)}'>{_words(r, 1, 4)}</a></{tag}>" for _ in range(r.randint(2, 8)))
    return f"<ul>{items}</ul>" if tag == "li" else items


def _around(r: random.Random, kind: str) -> str:
    tag = _TAGS[kind] if r.random() < 0.6 else "div"
    named = f' {r.choice(("class", "id"))}="{r.choice(_AROUND[kind])}"' if tag == "div" or r.random() < 0.6 else ""
    if kind in ("menu", "share"):
        inner = _links(r, r.choice(("li", "li", "span", "p")))
    elif kind == "footer":
        inner = r.choice(("", "<p>", "<div>")) + r.choice(("&copy; ", "", "© 2020 ")) + _words(r, 1, 4) + r.choice((" &middot; ", " ", ". ")) + _sentences(r, 1, 2)
        inner += _links(r, "li") if r.random() < 0.3 else ""
    elif kind == "form":
        inner = f"<p>{_sentences(r, 1, 2)}</p><label>{_words(r, 1, 3)}</label><input name=q><button>{_words(r, 1, 2)}</button>"
        inner = inner if tag == "form" else f"<form>{inner}</form>"
    elif kind == "comments":
        inner = f"<h3>{_words(r, 1, 3)}</h3>" + "".join(f"<{t}>{_sentences(r, 1, 5)}</{t}>" for t in r.choices(("p", "li", "div"), k=r.randint(1, 6)))
    elif kind == "sidebar":
        inner = f"<h3>{_words(r, 1, 4)}</h3>" + (_links(r, "li") if r.random() < 0.6 else f"<p>{_sentences(r, 1, 3)}</p>")
    elif kind == "header":
        site = f"<h1>{_words(r, 1, 4)}</h1>"
        inner = r.choice((site, site, site, f"<a href=/>{_words(r, 1, 3)}</a>", f"<p>{_sentences(r, 1, 1)}</p>"))
    else:
        inner = r.choice(("{}", "<p>{}</p>", "<span>{}</span>")).format(_sentences(r, 1, 3))
    return f"<{tag}{named}>{inner}</{tag}>"


def _headline(r: random.Random, headline: str, inside: str) -> str:
    """The headline, by itself or in a header of the article, with what stands there beside it."""
    h = f"<h1>{MAIN}{headline}</h1>"
    if r.random() < 0.6:
        return h
    below = f"<p>{MAIN}{_sentences(r, 1, 2)}</p>" if r.random() < 0.3 else ""
    tag, name = r.choice((("header", ""), ("header", ' class="entry-header"'))) if inside in ("article", "main") else ("div", ' class="title"')
    return f"<{tag}{name}>{h}{below}</{tag}>"


def _article(r: random.Random, headline: str) -> str:
    tag = r.choice(("article", "article", "main", "section", "div", "div"))
    name = r.choice(_ARTICLE)
    parts = [_headline(r, headline, tag)] if r.random() < 0.8 else []
    for _ in range(r.choice((1, 2, 4, 8, 12))):
        kind = r.random()
        if kind < 0.7:
            parts.append(r.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>")).format(MAIN + _sentences(r, 1, r.choice((1, 3, 9)))))
        elif kind < 0.77:
            parts.append(f"<{(h := r.choice(('h2', 'h3')))}>{MAIN}{_words(r, 1, 8)}</{h}>")
        elif kind < 0.83:
            parts.append("<ul>" + "".join(f"<li>{MAIN}{_words(r, 1, 12)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
        elif kind < 0.87:
            parts.append(f"<blockquote><p>{MAIN}{_sentences(r, 1, 2)}</p></blockquote>")
        else:
            parts.append(_around(r, r.choice(("advert", "share", "form", "sidebar", "notice"))))
    if r.random() < 0.3:
        # Readers' comments at the end or between paragraphs; what follows may be short.
        parts.insert(r.randint(1, len(parts)) if parts else 0, _around(r, "comments"))
        if r.random() < 0.3:
            parts.append(f"<p>{MAIN}{_words(r, 1, 8).capitalize()}.</p>")
    named = f' class="{name}"' if name else ""
    return f"<{tag}{named}>{''.join(parts)}</{tag}>"


def labelled_pages(n: int = 600, seed: int = 11) -> list[str]:
    """``n`` pages in which every block of the article starts with ``MAIN``."""
    r, pages = random.Random(seed), []
    for _ in range(n):
        before = [_around(r, k) for k in ("header", "menu", "notice", "advert", "sidebar", "share") if r.random() < 0.5]
        after = [_around(r, k) for k in ("share", "comments", "sidebar", "form", "advert", "notice", "footer") if r.random() < 0.45]
        headline = _words(r, 1, 10)
        article = _article(r, headline) if r.random() < 0.95 else ""
        if r.random() < 0.3:
            article = f'<div class="{r.choice(("container", "wrapper", "row", "content"))}">{article}{after.pop(0) if after else ""}</div>'
        named = r.choice((headline, headline, f"{headline} - {_words(r, 1, 3)}", _words(r, 2, 8)))
        title = f"<head><title>{named}</title></head>" if r.random() < 0.9 else ""
        pages.append(f"<html>{title}<body>{''.join(before)}{article}{''.join(after)}</body></html>")
    return pages
