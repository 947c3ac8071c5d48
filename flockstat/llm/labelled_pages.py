"""Labelled web pages for training the main-text extractor.

Pages are assembled from the parts that sites are commonly made of, with invented words: an
article and the menus, notices, adverts, forms and comments around and inside it.  Every
leaf block is known to be main text or not.
"""

from __future__ import annotations

import random

#: Elements, as tag and class, that hold the article.
ARTICLES = ["article", "main", "div.content", "div.article-body", "div.post", "div.entry-content", "section.story", "div.main-text", "article.post", "div.text"]

#: Elements around or inside the article whose text is not part of it, by what they hold.
SURROUNDINGS = {
    "links": ["nav", "nav.menu", "ul.navbar", "div.menu", "div.navigation", "div.breadcrumbs", "ol.breadcrumb", "div.pagination", "ul.tags",
              "div.related", "aside.related-posts", "div.share", "div.social", "ul.links", "div.toc", "header.site-header", "footer", "aside", "div.sidebar"],
    "short": ["header", "div.header", "div.banner", "footer", "div.footer", "div.copyright", "div.ad", "div.ads", "div.advert", "div.sponsored", "aside.promo",
              "div.cookie-notice", "div.cookie", "div.consent", "div.notice", "div.alert", "div.popup", "div.modal", "form", "form.search", "div.newsletter",
              "div.subscribe", "div.signup", "button", "label", "div.login", "aside", "div.widget"],
    "long": ["aside", "aside.sidebar", "div.sidebar", "div.ad", "div.advertisement", "div.cookie-banner", "div.gdpr", "div.disclaimer", "footer", "div.footer",
             "div.newsletter", "section.comments", "div.comments", "div.comment", "li.comment", "ol.comment-list", "div.reply", "div.discussion", "section.reviews",
             "div.respond", "div.notice", "form"],
}

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sa se si so ta te ti to".split()


def _words(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!"])


def _wrap(element: str, inner: str) -> str:
    tag, _, name = element.partition(".")
    return f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"


def _surrounding(rng: random.Random) -> tuple[str, list[int]]:
    """A part that is not main text, with the labels of its blocks."""
    kind = rng.choice(list(SURROUNDINGS))
    element = rng.choice(SURROUNDINGS[kind])
    if kind == "links":
        n = rng.randint(2, 6)
        items = "".join(f'<li><a href="/{i}">{_words(rng, rng.randint(1, 3))}</a></li>' for i in range(n))
        return _wrap(element, items if element[:2] in ("ul", "ol") else f"<ul>{items}</ul>"), [0] * n
    if kind == "short" or rng.random() < 0.3:
        return _wrap(element, _words(rng, rng.randint(1, 12))), [0]
    n = rng.randint(1, 4)
    return _wrap(element, "".join(f"<p>{_words(rng, rng.randint(3, 60))}</p>" for _ in range(n))), [0] * n


def _article(rng: random.Random) -> tuple[str, list[int]]:
    parts, labels = [], []
    if rng.random() < 0.8:
        parts.append(f"<h1>{_words(rng, rng.randint(1, 10))}</h1>")
        labels.append(1)
    for _ in range(rng.randint(1, 10)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{_words(rng, rng.choice([1, 3, 10, 40, 80]))}</p>")
            labels.append(1)
        elif kind < 0.82:
            parts.append(f"<h2>{_words(rng, rng.randint(1, 6))}</h2>")
            labels.append(1)
        elif kind < 0.87:
            parts.append(f"<blockquote>{_words(rng, 15)}</blockquote>")
            labels.append(1)
        elif kind < 0.92:
            parts.append(f"<ul><li>{_words(rng, 5)}</li><li>{_words(rng, 8)}</li></ul>")
            labels += [1, 1]
        else:
            part, own = _surrounding(rng)
            parts.append(part)
            labels += own
    return _wrap(rng.choice(ARTICLES), "".join(parts)), labels


def labelled_pages(n: int = 160, seed: int = 3) -> list[tuple[str, list[int]]]:
    """``n`` pages, each with a 1 or 0 per leaf block for main text or not."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        before, after = ([_surrounding(rng) for _ in range(rng.randint(0, 4))] for _ in range(2))
        parts = [*before, _article(rng), *after]
        pages.append(("<html><body>" + "".join(part for part, _ in parts) + "</body></html>", [label for _, own in parts for label in own]))
    return pages
