"""Labelled web pages to train the main-text model on.

Pages are made up from layout patterns that sites share: menus, headers, banners,
adverts, forms, side columns, comments and footers around and inside an article.  Each
block of text is labelled by the part of the page that it was written for.  Some parts have no
telling names, and some names are misleading, so that structure has to decide.
"""

from __future__ import annotations

import random

FILLER = "lorem ipsum dolor sit amet consetetur sadipscing elitr sed diam nonumy eirmod tempor".split()

#: Containers of the main text, as (tag, attributes).
ARTICLES = [
    ("article", ""), ("article", 'class="post"'), ("main", ""), ("main", 'id="main"'),
    ("div", 'class="content"'), ("div", 'id="content"'), ("div", 'class="post-content"'),
    ("div", 'class="entry-content"'), ("div", 'class="article-body"'), ("div", 'class="story"'),
    ("section", 'class="text"'), ("div", ""), ("article", 'class="story" role="main"'),
]

#: Parts that are no main text, each by its kind of text and its containers.
OTHER_PARTS = [
    ("links", [("nav", ""), ("nav", 'class="menu"'), ("div", 'class="nav"'), ("ul", 'class="menu"'),
               ("div", 'id="menu"'), ("div", 'class="breadcrumb"'), ("div", 'class="pagination"'),
               ("div", 'class="tags"'), ("header", "")]),
    ("short", [("header", ""), ("header", 'class="site-header"'), ("div", 'class="header"'),
               ("div", 'id="header"'), ("div", 'class="masthead"')]),
    ("prose", [("div", 'class="ad"'), ("div", 'class="ads"'), ("div", 'class="advert"'),
               ("div", 'class="advertisement"'), ("div", 'class="sponsored"'), ("aside", 'class="promo"'),
               ("div", 'class="banner"'), ("div", 'id="ad-1"')]),
    ("prose", [("div", 'class="cookie-notice"'), ("div", 'class="cookie"'), ("div", 'class="consent"'),
               ("div", 'class="notice"'), ("div", 'role="alert"'), ("div", 'class="newsletter"'),
               ("div", 'id="cookie-banner"'), ("div", 'class="popup"'), ("dialog", ""),
               ("div", 'class="gdpr"'), ("div", 'class="privacy"')]),
    ("mixed", [("aside", ""), ("aside", 'class="sidebar"'), ("div", 'class="sidebar"'),
               ("div", 'id="sidebar"'), ("div", 'class="related"'), ("div", 'class="widget"'),
               ("section", 'class="related"'), ("div", 'class="share"')]),
    ("form", [("form", ""), ("form", 'class="search"'), ("form", 'id="subscribe"')]),
    ("prose", [("section", 'class="comments"'), ("div", 'class="comments"'), ("div", 'id="comments"'),
               ("div", 'class="comment"'), ("ol", 'class="comment-list"'), ("section", 'id="comments"')]),
    ("mixed", [("footer", ""), ("footer", 'class="site-footer"'), ("div", 'class="footer"'),
               ("div", 'id="footer"')]),
]

#: Elements around the article, and often around other parts too.
WRAPPERS = [("div", 'class="wrapper"'), ("div", 'class="container"'), ("div", 'id="page"'), ("main", ""), ("div", "")]
#: Share of the parts, and of the articles, whose element has no telling name.
UNNAMED = 0.17


def _words(rng: random.Random, low: int, high: int) -> str:
    text = " ".join(rng.choices(FILLER, k=rng.randint(low, high)))
    return text.capitalize() + rng.choice([".", ".", ".", "", "!"])


def _part(rng: random.Random, kind: str, tag: str, attributes: str) -> list[tuple[str, int | None]]:
    """Pieces of markup with the label of each piece that holds text."""
    kind = rng.choice(["links", "short", "prose"]) if kind == "mixed" else kind
    texts: list[tuple[str, int | None]] = []
    if kind != "form" and rng.random() < 0.25:
        texts.append((f"<h{(level := rng.randint(2, 4))}>{_words(rng, 1, 4)}</h{level}>", 0))
    for _ in range(rng.randint(1, 4)):
        if kind == "links":
            texts.append((f'<li><a href="/x">{_words(rng, 1, 4)}</a></li>', 0))
        elif kind == "form":
            texts.append((f"<label>{_words(rng, 1, 5)}</label><button>{_words(rng, 1, 2)}</button>", 0))
        else:
            words = _words(rng, 2, 9) if kind == "short" else _words(rng, 4, 60)
            texts.append((rng.choice(["<p>{}</p>", "<div>{}</div>", "{}<br>"]).format(words), 0))
    return [(f"<{tag} {attributes}>", None), *texts, (f"</{tag}>", None)]


def labelled_pages(count: int = 1000, seed: int = 12) -> list[list[tuple[str, int | None]]]:
    """Pages as lists of (markup, label): 1 main text, 0 other text, None no text."""
    rng, pages = random.Random(seed), []

    def part() -> list[tuple[str, int | None]]:
        kind, containers = rng.choice(OTHER_PARTS)
        tag, attributes = rng.choice(containers)
        if rng.random() < UNNAMED:
            tag, attributes = rng.choice(["div", "div", "section"]), ""
        return _part(rng, kind, tag, attributes)

    for _ in range(count):
        page = [piece for _ in range(rng.randint(0, 4)) for piece in part()]
        tag, attributes = rng.choice(ARTICLES)
        if rng.random() < UNNAMED:
            attributes = ""
        outer = [w for w in WRAPPERS if rng.random() < 0.15]
        if rng.random() < 0.1:  # a misleading name
            outer.append(("div", rng.choice(rng.choice(OTHER_PARTS)[1])[1]))
        sections = rng.random() < 0.15
        page += [(f"<{t} {a}>", None) for t, a in outer]
        page.append((f"<{tag} {attributes}>", None))
        if rng.random() < 0.8:
            page.append((f"<h1>{_words(rng, 3, 12)}</h1>", 1))
        for _ in range(rng.randint(1, 9)):
            block = rng.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<li>{}</li>", "<blockquote>{}</blockquote>", "<td>{}</td>", "<pre>{}</pre>"])
            if sections:
                page.append(("<section>", None))
            page.append((block.format(_words(rng, 1, rng.choice([8, 90, 90]))), 1))
            if sections:
                page += [(f"<p>{_words(rng, 10, 90)}</p>", 1), ("</section>", None)]
            if rng.random() < 0.12:
                page += part()
        page.append((f"</{tag}>", None))
        inside = rng.random() < 0.5  # later parts share the article's wrappers, or not
        ends = [(f"</{t}>", None) for t, _ in reversed(outer)]
        rest = [piece for _ in range(rng.randint(0, 4)) for piece in part()]
        page += [*rest, *ends] if inside else [*ends, *rest]
        pages.append(page)
    return pages
