"""Made-up page layouts whose blocks are known to be article text or not.

The block labeller learns from these. Texts come from real pages, and only the
arrangement and the names of the elements are invented.
"""

from __future__ import annotations

from html import escape

import numpy as np

# Marks put before a text to find its block again after parsing.
ARTICLE, OTHER = "\ue001", "\ue002"

CONTENT = "content post entry story article body text main page".split()
# Names that surround text outside the article, by what it is.
AROUND = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs toc links".split(),
    "header": "header masthead top topbar site-header branding logo".split(),
    "footer": "footer bottom site-footer copyright legal colophon".split(),
    "sidebar": "sidebar aside widget related recommended trending popular rail".split(),
    "notice": "notice cookie cookies consent banner alert message popup modal newsletter subscribe disclaimer".split(),
    "advert": "ad ads advert advertisement sponsored promo promotion sponsor".split(),
    "form": "form search login signup contact-form".split(),
    "comments": "comments comment replies reply discussion responses respond disqus reader-comments comment-list".split(),
    "share": "share social tags author-box byline meta pagination".split(),
}
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}


def layout(texts: list[str], rng: np.random.Generator) -> str:
    """One page with an article, and menus, notices and the like around and inside it."""
    pick = lambda options: options[rng.integers(len(options))]
    chance = lambda share: rng.random() < share

    def words(most: int) -> str:
        parts = pick(texts).split()
        start = rng.integers(max(1, len(parts) - most))
        return escape(" ".join(parts[start : start + rng.integers(1, most + 1)]))

    def around(kind: str) -> str:
        name = pick(AROUND[kind])
        tag = ELEMENTS.get(kind) if chance(0.5) else pick(["div", "section", "ul" if kind == "menu" else "div"])
        tag = tag or "div"
        named = f' {pick(["class", "id"])}="{name}"' if tag in ("div", "section", "ul") or chance(0.4) else ""
        if kind == "menu" or (kind in ("sidebar", "footer", "share") and chance(0.4)):
            items = "".join(f"<li><a href='#'>{OTHER}{words(3)}</a></li>" for _ in range(rng.integers(2, 8)))
            inner = items if tag == "ul" else f"<ul>{items}</ul>"
        else:
            wrap = (lambda x: f"<p>{x}</p>") if chance(0.6) else (lambda x: f"<div>{x}</div>")
            size = 60 if kind in ("comments", "notice", "advert", "sidebar") else 12
            inner = "".join(wrap(OTHER + words(size)) for _ in range(rng.integers(1, 5)))
            inner = inner if chance(0.7) else OTHER + words(size)
        return f"<{tag}{named}>{inner}</{tag}>"

    def paragraph() -> str:
        text = ARTICLE + words(pick([4, 20, 120, 120]))
        kind = rng.random()
        if kind < 0.7:
            return f"<p>{text}</p>" if chance(0.8) else f"<p><b>{text}<br>"
        if kind < 0.8:
            return f"<{pick(['h2', 'h3'])}>{text}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{ARTICLE}{words(15)}</li>" for _ in range(rng.integers(1, 5))) + "</ul>"
        return f"<{pick(['blockquote', 'pre', 'div'])}>{text}</div>"

    body = [f"<h1>{ARTICLE}{words(12)}</h1>"] if chance(0.8) else []
    for _ in range(rng.integers(1, 14)):
        body.append(paragraph())
        if chance(0.08):
            body.append(around(pick(["advert", "notice", "share", "sidebar", "form"])))
    if chance(0.25):
        body.append(around("comments"))
    tag = pick(["article", "article", "main", "div", "section"])
    named = f' class="{pick(CONTENT)}"' if tag in ("div", "section") or chance(0.3) else ""
    article = f"<{tag}{named}>{''.join(body)}</{tag}>"
    before = [around(kind) for kind in ("header", "menu", "notice", "advert", "form", "sidebar") if chance(0.4)]
    after = [around(kind) for kind in ("share", "comments", "sidebar", "advert", "notice", "form", "footer") if chance(0.4)]
    page = "".join([*before, article, *after])
    return f"<html><body>{f'<div class=wrapper>{page}</div>' if chance(0.3) else page}</body></html>"
