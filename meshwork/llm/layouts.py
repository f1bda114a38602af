"""Labelled web pages to learn from: common page layouts filled with given sentences.

Elements that hold the main text carry ``data-main="1"``, others ``data-main="0"``; the
nearest such mark counts.  Pages labelled by hand may be added in the same form.
"""

from __future__ import annotations

import random
from html import escape

#: Parts of a page around its main text: usual elements, usual names, and typical wording.
PARTS = {
    "menu": ("nav div ul header", "nav navbar menu main-menu breadcrumb site-nav topbar navigation", "Home|News|Contact|About us|Sitemap|Menu|Sports|Shop|Blog"),
    "header": ("header div", "header site-header masthead branding logo page-header", "Skip to content|Welcome|The daily page|Search|Sign in|Language"),
    "sidebar": ("aside div section", "sidebar side widget related popular recommended more-stories aside", "Most read|Related articles|You may also like|Trending|Categories|Archive|Tags"),
    "notice": ("div section aside", "cookie cookie-banner notice consent alert popup modal paywall newsletter", "We use cookies to improve this site.|Accept all|By continuing you agree to our terms.|Subscribe to our newsletter.|Please enable JavaScript.|Dismiss"),
    "advert": ("div aside section", "ad ads advert advertisement sponsored promo banner sponsor", "Advertisement|Sponsored|Buy now|Special offer|Learn more"),
    "form": ("form form div", "form login search signup contact-form subscribe", "Your email|Password|Submit|Search|Send|Remember me|Name"),
    "share": ("div ul", "share social sharing follow-us buttons", "Share|Tweet|Print|Email|Follow us|Copy link"),
    "comments": ("div section ol", "comments comment-list replies discussion responses comment", "3 comments|Reply|Leave a comment|Report|2 days ago|Anonymous wrote:|Like"),
    "footer": ("footer div", "footer site-footer copyright legal bottom colophon", "© 2024 All rights reserved|Privacy policy|Terms of use|Imprint|Back to top|Powered by"),
}
#: Elements and names that usually hold the main text.
MAIN = ("article article main div section", "article content post entry story main article-body post-content text body-text")
WRAPS = "container wrapper page row column layout inner site"


def _open(rng: random.Random, tags: str, names: str, label: str) -> tuple[str, str]:
    tag, name = rng.choice(tags.split()), rng.choice(names.split())
    # Plain containers of many pages have no telling name; elements of their own often have none.
    named = rng.random() < (0.85 if tag in ("div", "section", "ul", "ol") else 0.4)
    attribute = f' {rng.choice(["class", "id"])}="{name}"' if named else ""
    return f'<{tag}{attribute} data-main="{label}">', f"</{tag}>"


def _part(rng: random.Random, kind: str, texts: list[str]) -> str:
    tags, names, wording = PARTS[kind]
    start, end = _open(rng, tags, names, "0")
    inner, plain = [], rng.random() < 0.4
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8])):
        short = rng.choice([rng.choice(wording.split("|")), " ".join(rng.choice(texts).split()[: rng.randint(1, 6)])])
        long = kind in ("comments", "advert", "sidebar", "footer") and rng.random() < 0.5
        if long:
            short = f"{rng.choice(['', short])} {' '.join(rng.choice(texts).split()[: rng.randint(3, 60)])}"
        said = escape(short)
        shapes = ["<li><a href='#'>{}</a></li>", "<a href='#'>{}</a> ", "<p>{}</p>", "<div>{}</div>", "{} "]
        shapes += {"form": ["<label>{}</label>", "<button>{}</button>"], "sidebar": ["<h3>{}</h3>"]}.get(kind, [])
        inner.append((rng.choice(["{} ", "{} ", shapes[1]]) if plain else rng.choice(shapes[2:] if long else shapes)).format(said))
    return start + "".join(inner) + end


def _main(rng: random.Random, texts: list[str]) -> str:
    start, end = _open(rng, *MAIN, "1")
    words = rng.choice(texts).split()
    title = f"<h1>{escape(' '.join(words[: rng.randint(2, 12)]))}</h1>"
    inner = [rng.choice([title, f"<header>{title}</header>", ""])]
    for _ in range(rng.randint(1, 14)):
        words = rng.choice(texts).split()
        said = escape(" ".join(words[: rng.choice([1, 3, 8, 20, 200, 200])]))
        shapes = ["<p>{}</p>"] * 6 + ["<p><b>{}<br><p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "{}<br>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<p>{} <a href='#'>more words</a></p>"]
        inner.append(rng.choice(shapes).format(said))
        if rng.random() < 0.06:
            inner.append(_part(rng, rng.choice(["advert", "share", "sidebar"]), texts))
    return start + "".join(inner) + end


def labelled_pages(texts: list[str], count: int = 1200, seed: int = 1) -> list[str]:
    """``count`` pages in varied layouts, with sentences taken from ``texts``."""
    rng = random.Random(seed)
    texts = [t for t in texts if t.split()] or ["A short line of plain words stands here for want of any text."]
    pages = []
    for _ in range(count):
        before = [k for k in ("menu", "header", "notice", "advert", "form", "menu") if rng.random() < 0.5]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.5]
        rng.shuffle(before)
        body = "".join(_part(rng, k, texts) for k in before) + _main(rng, texts) + "".join(_part(rng, k, texts) for k in after)
        if rng.random() < 0.5:
            body = f'<div class="{rng.choice(WRAPS.split())}">{body}</div>'
        pages.append(f"<html><head><title>{escape(rng.choice(texts)[:60])}</title></head><body>{body}</body></html>")
    return pages
