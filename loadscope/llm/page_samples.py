"""Labelled web pages to train content extraction on.

The pages are made up from common layouts: an article in different elements,
with menus, notices, adverts, forms, bylines, comments and other things around
and inside it. Main blocks begin with a star.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

_SYLLABLES = "ka lo mi ten ra sul vo rin ba del po nis tu mar es in or an".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join(
        "".join(rng.choice(_SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))
    )


def _prose(rng: random.Random) -> str:
    long = rng.random() < 0.7
    text = _words(rng, 12 if long else 1, 90 if long else 12).capitalize()
    return text + rng.choice([".", ".", ".", "?", "!", ""])


def _links(rng: random.Random, n: int) -> str:
    return "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(n))


def _extras(rng: random.Random) -> list[str]:
    """Things that stand before, in or after an article and are not part of it."""
    short, text = _words(rng, 1, 8), _prose(rng)
    ad, note, side, talk, share = (
        rng.choice(names)
        for names in (
            ("ad", "ads banner", "advert", "promo", "sponsored"),
            ("cookie-notice", "notice", "consent", "popup"),
            ("sidebar", "widget", "related"),
            ("comments", "comment-list", "replies"),
            ("share", "social", "tags", "meta", "byline"),
        )
    )
    return [
        f'<div class="{ad}">{text}</div>',
        f'<div class="{ad}"><p>{text}</p></div>',
        f'<div id="{note}"><p>{text}</p><button>{short}</button></div>',
        f'<aside><h3>{short}</h3><p>{text}</p></aside>',
        f'<div class="{side}"><h3>{short}</h3><ul>{_links(rng, 4)}</ul></div>',
        f'<section class="{talk}"><h2>{short}</h2><div class="comment"><p>{text}</p></div><div class="comment"><p>{_prose(rng)}</p></div></section>',
        f'<div id="{talk}"><p>{text}</p><p>{_prose(rng)}</p></div>',
        f'<form><label>{short}</label><input name="q"><p>{text}</p><button>{short}</button></form>',
        f'<div class="{share}"><a href="/s">{short}</a> <a href="/t">{short}</a></div>',
        f'<nav class="breadcrumbs"><a href="/">{short}</a> / <a href="/a">{short}</a></nav>',
    ]


def _article(rng: random.Random) -> str:
    parts = [f"<{(tag := rng.choice(['h1', 'h1', 'h2']))}>★{_words(rng, 2, 12).capitalize()}{rng.choice(['', '.'])}</{tag}>"]
    for _ in range(rng.randint(1, 9)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>★{_prose(rng)}" + rng.choice(["</p>", "</p>", ""]))
        elif kind < 0.82:
            parts.append(f"<p><b>★{_prose(rng)}<br>")
        elif kind < 0.87:
            parts.append("<ul>" + "".join(f"<li>★{_prose(rng)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.91:
            parts.append(f"<blockquote><p>★{_prose(rng)}</p></blockquote>")
        elif kind < 0.95:
            parts.append(f"<h3>★{_words(rng, 1, 6).capitalize()}</h3>")
        else:
            parts.append(f'<p>★{_words(rng, 4, 9)} <a href="/y">{_words(rng, 1, 4)}</a> {_prose(rng)}</p>')
    if rng.random() < 0.3:
        parts.insert(rng.randint(1, len(parts)), rng.choice(_extras(rng)))
    return "".join(parts)


def labelled_pages(count: int = 400, seed: int = 11) -> Iterator[str]:
    """``count`` pages, always the same for a ``seed``."""
    rng = random.Random(seed)
    shells = [
        "<article>{}</article>", "<article>{}</article>", "<article>{}</article>", "<main>{}</main>",
        "<main><article>{}</article></main>", '<div class="content">{}</div>', '<div id="main-content">{}</div>',
        '<div class="post"><div class="entry">{}</div></div>', "<div>{}</div>", "<section>{}</section>",
    ]
    for _ in range(count):
        before = [rng.choice(_extras(rng)) for _ in range(rng.randint(0, 3))]
        after = [rng.choice(_extras(rng)) for _ in range(rng.randint(0, 3))]
        menu = rng.choice(["<nav><ul>{}</ul></nav>", '<header><ul class="menu">{}</ul></header>', '<div class="navbar"><ul>{}</ul></div>', "<ul>{}</ul>"])
        end = rng.choice(["<footer>{}</footer>", "<footer><p>{}</p></footer>", '<div class="footer">{}</div>'])
        yield (
            "<html><head><title>t</title></head><body>" + menu.format(_links(rng, rng.randint(2, 8)))
            + (f"<header><p>{_prose(rng)}</p></header>" if rng.random() < 0.2 else "")
            + "".join(before) + rng.choice(shells).format(_article(rng)) + "".join(after)
            + end.format("© " + _prose(rng)) + "</body></html>"
        )
