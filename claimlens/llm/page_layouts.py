"""Made-up web pages with known main text, from which the article extractor learns.

Pages are put together at random from the parts that web pages have: an article in
one of many wrappers, and menus, headers, footers, sidebars, notices, adverts,
forms, comments and links to other articles around and within it.  The letters of
a word tell whether it belongs to the article; features of nodes don't look at
letters, so this only serves to label them.
"""

from __future__ import annotations

import random

CONTENT_LETTERS, OTHER_LETTERS = "abcdefghijklm", "nopqrstuvwxyz"

_WRAPPERS = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "{}", "<div>{}</div>",
    '<div class="content">{}</div>', '<div id="main">{}</div>', '<div class="post-body">{}</div>',
    '<section class="story">{}</section>', '<div class="wrap"><div class="entry-content">{}</div></div>',
    '<div class="container"><div class="row"><div class="col-8">{}</div></div></div>',
    '<article class="post"><div class="text">{}</div></article>')
_NAMED = {
    "navigation": ("<nav>{}</nav>", '<div class="menu">{}</div>', '<ul class="breadcrumb">{}</ul>', '<div id="navbar">{}</div>',
                   '<div class="pagination">{}</div>', '<div role="navigation">{}</div>'),
    "header": ("<header>{}</header>", '<div id="header">{}</div>', '<div class="masthead">{}</div>', '<div class="site-header">{}</div>'),
    "footer": ("<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="site-footer">{}</div>', '<div class="copyright">{}</div>'),
    "side": ("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div class="widget">{}</div>', '<div class="related">{}</div>',
             '<section class="recommended">{}</section>'),
    "advert": ('<div class="ad">{}</div>', '<div class="ads-box">{}</div>', '<div id="advert">{}</div>', '<p class="sponsored">{}</p>',
               '<aside class="promo">{}</aside>', '<section class="advertisement">{}</section>'),
    "notice": ('<div class="cookie-notice">{}</div>', '<div id="consent">{}</div>', '<div class="alert">{}</div>',
               '<div class="newsletter">{}</div>', '<section class="popup">{}</section>', '<div class="notice">{}</div>'),
    "form": ("<form>{}</form>", '<form class="search">{}</form>', '<div class="login"><form>{}</form></div>'),
    "comment": ('<div class="comments">{}</div>', '<section id="comments">{}</section>', '<ol class="comment-list">{}</ol>',
                '<div id="disqus">{}</div>', '<div class="replies">{}</div>'),
    "share": ('<div class="share">{}</div>', '<ul class="social">{}</ul>', '<div class="tags">{}</div>'),
}


class Page:
    """One page; all choices come from the seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, letters: str, low: int, high: int) -> str:
        r = self.random
        count = round(low * (high / low) ** r.random())
        found = ["".join(r.choices(letters, k=r.randint(1, 9))) + r.choices(("", ",", "."), (12, 1, 1))[0] for _ in range(count)]
        return " ".join(found) + r.choice((".", ""))

    def article(self) -> str:
        r, own = self.random, CONTENT_LETTERS
        parts = [f"<h1>{self.words(own, 1, 12)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice((0, 1, 1, 2, 4, 8, 14)) or not parts):
            kind = r.random()
            text = self.words(own, 1, 150)
            if kind < 0.72:
                bold = r.random()
                parts.append(f"<p><b>{text}<br>" if bold < 0.1 else f"<p>{text}</p>" if bold < 0.8 else
                             f'<p>{text} <a href="/x">{self.words(own, 1, 4)}</a> {self.words(own, 1, 30)}</p>')
            elif kind < 0.8:
                parts.append(f"<h2>{self.words(own, 1, 8)}</h2>")
            elif kind < 0.87:
                parts.append("<ul>" + "".join(f"<li>{self.words(own, 1, 20)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote><p>{text}</p></blockquote>")
            elif kind < 0.96:
                parts.append(f"<div>{text}</div>")
            else:
                cells = "".join(f"<td>{self.words(own, 1, 4)}</td>" for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr><tr>{cells}</tr></table>")
            if r.random() < 0.06:
                parts.append(self.other(r.choice(("advert", "share", "side", "notice"))))
        return r.choice(_WRAPPERS).format("".join(parts))

    def other(self, kind: str) -> str:
        r, own = self.random, OTHER_LETTERS
        if kind in ("navigation", "share") or kind in ("side", "header", "footer") and r.random() < 0.5:
            links = "".join(f'<li><a href="/x">{self.words(own, 1, 5)}</a></li>' for _ in range(r.randint(2, 9)))
            inside = links if r.random() < 0.3 else f"<ul>{links}</ul>"
        elif kind == "form":
            inside = f"<label>{self.words(own, 1, 6)}</label><input><button>{self.words(own, 1, 2)}</button>"
        elif kind == "comment":
            inside = "".join(f"<div><b>{self.words(own, 1, 2)}</b><p>{self.words(own, 2, 60)}</p></div>" for _ in range(r.randint(1, 6)))
        else:
            text = self.words(own, 1, 40)
            inside = r.choice((text, f"<p>{text}</p>", f"<h3>{self.words(own, 1, 4)}</h3><p>{text}</p>"))
        return r.choice(_NAMED[kind]).format(inside)

    def html(self) -> str:
        r = self.random
        if r.random() < 0.1:  # a text without anything around it
            return r.choice(("{}", "<body>{}</body>")).format(self.article())
        before = [self.other(k) for k in ("header", "navigation", "notice", "advert", "form", "side") if r.random() < 0.4]
        after = [self.other(k) for k in ("share", "comment", "side", "advert", "form", "notice", "footer") if r.random() < 0.4]
        r.shuffle(before)
        article = self.article() if r.random() < 0.97 else ""
        return f"<html><head><title>x</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"
