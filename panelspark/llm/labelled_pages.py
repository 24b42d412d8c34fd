"""Labelled pages for training the page-text model.

All pages are made up. Each is composed from a layout of the kinds found on
news sites, blogs, documentation and forums; ``<!--main-->`` and
``<!--/main-->`` mark its main text. The texts are invented words, so that a
model learns from structure and not from a language.
"""

from __future__ import annotations

import random

# What surrounds an article: how each part opens and what it holds.
ABOVE = [
    '<nav>{links}</nav>', '<div class="menu">{links}</div>', '<header><a href="/">{short}</a>{links}</header>', '<ul id="navigation" class="nav">{links}</ul>',
    '<div class="ad">{line}</div>', '<div class="advert banner">{line}</div>', '<div id="cookie-notice" class="cookie notice"><p>{line}</p><button>{short}</button></div>',
    '<div class="breadcrumbs">{links}</div>', '<form class="search"><input name="q"><button>{short}</button></form>', '<div role="banner">{short}</div>', '<header><h1>{short}</h1><p>{line}</p></header>',
    '<aside class="alert notice"><p>{line}</p></aside>', '<div class="topbar">{line}</div>', '<header class="site-header"><p>{text}</p></header>',
]
WITHIN = [
    '<div class="ad">{line}</div>', '<aside><h3>{short}</h3><p>{line}</p></aside>', '<div class="share social">{links}</div>', '<form class="newsletter subscribe"><p>{line}</p><label>{short}</label></form>',
    '<div class="related">{links}</div>', '<div class="sponsored promo"><p>{text}</p></div>', '<nav class="toc">{links}</nav>',
]
BELOW = [
    '<footer>&copy; {short} &middot; {line}</footer>', '<footer><p>{text}</p>{links}</footer>', '<div class="footer">{line}</div>', '<aside class="sidebar"><h3>{short}</h3>{links}<p>{text}</p></aside>', '<div id="sidebar"><p>{text}</p></div>',
    '<section class="comments"><h3>{short}</h3><div class="comment"><p>{text}</p></div><div class="comment"><p>{line}</p></div></section>', '<div id="comments"><ol><li class="comment-body"><p>{text}</p></li></ol></div>',
    '<div class="related-posts">{links}</div>', '<form action="/login"><label>{short}</label><p>{line}</p></form>', '<div class="advertisement"><p>{text}</p></div>', '<div class="cookie-banner consent"><p>{text}</p></div>',
    '<div class="popup modal newsletter"><p>{line}</p></div>', '<div role="contentinfo">{line}</div>', '<div class="widget">{links}</div>', '<section id="disqus_thread" class="reader-comments"><p>{text}</p><p>{text}</p></section>',
]
HOLDERS = [
    ("<article>", "</article>"), ("<main><article>", "</article></main>"), ("<main>", "</main>"), ('<div class="content">', "</div>"), ('<div id="main-content" class="post">', "</div>"),
    ('<div class="article-body entry">', "</div>"), ('<section class="story text">', "</section>"), ('<div class="page"><div class="column">', "</div></div>"), ('<div role="main">', "</div>"), ("<div>", "</div>"), ("", ""),
]
MAIN = ["<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{line}</p>", "<p><b>{text}</b><br>", "<h2>{short}</h2>", "<blockquote><p>{line}</p></blockquote>", "<ul><li>{line}</li><li>{line}</li></ul>", "<pre>{line}</pre>", "<p>{text} <a href='/x'>{short}</a> {line}</p>", "<table><tr><td>{short}</td><td>{short}</td></tr></table>", "<figure><figcaption>{line}</figcaption></figure>", "<div>{text}</div>", "<p>{short}</p>"]
SYLLABLES = "ba ko ri mun tel sar ive lo den pha qui zor as em ul ort ny wex".split()


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """``count`` pages, the same ones for the same seed."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(draw.randint(low, high))]
        return " ".join(made).capitalize()

    def fill(part: str) -> str:
        while "{" in part:
            part = part.replace("{links}", "<ul>" + "".join(f'<li><a href="/{k}">{words(1, 3)}</a></li>' for k in range(draw.randint(2, 7))) + "</ul>", 1)
            part = part.replace("{text}", words(12, 90) + ".", 1).replace("{line}", words(4, 14) + ".", 1).replace("{short}", words(1, 5), 1)
        return part

    pages = []
    for _ in range(count):
        opening, closing = draw.choice(HOLDERS)
        title = words(3, 12)
        body = [f"<h1>{title}</h1>"] if draw.random() < 0.8 else []
        body += [fill(x) for x in draw.choices(MAIN, k=draw.choice((1, 2, 3, 5, 8, 13)))]
        marked = [f"<!--main-->{x}<!--/main-->" for x in body]
        for part in draw.sample(WITHIN, draw.choice((0, 0, 0, 1, 2))):
            marked.insert(draw.randint(1, len(marked)), fill(part))
        above, below = draw.sample(ABOVE, draw.randint(0, 4)), draw.sample(BELOW, draw.randint(0, 4))
        pages.append(f"<!DOCTYPE html><html><head><title>{title}</title></head><body>" + "".join(map(fill, above)) + opening + "".join(marked) + closing + "".join(map(fill, below)) + "</body></html>")
    return pages
