"""Pages written to train the extraction of main text; the content is made up.

``data-main="1"`` marks a block as main text and ``"0"`` as anything else; blocks
inside take the label over.  ``PAGES`` are written by hand.  ``composed_pages`` puts
many more together from parts, in layouts that range from telling element names to
plain, nameless blocks and text that stands directly in the body.
"""

from __future__ import annotations

import random

_HEAD = '<head><meta charset="utf-8"><title>A page</title></head>'
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/about">About us</a></li></ul>'
_STORY = (
    "<p>The river rose by two metres overnight, and the lower town was closed to traffic in the morning.</p>"
    "<p>Nobody was hurt.</p><p>Helpers filled <b>four thousand</b> sandbags, said the mayor, who had walked <a href='/dam'>the dam</a> twice before dawn. "
    "Further rain is expected on Friday, but less than last week.</p>"
)
_LIST = "<ul><li>Flour, 500 grams</li><li>Water</li><li>Two spoons of salt and some patience</li></ul>"
_COMMENTS = (
    '<div class="comment"><p>Great article, thank you!</p></div><div class="comment"><p>I was there and it was not as bad as you write. '
    "The water only reached the second step of the town hall.</p></div>"
)
#: Names that designers give to what is not main text, also where it stands within an article.
_ASIDES = "ad ads advert advertisement banner promo sponsored share social related newsletter notice cookie popup sidebar menu comments comment toolbar".split()
_INTERRUPTED = "".join(
    f'<p>The road to the mill number {n} is open again.</p><div class="{name}" data-main="0"><p>Order a garden chair today.</p></div><div><p>It was repaired.</p></div>'
    for n, name in enumerate(_ASIDES)
)

PAGES = (
    f'<html>{_HEAD}<body><article data-main="1"><h1>Roads</h1>{_INTERRUPTED}</article></body></html>',
    f'<html>{_HEAD}<body><main data-main="1">{_INTERRUPTED}</main></body></html>',
    f'<html>{_HEAD}<body><nav>{_MENU}</nav><div class="ad">Buy two, get one free.</div><article data-main="1"><h1>River rises</h1>{_STORY}</article>'
    f'<footer>&copy; The Daily &middot; All rights reserved</footer></body></html>',
    f'<html>{_HEAD}<body><header><h1>The Daily</h1>{_MENU}</header><main data-main="1"><h1>River rises</h1>{_STORY}<h2>What next</h2><p>Wait.</p>'
    f'<div class="ad" data-main="0"><p>Cheap flights to the sun, book today.</p></div><p>The end.</p></main>'
    f'<aside class="sidebar"><h3>Most read</h3>{_MENU}<p>Our newsletter brings you the best stories every day.</p></aside><footer><p>Imprint and privacy</p></footer></body></html>',
    f'<html>{_HEAD}<body><div id="header"><div class="logo">Bread and more</div><div class="menu">{_MENU}</div></div><div id="content" data-main="1"><h1>Plain bread</h1>'
    f'<p>This is how my grandmother made it.</p>{_LIST}<p>Bake for an hour.</p></div><div id="sidebar"><p>About me: I bake and I write about it in the evening.</p></div>'
    f'<div id="comments"><h3>Comments</h3>{_COMMENTS}<form class="comment-form"><label>Your name</label><button>Send</button></form></div><div id="footer"><p>Made with love</p></div></body></html>',
    f'<html>{_HEAD}<body><div class="cookie-notice"><p>We use cookies to improve your visit. By going on you agree to our terms.</p><button>Accept</button></div>'
    f'<nav class="navbar">{_MENU}</nav><article data-main="1"><header><h1>River rises</h1></header><section><h2>In the night</h2>{_STORY}</section>'
    f'<section class="comments" data-main="0"><h2>Readers say</h2>{_COMMENTS}</section><aside data-main="0"><p>Read more about the flood of last year in our archive.</p></aside></article>'
    f'<footer class="site-footer">{_MENU}</footer></body></html>',
    f'<html>{_HEAD}<body><div class="banner notice"><p>This site will be down on Sunday.</p></div><div class="wrapper"><div class="main" data-main="1"><div class="post"><h2>Two tables</h2>'
    f'<table><tr><th>Year</th><th>Height</th></tr><tr><td>1998</td><td>3.1</td></tr><tr><td>2013</td><td>4</td></tr></table><blockquote><p>I never saw it so high.</p></blockquote>'
    f'<div class="share" data-main="0"><ul><li><a href="#">Share</a></li><li><a href="#">Print</a></li></ul></div><p>A last word.</p></div></div>'
    f'<div class="related"><h3>Related</h3>{_MENU}</div></div><div class="popup newsletter"><form><p>Subscribe to our newsletter for free.</p></form></div></body></html>',
    f'<html>{_HEAD}<body><nav class="breadcrumb"><a href="/">Home</a> / <a href="/k">Kitchen</a></nav><section class="article-body" data-main="1"><h1>Soup</h1><p>Short.</p><p>Stir.</p>'
    f'<ol><li>Cut the leek.</li><li>Boil it.</li></ol><pre>1 leek\n2 cups</pre><form class="search" data-main="0"><label>Search</label><p>Find a recipe</p></form>'
    f'<div class="advert sponsored" data-main="0"><p>The best pots are made by our partner, and only this week they cost half.</p></div><figure><figcaption>The soup.</figcaption></figure></section>'
    f'<div class="footer-links">{_MENU}</div></body></html>',
    f'<html>{_HEAD}<body><header class="top">{_MENU}</header><form action="/login"><p>Log in to read on without limits</p><label>Name</label></form><article data-main="1"><h1>No</h1><p>No.</p></article>'
    f'<div class="ads"><p>Lose weight while you sleep, doctors are amazed by this trick.</p></div><div class="promo"><p>Three months for one euro.</p></div>'
    f'<section id="comments">{_COMMENTS}</section><footer><div><p>Published by a small house in a large town, since 1921, every day but Sunday.</p></div></footer></body></html>',
    f'<html>{_HEAD}<body><div class="alert"><p>Please turn off your ad blocker.</p></div><div role="navigation">{_MENU}</div><div class="content" data-main="1"><div><div><p>Nested deep.</p>{_STORY}</div></div>'
    f'<dl><dt>Dam</dt><dd>A wall against water</dd></dl></div><div role="complementary"><p>Written by our reporter, who has lived by the river for years.</p></div>'
    f'<div role="contentinfo"><p>Contact and terms</p></div></body></html>',
)

#: Parts of a page beside its article: elements (usual ones several times) and names that designers use for them.
PARTS = {
    "menu": ("nav nav nav div ul", "nav menu navbar navigation breadcrumb tabs links"),
    "header": ("header header header div", "header masthead top logo branding"),
    "footer": ("footer footer footer div", "footer bottom colophon imprint legal copyright"),
    "sidebar": ("aside aside aside div", "sidebar aside widget rail secondary column"),
    "advert": ("div aside section", "ad ads advert advertisement banner promo sponsored sponsor"),
    "notice": ("div section dialog", "cookie notice consent popup alert newsletter modal subscribe gdpr"),
    "related": ("div section aside", "related share social recommended tags trending"),
    "comments": (
        "div section ol",
        "comments comment responses response replies reply disqus discussion feedback respond reactions guestbook "
        "kommentare commentaires comentarios",
    ),
    "form": ("form", "form search login signup"),
}
STORY_NAMES = "content article post entry main text body story".split()
#: How a page tells its parts apart: by elements, by names, by names unknown to the model, by nothing,
#: by the cells of a table, with the article's text directly in the body, or as an article without a page.
LAYOUTS = ("elements", "names", "unknown", "plain", "table", "bare", "fragment")
_WORDS = "a the of river town bread and in mayor water it was old house we they under stone seldom because morning window".split()


class _Author:
    """Writes the parts of one page at random."""

    def __init__(self, rng: random.Random, layout: str):
        self.rng, self.layout = rng, layout

    def words(self, fewest: int, most: int) -> str:
        return " ".join(self.rng.choices(_WORDS, k=self.rng.randint(fewest, most)))

    def prose(self, sentences: int) -> str:
        return " ".join(self.words(4, 22).capitalize() + self.rng.choice("....!?:") for _ in range(sentences))

    def name(self, known: list[str]) -> str:
        if self.layout == "unknown":
            known = ["".join(self.rng.choices("bcdfgklmnprstvz", k=5)) for _ in range(2)]
        elif self.layout != "names" and self.rng.random() < 0.8:
            return ""
        return f' {self.rng.choice(["class", "id"])}="{self.rng.choice(known)}"'

    def links(self) -> str:
        found = [f'<a href="/{n}">{self.words(1, 4)}</a>' for n in range(self.rng.randint(3, 9))]
        style = self.rng.randrange(3)
        return f"<ul>{''.join(f'<li>{a}</li>' for a in found)}</ul>" if style else self.rng.choice([" | ", " ", "<br>"]).join(found)

    def inside(self, kind: str) -> str:
        short = self.words(2, 9) + self.rng.choice(["", ".", "!"])
        if self.layout in ("elements", "names") and self.rng.random() < 0.5:
            short = self.prose(self.rng.randint(1, 4))  # only its element or name tells it from an article
        if kind == "comments":
            said = (f"{self.rng.choice(['', '<p>Ann</p>'])}<p>{self.prose(self.rng.randint(1, 5))}</p>" for _ in range(self.rng.randint(1, 6)))
            title = self.rng.choice(["", f"<h3>{self.words(1, 2)}</h3>"])
            return title + (self.rng.choice(["".join, "<hr>".join])(said) if self.rng.random() < 0.5 else "".join(f"<div{self.name(['comment', 'reply', 'item'])}>{c}</div>" for c in said))
        if kind == "form":
            return f"<label>{short}</label><select><option>{self.words(1, 3)}<option>{self.words(1, 3)}</select><p>{short}</p><button>{self.words(1, 2)}</button>"
        if kind in ("menu", "related"):
            return self.links()
        if kind == "sidebar":
            return f"<h3>{self.words(1, 3)}</h3>{self.links()}<p>{short}</p>"
        if kind == "header":
            return f"<h1>{self.words(1, 3)}</h1>" + self.rng.choice(["", self.links()])
        if kind == "footer":
            return self.rng.choice([f"&copy; {short}", f"<p>{short}</p>", f"<p>&copy; {short}</p>{self.links()}"])
        return self.rng.choice([short, f"<p>{short}</p>", f"<p>{short}</p><button>{self.words(1, 2)}</button>"])

    def part(self, kind: str) -> str:
        elements, names = PARTS[kind]
        # Reader comments and forms look like an article's text where nothing names them, so something always does.
        name = self.name(names.split()) if kind != "comments" else f' {self.rng.choice(["class", "id"])}="{self.rng.choice(names.split())}"'
        element = self.rng.choice(elements.split()) if self.layout == "elements" or kind == "form" else "div"
        if element in ("div", "section", "dialog", "ol") and self.layout == "elements" and not name:
            name = f' class="{" ".join(self.rng.choices(names.split(), k=2))}"'
        return f'<{element}{name} data-main="0">{self.inside(kind)}</{element}>'

    def story(self) -> str:
        title = f"<h1>{self.words(2, 9)}</h1>" if self.rng.random() < 0.8 else ""
        if self.layout in ("plain", "unknown", "bare", "fragment") and self.rng.random() < 0.5:
            return title + "<br><br>".join(self.prose(self.rng.randint(2, 6)) for _ in range(self.rng.choice([1, 2, 4, 8, 16])))
        if self.layout in ("elements", "names") and self.rng.random() < 0.5:
            return title + f"<p>{self.words(1, 6)}.</p>"
        blocks = []
        for _ in range(self.rng.choice([1, 2, 4, 8, 16])):
            kind = self.rng.random()
            if kind < 0.7:
                blocks.append(f"<p>{self.prose(self.rng.randint(1, 6))}</p>")
            elif kind < 0.78:
                blocks.append(f"<h2>{self.words(1, 6)}</h2><p>{self.prose(2)}</p>")
            elif kind < 0.84:
                blocks.append(f"<ul>{''.join(f'<li>{self.words(1, 12)}</li>' for _ in range(4))}</ul>")
            elif kind < 0.88:
                blocks.append(f"<table><tr><th>{self.words(1, 2)}<th>{self.words(1, 2)}<tr><td>{self.words(1, 3)}<td>12</table>")
            elif kind < 0.92:
                blocks.append(f"<blockquote><p>{self.prose(1)}</p></blockquote>")
            elif kind < 0.96:
                blocks.append(self.rng.choice(['<button data-main="0">{}</button>', '<select data-main="0"><option>{}</select>']).format(self.words(1, 4)))
            else:
                blocks.append(self.part(self.rng.choice(["advert", "form", "related"])))
        return title + "".join(blocks)

    def page(self) -> str:
        chosen = [k for k in ("notice", "header", "menu", "advert") if self.rng.random() < 0.6]
        before = "".join(map(self.part, chosen))
        after = "".join(self.part(k) for k in ("related", "form", "comments", "sidebar", "footer") if self.rng.random() < 0.7)
        story = self.story()
        if self.layout == "fragment":
            return f'<html data-main="1">{story}'
        if self.layout == "bare":
            return f'<html>{_HEAD}<body data-main="1">{before}{story}{after}</body></html>'
        if self.layout == "table":
            side = f'<td data-main="0">{self.links()}</td>'
            body = f'{before}<table><tr>{side}<td data-main="1">{story}</td></tr></table>{after}'
        else:
            element = self.rng.choice(["article", "main", "section"]) if self.layout == "elements" else "div"
            body = f'{before}<{element}{self.name(STORY_NAMES)} data-main="1">{story}</{element}>{after}'
        for _ in range(self.rng.randrange(3)):
            body = f"<div{self.name(['wrapper', 'container', 'page', 'site'])}>{body}</div>"
        return f"<html>{_HEAD}<body>{body}</body></html>"


def composed_pages(layouts: tuple[str, ...] = LAYOUTS, each: int = 40, seed: int = 1) -> tuple[str, ...]:
    """``each`` labelled pages of every layout, always the same for a seed.

    There are three times as many of the layouts with telling elements and names, which
    have to outweigh what the amount of text says.
    """
    counts = {layout: each * (3 if layout in ("elements", "names") else 1) for layout in layouts}
    return tuple(_Author(random.Random(f"{seed} {layout} {n}"), layout).page() for layout in layouts for n in range(counts[layout]))
