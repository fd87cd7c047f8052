"""Split an HTML page into its blocks of text, and build labelled example pages.

A block is the text between two borders of block-level elements; markup, scripts and
styles are no text.  Each block carries features of its text and of its ancestor elements: what
the nearest telling one is (a menu, a footer, an article; by tag name or words of class and id),
what that one stands in, and what lies farther out, each weighed on its own.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html.parser import HTMLParser

_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = set("script style noscript template title svg iframe object canvas math".split())
_HEAD = set("base link meta noscript script style template title".split())  # all that can stand in a head
# an element of the second kind ends where one of the first kind begins
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HINT = re.compile(
    r"(nav|menu|breadcrumb|pag(?:er|ination))|(head(?:er)?$|masthead|top)|(foot|copyright|legal)|"
    r"(side|widget|related|recommend|popular)|(cookie|notice|consent|gdpr|alert|popup|modal|newsletter|subscribe)|"
    r"(ads?$|adv|banner|sponsor|promo)|(comment|respon[ds]|discuss|disqus|reply)|(shar(?:e|ing)|social|follow)|"
    r"(form|search|login|signup)|(article|content|main|post|entry|story|text|body)")
_HINTS = ("nav", "head", "foot", "side", "notice", "ad", "comment", "share", "form", "content")
_TAGS = {"nav": "nav", "header": "head", "footer": "foot", "aside": "side", "form": "form", "article": "content", "main": "content"}
_PLAIN = {"html", "body", "div", "section", *_TAGS}
# "has-sidebar" tells of a neighbour, not of the element itself
_ABOUT_OTHERS = re.compile(r"(?:has|with|without|no|is|js)[-_]", re.I)
LABEL = "data-main"


@dataclass
class Block:
    """Text of a block, its features, and in example pages whether it is main text."""

    text: str
    features: list[str]
    main: bool


def _kind(tag: str, names: str) -> str | None:
    """What an element is by the words of its class, id and role, or else by its tag."""
    words = [w.lower() for name in names.split() if not _ABOUT_OTHERS.match(name) for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    found = [_HINTS[m.lastindex - 1] for m in map(_HINT.match, words) if m]
    return next((kind for kind in found if kind != "content"), _TAGS.get(tag, found[0] if found else None))


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str | None, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.silent = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            tags = [tag for tag, _, _ in self.open if tag not in _INLINE]
            features = {f"in {tag}" for tag in tags if tag not in _PLAIN}
            kinds = [kind for _, kind, _ in reversed(self.open) if kind] + ["none", "none"]
            features |= {f"near {kinds[0]}", f"near {kinds[0]} in {kinds[1]}", *(f"far {kind}" for kind in kinds[1:-2])}
            features |= {f"tag {tags[-1] if tags else 'none'}", f"words {min(words.bit_length(), 6)}",
                         f"links {min(4 * self.linked // len(text), 4)}", f"stop {text[-1] in '.!?:;'}"}
            if "\N{COPYRIGHT SIGN}" in text:
                features.add("copyright")
            self.blocks.append(Block(text, sorted(features), any(main for _, _, main in self.open)))
        self.parts, self.linked = [], 0

    def _close(self, at: int) -> None:
        self.silent -= sum(tag in _SILENT for tag, _, _ in self.open[at:])
        del self.open[at:]

    def _leave_head(self) -> None:
        for at, (tag, _, _) in enumerate(self.open):
            if tag == "head":
                self._close(at)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD:
            self._leave_head()  # its end tag may be left out
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE:
            self._end_block()
            ends = _ENDS.get(tag, set()) | {"p"}
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ends:
                    self._close(at)
                    break
                if self.open[at][0] not in _INLINE:
                    break
        if tag in _VOID:
            return
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.open.append((tag, _kind(tag, named), any(name == LABEL for name, _ in attrs)))
        self.silent += tag in _SILENT

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag not in _INLINE:
                    self._end_block()
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            if self.open and self.open[-1][0] == "head" and data.strip():
                self._leave_head()
            self.parts.append(data)
            if any(tag == "a" for tag, _, _ in self.open):
                self.linked += len(data)


def blocks(html: str) -> list[Block]:
    """Blocks of text of a page in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    for block in parser.blocks[3:][-2:]:
        block.features.append("at the end")
    return parser.blocks


def _words(rng: random.Random, least: int, most: int) -> str:
    made = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4)))
            for _ in range(rng.randint(least, most))]
    return " ".join(made).capitalize()


def _paragraphs(rng: random.Random, least: int, most: int) -> str:
    """Paragraphs of 1 to 100 words, short ones more often."""
    lengths = [1 + int(100 * rng.random() ** 3) for _ in range(rng.randint(least, most))]
    return "".join(f"<p>{_words(rng, n, n)}{rng.choice(['.', '.', '.', ''])}</p>" for n in lengths)


def _wrapped(rng: random.Random, inner: str, *openings: str) -> str:
    opening = rng.choice(openings)
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def _links(rng: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"


def example_page(seed: int) -> str:
    """A made-up page in one of many common layouts; its main text stands in elements marked ``data-main``."""
    rng = random.Random(seed)
    maybe = lambda chance, part: part if rng.random() < chance else ""
    advert = lambda: _wrapped(rng, rng.choice([_words(rng, 3, 25) + ".", f"<p>{_words(rng, 3, 25)}.</p>"]),
                              'div class="ad"', 'div class="advert"', 'div class="banner"', 'aside class="promo"',
                              'div class="sponsored"', 'div id="ads"')
    menu = _wrapped(rng, _links(rng), "nav", 'div class="menu"', 'div id="nav"', 'ul class="navigation"')
    top = _wrapped(rng, f"<h1>{_words(rng, 1, 4)}</h1>" + maybe(0.5, f"<p>{_words(rng, 3, 9)}.</p>"),
                   "header", 'div class="header"', 'div id="masthead"')
    notice = _wrapped(rng, f"<p>{_words(rng, 8, 30)}.</p><button>{_words(rng, 1, 2)}</button>",
                      'div class="cookie-notice"', 'div id="consent"', 'section class="newsletter"', 'div class="alert"')
    form = f"<form><label>{_words(rng, 1, 3)}</label><input name=q><p>{_words(rng, 2, 15)}.</p><button>Ok</button></form>"
    marked = lambda part: re.sub(r"<(\w+)", rf"<\1 {LABEL}", part)
    extras = [f"<h2>{_words(rng, 2, 6)}</h2>", f"<ul><li>{_words(rng, 2, 20)}</li><li>{_words(rng, 2, 20)}</li></ul>",
              f"<div>{_words(rng, 3, 60)}.</div>", f"<blockquote>{_words(rng, 5, 40)}.</blockquote>", f"<pre>{_words(rng, 4, 20)}</pre>",
              f"<table><tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 4)}</td></tr></table>"]
    body = marked(maybe(0.8, f"<h1>{_words(rng, 3, 12)}</h1>") + _paragraphs(rng, 1, 5))
    for _ in range(rng.randint(0, 3)):
        body += maybe(0.3, advert()) + marked(rng.choice(extras) + _paragraphs(rng, 0, 3))
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = f"<div>{body}</div>"
    share = _wrapped(rng, _links(rng), 'div class="share"', 'div class="social"')
    comments = _wrapped(rng, f"<h3>{_words(rng, 1, 3)}</h3>" + _paragraphs(rng, 1, 5),
                        'section class="comments"', 'div id="comments"', 'div class="comment-list"', 'div class="responses"')
    inside = maybe(0.15, comments)
    text = _wrapped(rng, body + maybe(0.2, share) + inside, "article", "main", 'div class="content"', 'div id="main"',
                    'div class="post-body"', 'div class="entry"', 'section class="story"', "div")
    side = _wrapped(rng, f"<h3>{_words(rng, 1, 4)}</h3>" + rng.choice([_links(rng), _paragraphs(rng, 1, 2)]),
                    "aside", 'div class="sidebar"', 'div class="related"', 'div class="widget"')
    if rng.random() < 0.3:
        text = text.replace(">", "><header>", 1).replace("</h1>", "</h1></header>", 1) if "</h1>" in text.split("<p")[0] else text
    foot = _wrapped(rng, rng.choice(["&copy; ", ""]) + _words(rng, 3, 25) + ".", "footer", 'div class="footer"', 'div id="footer"')
    if rng.random() < 0.25:
        return _bare_page(rng, menu, body, foot)
    wrapper = rng.choice(["body", "body", 'body class="page has-sidebar"', 'body class="main"', 'body id="top"'])
    return (f"<html><head><title>{_words(rng, 2, 6)}</title><{wrapper}>" + maybe(0.5, notice) + maybe(0.6, top) + maybe(0.8, menu) + maybe(0.5, advert())
            + maybe(0.3, side) + text + maybe(0.0 if inside else 0.4, comments) + maybe(0.3, form)
            + maybe(0.3, side) + maybe(0.2, advert()) + maybe(0.85, foot) + "</body></html>")


def _bare_page(rng: random.Random, menu: str, body: str, foot: str) -> str:
    """A page without telling names: plain elements one after another, or the cells of a table."""
    plain = lambda part: re.sub(r"<(/?)(?:nav|footer|div|aside)\b[^>]*?( data-main)?>", r"<\1div\2>", part)
    links = rng.choice(["<br>", " | ", " "]).join(f"<a href=/>{_words(rng, 1, 3)}</a>" for _ in range(rng.randint(2, 6)))
    last = _wrapped(rng, f"&copy; {rng.randint(1990, 2030)} {_words(rng, 1, 6)}", "p", "div", "small")
    parts = [rng.choice([plain(menu), links]), re.sub(r'<(div|aside) (?:class|id)="[^"]*">(?:(?!<\1).)*?</\1>', "", body),
             rng.choice([plain(foot), last, last])]
    if rng.random() < 0.5:
        return "<table><tr><td>{}<td>{}<tr><td colspan=2>{}</table>".format(*parts)
    return "<html><body>" + "".join(parts)
