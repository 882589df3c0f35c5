"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, an element whose content is not markup, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<about>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("head nav footer aside menu dialog button select".split())
#: Elements that divide an article further.
PARTS = frozenset("section blockquote figure ul ol li dl dt dd".split())
#: Words in class, id or role that name what is not part of an article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promotion related replies reply respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: By start tag: the open elements whose end it implies, and those beyond which it has no effect.
SCOPE = frozenset("button table td th caption object marquee".split())
BLOCKS = SCOPE | frozenset("ul ol dl menu article aside blockquote details fieldset figure footer form header main nav section".split())
TABLE = frozenset(["table"])
IMPLIED = {
    **dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), (frozenset(["p"]), SCOPE)),
    "li": (frozenset(["p", "li"]), BLOCKS),
    **dict.fromkeys(["dt", "dd"], (frozenset(["p", "dt", "dd"]), BLOCKS)),
    **dict.fromkeys(["td", "th"], (frozenset("td th caption colgroup".split()), TABLE)),
    "tr": (frozenset("tr td th caption colgroup".split()), TABLE),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset("thead tbody tfoot tr td th caption colgroup".split()), TABLE)),
    "option": (frozenset(["option"]), frozenset(["select", "datalist", "optgroup"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"]))}
WINDOW = 3  # lines whose lengths are summed
SURGE = 60  # characters in a window at which an article begins


def is_labelled(about: str) -> bool:
    """Whether class, id or role name something that is not part of an article."""
    labels = " ".join(LABEL.findall(about)) if about else ""
    return not LABELS.isdisjoint(re.split(r"[^a-z]+", labels.lower())) if labels else False


class Element:
    """An element of a page.

    ``aside`` tells whether it or an element around it is no article by its name,
    ``doubtful`` whether its labels say so, or it is a form: wrappers of whole pages
    may look the same. ``gone`` is the outermost element around it, or itself, that
    is left out.
    """

    __slots__ = ("name", "parent", "inside", "aside", "doubtful", "apart", "size", "gone")

    def __init__(self, name: str, about: str, parent: Element | None):
        self.name, self.parent, self.size, self.gone = name, parent, 0, None
        within = parent is not None and parent.inside
        self.inside = within or name in ("article", "main")
        self.aside = parent is not None and parent.aside or name in ASIDE or name == "header" and not within
        whole = name in ("html", "body", "main") or name == "article" and not within
        self.doubtful = not whole and (name == "form" or is_labelled(about))
        self.apart = self.doubtful or parent is not None and parent.apart


def leave_out(elements: list[Element], pieces: list[tuple[Element, str | None]]) -> None:
    """Set ``gone`` of all elements, given in the order in which they begin.

    A doubtful element stays if it holds most of the page's text or the article:
    the fullest ``main`` or ``article`` element, unless more text is outside of all
    doubtful elements, as beside a column of teasers.
    """
    outside = 0
    for element, piece in pieces:
        if piece and not element.aside:
            size = len(piece.strip())
            element.size += size
            outside += 0 if element.apart else size
    for e in reversed(elements[1:]):
        e.parent.size += e.size
    marked = [e for e in elements if e.name in ("article", "main") and not e.aside]
    article, around = max(marked, key=lambda e: (e.name == "main", e.size), default=None), set()
    if article and (article.name == "main" or article.size >= outside or not article.apart):
        while article:
            around.add(article)
            article = article.parent
    for e in elements:
        drop = e.aside or e.doubtful and e not in around and 2 * e.size <= elements[0].size
        e.gone = e.parent and e.parent.gone or (e if drop else None)


def still_open(name: str, open_: list[Element]) -> int:
    """How many of the open elements stay open when an element ``name`` begins;
    authors may omit the end tags of the others."""
    if open_[-1].name == "head" and name not in EMPTY:
        return len(open_) - 1
    left, (ended, beyond) = len(open_), IMPLIED.get(name, ((), ()))
    for i in range(len(open_) - 1, 0, -1) if ended else ():
        if open_[i].name in ended:
            left = i
        elif open_[i].name in beyond:
            break
    return left


def page_pieces(html: str) -> list[tuple[Element, str | None]]:
    """Texts of a page, each with the element it is in, and None where a line ends."""
    open_, pieces, at = [Element("", "", None)], [], 0
    elements = [*open_]
    for tag in MARKUP.finditer(html):
        if at < tag.start():
            pieces.append((open_[-1], html[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not tag["end"]:
            del open_[still_open(name, open_):]
            if name not in EMPTY:
                open_.append(Element(name, tag["about"], open_[-1]))
                elements.append(open_[-1])
        elif i := next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name), 0):
            del open_[i:]
        if name in ("br", "hr") or name not in INLINE and name not in EMPTY:
            pieces.append((open_[-1], None))
    pieces += [(open_[-1], html[at:]), (elements[0], None)]
    leave_out(elements, pieces)
    return pieces


def places(element: Element) -> set[Element]:
    """The block that a line is in, and what that block is a part of."""
    while element.name in INLINE:
        element = element.parent
    around = element.parent or element
    while around.name in PARTS:
        around = around.parent
    return {element, around}


def page_lines(html: str) -> list[tuple[str, Element | None]]:
    """Text lines of a page, each with the element it is in.

    Each block element is a line of its own. An element that is left out gives
    a window of empty lines without an element.
    """
    lines, buffer, gone, within = [], [], None, None
    for element, piece in page_pieces(html):
        if piece is None or element.gone:
            if text := " ".join(unescape("".join(buffer)).split()):
                lines.append((text, within))
            buffer.clear()
            if element.gone and element.gone is not gone:
                lines.extend([("", None)] * WINDOW)
            gone = element.gone or gone
        else:
            buffer.append(piece)
            within = element
    return lines


def surges(lines: list[tuple[str, Element | None]]) -> list[tuple[str, Element | None]]:
    """The lines of all parts that begin at a window with ``SURGE`` characters (or
    as many as the fullest has, on a short page) and end at an empty window."""
    sizes = [len(text) for text, _ in lines] + [0] * WINDOW
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(lines))]
    surge, on, kept = min(SURGE, max(sums, default=0)), False, []
    for line, total in zip(lines, sums):
        on = total > 0 and (on or total >= surge)
        if on and line[0]:
            kept.append(line)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as one line of text.

    Where the page marks its article, that is all text inside the mark.
    Elsewhere text lengths are summed over windows of three lines, and an article
    surges and dives with them; there may be several such parts. An element that
    is left out ends a part, but not for lines beside those of the article: they
    count as if it were not there.
    """
    lines = page_lines(html or "")
    kept = [x for x in lines if x[1] and x[1].inside]
    if not kept:
        kept = surges(lines)
        beside = set().union(*(places(element) for _, element in kept))
        sure, texts = set(map(id, kept)), [x for x in lines if x[0]]
        more = set(map(id, surges(texts)))
        kept = [x for x in texts if id(x) in sure or id(x) in more and not beside.isdisjoint(places(x[1]))]
    return " ".join(text for text, _ in kept)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.
    Null and empty pages have the empty text. Columns of these names are replaced."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)
    return (pages.withColumn("text", of.asNondeterministic()(F.coalesce(F.col(html).cast("string"), F.lit(""))))
            .withColumn("n_chars", F.length("text").cast("long")))
