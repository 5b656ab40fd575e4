"""Extract the main text of web pages by working out the template their host uses.

Pages of one host are filled in from a template, so its parts occur alike in all of them.
Every token of a page, a tag or a run of text with its place in the document tree, has an
occurrence vector: how often it stands in each page. Tokens with the same vector form an
equivalence class. Classes whose tokens keep their order in every page are valid; they nest
into a template, and what lies between their tokens are its slots. The slot that holds most
of the pages' own text marks the element with the main text, which is then read from
every page without menus, notices, adverts, forms and comments inside it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import stored
from ballpark.llm.url_rules import host_of

#: Pages whose template is worked out together, on average. A larger host has several groups.
GROUP_PAGES = 200

_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(script|style|textarea|title|noscript|template)\b(?>[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<""",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_ARTICLE = re.compile(r"/(?:article|main)\b")
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that a new one of the same kind, or of these kinds, ends.
_ENDED_BY = {
    "p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article aside nav header footer main form pre hr blockquote figure".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
_NOT_TEXT = frozenset("head nav footer aside form button select option svg iframe object dialog menu".split())
#: Words of class, id and role attributes that name what is not main text.
_NOT_MAIN = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice"
    " notification alert newsletter subscribe subscription share sharing social sidebar menu nav navigation navbar"
    " breadcrumb breadcrumbs footer comment comments reply replies disqus related recommended popup modal complementary"
    " search contentinfo".split()
)


@dataclass
class Page:
    """A page as runs of text and opened elements, in order.

    ``tokens`` are (path, text or None): an element's path when it opens, or a run's.
    ``runs`` are (path of the element, block number, text, whether it is in a part that
    is not main text).
    """

    tokens: list[tuple[str, str | None]] = field(default_factory=list)
    runs: list[tuple[str, int, str, bool]] = field(default_factory=list)
    at: list[int] = field(default_factory=list)  # each run's place among the tokens


@lru_cache(maxsize=20_000)
def _step(tag: str, attributes: str, around: str) -> tuple[str, bool]:
    """An element's part of a path, and whether it is known not to hold main text.

    A header is a page's own unless it is inside an article.
    """
    named = [(k.lower(), v.strip("\"'")) for k, v in _NAMED.findall(attributes)] if attributes else []
    words = {word for _, value in named for word in re.split(r"[\s_-]+", value.lower())}
    label = ".".join(v for k, v in named if k == "class")
    header = (tag == "header" or not words.isdisjoint(("header", "masthead"))) and not _ARTICLE.search(around)
    return f"{tag}.{label}" if label else tag, header or tag in _NOT_TEXT or not words.isdisjoint(_NOT_MAIN)


def read_page(html: str) -> Page:
    """Split a page; elements that are never closed end with the one around them."""
    page, block = Page(), 0
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, not main text
    for token in _TOKEN.finditer(html):
        text, tag = token.group(), token.group(3)
        if tag is None:
            if text[0] != "<" or text == "<":
                _, path, skipped = stack[-1]
                page.at.append(len(page.tokens))
                page.runs.append((path, block, text, skipped))
                if not text.isspace():
                    page.tokens.append((path, text))
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            block += 1
        elif tag == "br":
            page.runs.append((stack[-1][1], block, " ", stack[-1][2]))
            page.at.append(len(page.tokens))
        if token.group(2):
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and not (tag in _INLINE and any(s[0] not in _INLINE for s in stack[depth + 1 :])):
                del stack[depth:]
            continue
        while len(stack) > 1 and tag not in _INLINE:  # inline elements left open end here
            top = stack[-1][0]
            if top in _INLINE or tag in _ENDED_BY.get(top, ()):
                stack.pop()
            else:
                break
        step, skipped = _step(tag, token.group(4), stack[-1][1])
        path = f"{stack[-1][1]}/{step}"
        page.tokens.append((path, None))
        if tag not in _EMPTY and not token.group(4).endswith("/"):
            stack.append((tag, path, skipped or stack[-1][2]))
    return page


def equivalence_classes(pages: list[Page]) -> list[list[tuple[str, str | None]]]:
    """Valid classes: tokens with equal occurrence vectors that keep their order in all pages.

    Only tokens of more than one page count. A class is given in page order; the largest
    number of pages comes first.
    """
    vectors: dict[tuple[str, str | None], list[tuple[int, int]]] = defaultdict(list)
    for number, page in enumerate(pages):
        for token, n in Counter(page.tokens).items():
            vectors[token].append((number, n))
    classes = defaultdict(list)
    for token, vector in vectors.items():
        if len(vector) > 1:
            classes[tuple(vector)].append(token)
    valid = []
    for vector, tokens in sorted(classes.items(), key=lambda c: -len(c[0])):
        members, order = set(tokens), None
        for number, n in vector:
            seen = [token for token in pages[number].tokens if token in members]
            first = list(dict.fromkeys(seen))
            order = order or first
            # Each round through the class must bring every token once, in the same order.
            if first != order or seen != order * n:
                break
        else:
            valid.append(order)
    return valid


def main_element(pages: list[Page]) -> str | None:
    """The path of the element around the slot with most text of the pages' own.

    The template is the class whose tokens stand once in most pages, with the classes
    nested in its slots. Null when the pages share no such template.
    """
    classes = equivalence_classes(pages)
    template = {token for own in classes for token in own}
    skeleton = {token for own in classes[:1] for token in own if token[1] is None}
    slots: Counter = Counter()
    for page in pages:
        slot, at = None, 0
        for run, place in zip(page.runs, page.at):
            for token in page.tokens[at:place]:
                slot = token if token in skeleton else slot
            at = max(at, place)
            path, _, text, skipped = run
            if slot and not skipped and (path, text) not in template:
                while slot[0] != path and not path.startswith(slot[0] + "/"):  # that element has ended
                    slot = (slot[0].rpartition("/")[0], None)
                slots[slot[0]] += len(text)
    # A slot's text counts for the element around it when that holds several slots.
    if not slots:
        return None
    path, own = max(slots.items(), key=lambda s: (s[1], s[0]))
    while path.rpartition("/")[2] in {"h1", "h2", "h3", "p", "b", "span", "ul", "ol", "li"}:
        path = path.rpartition("/")[0]
    return path


def main_text(page: Page, element: str | None) -> str:
    """The text of a page's main element, block by block.

    Without ``element``, or when the page has none, an ``article`` or ``main`` element is
    taken if there is one, else the whole body.
    """

    def inside(path: str, element: str) -> bool:
        return path == element or path.startswith(element + "/")

    names = [path for path, text in page.tokens if text is None]
    if element is None or element not in names or element.rpartition("/")[2].split(".")[0] in ("body", "html"):
        marked = [p for p in names if p.rpartition("/")[2].split(".")[0] in ("article", "main")]
        element = min(marked, key=len) if marked else ""
    blocks: dict[int, list[str]] = {}
    for path, block, text, skipped in page.runs:
        if not skipped and inside(path, element):
            blocks.setdefault(block, []).append(text)
    texts = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in texts if text)


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` as ``row`` (a struct of all columns but the html) and ``text``.

    ``text`` has character references decoded, one space for white space inside a block,
    and a blank line between blocks. It is empty for a null or empty page. A page that is
    alone on its host has no template to compare with and is read by its elements' names.
    Hosts with many pages are split into groups of bounded size, each with every page it holds.
    """
    rest = [c for c in pages.columns if c != html]
    rows = pages.select(
        F.struct(*rest).alias("row"), F.coalesce(html, F.lit("")).alias("html"), host_of(F.col(url)).alias("host")
    )
    large = rows.groupBy("host").count().where(F.col("count") > GROUP_PAGES)
    # Stored, so that Spark knows its size and broadcasts it only when it is small.
    large = stored(large.select("host", F.ceil(F.col("count") / GROUP_PAGES).alias("groups")), "large-hosts")
    share = F.pmod(F.xxhash64("row", "html"), F.coalesce("groups", F.lit(1)))
    grouped = rows.join(large, "host", "left").select("row", "html", "host", share.alias("share"))
    schema = grouped.select("row", F.lit("").alias("text")).schema

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        read = [read_page(html) for html in group["html"]]
        element = main_element(list({html: page for html, page in zip(group["html"], read)}.values()))
        return pd.DataFrame({"row": group["row"], "text": [main_text(page, element) for page in read]})

    # Without this, the join's partitioning by host would keep all groups of a host in one task.
    return grouped.repartition("host", "share").groupBy("host", "share").applyInPandas(extract, schema)
