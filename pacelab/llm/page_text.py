"""Main text of web pages, without what the pages of a site have in common.

Every element that could be part of a site's template is hashed with all it
contains. Spark counts on how many different pages of a host each hash occurs;
those on many are deleted. Elements that name themselves menus, adverts and the
like go too, unless they hold most of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.llm.url_filter import with_parts
from pacelab.llm.words import portions
from pacelab.session import materialize

#: A subtree is a template's if it is on this many different pages of a host, however large the host is.
LEAST_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "script style noscript template head title nav aside footer menu dialog button select textarea iframe svg "
    "object canvas audio video datalist".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var".split()
)
#: Whole lists and tables may be menus or layout, but single items and cells may be facts that several articles share.
LISTS = frozenset("ul ol dl table".split())
#: Apart from these, running text is never a template, as several pages may carry the same article.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl li dt dd table tr td th figure figcaption hr br".split())
#: A start tag of these ends an open paragraph.
ENDS_PARAGRAPH = PROSE | frozenset("address article aside div footer form header main menu nav section".split())
#: What an item or cell ends if it is still open, and the elements it doesn't look beyond.
ENDS_ITEMS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|cookies?|consent|disclaimer|footer|header|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|widget|toolbar)(?:$|[\s_-])",
    re.I,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: An element that only its name, role or form tag speaks against stays if it holds a larger share of the page's text.
MOST_TEXT, MOST_COMMENTS = 0.5, 0.9


class Element:
    """An element with its tag and its content: texts and elements in page order.

    ``muted`` is true inside elements that are always dropped; ``size`` counts the other letters of a doubtful one.
    """

    __slots__ = ("content", "dropped", "muted", "size", "tag")

    def __init__(self, tag: str, dropped: bool = False, muted: bool = False):
        self.tag, self.dropped, self.muted, self.content, self.size = tag, dropped, muted, [], 0


class PageTree(HTMLParser):
    """The tree of a page, also where tags are left open or closed twice."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open, self.n_open, self.letters = [self.root], Counter(), 0
        self.doubtful: list[tuple[Element, float]] = []
        self.feed(html)
        self.close()
        self._cut(1)
        for element, most in self.doubtful:
            element.dropped = element.size <= most * self.letters

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._end({"p"}, ENDS_PARAGRAPH - PROSE)
        if tag in ENDS_ITEMS:
            self._end(*ENDS_ITEMS[tag])
        named = dict(attrs)
        words = f"{named.get('class') or ''} {named.get('id') or ''}"
        # The head of an article carries its title.
        always = tag in DROPPED or "hidden" in named or (tag == "header" and not self.n_open["article"])
        element = Element(tag, always, always or self.open[-1].muted)
        if not always:
            can_be_named = tag not in ("article", "main") and not (tag in PROSE and tag[0] == "h")
            if can_be_named and COMMENTS.search(words):
                self.doubtful.append((element, MOST_COMMENTS))
            elif tag == "form" or (can_be_named and NAMED.search(words)) or (named.get("role") or "").lower() in ROLES:
                self.doubtful.append((element, MOST_TEXT))
        self.open[-1].content.append(element)
        if tag not in VOID:
            element.size = -self.letters
            self.open.append(element)
            self.n_open[tag] += 1

    def handle_endtag(self, tag):
        self._end({tag}, frozenset())

    def _end(self, tags, not_past) -> None:
        if not any(self.n_open[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self._cut(i)
                return
            if self.open[i].tag in not_past:
                return

    def _cut(self, i: int) -> None:
        for element in self.open[i:]:
            element.size += self.letters
            self.n_open[element.tag] -= 1
        del self.open[i:]

    def handle_data(self, data):
        self.open[-1].content.append(data)
        if not self.open[-1].muted:
            self.letters += len(data.strip())


def _main(root: Element) -> Element:
    """The articles or main parts of a page, or all of it if it marks none."""
    for tags in (("article",), ("main",)):
        found, waiting = [], [root]
        while waiting:
            element = waiting.pop()
            if element.tag in tags and not element.dropped:
                found.append(element)
            elif not element.dropped:
                waiting += [x for x in reversed(element.content) if isinstance(x, Element)]
        if found:
            main = Element("main")
            main.content = found
            return main
    return root


def subtree_hashes(main: Element) -> dict[int, int]:
    """By identity, the hash of every element that may be a template's: tags and words of all it contains."""
    found, stack = {}, [(main, False)]
    texts: dict[int, str] = {}
    while stack:
        element, ready = stack.pop()
        if not ready:
            stack.append((element, True))
            stack += [(x, False) for x in element.content if isinstance(x, Element) and not x.dropped]
            continue
        parts = [texts.pop(id(x), "") if isinstance(x, Element) else " ".join(x.split()) for x in element.content]
        whole = f"<{element.tag}>{''.join(parts)}</>"
        digest = int.from_bytes(_digest(whole), "little", signed=True)
        texts[id(element)] = f"<{digest}>"
        if element.tag not in (PROSE - LISTS) | INLINE | {"article", "main", "html"} and any(parts):
            found[id(element)] = digest
    return found


def _digest(text: str) -> bytes:
    from hashlib import blake2b

    return blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def block_texts(main: Element, templates: frozenset | set) -> str:
    """The text of all blocks in page order, joined by one space."""
    hashes = subtree_hashes(main) if templates else {}
    pieces, stack = [], [main]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.dropped and hashes.get(id(part)) not in templates:
            edge = [] if part.tag in INLINE else [" "]
            stack += [*edge, *reversed(part.content), *edge]
    return " ".join("".join(pieces).split())


def _hashes(batches):
    for part in portions(batches, "html"):
        hosts, bodies, hashes = [], [], []
        for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
            main = _main(PageTree(html or "").root)
            body = int.from_bytes(_digest(block_texts(main, frozenset())), "little", signed=True)
            hosts.append(host)
            bodies.append(body)
            hashes.append(sorted(set(subtree_hashes(main).values())))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("page_id"),
                pa.array(hosts, pa.string()),
                pa.array(bodies, pa.int64()),
                pa.array(hashes, pa.list_(pa.int64())),
            ],
            names=["page_id", "host", "body", "subtrees"],
        )


def _extract(batches):
    for part in portions(batches, "html"):
        rows = zip(part.column("html").to_pylist(), part.column("templates").to_pylist())
        texts = [block_texts(_main(PageTree(html or "").root), set(templates or ())) for html, templates in rows]
        yield pa.RecordBatch.from_arrays(
            [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )


def site_templates(pages: DataFrame) -> DataFrame:
    """(page_id, host, templates): the hashes of a page's subtrees that recur on several different pages of its host.

    Pages with the same text count once. Pages without such subtrees are left out.
    """
    schema = "page_id long, host string, body long, subtrees array<long>"
    found = materialize(pages.select("page_id", "host", "html").mapInArrow(_hashes, schema), "page-subtrees")
    different = found.select("host", "body", "subtrees").distinct()
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count()
    often = counts.where(F.col("count") >= LEAST_PAGES).drop("count")
    own = found.select("page_id", "host", F.explode("subtrees").alias("subtree")).join(often, ["host", "subtree"])
    return own.groupBy("page_id", "host").agg(F.collect_set("subtree").alias("templates"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the article text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    ``page_id``, ``url``, ``text`` (white space as single spaces, character
    references decoded; empty if there is none) and ``n_chars``. Null and broken
    HTML is read as far as it goes. Rows are never merged or dropped.
    """
    pages = with_parts(pages.select(F.col("page_id").cast("long"), "url", "html"))
    templates = materialize(site_templates(pages), "site-templates")
    same_page = pages.page_id.eqNullSafe(templates.page_id) & (pages.host == templates.host)
    rows = pages.join(templates, same_page, "left").select(pages.page_id, "url", "html", "templates")
    texts = rows.mapInArrow(_extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
