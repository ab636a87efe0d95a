"""Main text of web pages, by removing what a site repeats on its pages.

Every element subtree of a page gets a hash. Spark counts on how many different
pages of a host each subtree occurs. Subtrees that recur on many of them are the
site's template and are deleted. What remains of navigation, adverts, forms and
the like is known by its tags and class names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize

#: A subtree belongs to the template if this many pages of a host with different main parts have it, and this share of
#: all its pages with different main parts.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold main text. A header does not either, but for one inside an article, which has its title.
NEVER = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
#: Words that mark what is not main text as a class name, id or role, and words that may stand beside them in such a
#: name. Any other word gives the name another meaning: `no-sidebar`, `has-cookie-notice`, `related-work`.
COMMENTS = r"comments?|comment_?lists?|commenters?|disqus|replies"
MARKS = (
    r"ads?|advert[^\W_]*|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|masthead|menu|nav[^\W_]*|newsletter|"
    r"notice|popup|promo[^\W_]*|related|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|widget")
BESIDE_MARKS = (
    r"area|articles?|author|bar|block|body|bottom|box|buttons?|consent|container|content|div|form|global|group|header|icons?|inner|items?|"
    r"left|links?|list|main|media|page|panel|posts?|primary|readers?|reply|right|secondary|section|signup|site|slot|thread|top|unit|users?|"
    r"wrap|wrapper|\d+")
#: Class names that say that a box has the text of a page, whatever else they say.
TEXT_NAMES = re.compile(r"(?<!\S)(?:article|body|content|entry|main|post|story|text)(?!\S)", re.I)


def _name_of(marks: str) -> re.Pattern[str]:
    """Finds a whole name that holds one of `marks`, with nothing but other marks and what may stand beside them."""
    beside = f"{COMMENTS}|{MARKS}|{BESIDE_MARKS}"
    return re.compile(rf"(?<!\S)(?:(?:{beside})[_-]+)*(?:{marks})(?:[_-]+(?:{beside}))*(?!\S)", re.I)


MARKED, MARKED_COMMENTS = _name_of(f"{COMMENTS}|{MARKS}"), _name_of(COMMENTS)

#: Elements whose subtrees may be template; rows and items go with their table or list. Headings and quotes recur in texts too.
COUNTED = BLOCKS - frozenset("blockquote body br dd dt h1 h2 h3 h4 h5 h6 hr html legend li option p pre tbody td tfoot th thead tr".split())

#: An open element on the left ends where one on the right begins.
ENDS = {
    "p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
ENDED_BY = {tag: [above for above, by in ENDS.items() if tag in by] for tag in BLOCKS}
BARRIERS = frozenset("article aside body div footer header main nav section table ul ol dl form".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: A comment, a tag, or a declaration; what never closes reaches to the end of the page. Nothing is read twice, so broken
#: pages take no longer. Quotes only count after an equals sign.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<[!?/][^>]*+>?""",
    re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""")
CLOSED_AT_ONCE = re.compile(r"""(?:^|[\s"'])/$""")
#: The content of these is no markup; it ends with their end tag.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("iframe", "script", "style", "textarea", "title", "xmp")}


class Element:
    """`size` counts the characters that may be main text, `linked` those of them in links."""

    __slots__ = ("tag", "marks", "names", "children", "hash", "size", "linked")

    def __init__(self, tag: str, marks: str = "", names: str = ""):
        self.tag, self.marks, self.names, self.children = tag, marks, names, []
        self.hash = self.size = self.linked = 0


@lru_cache(1 << 14)
def _name_says(tag: str, names: str) -> str:
    """Whether an element's names are those of "comments", of other "furniture", of furniture with "text", or none of these.

    The names of a whole page tell of its layout, those of an article and a heading too unless it is about comments.
    """
    if not names or tag in ("html", "body", "main"):
        return ""
    if MARKED_COMMENTS.search(names):
        return "comments"
    if tag == "article" or tag in HEADINGS or not MARKED.search(names):
        return ""
    return "text" if TEXT_NAMES.search(names) else "furniture"


def _is_furniture(element: Element, whole: int) -> bool:
    """Whether an element's names say that it is not main text. One that holds most of the `whole` text outside links is."""
    said = _name_says(element.tag, element.names)
    if said in ("", "comments"):
        return bool(said)
    plain = element.size - element.linked
    return plain <= element.linked or plain < whole * (0.5 if said == "text" else 0.9)


class Page:
    """A forgiving tree of a page; element hashes are complete once an element is closed."""

    def __init__(self, html: str):
        self.root = Element("")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self.barriers = [0]
        self.elements: list[Element] = []
        at = 0
        while token := TOKEN.search(html, at):
            self._add(unescape(html[at:token.start()]))
            at = token.end()
            if tag := (token["tag"] or "").lower():
                if token["end"]:
                    self._end(tag)
                    continue
                self._begin(tag, token["attributes"])
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    begin, at = at, end.start() if end else len(html)
                    self._add(html[begin:at])
                elif tag not in VOID and CLOSED_AT_ONCE.search(token["attributes"]):
                    self._end(tag)
        self._add(unescape(html[at:]))
        self._shut(0)
        self.plain = self.root.size - self.root.linked

    def _add(self, text: str) -> None:
        if text:
            self.open[-1].children.append(text)

    def _shut(self, down_to: int) -> None:
        """Close the open elements from the last one to the one at `down_to`."""
        while len(self.open) > down_to:
            element = self.open.pop()
            if self.open:
                self.places[element.tag].pop()
                if self.barriers[-1] == len(self.open):
                    self.barriers.pop()
            parts = []
            for c in element.children:
                parts.append(c if isinstance(c, str) else c.hash.to_bytes(8, "big").hex())
                element.size += len(c) if isinstance(c, str) else c.size
                element.linked += 0 if isinstance(c, str) else c.linked
            if element.tag in NEVER:
                element.size = element.linked = 0
            elif element.tag == "a":
                element.linked = element.size
            element.hash = xxhash.xxh64_intdigest("\0".join((element.tag, element.marks, *parts)).encode("utf-8", "replace"))
            self.elements.append(element)

    def _last(self, tag: str) -> int:
        """Where the innermost open element of a tag is, 0 if there is none."""
        places = self.places.get(tag)
        return places[-1] if places else 0

    def _begin(self, tag: str, attributes: str) -> None:
        ended = max(map(self._last, ENDED_BY.get(tag, ())), default=0)
        if ended > self.barriers[-1]:
            self._shut(ended)
        named = {}
        for name, value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
            if (name := name.lower()) in ("class", "id", "role"):
                named.setdefault(name, unescape(value.strip("\"'") if value[:1] in ("'", '"') else value))
        # Inside a text an id is mostly made from a heading, and tells of what the text is about.
        is_about = "id" in named and (tag in HEADINGS or tag == "section" or self._last("article") or self._last("main")) and not MARKED_COMMENTS.search(named["id"])
        element = Element(tag, " ".join(filter(None, named.values())), " ".join(v for k, v in named.items() if v and not (k == "id" and is_about)))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in BARRIERS:
                self.barriers.append(len(self.open))
            self.open.append(element)
        else:
            element.hash = xxhash.xxh64_intdigest("\0".join((tag, element.marks)).encode("utf-8", "replace"))

    def _end(self, tag: str) -> None:
        at = self._last(tag)
        if at and (at >= self.barriers[-1] or tag in BARRIERS or tag == "html"):
            self._shut(at)

    def main(self) -> list[Element]:
        """The articles of the page, or its main part, or all of it."""
        for tag in ("article", "main"):
            found, todo = [], [self.root]
            while todo:
                element = todo.pop()
                if element.tag == tag and not _is_furniture(element, self.plain):
                    found.append(element)
                elif element.tag not in NEVER and not _is_furniture(element, self.plain):
                    todo += [c for c in reversed(element.children) if isinstance(c, Element)]
            if found:
                return found
        return [self.root]


def _text(roots: list[Element], template: frozenset[int]) -> str:
    """Blocks below `roots` in page order, without template subtrees and what never holds main text."""
    pieces: list[str] = []
    never, whole = NEVER if roots[0].tag else NEVER | {"header"}, sum(r.size - r.linked for r in roots)
    todo: list = list(reversed(roots))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            pieces.append(node)
        elif node.hash not in template and node.tag not in never and not _is_furniture(node, whole):
            edge = [" "] if node.tag in BLOCKS else []
            todo += [*edge, *reversed(node.children), *edge]
    return " ".join("".join(pieces).split())


def host_of(url: Column) -> Column:
    """The host in a URL in lower case, without user name and port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_templates(pages: DataFrame) -> DataFrame:
    """Per `host`: `template`, the hashes of the subtrees that recur on its pages.

    `pages` has `host` and `html`. Copies of a page count once. Inside an article
    only elements with a class, id or role can be template, such as a subscription
    box; plain ones are passages, however often they are quoted.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, hashes, bodies = [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(html or "")
                main = page.main()
                body, inside = main[0].hash, set()
                todo = [] if main == [page.root] else list(main)
                while todo:
                    element = todo.pop()
                    inside.add(id(element))
                    todo += [c for c in element.children if isinstance(c, Element)]
                own = {e.hash for e in page.elements if e.tag in COUNTED and (e.marks or id(e) not in inside)}
                hosts += [host] * (len(own) + 1)
                hashes += [None, *own]  # the row without a subtree counts the page
                bodies += [body] * (len(own) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), *(pa.array(x, pa.uint64()).view(pa.int64()) for x in (hashes, bodies))], names=["host", "subtree", "body"])

    seen = pages.select("host", "html").mapInArrow(subtrees, "host string, subtree long, body long")
    # A sketch of the distinct pages is enough to tell a template from a single text, and small for any host.
    counts = seen.groupBy("host", "subtree").agg(F.approx_count_distinct("body", 0.05).alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    counts = materialize(counts, "subtree-pages")
    sizes = counts.where("subtree IS NULL").select(F.col("host").alias("site"), F.col("pages").alias("site_pages"))
    common = counts.where("subtree IS NOT NULL").join(sizes, F.col("host").eqNullSafe(F.col("site"))).where(F.col("pages") >= TEMPLATE_SHARE * F.col("site_pages"))
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: `page_id`, `url` and `text`, its main text with one space between words and blocks.

    A host's template holds at most as many subtrees as its pages have elements,
    divided by the share of pages that makes a template. Null or empty pages have
    an empty text. Pages without a host count as one site. Every row gives a row,
    repeated ones too; other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    templates = materialize(site_templates(rows), "site-templates")
    known = rows.join(templates.withColumnRenamed("host", "site"), F.col("host") == F.col("site"), "left").select("page_id", "url", "html", "template")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html, template in zip(batch.column("html").to_pylist(), batch.column("template")):
                page = Page(html or "")
                hashes = frozenset(np.asarray(template.values).view(np.uint64).tolist()) if template.is_valid else frozenset()
                out.append(_text(page.main(), hashes))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])

    return known.mapInArrow(texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def main_text_report(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the length in code points."""
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
