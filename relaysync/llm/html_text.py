"""Main text of web pages after removal of each site's template.

Every element's subtree is hashed and counted per host.  A subtree that recurs
across many pages of the host, in different surroundings, is template and goes.
What HTML itself marks as menu, form, advert and the like goes on any page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# A subtree is template from so many different pages of its host on, and this share of them.
LEAST_PAGES = 5
SHARE = 0.3
# Inside an article, where texts may repeat a passage, the share must be this high.
ARTICLE_SHARE = 0.6
# On so many different pages a text is template whatever their share, so that large hosts
# aren't judged more mildly.  Texts under LONG characters, such as a table's "yes", recur by chance.
MANY_PAGES, LONG = 100, 40

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that aren't blocks of their own.
UNCOUNTED = INLINE | VOID
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
DROPPED = frozenset(
    "script style template noscript head title nav footer aside form button select option textarea input iframe object "
    "embed svg math canvas audio video map dialog menu noembed noframes xmp".split()
)
# Names of classes, ids and roles of parts other than the main text, alone or joined, as in "cookie-notice".
PARTS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "consent contentinfo cookie cookies copyright disqus footer form gdpr header masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo promoted promotion related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
# Words that may stand beside them, as in "site-footer"; any other, as in "no-sidebar", makes another name.
BESIDE = frozenset("area bar block box buttons links list section site wrapper".split())
NAMING = PARTS | BESIDE
# Parts that never wrap the main text, however long they are: replies of readers, notices and adverts.
ASIDE = frozenset(
    "ad ads advert advertisement adverts advertising comment comments commentlist consent cookie cookies disqus gdpr "
    "newsletter notice notices promo promoted promotion replies respond sidebar sponsor sponsored subscribe subscription".split()
)
# Start tags that end an open element of the given kinds.
_BLOCKS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
CLOSES = dict.fromkeys(_BLOCKS, ("p",)) | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
    "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",),
}
NONE: frozenset[str] = frozenset()
LISTS = frozenset("ul ol dl table article section div main body".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<(?:/?[a-zA-Z!?])[^>]*\Z", re.S
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Element:
    name: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)
    digest: int = 0
    # Characters of text that may be main text, and those of them in links.
    size: int = 0
    linked: int = 0
    # Whether it holds a title or an article, may hold main text, and holds most of the page's.
    titled: bool = False
    counted: bool = False
    central: bool = False


def parse(page: str | None) -> Element:
    """The tree of a page; broken and missing tags are repaired much as browsers do."""
    page = page or ""
    root = Element("#page")
    open_, names = [root], {"#page": 1}

    def close(wanted: str, inside: frozenset[str] | None) -> None:
        """End the innermost open element of a name, unless one of ``inside`` (null: any block) lies within it."""
        if not names.get(wanted):
            return
        if open_[-1].name == wanted:
            open_.pop()
            names[wanted] -= 1
            return
        for depth in range(len(open_) - 1, 0, -1):
            name = open_[depth].name
            if name == wanted:
                for element in open_[depth:]:
                    names[element.name] -= 1
                del open_[depth:]
                return
            if name not in INLINE if inside is None else name in inside:
                return

    at, end = 0, len(page)
    while at < end:
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else end]
        if text:
            open_[-1].children.append(text)
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            # A stray end tag of an inline element doesn't close the block around it.
            close(name, None if name in INLINE else NONE)
            continue
        for closed in CLOSES.get(name, ()):
            close(closed, LISTS)
        element = Element(name, token[3])
        open_[-1].children.append(element)
        if name in RAW:
            stop = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            element.children.append(page[at : stop.start() if stop else end])
            at = stop.start() if stop else end
        elif name in VOID or token[3].endswith("/"):
            continue
        open_.append(element)
        names[name] = names.get(name, 0) + 1
    find_centre(root)
    return root


def leaves_first(root: Element) -> list[Element]:
    """Every element after all that it holds; without recursion, as pages may nest without end."""
    found = [root]
    for element in found:
        found += [c for c in element.children if isinstance(c, Element)]
    return found[::-1]


def measure(elements: list[Element], wrapped: bool) -> None:
    """Add up the text that may be main text.

    A form, or an element named as another part, counts if it wraps a title or an
    article; with ``wrapped`` it counts without one too.
    """
    for element in elements:
        size, linked, titled = 0, 0, element.name in ("h1", "article", "main")
        for child in element.children:
            if isinstance(child, str):
                size += len(child.strip())
            elif child.counted:
                size += child.size
                linked += child.linked
                titled = titled or child.titled
        element.size, element.titled, element.linked = size, titled, size if element.name == "a" else linked
        unseen, found = described(element.attributes) if element.attributes else (False, NONE)
        if unseen or found & ASIDE or element.name == "header" or (element.name in DROPPED and element.name != "form"):
            element.counted = False
        else:
            element.counted = wrapped or element.titled or not (found or element.name == "form")


def find_centre(root: Element) -> None:
    """Note which elements hold most of the page's text, so that no class name or form drops it."""
    elements = leaves_first(root)
    measure(elements, False)
    if root.size == root.linked:  # nothing but links lies outside of forms and named parts
        measure(elements, True)
    half, element = root.size / 2, root
    while element:
        element.central = True
        element = next((c for c in element.children if isinstance(c, Element) and c.counted and c.size > half), None)


@lru_cache(maxsize=1000)
def described(attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether attributes hide their element, and the words that name it as other than main text."""
    known: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(attributes):
        known.setdefault(name.lower(), "".join(values))  # the first of a name counts
    unseen = "hidden" in known or known.get("aria-hidden", "").lower() == "true" or bool(_UNSEEN.search(known.get("style", "")))
    found: set[str] = set()
    for name in " ".join(known.get(a, "") for a in ("class", "id", "role")).lower().split():
        words = set(_WORD.findall(name))
        if words <= NAMING:
            found |= words & PARTS
    return unseen, frozenset(found)


def marked(element: Element, in_article: bool) -> bool:
    """Whether the tag or its attributes say that this isn't main text."""
    if element.name == "form" and element.central:
        return described(element.attributes)[0]
    if element.name in DROPPED or (element.name == "header" and not in_article):
        return True
    if not element.attributes or element.name in ("html", "body", "main"):
        return False
    unseen, found = described(element.attributes)
    if unseen or element.central:
        return unseen
    # An article's own header holds its title.
    return bool(found - {"header"} if in_article else found)


def hashed(root: Element) -> None:
    """Hash the tree bottom up: tag, attributes, and the children's hashes or texts."""
    for element in leaves_first(root):
        state = xxhash.xxh64(element.name + element.attributes)
        for child in element.children:
            state.update(child.strip() if isinstance(child, str) else child.digest.to_bytes(8))
        element.digest = state.intdigest()


def main_part(root: Element) -> tuple[list[Element], bool]:
    """The outermost articles, else the main elements, else the page; and if it is an article."""
    for wanted in ("article", "main"):
        found, ahead = [], [root]
        while ahead:
            element = ahead.pop()
            if element.name == wanted and not marked(element, False):
                found.append(element)
            elif not marked(element, False):
                ahead += [c for c in reversed(element.children) if isinstance(c, Element)]
        if found:
            return found, True
    return [root], False


def subtrees(root: Element) -> tuple[int, bool, dict[int, bool]]:
    """The hash of the page's main text, whether it has an article, and its blocks' hashes and whether they are long."""
    hashed(root)
    parts, in_article = main_part(root)
    found, ahead = {}, list(parts)
    while ahead:
        for child in ahead.pop().children:
            if isinstance(child, Element) and child.name not in UNCOUNTED and not marked(child, in_article):
                found[child.digest] = child.size >= LONG
                ahead.append(child)
    text = xxhash.xxh64()
    for part in parts:
        for block in text_blocks(part, in_article, frozenset()):
            text.update(block + "\n")
    return text.intdigest(), in_article, found


def text_blocks(part: Element, in_article: bool, template: frozenset[int] | set[int]) -> Iterator[str]:
    """Texts of blocks in page order, without marked elements and template subtrees."""
    pieces: list[str] = []
    ahead: list[Element | str | None] = [None, *reversed(part.children)]  # null ends a block
    while ahead:
        item = ahead.pop()
        if isinstance(item, str):
            pieces.append(html.unescape(item))
        elif item is None:
            if text := " ".join("".join(pieces).split()):
                yield text
            pieces.clear()
        elif item.digest in template or marked(item, in_article):
            continue
        elif item.name in INLINE:
            ahead += reversed(item.children)
        elif item.name == "br":
            pieces.append(" ")
        else:
            ahead += [None, *reversed(item.children), None]


def main_text(page: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The main text of one page, given the hashes of its site's template subtrees."""
    root = parse(page)
    if template:
        hashed(root)
    parts, in_article = main_part(root)
    return " ".join(t for part in parts for t in text_blocks(part, in_article, template))


def page_templates(pages: DataFrame) -> DataFrame:
    """(page, template): hashes of those subtrees of each page that recur across its host's pages.

    ``pages`` has page (equal for equal rows), host and html.  Pages whose whole
    main text is the same count once, so copies of an article don't make it a
    template.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, texts, articles, lengths = [], [], [], [], []
            for row, page in enumerate(batch["html"]):
                text, in_article, found = subtrees(parse(page.as_py()))
                for digest, long in {0: False, **found}.items():  # 0 counts the host's pages
                    rows.append(row)
                    hashes.append(digest - (1 << 63))
                    texts.append(text - (1 << 63))
                    articles.append(in_article)
                    lengths.append(long)
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page"].take(taken), batch["host"].take(taken), pa.array(hashes, pa.int64()),
                 pa.array(texts, pa.int64()), pa.array(articles, pa.bool_()), pa.array(lengths, pa.bool_())],
                ["page", "host", "digest", "text", "article", "long"],
            )

    kinds = "page long, host string, digest long, text long, article boolean, long boolean"
    seen = stored(pages.select("page", "host", "html").mapInArrow(count, kinds), "subtrees")
    either = [F.max("article").alias("article"), F.max("long").alias("long")]
    counts = stored(
        seen.groupBy("host", "digest", "text").agg(*either).groupBy("host", "digest").agg(F.count("*").alias("n"), *either)
        .where(F.col("n") >= LEAST_PAGES),
        "counts",
    )
    first = -(1 << 63)
    totals = counts.where(F.col("digest") == first).select("host", F.col("n").alias("pages"))
    share = F.when(F.col("article"), ARTICLE_SHARE).otherwise(SHARE) * F.col("pages")
    enough = (F.col("n") >= share) | (F.col("long") & (F.col("n") >= MANY_PAGES))
    common = counts.where(F.col("digest") != first).join(totals, "host").where(enough).select("host", "digest")
    return stored(
        seen.join(common, ["host", "digest"]).groupBy("page").agg(F.collect_set("digest").alias("template")), "templates"
    )


def extract(pages: DataFrame, key: str, url: str, page: str, host: Column) -> DataFrame:
    """Per row: ``key``, ``url`` and text (empty for null pages and those without main text).

    ``host`` names the site whose pages share a template.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))
    rows = rows.withColumn("page", F.xxhash64("host", "html"))
    known = page_templates(rows)

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, templates in batches:
            yield pa.array(
                [
                    main_text(h.as_py(), {d + (1 << 63) for d in t.as_py() or ()})
                    for h, t in zip(htmls, templates, strict=True)
                ],
                pa.string(),
            )

    joined = rows.join(known, "page", "left")
    found = text.asNondeterministic()("html", "template")  # so that it runs once a row
    return joined.select(F.col("key").alias(key), F.col("url").alias(url), found.alias("text"))
