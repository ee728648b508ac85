"""Main text of web pages, found through the template that pages of a host share.

Elements that occur equally often on every page of a host belong together. They
are found as equivalence classes: each element's occurrences over all pages are
folded into one fingerprint, and elements with equal fingerprints form a class.
Classes nested in one another make up the template; the text between its elements
fills slots. The slot whose text changes most from page to page holds the article;
tags and class names only rank slots, and help on pages without the template.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.llm.textblocks import mix

# A comment, an element whose content is no text, or a tag with its attributes. As in
# browsers, a quote opens a value only after an equals sign, and a bare value ends at a blank.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*)|[^>])*+)>", re.S | re.I)
_NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold a slot of the template.
CONTAINERS = frozenset("html head body main article section div header footer nav aside form table "
                       "ul ol dl figure details dialog".split())
ARTICLE = frozenset({"article", "main"})
ASIDE = frozenset("head nav footer aside form dialog button".split())
# Names that sites give to parts outside the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# These hold the article, whatever layout their class names describe.
WHOLE = frozenset({"html", "body", "main", "article"})
# A share of the text too small to be a part of the article, such as a date.
SMALL = 0.01
# A name on one page only, or on fewer than one in so many of a host's, belongs to those
# pages and not to the template.
RARE = 20


def opened_blocks(page: str) -> Iterator[tuple[int, tuple[str, ...], str]]:
    """Text blocks of a page with the containers around them, outermost first.

    The number before them tells how many of the innermost containers have no
    earlier block.

    A container is named by its element and its class, id or role. Character
    references are decoded, white space inside a block is one blank, and empty
    blocks are left out. Tags that are never closed or never opened do no harm.
    """
    open_: list[str] = []
    words: list[str] = []
    at = known = 0

    def flush() -> Iterator[tuple[int, tuple[str, ...], str]]:
        nonlocal known
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield len(open_) - known, tuple(open_), text
            known = len(open_)

    for match in _MARKUP.finditer(page):
        words.append(page[at:match.start()])
        at = match.end()
        name = (match[3] or "").lower()
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        if not name:
            continue
        yield from flush()
        if name in CONTAINERS:
            if not match[2]:
                label = ["".join(values) for _, *values in sorted(_NAMED.findall(match[4].lower()))]
                open_.append(" ".join([name, *label]))
            else:
                last = next((k for k in range(len(open_) - 1, -1, -1)
                             if open_[k].split(" ", 1)[0] == name), None)
                if last is not None:
                    del open_[last:]
                    known = min(known, last)
    words.append(page[at:])
    yield from flush()


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Text blocks of a page with the containers around them."""
    return ((path, text) for _, path, text in opened_blocks(page))


@lru_cache(100_000)
def _aside_name(container: str) -> bool:
    name, _, label = container.partition(" ")
    return name not in WHOLE and bool(label and ASIDE_NAMES.search(label))


def _outside(path: tuple[str, ...]) -> bool:
    return any(container.split(" ", 1)[0] in ASIDE for container in path)


@lru_cache(100_000)
def _element(container: str) -> str:
    """The container's name in the template, the same on every page.

    It is the element and its first class (or else id or role) without a digit,
    as numbers tell pages apart; a final "!" marks a name given to asides.
    """
    name, *labels = container.split()
    label = next((x for x in labels if not re.search(r"\d", x)), "")
    return f"{name} {label}{'!' * _aside_name(container)}"


def _inner(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path below html and body, whose tags pages may leave out."""
    return tuple(x for x in path if x.split(" ", 1)[0] not in ("html", "body"))


def _elements_of(path: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(map(_element, path))


def _unnamed(element: str) -> str:
    """The element without its name; the mark of asides stays."""
    return element.split(" ", 1)[0] + (" !" if element.endswith("!") else " ")


def main_blocks(page: str, slot: str | None, shared: frozenset[str] = frozenset()) -> list[str]:
    """The blocks inside the template's slot.

    ``shared`` are the element names that the host's pages have in common; all
    others count as unnamed.

    Parts of it that are menus, comments, notices and the like stay out. A page
    without the slot gives its article or main element, or else every block that
    isn't such a part.
    """
    found = [(_inner(path), text) for path, text in blocks(page) if not _outside(path)]
    names = tuple(slot.split("\n")) if slot else ()
    depth = len(names)

    def elements(path: tuple[str, ...]) -> list[str]:
        return [x if x in shared else _unnamed(x) for x in _elements_of(path[:depth])]

    if names:
        # A layout class may mark the slot's elements on some pages only.
        plain = tuple(name.rstrip("!") for name in names)
        for wanted, end in ((names, ""), (plain, "!")):
            within = [text for path, text in found
                      if tuple(x.rstrip(end) if end else x for x in elements(path)) == wanted
                      and not any(map(_aside_name, path[depth:]))]
            if within:
                return within
    beside = [(path, text) for path, text in found if not any(map(_aside_name, path))]
    for some in (beside, found):
        within = [text for path, text in some
                  if any(container.split(" ", 1)[0] in ARTICLE for container in path)]
        within = within or [text for path, text in some if path != ("header",)]
        if within:
            return within
    return []


def _elements(pages: DataFrame) -> DataFrame:
    """How each element occurs on a host's pages, menus and the like left out.

    An element is a container with all around it. ``print`` adds up a random
    number per page times the element's occurrences there, modulo 2^64, so equal
    prints mean equal occurrences on every page. ``bytes`` is the text directly in
    it; ``low`` and ``high`` are the extreme checksums of a page's share of it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[str, tuple[str, ...]], list[int]] = {}
            numbers = mix(batch["number"].to_numpy().view(np.uint64)).tolist()
            for host, number, page in zip(batch["host"].to_pylist(), numbers, batch["html"].to_pylist()):
                seen: Counter[tuple[str, ...]] = Counter({(): 1})
                size: Counter[tuple[str, ...]] = Counter()
                check: dict[tuple[str, ...], int] = defaultdict(int)
                for opened, path, text in opened_blocks(page):
                    end = next((k for k, x in enumerate(path) if x.split(" ", 1)[0] in ASIDE), len(path))
                    opened, aside = opened - (len(path) - end), end < len(path)
                    path = _elements_of(_inner(path[:end]))
                    for depth in range(max(1, len(path) - opened + 1), len(path) + 1):
                        seen[path[:depth]] += 1
                    if aside:
                        continue
                    size[path] += len(text)
                    check[path] = zlib.crc32(text.encode("utf-8", "replace"), check[path])
                for path, times in seen.items():
                    cell = total.setdefault((host, path), [0, 0, 0, 0, 2 ** 32, -1])
                    cell[0] = (cell[0] + times * number) % 2 ** 64
                    cell[1] += 1
                    cell[2] += times
                    cell[3] += size[path]
                    cell[4], cell[5] = min(cell[4], check[path]), max(cell[5], check[path])
            if total:
                hosts, paths = zip(*total)
                prints, *others = zip(*total.values())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts), pa.array(map("\n".join, paths)),
                     pa.array(np.array(prints, np.uint64).view(np.int64)),
                     *(pa.array(x, pa.int64()) for x in others)],
                    names=["host", "element", "print", "pages", "times", "bytes", "low", "high"])

    found = pages.select("host", F.xxhash64("id", "html").alias("number"), "html").mapInArrow(
        read, "host string, element string, print bigint, pages bigint, times bigint, bytes bigint, "
              "low bigint, high bigint")
    whole = F.sum(F.col("print").cast("decimal(20,0)"))
    return found.groupBy("host", "element").agg(
        F.pmod(whole, F.lit(str(2 ** 64)).cast("decimal(20,0)")).cast("string").alias("print"),
        *[F.sum(c).alias(c) for c in ("pages", "times", "bytes")],
        F.min("low").alias("low"), F.max("high").alias("high"))


class Element(NamedTuple):
    """An element of a host's pages, as in the table of elements."""

    element: str
    print: str
    pages: int
    times: int
    bytes: int
    low: int
    high: int


def _template(elements: dict[tuple[str, ...], Element]) -> set[tuple[str, ...]]:
    """The elements whose classes nest.

    Between two classes that nest, all of one lies in the same element of the
    other. Members that lie elsewhere than their class's outermost one only
    happen to occur as often, and are left out.
    """
    around: dict[tuple[str, ...], tuple[str, ...] | None] = {}
    place: dict[str, tuple[str, ...] | None] = {}
    for path in sorted(elements, key=lambda path: (len(path), path)):
        own = elements[path].print
        outer = path[:-1] if path else None
        while outer is not None and elements[outer].print == own:
            outer = outer[:-1] if outer else None
        around[path] = outer
        place.setdefault(own, outer)
    return {path for path, outer in around.items() if place[elements[path].print] == outer}


def article_slot(rows: list[Element]) -> str:
    """The template's innermost slot around the text that changes from page to page.

    From the whole page, the search goes on into the element with most of the
    changing text, until the text lies directly in the slot or no element has
    half of it. An element named like an aside is entered only if there is next
    to nothing beside it. The result is empty for the whole page.
    """
    elements = {tuple(row.element.split("\n")) if row.element else (): row for row in rows}
    template = _template(elements)
    own = {path: row.bytes * (row.pages == 1 or row.low != row.high) for path, row in elements.items()}
    if not any(own.values()):
        own = {path: row.bytes for path, row in elements.items()}
    text: Counter[tuple[str, ...]] = Counter()
    inside = defaultdict(list)
    for path, size in own.items():
        if path:
            inside[path[:-1]].append(path)
        for depth in range(len(path), -1, -1):
            text[path[:depth]] += size
            if depth and path[depth - 1].endswith("!"):
                break
    slot: tuple[str, ...] = ()
    while not (slot and slot[-1].startswith("article ")):
        # An article's heading may have an element of its own.
        direct = own[slot] + sum(text[x] for x in inside[slot] if slot and x[-1].startswith("header "))
        fit = [x for x in inside[slot] if x in template
               and (elements[x].times == elements[x].pages or x[-1].split(" ")[0] in ARTICLE)
               and (text[slot] <= SMALL * text[x] if x[-1].endswith("!") else 2 * text[x] >= text[slot])]
        best = max(fit, key=lambda x: (text[x], x), default=None)
        if best is None or not text[best] or direct > SMALL * text[best]:
            break
        slot = best
    return "\n".join(slot)


def _without_rare_names(elements: DataFrame) -> DataFrame:
    """Elements whose names few of a host's pages have, put together as unnamed ones.

    Adds ``shared``, the host's other names. A page has few of them, and each is on
    a fixed share of the pages, so a host's elements don't grow with its pages.
    """
    elements = stored(elements, "page-elements")
    last = F.element_at(F.split("element", "\n"), -1)
    whole = F.max(F.when(F.col("element") == "", F.col("pages"))).over(Window.partitionBy("host"))
    names = (elements.groupBy("host", F.when(F.col("element") == "", "").otherwise(last).alias("element"))
             .agg(F.sum("pages").alias("pages")).withColumn("whole", whole)
             .where(f"whole = 1 OR (pages > 1 AND pages * {RARE} > whole)")
             .groupBy("host").agg(F.collect_list("element").alias("shared")))
    path = F.transform(F.split("element", "\n"), lambda x: F.when(F.array_contains("shared", x), x).otherwise(
        F.concat(F.substring_index(x, " ", 1), F.when(x.endswith("!"), " !").otherwise(" "))))
    number = F.col("print").cast("decimal(20,0)")
    return (elements.join(stored(names, "page-names"), "host")
            .withColumn("element", F.when(F.col("element") == "", "").otherwise(F.array_join(path, "\n")))
            .groupBy("host", "element").agg(
                F.pmod(F.sum(number), F.lit(str(2 ** 64)).cast("decimal(20,0)")).cast("string").alias("print"),
                *[F.sum(c).alias(c) for c in ("pages", "times", "bytes")],
                F.min("low").alias("low"), F.max("high").alias("high"), F.first("shared").alias("shared")))


def templates(pages: DataFrame) -> DataFrame:
    """(host, slot, shared): the slot of each host's template that holds the article.

    ``shared`` are the names of elements that the host's pages have in common.
    """
    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [article_slot([Element(**row) for row in rows]) for rows in batch["rows"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(slots, pa.string()), batch["shared"]],
                                             names=["host", "slot", "shared"])

    return (_without_rare_names(_elements(pages)).groupBy("host")
            .agg(F.collect_list(F.struct(*Element._fields)).alias("rows"), F.first("shared").alias("shared"))
            .mapInArrow(deduce, "host string, slot string, shared array<string>"))


def page_text(pages: DataFrame, key: str = "page_id", url: str = "url",
              page: str = "html") -> DataFrame:
    """The main text of every page.

    One row per input row: the key, the URL, ``text`` (the article's blocks
    joined by an empty line, or an empty string) and ``n_chars``. A NULL page is
    empty. Pages with a NULL or odd URL count as one host. Repeated rows and keys
    are treated like others; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1)), F.lit(""))
    known = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"),
                         F.coalesce(page, F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(main_blocks(text, slot, frozenset(shared or ()))) for text, slot, shared in
                     zip(*(batch[c].to_pylist() for c in ("html", "slot", "shared")))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=[key, url, "text", "n_chars"])

    # Written first, so that Spark knows their size and can split a host with very many pages.
    slots = stored(templates(known), "page-templates")
    return (known.join(slots, "host", "left").select("id", "url", "html", "slot", "shared")
            .mapInArrow(extract, f"`{key}` bigint, `{url}` string, text string, n_chars bigint"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page."""
    return page_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
