"""Main text of web pages, by templates deduced from pages of one host.

Page tokens (a text and where it stands) whose occurrence vectors over a
host's pages are equal form an equivalence class. Classes that most pages hold,
in one order and always in the same slots of larger classes, are the host's
template. What a page has besides fills the template's slots; of that, only
menus, notices and the like are left out by the names of their elements.
An article that a host shows at several addresses recurs as well, so a page
whose articles hold more recurring words than it has of its own keeps them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import staged, table

#: A class belongs to the template if so many pages hold it, and over half of the host's.
LEAST_PAGES = 3
#: So many different token orders of a host are compared in one task.
ORDERS_TOGETHER = 2000
#: A host with more pages than this is split. With many pages in all, only hosts
#: with more than one in ``MOST_SPLIT_HOSTS`` of them are, which bounds their number.
PAGES_TOGETHER, MOST_SPLIT_HOSTS = 1000, 10_000
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that never hold main text, and words that name such parts of a page.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|side-?bar|footer|header|masthead|comments?|replies"
    r"|cookies?|consent|notices?|newsletter|subscribe|share|social|related|breadcrumbs?|pop-?up|modal|widget|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that say whether a page has such a part, not that the element is one.
_HAS_PART = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
_MAIN = {"article", "main"}
#: Elements that run within a line of text and so don't end a block.
_INLINE = set(
    "a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_PARAGRAPH = re.compile(r"address|article|aside|blockquote|div|dl|fieldset|footer|form|h[1-6]|header|hr|main|nav|ol|p|pre|section|table|ul")


class _Element(NamedTuple):
    """An open element: its place in the page, and what its texts are part of."""

    name: str = ""
    path: int = 0
    aside: bool = False
    main: bool = False
    #: The innermost element around it whose name tells a menu or the like.
    named: int = 0


def blocks(page: str | None) -> Iterator[tuple[int, str, bool, bool]]:
    """The texts of a page in order.

    Yields a hash of the path of elements, the text, whether it lies in an
    article or main element, and whether in a menu, notice or the like. Class
    names tell such parts only outside articles, never for an element around an
    article, and not if they would leave nothing of the page. Character
    references are decoded and white space is one blank. A tag that never
    closes is text. The work grows with the length of the page, however deep.
    """
    page = page or ""
    stack = [_Element()]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    held: list[tuple[_Element, str]] = []
    outer = {0: 0}
    around_main = {0}

    def end() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            held.append((stack[-1], text))

    at = 0
    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _INLINE:
            continue
        end()
        if tag[2]:
            while opened[name]:
                closed = stack.pop().name
                opened[closed] -= 1
                if closed == name:
                    break
            continue
        if stack[-1].name == "p" and _ENDS_PARAGRAPH.fullmatch(name):
            opened[stack.pop().name] -= 1
        if name in _VOID or tag[4].endswith("/"):
            continue
        _, path, aside, main, named = stack[-1]
        if name in _MAIN:
            around = named
            while around not in around_main:
                around_main.add(around)
                around = outer[around]
        elif not main and name not in ("html", "body"):
            if any(_ASIDE_NAME.search(_HAS_PART.sub("", a or b or c)) for a, b, c in _NAMES.findall(tag[4])):
                outer[at], named = named, at
        header = name == "header" and not main
        path = xxhash.xxh64_intdigest(name, seed=path)
        stack.append(_Element(name, path, aside or header or name in _ASIDE, main or name in _MAIN, named))
        opened[name] += 1
    parts.append(page[at:])
    end()
    telling = any(not e.aside and e.named in around_main for e, _ in held)
    for e, text in held:
        yield e.path, text, e.main, e.aside or (telling and e.named not in around_main)


def _token(path: int, text: str) -> int:
    return xxhash.xxh64_intdigest(text, seed=path) - 2**63


def _in_order(members: set[int], pages: list[list[int]]) -> list[list[int]]:
    """Split a class into parts whose tokens follow one another alike on all pages.

    Tokens that stand once on a page and change their order are left out.
    """
    held = [[t for t in page if t in members] for page in pages]
    order = list(dict.fromkeys(held[0]))
    if all(h == order * (len(h) // len(order)) for h in held):
        return [order]
    if any(len(h) > len(order) for h in held):
        return [[t] for t in order]
    for page in held:
        rank = {t: i for i, t in enumerate(order)}
        ends: list[int] = []
        chains: list[list[int]] = []
        for t in page:
            if t in rank:
                i = bisect_left(ends, rank[t])
                ends[i : i + 1] = [rank[t]]
                chains[i : i + 1] = [[*(chains[i - 1] if i else []), t]]
        order = chains[-1]
    return [order]


def _nested(token: int, outer: list[int], pages: list[list[int]]) -> bool:
    """Whether a token fills the same slots of a class on every page that has both."""
    members, slots = set(outer), set()
    for page in pages:
        seen, own = 0, set()
        once = sum(t in members for t in page) == len(outer)
        for t in page:
            if t in members:
                seen += 1
            elif t == token:
                own.add(seen if once else seen % len(outer))
        if seen and own:
            slots.add((once, frozenset(own)))
    return len({s for once, s in slots if once}) <= 1 and len({s for once, s in slots if not once}) <= 1


def deduced(pages: list[list[int]]) -> set[int]:
    """The template of a host, from the common tokens of its pages in order."""
    vectors: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, page in enumerate(pages):
        for token, n in Counter(page).items():
            vectors[token].append((i, n))
    classes: dict[tuple, set[int]] = defaultdict(set)
    for token, vector in vectors.items():
        classes[tuple(vector)].add(token)
    valid: list[list[int]] = []
    for vector, members in sorted(classes.items(), key=lambda c: (-len(c[0]), -len(c[1]), c[0])):
        for part in _in_order(members, [pages[i] for i, _ in vector]):
            inside = [t for t in part if all(_nested(t, outer, pages) for outer in valid)]
            if inside:
                valid.append(inside)
    return {t for part in valid for t in part}


def main_text(page: str | None, template: set[int]) -> str:
    """Join the blocks that fill the template's slots, without menus, notices and the like.

    If the articles of a page hold more words of the template than the page has
    besides, they are copies that the host shows elsewhere too, and stay whole.
    A page that holds nothing besides the template keeps it. Without a template,
    articles are taken if there are any.
    """
    held = [(path, text, main) for path, text, main, aside in blocks(page) if not aside]
    if template:
        read = [(text, main, _token(path, text) in template) for path, text, main in held]
        own = sum(len(text.split()) for text, _, repeated in read if not repeated)
        copied = sum(len(text.split()) for text, main, repeated in read if main and repeated) > own
        chosen = [text for text, main, repeated in read if not repeated or (main and copied)]
    else:
        chosen = [text for _, text, main in held if main]
    return " ".join(chosen or [text for _, text, _ in held])


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id``, ``url`` and ``html`` and returns ``page_id``, ``url``,
    ``text`` (empty if there is none, as for null) and ``n_chars``. Pages
    without a host in their url count as one host. An empty table gives an empty
    one, repeated rows give repeated results, and further columns are ignored.

    A host's template is deduced from parts of its pages' token orders and holds
    what no part refuses. Pages of a large host are dealt to several tasks, each
    with a copy of the template.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    own = pages.select("page_id", "url", "html", host.alias("host"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[_token(path, text) for path, text, *_ in blocks(page.as_py())] for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("page"), pa.array(found, pa.list_(pa.int64()))], ["host", "page", "tokens"]
            )

    def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = batch.column("pages").to_pylist()
            found = [list(deduced(pages)) for pages in orders]
            refused = [list({t for page in pages for t in page}.difference(f)) for pages, f in zip(orders, found, strict=True)]
            lists = [pa.array(tokens, pa.list_(pa.int64())) for tokens in (found, refused)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), *lists], ["host", "found", "refused"])

    read = own.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(tokens, "host string, page bigint, tokens array<bigint>")
    read = staged(read.dropDuplicates(["host", "page"]), "tokens")
    held = read.select("host", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("host", "token").agg(F.count("*").alias("held"))
    hosts = read.groupBy("host").agg(F.count("*").alias("n_pages"))
    common = held.where(F.col("held") >= LEAST_PAGES).join(hosts, "host").where("2 * held > n_pages")
    common = common.groupBy("host").agg(F.collect_list("token").alias("common"))
    orders = read.join(common, "host").select("host", F.expr("filter(tokens, t -> array_contains(common, t))").alias("page")).distinct()
    orders = staged(orders.where("size(page) > 0"), "orders")
    orders = orders.join(orders.groupBy("host").agg(F.ceil(F.count("*") / ORDERS_TOGETHER).alias("parts")), "host")
    orders = orders.groupBy("host", F.pmod(F.xxhash64("page"), "parts").alias("part")).agg(F.collect_list("page").alias("pages"))
    judged = orders.select("host", "pages").mapInArrow(deduce, "host string, found array<bigint>, refused array<bigint>")
    judged = judged.select(
        "host",
        F.explode(
            F.concat(
                F.transform("found", lambda t: F.struct(t.alias("token"), F.lit(True).alias("valid"))),
                F.transform("refused", lambda t: F.struct(t.alias("token"), F.lit(False).alias("valid"))),
            )
        ).alias("judged"),
    )
    template = judged.groupBy("host", "judged.token").agg(F.min("judged.valid").alias("valid")).where("valid")
    template = template.groupBy("host").agg(F.collect_list("token").alias("template"))

    together = max(PAGES_TOGETHER, own.count() // MOST_SPLIT_HOSTS)
    large = own.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") > together)
    large = F.broadcast(large.select("host", F.ceil(F.col("n") / together).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = own.join(large, "host", "left").withColumn("part", F.pmod(F.monotonically_increasing_id(), parts))
    template = template.join(large, "host", "left").select("host", "template", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), set(t.as_py() or ())) for p, t in zip(batch.column("html"), batch.column("template"), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    filled = dealt.join(template, ["host", "part"], "left").select("page_id", "url", "html", "template")
    return filled.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint")


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return page_texts(table(spark, data_dir, "pages"))
