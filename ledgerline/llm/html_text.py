"""Main text of web pages through one wrapper per host.

A wrapper is a union-free regular expression over a page's text slots. A slot is named by the
containers around it, such as `body article`. Neighbouring slots of one name form a repeated
group. The pages of a host are aligned one after another; a slot that one side lacks becomes
optional. Text that all aligned pages have in the same slot is a constant of the wrapper, any
other text varies. The finished wrapper tells how much text each slot of the host carries, and
from that which container holds the article; of what lies in there, each page keeps the text
that varies.

Tasks first align their own pages, then the few wrappers per host are aligned with each
other, so all pages count and no host's pages have to meet in one task. The wrappers travel to the
pages, which stay where they are.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import settle
from ledgerline.llm.url_filter import host_and_path
from ledgerline.operators.temporal import sized_broadcast

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title)\b.*?(?:</\1\s*>|\Z)"
    # A tag without an end closes before the next one; a quote without a partner is a plain character.
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>]++|['\"])*+)>?|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table figure menu dialog fieldset button select".split()
)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("head nav header footer aside form menu dialog button select".split())
ASIDE_WORDS = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|header|menu|nav\w*|newsletter|notice|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe"
)
# What may follow such a word; `share-price` or `ad-hoc` name no aside.
ASIDE_PARTS = (
    r"area|articles?|bar|block|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|outer|panel"
    r"|posts?|primary|right|row|secondary|section|signup|slot|stories|top|unit|widget|wrap|wrapper|\d+"
)
ASIDE_NAME = re.compile(rf"(?:^|\s)(?:[\w-]*[_-])?(?:{ASIDE_WORDS})(?:[_-](?:{ASIDE_PARTS}))*(?=$|\s)", re.I)
ROOTS = frozenset("html body main article".split())  # hold the article, whatever their class names say
ARTICLE_SHARE = 0.95  # of a host's text outside asides
MIN_PAGES = 5  # of a host, before text that they share counts as a constant
Slots = list[tuple[str, str, int]]
Nodes = list[tuple[str, bool, bool, int]]  # slot name, repeated, optional, characters


class Wrapper(NamedTuple):
    """What the pages of a host have in common: their slots, and the (slot name, text) of constants."""

    nodes: Nodes
    constants: frozenset[tuple[str, str]]
    pages: int


def text_slots(page: str) -> Slots:
    """(slot name, text, story) of every block of text in page order; asides are named with a `-`.
    The story is the number of the outermost article around a block, 0 outside."""
    slots, stack, words, at, story = [], [], [], 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            slots.append((" ".join(stack), text, story if "article" in stack else 0))
        words.clear()

    for mark in MARKUP.finditer(page):
        words.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if not tag or tag in INLINE:
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if mark[2]:
            found = next((n for n in reversed(range(len(stack))) if stack[n].strip("-") == tag), None)
            if found is not None:
                del stack[found:]
        else:
            labels = " ".join("".join(n) for n in NAMES.findall(mark[4]))
            heading = tag == "header" and any(name in ("article", "main") for name in stack)
            story += tag == "article" and "article" not in stack
            aside = tag not in ROOTS and not heading and (tag in ASIDE or ASIDE_NAME.search(labels))
            stack.append(f"-{tag}" if aside else tag)
    words.append(page[at:])
    close()
    return slots


def wrapper_of(slots: Slots) -> Wrapper:
    nodes: Nodes = []
    for name, text, _ in slots:
        if nodes and nodes[-1][0] == name:
            nodes[-1] = (name, True, False, nodes[-1][3] + len(text))
        else:
            nodes.append((name, False, False, len(text)))
    return Wrapper(nodes, frozenset((name, text) for name, text, _ in slots if "-" not in name), 1)


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper that fits whatever either of two wrappers fits."""
    (a, constants, pages), (b, others_constants, others_pages) = a, b
    names, others = [n[0] for n in a], [n[0] for n in b]
    steps = [("equal", 0, len(a), 0, len(b))] if names == others else SequenceMatcher(None, names, others, False).get_opcodes()
    merged: Nodes = []
    for step, a0, a1, b0, b1 in steps:
        if step == "equal":
            merged += [(x[0], x[1] or y[1], x[2] or y[2], x[3] + y[3]) for x, y in zip(a[a0:a1], b[b0:b1])]
        else:
            merged += [(name, many, True, size) for name, many, _, size in a[a0:a1] + b[b0:b1]]
    return Wrapper(merged, constants & others_constants, pages + others_pages)


def article_of(wrapper: Wrapper) -> str:
    """Name of the article's container: a marked one, or the innermost with nearly all text outside asides."""
    marked: dict[str, int] = {}
    sizes: dict[str, int] = {}
    total = 0
    for name, _, _, size in wrapper.nodes:
        if "-" not in name:
            parts = name.split()
            total += size
            for depth in range(len(parts) + 1):
                root = " ".join(parts[:depth])
                sizes[root] = sizes.get(root, 0) + size
            mark = next((parts.index(tag) for tag in ("article", "main") if tag in parts), None)
            if mark is not None:
                root = " ".join(parts[: mark + 1])
                marked[root] = marked.get(root, 0) + size
    if marked:
        return max(sorted(marked), key=marked.get)
    return max((root for root, size in sizes.items() if size >= ARTICLE_SHARE * total), key=lambda root: len(root.split()), default="")


def main_text(page: str, root: str, constants: frozenset[str] = frozenset()) -> str:
    """The varying text under `root`, block by block; all text outside asides where that is none.
    Of several articles side by side the longest counts, the others tell of other pages."""
    slots = [slot for slot in text_slots(page) if "-" not in slot[0]]
    inside = [slot for slot in slots if not root or slot[0] == root or slot[0].startswith(root + " ")]
    if root.endswith("article"):
        sizes = Counter()
        for _, text, story in inside:
            sizes[story] += len(text)
        inside = [slot for slot in inside if slot[2] == max(sizes, key=sizes.get)]
    varying = [slot for slot in inside if slot[1] not in constants]
    return "\n".join(text for _, text, _ in varying or inside or slots)


def wrappers(pages: DataFrame) -> DataFrame:
    """host, the name of its article container and the constant texts in there, from all pages."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                new = wrapper_of(text_slots(page or ""))
                known[host] = align(known[host], new) if host in known else new
            if len(known) > 10_000:
                yield pack(known)
                known = {}
        yield pack(known)

    def pack(known: dict[str, Wrapper]) -> pa.RecordBatch:
        texts = [json.dumps([w.nodes, sorted(w.constants), w.pages]) for w in known.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])

    def unpack(text: str) -> Wrapper:
        nodes, constants, pages = json.loads(text)
        return Wrapper([tuple(node) for node in nodes], frozenset(map(tuple, constants)), pages)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        found = reduce(align, map(unpack, sorted(table.column("wrapper").to_pylist())))
        root = article_of(found)
        constants = [text for _, text in sorted(found.constants)] if found.pages >= MIN_PAGES else []
        return pa.table({"host": [key[0].as_py()], "root": [root], "constants": pa.array([constants], pa.list_(pa.string()))})

    partial = pages.select("host", "html").mapInArrow(infer, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(merge, "host string, root string, constants array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's article.

    Blocks follow page order, one line each, with character references decoded and white
    space squeezed. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, and so is text that all pages of a host repeat, if it has
    MIN_PAGES or more. A null or empty page has an empty text. Pages without a host share one
    wrapper. Repeated rows are repeated; other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    rows = hosted.join(sized_broadcast(settle(wrappers(hosted))), "host", "left").select("page_id", "url", "html", "root", "constants")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("html", "root", "constants")]
            texts = [main_text(page or "", root or "", frozenset(constants or [])) for page, root, constants in zip(*columns)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
