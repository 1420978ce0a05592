"""Main text of web pages, without menus, notices, adverts and the like.

A page becomes a flat list of text blocks. Each block is described by its own word count and link
density, those of the blocks before and after it, and whether the markup around it names an article or a
side part of the page. A decision tree trained on the small labelled table below keeps or drops it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plateflow.llm.batches import slices
from plateflow.llm.trees import grow_tree, tree_scores

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|button)(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S)
BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
SIDE_TAGS = {"nav", "footer", "aside", "menu", "dialog", "head"}
HEADING_NAME = re.compile(r"(?:header|masthead)(?:[-_]\w+)*", re.I)
# Names of classes, ids and roles that mark side parts of a page, alone or with a plain suffix.
SIDE_NAME = re.compile(
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|"
    r"side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|footer|header|masthead|comments?|replies|disqus|share|social|related|"
    r"widget|complementary|contentinfo|search|login|signup)"
    r"(?:[-_](?:box|container|wrap(?:per)?|section|area|list|bar|banner|block|notice|inner|links?|menu|widget|form|text|top|bottom|left|right|\d+))*", re.I)
MAIN_NAME = re.compile(r"(?:main|content|article|post|entry|story)(?:[-_](?:main|body|content|text|article))*", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Labelled blocks: in a side part, in an article, then words and link density of the block itself, of the
# one before and of the one after; last, whether the block is main text.
LABELLED = np.array([
    [1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0], [1, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0], [1, 0, 2, 1.0, 1, 1.0, 12, 0.0, 0],
    [1, 0, 12, 0.0, 1, 1.0, 9, 0.0, 0], [1, 0, 40, 0.0, 60, 0.0, 0, 0.0, 0], [1, 0, 80, 0.1, 30, 0.0, 25, 0.0, 0],
    [1, 0, 6, 0.2, 70, 0.0, 0, 0.0, 0], [1, 0, 150, 0.0, 90, 0.0, 12, 0.3, 0], [1, 1, 9, 0.0, 80, 0.0, 75, 0.0, 0],
    [1, 1, 45, 0.0, 90, 0.0, 60, 0.0, 0], [1, 1, 1, 1.0, 20, 0.0, 2, 1.0, 0], [1, 1, 120, 0.0, 15, 0.0, 20, 0.0, 0],
    [1, 0, 25, 0.0, 25, 0.0, 25, 0.0, 0], [1, 1, 30, 0.0, 30, 0.0, 30, 0.0, 0], [1, 0, 3, 0.0, 3, 0.0, 3, 0.0, 0],
    [0, 1, 9, 0.0, 12, 0.0, 80, 0.0, 1], [0, 1, 1, 0.0, 9, 0.0, 60, 0.0, 1], [0, 1, 1, 0.0, 1, 0.0, 1, 0.0, 1],
    [0, 1, 70, 0.0, 1, 0.0, 90, 0.0, 1], [0, 1, 120, 0.1, 80, 0.0, 9, 0.0, 1], [0, 1, 4, 1.0, 60, 0.0, 70, 0.0, 1],
    [0, 1, 2, 1.0, 2, 1.0, 2, 1.0, 1], [0, 1, 1, 1.0, 0, 0.0, 1, 1.0, 1], [0, 1, 25, 0.4, 6, 1.0, 9, 0.2, 1],
    [0, 1, 15, 0.0, 0, 0.0, 0, 0.0, 1], [0, 1, 3, 0.0, 90, 0.0, 12, 0.0, 1], [0, 1, 12, 0.9, 30, 0.0, 5, 1.0, 1],
    [0, 0, 60, 0.0, 8, 0.0, 70, 0.0, 1], [0, 0, 45, 0.1, 50, 0.0, 40, 0.0, 1], [0, 0, 22, 0.0, 35, 0.0, 30, 0.1, 1],
    [0, 0, 90, 0.2, 2, 1.0, 3, 0.9, 1], [0, 0, 8, 0.0, 2, 1.0, 60, 0.0, 1], [0, 0, 5, 0.0, 50, 0.0, 45, 0.0, 1],
    [0, 0, 18, 0.0, 60, 0.0, 3, 0.8, 1], [0, 0, 9, 0.1, 40, 0.0, 55, 0.1, 1], [0, 0, 35, 0.0, 0, 0.0, 0, 0.0, 1],
    [0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0], [0, 0, 3, 1.0, 2, 1.0, 40, 0.0, 0], [0, 0, 2, 0.9, 60, 0.0, 3, 1.0, 0],
    [0, 0, 8, 0.8, 5, 1.0, 7, 0.9, 0], [0, 0, 25, 0.7, 20, 0.8, 4, 1.0, 0], [0, 0, 4, 0.0, 3, 1.0, 2, 1.0, 0],
    [0, 0, 6, 0.0, 4, 0.6, 5, 0.7, 0], [0, 0, 40, 0.9, 9, 0.0, 8, 1.0, 0], [0, 0, 5, 0.5, 60, 0.0, 0, 0.0, 0],
    [0, 0, 3, 0.0, 2, 1.0, 4, 0.5, 0], [0, 0, 12, 0.6, 45, 0.0, 50, 0.0, 0], [0, 0, 2, 1.0, 50, 0.0, 60, 0.0, 0],
])


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """The text blocks of a page in order: text, words, words in links, in a side part, in an article."""
    blocks, parts, links, at, in_link = [], [], [], 0, 0
    # The place of the outermost open form in the stack, and which blocks are in one.
    form, in_form = 0, []
    # Open elements as (name, in a side part, in an article).
    stack = [("", False, False)]
    # Where in the stack the open elements of each name are.
    places = defaultdict(list)

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                links.append(text)

    def close() -> None:
        text = "".join(parts)
        words = html.unescape(text).split()
        if words:
            linked = len(html.unescape(" ".join(links)).split()) if links else 0
            blocks.append((" ".join(words), len(words), min(linked, len(words)), *stack[-1][1:]))
            in_form.append(form > 0)
        parts.clear()
        links.clear()

    for m in TOKENS.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        ends = bool(m[2] or m[5])
        if name == "br":
            add(" ")
        if name in BLOCK_TAGS:
            close()
        if name == "a":
            in_link = int(not ends)
        elif name in VOID_TAGS:
            continue
        elif ends:
            # Only what opened inside the nearest such element closes with it; a stray end tag closes nothing.
            if places[name]:
                first = places[name][-1]
                for inner, _, _ in stack[first:]:
                    places[inner].pop()
                del stack[first:]
                form = form if form < first else 0
        elif name in BLOCK_TAGS and name not in ("p", "li", "td", "tr", "th", "dd", "dt", "option") or " " in (m[4] or m[7] or ""):
            _, side, main = stack[-1]
            names = [] if name in ("html", "body") else [w for x in NAMES.findall(m[4] or m[7] or "") for w in "".join(x).split()]
            # Inside an article, a header holds its heading. An article that is named as such stays one, whatever else it is named.
            named = any(map(MAIN_NAME.fullmatch, names))
            apart = any(SIDE_NAME.fullmatch(x) and not (main and HEADING_NAME.fullmatch(x)) for x in names) and not (named and name in ("article", "main"))
            side = side or name in SIDE_TAGS or name == "header" and not main or apart
            main = main or name in ("article", "main") or named
            if name == "form" and not form:
                form = len(stack)
            places[name].append(len(stack))
            stack.append((name, side, main))
    add(page[at:])
    close()
    # A form is a side part, unless it is wrapped around the page: then most words are in it.
    words = [0, 0]
    for inside, block in zip(in_form, blocks):
        words[inside] += block[1] * (not block[3])
    if words[1] > words[0]:
        return blocks
    return [(*block[:3], block[3] or inside, block[4]) for inside, block in zip(in_form, blocks)]


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """Rows as in the labelled table, without the label."""
    own = np.array([(words, linked / words) for _, words, linked, _, _ in blocks], float)
    none = np.zeros((1, 2))
    return np.hstack([np.array([b[3:] for b in blocks], float), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


def extract_main_text(pages: DataFrame, key: str = "page_id", source: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """The main text of every page, from its whole HTML.

    Returns per row: the key column, the ``keep`` columns, ``text`` (blocks in page order, joined by one
    space; white space inside a block is one space; character references are decoded), ``blocks`` and
    ``kept_blocks`` (their numbers). A null or empty page, or one without main text, has an empty text.
    Repeated rows and null keys are kept; an empty table gives no rows. Other columns are not read.
    """
    tree = [grow_tree(LABELLED[:, :-1], LABELLED[:, -1], depth=6)]
    columns = [key, *keep]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            pages_blocks = [text_blocks(page) if page else [] for page in batch.column(source).to_pylist()]
            full = [blocks for blocks in pages_blocks if blocks]
            good = iter(tree_scores(tree, np.vstack([block_features(b) for b in full])) >= 0.5 if full else ())
            chosen = [[b[0] for b in blocks if next(good)] for blocks in pages_blocks]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(map(" ".join, chosen), pa.string()),
                 pa.array(map(len, pages_blocks), pa.int32()), pa.array(map(len, chosen), pa.int32())],
                [*columns, "text", "blocks", "kept_blocks"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in columns)
    return pages.select(*columns, source).mapInArrow(extract, f"{kinds}, text string, blocks int, kept_blocks int")
