"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat sequence of text blocks. Each block is described by its words and
share of linked words, those of the blocks before and after it, its kind of element, and the
page region it lies in, with how much of the page's running text stands there. A decision tree,
trained on the blocks of a few labelled pages, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = "script|style|title|noscript|template|textarea|select|datalist|button|svg|iframe|object"
# An option may lack its end tag; it ends at the next tag.
OPTION = r"<option(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>[^<]*(?:</option\s*>)?"
# Only foreign elements such as svg can close themselves.
EMPTY_SVG = r"<svg(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*)?/>"
# A tag may be cut off by the end of the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{EMPTY_SVG}|{OPTION}|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MAIN = {"article", "main"}
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# Elements that shape text inside a region without being regions themselves.
TEXT_LEVEL = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption address center".split())
# Kinds of element for the tree: headings, paragraphs and the like, parts of lists, and others.
KINDS = dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), 3) | dict.fromkeys("p blockquote pre td th caption figcaption".split(), 2) | dict.fromkeys("li dt dd".split(), 1)
# Words in class, id or role that name a region around the main text. A compound is what its last word says ("share-price"
# is a price), apart from words for its place or form. Layouts "with-sidebar" hold more than that.
ASIDE_NAMES = re.compile(
    r"(?<!with-)(?<!has-)(?<!no-)\b(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|header|login|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|pager|popup|promo|recommended|related|replies|reply|search|share|sharing|sidebar|signup|skip|social|sponsored|sponsor|subscribe|subscription|tags|toolbar|widget)"
    r"(?:-(?:area|articles?|bar|block|body|bottom|box|buttons?|container|content|fixed|form|icons?|inner|items?|left|links?|list|main|media|module|panel|posts?|primary|right|row|secondary|section|slot|small|sticky|stories|text|this|title|top|unit|wrap|wrapper|zone|\d\w*))*(?![\w-])"
)
# Names that stand for the region of the main text itself.
MAIN_NAMES = re.compile(r"(?<![\w-])(?:main|content|main-content|(?:article|post|entry|story)(?:-(?:content|body|text))?)(?![\w-])")
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
FEATURES = ("region", "kind", "words", "linked", "words_before", "linked_before", "words_after", "linked_after")


@dataclass
class Block:
    text: str
    words: int
    linked: float  # share of words inside links
    kind: int  # of the element that it stands in, as in KINDS
    aside: bool  # in a region that names itself as something else than main text
    main: bool  # in an article or main element, or a region of such a name
    labelled: bool  # marked as main text in a training page
    region: int  # number of the closest element that is a region
    named: tuple[int, ...] = ()  # regions around it that only their names put aside


def _heed_names(page: list[Block], articles: list[tuple[int, ...]]) -> None:
    """Puts blocks aside whose regions are named so, except for regions that hold the main text.

    ``articles`` has the regions put aside by name around each article or main element. Names
    of layouts and categories can look like those of a sidebar, so the regions around the least
    enclosed articles don't count, nor, without an article, those with most of the page's text.
    """
    if articles:
        least = min(map(len, articles))
        holders = {n for around in articles if len(around) == least for n in around}
    else:
        text: Counter[int] = Counter()
        total = 0.0
        for b in page:
            own = 0 if b.aside else b.words * (1 - b.linked)
            total += own
            for n in b.named:
                text[n] += own
        holders = {n for n, own in text.items() if own > total / 2}
    for b in page:
        b.aside = b.aside or not holders.issuperset(b.named)


def _kind(name: str, attributes: str, inside_main: bool) -> tuple[bool, bool]:
    """Whether an element is a region aside from the main text, and whether it is the main text's own."""
    inside_main = inside_main or name in MAIN
    # An article's own header holds its title.
    if name in ASIDE and not (name == "header" and inside_main):
        return True, inside_main
    if name in ("body", "html", *MAIN) or "=" not in attributes:
        return False, inside_main
    named = " ".join(NAMES.findall(attributes)).lower().replace("_", "-")
    aside = any(m != "header" or not inside_main for m in ASIDE_NAMES.findall(named))
    return aside, inside_main or (not aside and bool(MAIN_NAMES.search(named)))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space evened out."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    outside = (False, False, False, 0, ())  # aside, main, labelled, region, named
    articles: list[tuple[int, ...]] = []
    open_tags: list[tuple] = []  # name, then as above
    state = outside
    links = regions = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            share = min(1.0, len(" ".join(linked).split()) / words)
            found.append(Block(text, words, share, KINDS.get(open_tags[-1][0], 0) if open_tags else 0, *state))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if links:
                linked.append(text)

    at = 0
    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            add(" ")
        if name == "a":
            links = 0 if tag[2] else 1
        if name in INLINE:
            continue
        close()
        if name in VOID:
            continue
        if not tag[2]:
            aside, inside_main, labelled, region, named = state
            own_aside, main = _kind(name, tag[4], inside_main)
            # The parts of an article are one region.
            if own_aside or not (inside_main or name in TEXT_LEVEL):
                regions += 1
                region = regions
            if own_aside and name not in ASIDE:
                named, own_aside = (*named, region), False
            if name in MAIN and not aside:
                articles.append(named)
            open_tags.append((name, aside or own_aside, main, labelled or "data-main" in tag[4], region, named))
        elif any(name == t[0] for t in open_tags):
            # Elements left open inside the one that ends here end with it.
            while open_tags.pop()[0] != name:
                pass
        links = 0
        state = open_tags[-1][1:] if open_tags else outside
    add(page[at:])
    close()
    _heed_names(found, articles)
    return found


def features(page: list[Block]) -> np.ndarray:
    """One row of FEATURES per block.

    ``region`` is 1 in the page's article or, if it has none, in the region with at least half of
    its unlinked words; 0 outside an article and in regions aside; else 0.5.
    """
    text: Counter[int] = Counter()
    for b in page:
        text[b.region] += 0 if b.aside else b.words * (1 - b.linked)
    has_main, half = any(b.main for b in page), text.total() / 2
    region = np.array([0.0 if b.aside else float(b.main) if has_main else 1.0 if text[b.region] >= half > 0 else 0.5 for b in page]).reshape(-1, 1)
    kind = np.array([b.kind for b in page], float).reshape(-1, 1)
    own = np.array([(b.words, b.linked) for b in page], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([region, kind, own, np.vstack([edge, own[:-1]])[: len(own)], np.vstack([own[1:], edge])[: len(own)]])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree: (feature, border, tree up to the border, tree above it) or the share of main text."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for border in (values[:-1] + values[1:]) / 2:
            low = rows[:, f] <= border
            impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, f, border)
    _, f, border = best
    if f is None:
        return share
    low = rows[:, f] <= border
    return f, float(border), grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | float:
    """The tree for the labelled pages that come with the library."""
    pages = resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8").split("<!-- next page -->")
    found = [blocks(p) for p in pages]
    return grow(np.vstack([features(b) for b in found]), np.array([x.labelled for b in found for x in b], float))


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        f, border, low, high = tree
        tree = low if row[f] <= border else high
    return tree >= 0.5


def main_text(page: str | None) -> str:
    """The main text blocks of a page, one per line."""
    found = blocks(page or "")
    tree = trained_tree()
    rows = features(found)
    kept = [is_main(tree, row) for row in rows]
    # A heading goes with the text below it: not wanted if all of that is not.
    below = None
    for i in range(len(found) - 1, -1, -1):
        if not rows[i, 0]:
            continue
        if found[i].kind == 3:
            kept[i] = kept[i] and below is not False
            below = None
        else:
            below = below or kept[i]
    return "\n".join(b.text for b, keep in zip(found, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(p.as_py()) for p in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``, from its whole html.

    A null or empty page, or one without main text, gives an empty text. Rows are independent,
    so repeated rows give repeated results; extra columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    return rows.mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")
