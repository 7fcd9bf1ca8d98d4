"""The main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
number of words, its share of linked text, the same of its neighbours, and the
elements around it.  A decision tree trained on the labelled blocks below says
which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
UNSEEN = "script|style|noscript|template|title|button|select|textarea|svg|iframe|object|canvas|audio|video"
#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements that never have an end tag.
EMPTY = frozenset("br hr img input link meta source wbr area base col embed track option".split())
#: Elements whose end tag is often left out, with those that the start of one ends in the same list or table.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"),
}
LISTS = frozenset("ul ol menu dl table".split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Furniture elements that may hold teasers or comments marked as articles of their own.
ASIDE = frozenset("nav footer aside dialog menu".split())
#: Words in classes, ids and roles of menus, adverts, notices and comments.
FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|widget|cookies?|consent|gdpr|"
    r"notice|alert|popup|modal|newsletter|subscri\w*|signup|comments?|disqus|respond|replies|footer|masthead|toolbar|"
    r"share|sharing|social|related|recommended|pagination|complementary|contentinfo|search"
)
#: Words that say where or in what such a thing stands; other words, as in no-sidebar or related-work, give the name another meaning.
PLACE_WORDS = frozenset(
    "site page main global primary secondary left right top bottom upper lower sticky fixed floating inline mobile desktop user reader"
    " posts articles links link list items item bar box body section area container wrapper wrap block panel slot unit thread form"
    " inner outer overlay message text".split()
)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\W\d_]+")
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
UNQUOTED_END = re.compile(r"""=\s*[^\s"']+$""")
PARTS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{UNSEEN})\b(?:\"[^\"]*\"|'[^']*'|/(?!>)|[^>\"'/])*+/>"
    rf"|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*[^>]*)>?"""
    r"|<[!?/][^>]*>?|(?P<text>[^<]+|<)",
    re.S | re.I,
)


def is_self_closed(attributes: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    return attributes.endswith("/") and not UNQUOTED_END.search(attributes)


def has_furniture_name(tag: str, attributes: str) -> bool:
    """Whether a class, id or role names furniture; a heading's id only repeats its text."""
    for kind, names in NAMES.findall(attributes):
        if tag in HEADINGS and kind.lower() == "id":
            continue
        for name in names.strip("\"'").split():
            others = [word for word in map(str.lower, NAME_WORDS.findall(name)) if word not in PLACE_WORDS]
            if others and all(map(FURNITURE_WORD.fullmatch, others)):
                return True
    return False


class Block(NamedTuple):
    text: str
    linked: int
    in_article: bool
    in_furniture: bool


#: Labelled blocks: words, link share, words and link share of the block before and after, in article, in furniture; main text.
LABELLED = [
    # Articles marked as such: headings, paragraphs of any length, quotes, lists with links.
    ((8, 0.0, 6, 1.0, 60, 0.0, 1, 0), 1),
    ((60, 0.0, 8, 0.0, 45, 0.1, 1, 0), 1),
    ((1, 0.0, 80, 0.0, 70, 0.0, 1, 0), 1),
    ((2, 0.0, 3, 0.0, 1, 0.0, 1, 0), 1),
    ((5, 1.0, 40, 0.0, 35, 0.0, 1, 0), 1),
    ((120, 0.3, 50, 0.0, 12, 0.2, 1, 0), 1),
    ((30, 0.0, 25, 0.0, 10, 0.0, 1, 0), 1),
    ((300, 0.0, 0, 0.0, 0, 0.0, 1, 0), 1),
    ((3, 0.0, 0, 0.0, 0, 0.0, 1, 0), 1),
    ((4, 0.0, 2, 1.0, 3, 0.0, 1, 0), 1),
    ((2, 1.0, 2, 1.0, 2, 1.0, 1, 0), 1),
    ((6, 0.7, 5, 0.9, 4, 0.8, 1, 0), 1),
    ((7, 0.0, 9, 0.0, 2, 1.0, 1, 0), 1),
    ((22, 0.9, 3, 1.0, 30, 0.0, 1, 0), 1),
    ((5, 0.5, 60, 0.0, 4, 0.9, 1, 0), 1),
    # Furniture, inside or outside an article: menus, adverts, footers, comments, forms.
    ((1, 1.0, 0, 0.0, 1, 1.0, 0, 1), 0),
    ((2, 1.0, 1, 1.0, 9, 0.0, 0, 1), 0),
    ((9, 0.0, 1, 1.0, 8, 0.0, 0, 1), 0),
    ((12, 0.0, 70, 0.0, 0, 0.0, 0, 1), 0),
    ((40, 0.0, 60, 0.0, 35, 0.0, 1, 1), 0),
    ((90, 0.0, 40, 0.0, 55, 0.0, 1, 1), 0),
    ((6, 0.5, 90, 0.0, 4, 1.0, 1, 1), 0),
    ((75, 0.1, 12, 0.0, 3, 0.0, 0, 1), 0),
    # Pages without marked articles: long text with few links, and short text between such.
    ((55, 0.0, 7, 0.0, 48, 0.0, 0, 0), 1),
    ((24, 0.1, 50, 0.0, 31, 0.0, 0, 0), 1),
    ((80, 0.2, 3, 1.0, 5, 1.0, 0, 0), 1),
    ((18, 0.0, 30, 0.0, 2, 1.0, 0, 0), 1),
    ((7, 0.0, 2, 1.0, 55, 0.0, 0, 0), 1),
    ((3, 0.0, 44, 0.0, 60, 0.0, 0, 0), 1),
    ((4, 0.0, 38, 0.0, 27, 0.0, 0, 0), 1),
    # Short pages: a heading and a few short paragraphs without links around them.
    ((3, 0.0, 0, 0.0, 6, 0.0, 0, 0), 1),
    ((6, 0.0, 3, 0.0, 5, 0.0, 0, 0), 1),
    ((5, 0.0, 6, 0.0, 0, 0.0, 0, 0), 1),
    ((2, 0.0, 3, 0.0, 4, 0.0, 0, 0), 1),
    ((2, 1.0, 2, 1.0, 2, 1.0, 0, 0), 0),
    ((3, 1.0, 50, 0.0, 2, 1.0, 0, 0), 0),
    ((25, 0.9, 3, 1.0, 40, 0.0, 0, 0), 0),
    ((4, 0.0, 3, 1.0, 3, 1.0, 0, 0), 0),
    ((6, 0.0, 2, 1.0, 0, 0.0, 0, 0), 0),
    ((5, 0.6, 60, 0.0, 4, 0.8, 0, 0), 0),
    ((8, 0.0, 5, 0.9, 4, 0.7, 0, 0), 0),
]

Tree = bool | tuple[int, float, "Tree", "Tree"]


def train_tree(rows: np.ndarray, labels: np.ndarray) -> Tree:
    """A decision tree over the features, split where the labels are purest until each leaf has one label."""
    if labels.all() or not labels.any():
        return bool(labels.all())

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = []
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= cut
            splits.append((impurity(labels[below]) + impurity(labels[~below]), -feature, cut))
    if not splits:
        return bool(labels.mean() > 0.5)
    _, negative, cut = min(splits)
    below = rows[:, -negative] <= cut
    return -negative, float(cut), train_tree(rows[below], labels[below]), train_tree(rows[~below], labels[~below])


def text_blocks(page: str) -> list[Block]:
    """The page's text in blocks, white space inside a block turned into single spaces.

    Furniture inside a line, such as an advert in a span, leaves no text.
    """
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool, bool]] = []
    texts: list[str] = []
    linked, in_link = 0, False
    # A hidden element inside a line: its tag, how many of that tag are open, and how many blocks were open around it.
    hidden, nested, around = "", 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            marks = open_elements[-1][1:] if open_elements else (False, False)
            blocks.append(Block(text, linked, *marks))
        texts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal hidden
        del open_elements[depth:]
        if depth < around:
            hidden = ""

    for part in PARTS.finditer(page):
        tag = (part["tag"] or "").lower()
        if part["text"]:
            if not hidden:
                texts.append(html.unescape(part["text"]))
                linked += len(texts[-1]) if in_link else 0
            continue
        if not tag:
            continue
        is_start = not part["end"]
        is_empty = tag in EMPTY or (is_start and is_self_closed(part["attributes"]))
        if tag == "a":
            in_link = is_start and not is_empty
        if tag in INLINE:
            texts.append(" " if tag == "br" else "")
            if hidden == tag and not is_empty:
                nested += 1 if is_start else -1
                hidden = tag if nested else ""
            elif is_start and not hidden and not is_empty and has_furniture_name(tag, part["attributes"]):
                # Highlighted code names its own parts, comments among them.
                if not any(name == "pre" for name, *_ in open_elements):
                    hidden, nested, around = tag, 1, len(open_elements)
            continue
        finish()
        if not is_start:
            depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
            if depth is not None:
                close(depth)
                in_link = in_link and tag in ("p", *ENDS)
            continue
        if open_elements and open_elements[-1][0] == "p":
            close(len(open_elements) - 1)
        if is_empty:
            continue
        if tag in ENDS:
            inside = max((i + 1 for i, (name, *_) in enumerate(open_elements) if name in LISTS), default=0)
            ended = next((i for i in range(inside, len(open_elements)) if open_elements[i][0] in ENDS[tag]), None)
            if ended is not None:
                close(ended)
        _, in_article, in_furniture = open_elements[-1] if open_elements else ("", False, False)
        if tag == "main" or (tag == "article" and not any(name in ASIDE or name == "article" for name, *_ in open_elements)):
            in_furniture = False
        named = has_furniture_name(tag, part["attributes"])
        is_furniture = tag in FURNITURE or (tag == "header" and not in_article) or (named and tag not in ("html", "body"))
        open_elements.append((tag, in_article or tag in ARTICLE, in_furniture or is_furniture))
    finish()
    return blocks


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for the article, in page order."""
    blocks = text_blocks(page)
    sizes = [(0, 0.0), *((len(b.text.split()), min(1.0, b.linked / len(b.text))) for b in blocks), (0, 0.0)]
    kept = []
    for at, block in enumerate(blocks, 1):
        features = (*sizes[at], *sizes[at - 1], *sizes[at + 1], block.in_article, block.in_furniture)
        node = tree
        while not isinstance(node, bool):
            feature, cut, below, above = node
            node = below if features[feature] <= cut else above
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null and empty pages, and pages without an article, have an empty text.
    Repeated rows are extracted each.
    """
    tree = train_tree(np.array([row for row, _ in LABELLED], float), np.array([label for _, label in LABELLED]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", tree) for page in batch["html"]]
            counts = pa.array(map(len, texts), pa.int64())
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), counts]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
