"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into blocks at its block-level tags.  Each block is described by
its word count and link density, those of the blocks around it, and whether
the page's markup places it in an article or in a part that surrounds one.  A
decision tree, grown from a small table of labelled blocks, tells which blocks
are main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import table, utf8
from latepanes.session import ship_package

#: Elements whose content is raw text, up to their end tag, and never text of the page.
UNSEEN = "script style title textarea iframe"
#: Others whose content isn't either.  Without an end tag they end with their parent.
HIDDEN = frozenset("noscript template svg object select button canvas audio video math".split())
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
#: Of those, the ones that may hold other blocks and so pass on their place.
CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split()
)
#: Elements, classes, ids and roles that surround an article.  They also count as
#: the last word of a longer name, such as site-footer.
AROUND = frozenset(
    "aside dialog footer form menu nav ad ads advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus masthead modal navbar "
    "navigation newsletter notice overlay pagination popup promo promoted promotion recommended related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
#: Those that hold one.  A header is around the article unless it is inside.
ARTICLE = frozenset(
    "article main articlebody entry post story article-body article-content entry-content main-content post-body "
    "post-content story-body".split()
)

#: Quotes count only where a value begins.
ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{'|'.join(UNSEEN.split())})\b{ATTRIBUTES}>.*?(?:</(?P=unseen)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
PLACE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
LAST_WORD = re.compile(r"[^-_]*\Z")

#: Features of a block: words and link density (links' share of the words) of
#: the block, the one before and the one after; in an article; around one.
#: The last column is 1 for main text.
LABELLED_BLOCKS = np.array(
    [
        # Paragraphs, headings and one-word lines in an article.
        [80, 0.0, 9, 0.0, 60, 0.0, 1, 0, 1],
        [9, 0.0, 6, 0.0, 80, 0.0, 1, 0, 1],
        [1, 0.0, 45, 0.0, 30, 0.0, 1, 0, 1],
        [2, 0.0, 3, 0.0, 9, 0.5, 1, 0, 1],
        [60, 0.1, 80, 0.0, 0, 0.0, 1, 0, 1],
        [3, 1.0, 40, 0.0, 35, 0.0, 1, 0, 1],
        [25, 0.3, 1, 1.0, 12, 0.0, 1, 0, 1],
        [12, 0.0, 1, 1.0, 1, 0.0, 1, 0, 1],
        [70, 0.0, 60, 0.0, 1, 1.0, 1, 0, 1],
        [2, 0.0, 55, 0.0, 3, 1.0, 1, 0, 1],
        [10, 0.0, 30, 0.0, 2, 1.0, 1, 0, 1],
        [28, 0.0, 1, 1.0, 1, 1.0, 1, 0, 1],
        [4, 0.0, 2, 1.0, 5, 1.0, 1, 0, 1],
        [5, 0.0, 3, 0.0, 1, 0.0, 1, 0, 1],
        [3, 0.0, 1, 0.0, 2, 0.0, 1, 0, 1],
        [2, 0.0, 20, 0.0, 0, 0.0, 1, 0, 1],
        [6, 0.0, 35, 0.0, 2, 1.0, 1, 0, 1],
        # Menus, notices, adverts, comments and forms, inside an article or not.
        [1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0],
        [2, 1.0, 1, 1.0, 2, 1.0, 0, 1, 0],
        [14, 0.0, 2, 1.0, 9, 0.0, 0, 1, 0],
        [90, 0.0, 3, 0.0, 70, 0.0, 0, 1, 0],
        [40, 0.0, 60, 0.0, 5, 1.0, 1, 1, 0],
        [6, 0.5, 80, 0.0, 4, 1.0, 1, 1, 0],
        [20, 0.0, 30, 0.0, 0, 0.0, 0, 1, 0],
        [1, 0.0, 25, 0.0, 12, 0.0, 1, 1, 0],
        [35, 0.0, 40, 0.0, 50, 0.0, 1, 1, 0],
        [10, 0.0, 70, 0.0, 8, 0.0, 0, 1, 0],
        [55, 0.0, 12, 0.0, 30, 0.0, 0, 1, 0],
        # Pages whose markup names no parts: long text with few links is main
        # text, and so are short lines between such blocks.
        [70, 0.0, 12, 0.0, 50, 0.1, 0, 0, 1],
        [45, 0.1, 2, 1.0, 60, 0.0, 0, 0, 1],
        [30, 0.0, 50, 0.0, 3, 1.0, 0, 0, 1],
        [20, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
        [4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
        [11, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1],
        [16, 0.2, 4, 1.0, 22, 0.0, 0, 0, 1],
        [8, 0.0, 3, 1.0, 70, 0.0, 0, 0, 1],
        [5, 0.0, 40, 0.0, 45, 0.0, 0, 0, 1],
        [3, 0.0, 60, 0.0, 20, 0.0, 0, 0, 1],
        # There, links and short lines among links are not.
        [1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0],
        [3, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0],
        [4, 1.0, 60, 0.0, 3, 1.0, 0, 0, 0],
        [5, 0.8, 3, 1.0, 40, 0.0, 0, 0, 0],
        [18, 0.9, 5, 1.0, 6, 1.0, 0, 0, 0],
        [3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0],
        [6, 0.0, 4, 1.0, 0, 0.0, 0, 0, 0],
        [2, 0.0, 0, 0.0, 1, 1.0, 0, 0, 0],
    ]
)


@dataclass
class Block:
    words: int
    link_words: int
    in_article: bool
    around: bool
    text: str


@dataclass
class Tree:
    """A split of one feature, or the answer if there is none."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    sides: tuple = field(default=())

    def decide(self, values: tuple) -> bool:
        tree = self
        while tree.sides:
            tree = tree.sides[values[tree.feature] > tree.limit]
        return tree.answer


def grow_tree(rows: np.ndarray) -> Tree:
    """Split ``rows`` (features, then the label) by least Gini impurity until
    every leaf holds one label."""
    labels = rows[:, -1]
    answer = bool(labels.mean() > 0.5)
    best = (np.inf, -1, 0.0)
    for feature in range(rows.shape[1] - 1) if 0 < labels.mean() < 1 else ():
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            above = rows[:, feature] > limit
            impurity = sum(side.mean() * (1 - side.mean()) * len(side) for side in (labels[above], labels[~above]))
            best = min(best, (impurity, feature, limit))
    if best[1] < 0:
        return Tree(answer)
    above = rows[:, best[1]] > best[2]
    return Tree(answer, best[1], float(best[2]), (grow_tree(rows[~above]), grow_tree(rows[above])))


def place_of(tag: str, attributes: str, parent: tuple[bool, bool]) -> tuple[bool, bool]:
    """Whether a container's content is in an article, and around one."""
    in_article, around = parent
    names = {tag}
    for values in PLACE.findall(attributes):
        names.update("".join(values).lower().split())
    if tag not in ("body", "article", "main"):
        ends = names | {LAST_WORD.search(name)[0] for name in names}
        around = around or not ends.isdisjoint(AROUND) or ("header" in ends and not in_article)
    return in_article or not names.isdisjoint(ARTICLE), around


def blocks_of(page: str) -> Iterator[Block]:
    """The page's text blocks in order; markup that never ends is dropped."""
    open_containers: list[tuple[str, tuple[bool, bool]]] = []
    place = (False, False)
    parts: list[str] = []
    link_parts: list[str] = []
    in_link = False
    at = 0
    #: The hidden element that is open, and the elements open in it.
    hidden: str | None = None
    inside: list[str] = []

    def finished() -> Iterator[Block]:
        words = html.unescape("".join(parts)).split()
        if words:
            yield Block(len(words), len(html.unescape(" ".join(link_parts)).split()), *place, " ".join(words))
        parts.clear()
        link_parts.clear()

    for markup in MARKUP.finditer(page):
        if markup.start() > at and not hidden:
            parts.append(page[at : markup.start()])
            if in_link:
                link_parts.append(parts[-1])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if hidden:
            if not markup["end"]:
                if tag in CONTAINERS:
                    inside.append(tag)
                continue
            if tag in inside:
                inside.remove(tag)
                continue
            if tag == hidden:
                hidden = None
                continue
            if all(tag != name for name, _ in open_containers):
                continue
            # The end of a parent.
            hidden = None
        if tag in HIDDEN:
            if not markup["end"] and not markup["attributes"].endswith("/"):
                hidden, inside = tag, []
        elif tag == "a":
            in_link = not markup["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from finished()
            in_link = False
            if tag not in CONTAINERS:
                continue
            if not markup["end"]:
                open_containers.append((tag, place))
                place = place_of(tag, markup["attributes"], place)
            elif any(tag == name for name, _ in open_containers):
                while True:
                    name, place = open_containers.pop()
                    if name == tag:
                        break
    if not hidden:
        parts.append(page[at:])
    yield from finished()


def main_text(page: str, tree: Tree) -> str:
    """The main text's blocks, one on a line; empty if the page has none."""
    blocks = list(blocks_of(page))
    sizes = [(0, 0.0), *((b.words, min(1.0, b.link_words / b.words)) for b in blocks), (0, 0.0)]
    kept = []
    for i, block in enumerate(blocks):
        before, own, after = sizes[i : i + 3]
        if tree.decide((*own, *before, *after, block.in_article, block.around)):
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages``; a null or empty
    page has an empty text."""
    ship_package(pages.sparkSession)
    tree = grow_tree(LABELLED_BLOCKS)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.decode(errors="replace"), tree) for page in utf8(batch)], pa.string())

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))
