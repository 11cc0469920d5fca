"""Main text of web pages, found by the density of text between tags.

A page is read once as a stream of parser events and laid out in lines, one per
block of text. Lines with much text per tag, smoothed over their neighbours by
a Gaussian, stand out against menus and link lists; a threshold between the two
groups selects the content. The <article> or <main> elements with selected text are
the article; on a page without them it is the smallest element around all selected
text. All lines in it belong to it, short ones included. Elements that
are never part of an article, such as menus and forms, are left out while reading.
Elements whose class or id names an advert, a sidebar or comments are left out
afterwards, unless they turn out to surround the article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.common import text_blocks
from levelcast.sources.tables import read_table

# Elements without a closing tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the text of an article.
SKIPPED = frozenset("script style noscript template svg canvas iframe object head title nav aside "
                    "footer form button select textarea dialog menu".split())
# Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold text of their own but no article; their lines go to the element around.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 br hr li ul ol dl dt dd blockquote pre figure figcaption "
                        "table thead tbody tfoot tr td th caption address details summary".split())
# Words in class, id or role of elements beside an article, and at times of a layout around it.
AROUND = frozenset("ad ads advert advertisement advertising banner sponsor sponsored promo promoted "
                   "comment comments respond disqus sidebar widget related recommended newsletter "
                   "subscribe signup popup modal cookie cookies consent notice notification menu nav "
                   "navbar navigation breadcrumb breadcrumbs footer masthead share sharing social "
                   "pagination pager toolbar login search complementary contentinfo".split())
# Elements that such words and attributes never leave out.
NEVER_AROUND = frozenset(("html", "body", "main", "article"))
SIGMA = 1.5


class _Lines(HTMLParser):
    """Lines of text with their tags and the element that holds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("", 0)]     # tag and number of the holding element
        self.names: Counter[str] = Counter()             # how often each tag is open
        self.parents = [0]
        self.articles: set[int] = set()                  # holding elements that are <article> or <main>
        self.named: set[int] = set()                     # holding elements named by a word of AROUND
        self.skipping = 0                                # open elements since one was skipped
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.holders: list[int] = []
        self.parts: list[str] = []
        self.seen = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.texts.append(text)
            self.tags.append(self.seen)
            self.holders.append(self.open[-1][1])
            self.seen = 0
        self.parts = []

    def _is_skipped(self, tag: str, attributes: list) -> bool:
        if tag in SKIPPED or tag == "header" and not self.names["article"] + self.names["main"]:
            return True
        return tag not in NEVER_AROUND and any(a == "hidden" for a, _ in attributes)

    def _is_named(self, tag: str, attributes: list) -> bool:
        if tag in NEVER_AROUND or not attributes:
            return False
        names = " ".join(v or "" for a, v in attributes if a in ("class", "id", "role")).lower()
        return not AROUND.isdisjoint(names.replace("-", " ").replace("_", " ").split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments that end at the next ``>``."""
        return self.parse_bogus_comment(i)

    def _open(self, tag: str, holder: int) -> None:
        self.open.append((tag, holder))
        self.names[tag] += 1

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self.seen += 1
        if self.skipping:
            if tag not in EMPTY:
                self._open(tag, self.open[-1][1])
                self.skipping += 1
            return
        if tag not in INLINE:
            self._end_line()
        if tag in EMPTY:
            return
        if tag == "p" and self.open[-1][0] == "p":
            self.open.pop()
            self.names["p"] -= 1
        holder = self.open[-1][1]
        if self._is_skipped(tag, attributes):
            self._end_line()
            self.skipping = 1
        elif self._is_named(tag, attributes):
            self._end_line()
            self.parents.append(holder)
            holder = len(self.parents) - 1
            self.named.add(holder)
        elif tag not in INLINE and tag not in TEXT_BLOCKS:
            self.parents.append(holder)
            holder = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(holder)
        self._open(tag, holder)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.seen += 1
        if not self.names[tag]:
            return
        at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag)
        if self.skipping:
            # An end tag of an element outside the skipped one does not end it, unless
            # that element is a block which cannot outlive the one around it.
            closed = len(self.open) - at
            if closed > self.skipping and tag in INLINE | TEXT_BLOCKS:
                return
            self.skipping = max(0, self.skipping - closed)
        else:
            outside = self.open[at - 1][1]
            if tag in INLINE | TEXT_BLOCKS and any(
                    h in self.named and h > self.open[at][1] for _, h in self.open[at + 1:]):
                return
            if tag not in INLINE or self.open[at][1] != outside:
                self._end_line()
        self.names.subtract(t for t, _ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def content_lines(texts: list[str], tags: list[int]) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio in the upper group."""
    ratio = np.array([len(t) for t in texts], float) / np.maximum(1, tags)
    reach = np.arange(-4, 5)
    bell = np.exp(-reach ** 2 / (2 * SIGMA ** 2))
    smooth = (np.convolve(ratio, bell)[4:-4] / np.convolve(np.ones(len(ratio)), bell)[4:-4])
    # Two groups: move the threshold to the middle of the groups' means until it rests.
    threshold = smooth.mean()
    for _ in range(20):
        upper = smooth >= threshold
        if upper.all():
            break
        threshold, before = (smooth[upper].mean() + smooth[~upper].mean()) / 2, threshold
        if threshold == before:
            break
    return smooth >= min(threshold, smooth.max())


def text_inside(page: _Lines, own: dict[int, int]) -> list[int]:
    """The amount of text in each element, from what each holds itself.

    Elements are numbered as they open, so parents come first.
    """
    inside = [own.get(n, 0) for n in range(len(page.parents))]
    for number in range(len(inside) - 1, 0, -1):
        inside[page.parents[number]] += inside[number]
    return inside


def leave_out_named(page: _Lines) -> None:
    """Drop the lines of named elements, except of those around the article.

    Of the <article> and <main> elements with text, those in the fewest named
    elements are the page's own; others may be comments or teasers. On a page
    without any, a named element with most of the dense text is kept.
    """
    if not page.named or not page.texts:
        return
    held = text_inside(page, {h: 1 for h in page.holders})
    articles = [n for n in page.articles if held[n]]
    if articles:
        around = [0]                # named elements around each element, itself included
        for number in range(1, len(page.parents)):
            around.append(around[page.parents[number]] + (number in page.named))
        fewest = min(around[n] for n in articles)
        seen = {0}
        for number in articles:
            while around[number] <= fewest and number not in seen:
                seen.add(number)
                number = page.parents[number]
        kept = seen & page.named
    else:
        own: dict[int, int] = defaultdict(int)
        for text, holder, chosen in zip(page.texts, page.holders, content_lines(page.texts, page.tags)):
            own[holder] += len(text) * bool(chosen)
        inside = text_inside(page, own)
        kept = {n for n in page.named if inside[n] > inside[0] / 2}
    out = [False]
    for number in range(1, len(page.parents)):
        out.append(out[page.parents[number]] or number in page.named and number not in kept)
    lines, tags = [], 0
    for text, seen, holder in zip(page.texts, page.tags, page.holders):
        tags += seen
        if not out[holder]:
            lines.append((text, tags, holder))
            tags = 0
    page.texts, page.tags, page.holders = map(list, zip(*lines)) if lines else ([], [], [])


def article_elements(page: _Lines, weight: dict[int, int]) -> set[int]:
    """The elements that make up the article, by the selected text each element holds itself."""
    inside = text_inside(page, weight)
    # The outermost <article> or <main> around each element, 0 without one.
    outer = [0]
    for number in range(1, len(page.parents)):
        outer.append(outer[page.parents[number]] or (number if number in page.articles else 0))
    fullest = max(weight, key=lambda h: (weight[h], -h))
    found = {outer[n] for n in weight if outer[n]} if outer[fullest] else {fullest}
    size = sum(inside[n] for n in found)
    # Text beside a marked article belongs to it only if there is much of it.
    least = 1.5 if outer[fullest] else 1
    around = outer[fullest] or fullest
    while around:
        around = page.parents[around]
        if inside[around] > least * size:
            found, size = {around}, inside[around]
    return found


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by single spaces."""
    page = _Lines()
    page.feed(html)
    page.close()
    page._end_line()
    leave_out_named(page)
    if not page.texts:
        return ""
    weight: dict[int, int] = defaultdict(int)
    for text, holder, chosen in zip(page.texts, page.holders, content_lines(page.texts, page.tags)):
        if chosen:
            weight[holder] += len(text)
    found = article_elements(page, weight)
    within = [0 in found]
    for number in range(1, len(page.parents)):
        within.append(number in found or within[page.parents[number]])
    return " ".join(t for t, h in zip(page.texts, page.holders) if within[h])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Null pages and pages without text give an empty text. Repeated rows are
    extracted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "html"):
            texts = [main_text(h) for h in block.column("html").fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns[:2], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url string, text string")


def page_text_table(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
