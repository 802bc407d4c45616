"""Extracting the main text of web pages."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmart.sources.tables import read_table

# Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
ASIDE = frozenset(
    "aside button canvas dialog footer head header iframe menu nav noscript object script select style svg "
    "template textarea".split()
)
# Elements with one of these words in a class, id or role hold what others say or sell, however long.
OTHERS_WORDS = frozenset(
    "ad ads advert advertisement comment comments disqus newsletter promo promotion related replies sponsor sponsored".split()
)
# Forms, and elements with one of these, hold no main text either, unless most of the article is in them.
ASIDE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs consent contentinfo cookie cookies footer header login menu modal nav navbar "
    "navigation notice popup share sharing sidebar signup social subscribe toolbar".split()
)
# Page builders give this name to parts of the article and to what stands beside it.
NEUTRAL_WORD = "widget"
# A name that begins or ends so tells of the page around an element, as in "has-sidebar" and "comments-open".
ABOUT_PAGE = re.compile(r"(?:category|has|no|tag|with|without)[-_]\S*|\S*[-_](?:closed|disabled|enabled|open)")
REGIONS = frozenset(["article", "main"])
PARTS = frozenset(["body", "div", "section", "td"])
COMMENT_END = re.compile(r"--\s*>")
TAG_START = re.compile("<[A-Za-z/!?]")


def finished(html: str) -> str:
    """A page without the tag it breaks off in, and with the text of a comment that never ends.

    The parser would look for their ends again from every tag in them.
    """
    html = html.replace("<![", "<!x")  # HTML has no such sections; these are comments up to the next bracket
    end = max((m.end() for m in COMMENT_END.finditer(html)), default=0)
    html = html[:end] + html[end:].replace("<!--", " ")
    broken = TAG_START.search(html, html.rfind(">") + 1)
    return html[: broken.start()] if broken else html


class Doubtful(NamedTuple):
    """An element whose name speaks against it, or the whole page."""

    around: int  # number of the doubtful element around it
    others: bool  # whether it, or one around it, is named for what others say
    neutral: bool
    in_region: bool


class Line(NamedTuple):
    text: str
    tags: int
    part: int  # number of the page part the line stands in


class PageLines(HTMLParser):
    """Turns parser events into text lines, each with its number of tags and its part of the page.

    A part is the outermost article, or outside of articles the innermost division.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open: list[tuple[str, bool, int, int, int]] = []  # tag, whether it is set aside, part, doubtful element, region
        self._counts: Counter[str] = Counter()
        self._parts = 0
        self._text: list[tuple[int, int, str]] = []  # innermost doubtful element, innermost region, text
        self._tags = 0
        self._ended: list[tuple[list[tuple[int, int, str]], int, int]] = []  # texts, tags, part
        self._doubtful = [Doubtful(0, False, False, False)]
        self._regions = [0]  # for each article the doubtful element it is in; 0 is the page

    def _end_line(self) -> None:
        if self._text:
            self._ended.append((self._text, self._tags, self._open[-1][2] if self._open else 0))
        self._text, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        if tag in VOID:
            return
        _, aside, part, doubtful, region = self._open[-1] if self._open else ("", False, 0, 0, 0)
        words: set[str] = set()
        if not aside:
            marks = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower().split()
            words = {word for mark in marks if not ABOUT_PAGE.fullmatch(mark) for word in re.findall("[a-z]+", mark)}
            aside = tag in ASIDE or any(name == "hidden" for name, _ in attrs)
            others, named = not OTHERS_WORDS.isdisjoint(words), tag == "form" or not ASIDE_WORDS.isdisjoint(words)
            if not aside and tag not in ("html", "body") and (others or named or NEUTRAL_WORD in words):
                others |= self._doubtful[doubtful].others
                self._doubtful.append(Doubtful(doubtful, others, not named, region > 0))
                doubtful = len(self._doubtful) - 1
        if not region and (tag in REGIONS or tag in PARTS):
            self._parts += 1
            part = self._parts
        if tag in REGIONS and "comment" not in words:  # each comment may be marked up as an article
            self._regions.append(doubtful)
            region = len(self._regions) - 1
        self._counts[tag] += 1
        self._open.append((tag, aside, part, doubtful, region))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        while self._counts[tag]:
            closed = self._open.pop()[0]
            self._counts[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        _, aside, _, doubtful, region = self._open[-1] if self._open else ("", False, 0, 0, 0)
        if not aside:
            self._text.append((doubtful, region, data))

    def _kept(self) -> list[bool]:
        """For each doubtful element, whether it stays.

        Those around the longest article do.  Of the others, only those in an
        article can, or anywhere on a page without one: if their name is neutral
        or if they hold more than half of the text there.
        """
        elements = self._doubtful
        size, articles, inside = [0] * len(elements), [0] * len(self._regions), 0
        for texts, _, _ in self._ended:
            for element, region, text in texts:
                length = len(text.strip())
                articles[region] += length
                if not elements[element].others:
                    size[element] += length
                    inside += length * (region > 0)
        for i in range(len(size) - 1, 0, -1):  # elements come after those around them
            size[elements[i].around] += size[i]
        longest = max(range(1, len(articles)), key=lambda r: (not elements[self._regions[r]].others, articles[r]), default=0)
        around, element = {0}, self._regions[longest]
        while element:
            around.add(element)
            element = elements[element].around
        kept, has_article = [True], any(articles[1:])
        for i, element in enumerate(elements[1:], 1):
            stays = (element.in_region or not has_article) and not element.others
            stays = stays and (element.neutral or 2 * size[i] > (inside or size[0]))
            kept.append(kept[element.around] and (i in around or stays))
        return kept

    def close(self) -> None:
        super().close()
        self._end_line()
        kept = self._kept()
        for texts, tags, part in self._ended:
            text = " ".join("".join(text for element, _, text in texts if kept[element]).split())
            if text:
                self.lines.append(Line(text, tags, part))


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Values averaged with their neighbours by a Gaussian of ``sigma`` lines."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[reach : reach + len(values)]
    return np.convolve(values, kernel)[reach : reach + len(values)] / weights


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The article of a page, its lines joined by one space.

    Each line has a ratio of text to tags.  The ratios are smoothed along the
    page, and lines whose smoothed ratio exceeds one standard deviation, or
    half of the greatest where that is less, are content.  The parts of the
    page that consist mostly of content are returned whole, so that short
    lines of an article stay.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out by their elements and class names.  A form or a
    class name does not count against an element around the article, or against
    one with most of its text.  A null or empty page, and one without text,
    gives an empty text.  The time taken grows with the length of the page, also
    where its tags or comments are broken off.
    """
    parser = PageLines()
    parser.feed(finished(html or ""))
    parser.close()
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    ratios = smoothed(sizes / np.maximum([line.tags for line in lines], 1), sigma)
    content = ratios >= min(ratios.std(), ratios.max() / 2)
    parts = np.array([line.part for line in lines])
    rich = np.bincount(parts, sizes * content) * 2 >= np.bincount(parts, sizes)
    return " ".join(line.text for line, keep in zip(lines, rich[parts]) if keep)


@F.pandas_udf(T.StringType())
def main_text_of(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page, as (page_id, url, text, n_chars).

    Nulls in the other columns stay, and repeated rows each get their text.
    """
    return pages.select("page_id", "url", main_text_of("html").alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars")
    )


def page_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages"))
