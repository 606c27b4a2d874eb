"""Main text of web pages.

The page is read as a stream of parser events and cut into lines at block
elements.  Each line has a ratio of text to tags; smoothing the ratios and
splitting them at a threshold finds the regions that are prose.  The smallest
element around this prose, or the page's article element, is the article, and
its lines are kept whole, short ones too, but for parts that are marked as
something else.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table
    tbody tfoot thead title tr ul""".split())
# Elements whose nesting is followed; others, such as p and li, are often left open.
NESTED = frozenset("""article aside body button details dialog div dl fieldset figure footer form head header iframe main
    menu nav noscript ol script section select style svg table template textarea title ul""".split())
# Elements that never hold an article's text.
OTHER = frozenset("""aside button dialog footer head iframe menu nav noscript script select style svg template
    textarea title""".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in class and id attributes that mark what is not the article, unless the element holds it.
MARKS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice notices pager pagination popup promo promoted promotion related respond replies reply share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar widget""".split())
# Marks of elements that may hold more prose than the article, and of those whose title is the site's.
THREADS = frozenset("comment comments disqus related replies reply respond".split())
SITE = frozenset(["banner", "masthead"])
ARTICLES = frozenset(["article", "main"])
# Marks that count on paragraphs and spans too, where others may just name a style.
ADVERTS = frozenset("""ad ads advert adverts advertisement advertising newsletter promo promoted promotion signup sponsor
    sponsored subscribe subscription""".split())
_WORD = re.compile("[a-z]+")
_CUT_OFF = re.compile("<[!/?a-zA-Z]")
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects a page's lines: text, tags, characters in links, and the open elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, number, whether it is left out
        self.lines: list[tuple[str, int, int, tuple[int, ...], int]] = []
        self.names: dict[int, str] = {}
        self.marks: dict[int, frozenset[str]] = {}
        self.words: list[str] = []
        self.tags = self.linked = self.links = 0
        self.heading = 0
        self.paragraph: tuple[int, ...] = ()  # number of the open paragraph, if it is marked
        self.advert = 0  # open spans, from a marked one on

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text and not (self.open and self.open[-1][2]):
            self.lines.append((text, self.tags, self.linked, (*(n for _, n, _ in self.open), *self.paragraph),
                               self.heading))
        if text:
            self.tags = 0
        self.words, self.linked, self.paragraph, self.advert = [], 0, (), 0

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if self.open and self.open[-1][2] or tag in OTHER:
            return True
        if tag == "header":
            return not any(name in ARTICLES for name, _, _ in self.open)
        found = dict(attrs)
        if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role") in ROLES:
            return True
        return "display:none" in (found.get("style") or "").replace(" ", "")

    def _marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if tag in ("body", "main"):
            return frozenset()
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id")).lower()
        return MARKS.intersection(_WORD.findall(named)) | ({"form"} if tag == "form" else frozenset())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in OTHER:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        self.tags += 1
        if tag in NESTED:
            self.names[len(self.names)] = tag
            self.open.append((tag, len(self.names) - 1, self._left_out(tag, attrs)))
            if marks := self._marks(tag, attrs):
                self.marks[len(self.names) - 1] = marks
        elif tag == "a":
            self.links = 1
        elif tag == "span":
            self.advert += bool(self.advert or self._marks(tag, attrs) & ADVERTS)
        elif tag == "p" and (marks := self._marks(tag, attrs) & ADVERTS):
            self.paragraph = (len(self.names),)
            self.marks[len(self.names)] = marks
            self.names[len(self.names)] = tag
        if tag in ("h1", "h2"):
            self.heading = int(tag[1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in OTHER:
            self.end_line()
        self.tags += 1
        if tag in NESTED:
            at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), None)
            if at is not None:
                del self.open[at:]
        elif tag == "a":
            self.links = 0
        elif tag == "span":
            self.advert = max(0, self.advert - 1)
        if tag in ("h1", "h2"):
            self.heading = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # a section of no known kind, such as <![foo]>, is a comment
            return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.advert:
            return
        self.words.append(data)
        self.linked += len(data) * self.links


def prose_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to prose: smoothed ratios above the threshold halfway between the two groups' means."""
    padded = np.pad(ratios, 2, mode="edge")
    smooth = np.convolve(padded, SMOOTHING / SMOOTHING.sum(), "valid")
    threshold, before = smooth.mean(), -1.0
    while threshold != before and smooth.min() < threshold:
        before = threshold
        upper = smooth >= threshold
        threshold = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if not (smooth >= threshold).any():
            break
    return smooth >= min(threshold, smooth.max())


def _ratios(lines: list[tuple]) -> np.ndarray:
    return np.array([len(text) / max(1, tags) for text, tags, _, _, _ in lines])


def unmarked_lines(page: _Lines) -> list[tuple]:
    """Lines outside marked elements; a mark doesn't count on an element that holds the article.

    That is one around the article or main element, or around the only title, or
    with most of the prose.  Nor does a mark count if the elements that share it
    hold most of the prose together, as where each paragraph is a widget.
    """
    lines, marks = page.lines, page.marks
    if not any(n in marks for line in lines for n in line[3]):
        return lines
    sizes = [len(line[0]) * bool(prose) for line, prose in zip(lines, prose_lines(_ratios(lines)))]
    inside: dict[int, int] = {}
    articles: dict[int, tuple[int, int]] = {}  # marked elements around, and where a line of it is
    titles = []
    for i, (_, _, _, path, heading) in enumerate(lines):
        around, thread = 0, False
        for n in path:
            around += n in marks
            thread |= not THREADS.isdisjoint(marks.get(n, ()))
            inside[n] = inside.get(n, 0) + sizes[i]
            if page.names[n] in ARTICLES and not thread:
                articles[n] = around, i
        if heading == 1:
            titles.append((around, i))
    article = min(articles, key=lambda n: (articles[n][0], -inside[n]), default=None)
    holding: set[int] = set()
    if article is not None:
        path = lines[articles[article][1]][3]
        holding.update(path[:path.index(article) + 1])
    within = [i for i, line in enumerate(lines) if article is None or article in line[3]]
    total = sum(sizes[i] for i in within)
    titled = {n for _, i in titles for n in lines[i][3]}
    if titles and min(titles)[0] and article is None:
        holding.update(n for n in lines[min(titles)[1]][3] if SITE.isdisjoint(marks.get(n, ())))
    for n in {n for i in within for n in lines[i][3] if n in marks}:
        if 2 * inside[n] > total and (THREADS.isdisjoint(marks[n]) or n in titled
                                      or all(n in path or heading for _, _, _, path, heading in lines)):
            holding.add(n)
    left_out = {n: found for n, found in marks.items() if n not in holding}
    shared: dict[str, int] = {}
    for i in within:
        for mark in {mark for n in lines[i][3] for mark in left_out.get(n, ())}:
            shared[mark] = shared.get(mark, 0) + sizes[i]
    common = {mark for mark, size in shared.items() if 2 * size > total and mark not in THREADS}
    left_out = {n: found for n, found in left_out.items() if not found <= common}
    return [line for line in lines if not any(n in left_out for n in line[3])]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    if _CUT_OFF.match(page.rawdata):  # a comment or tag that never ends
        page.rawdata = ""
    page.close()
    page.end_line()
    lines = unmarked_lines(page)
    if not lines:
        return ""
    prose = prose_lines(_ratios(lines))
    kept, depth = list(range(len(lines))), 0
    sizes: dict[int, int] = {}
    for (text, _, _, path, _), found in zip(lines, prose):
        for n in path if found else ():
            sizes[n] = sizes.get(n, 0) + len(text)
    article = max((n for n in sizes if page.names[n] in ARTICLES), key=sizes.get, default=None)
    around: tuple[int, ...] = ()
    if 2 * sizes.get(article, 0) > sum(len(line[0]) for line, found in zip(lines, prose) if found):
        around = next(path for _, _, _, path, _ in lines if article in path)
    while True:  # go down to the element with most of the prose, but leave no other prose or title behind
        inside: dict[int, int] = {}
        for i in kept:
            path = lines[i][3]
            if prose[i] and len(path) > depth:
                inside[path[depth]] = inside.get(path[depth], 0) + len(lines[i][0])
        best = max(inside, key=inside.get, default=None)
        total = sum(len(lines[i][0]) for i in kept if prose[i])
        if best is None or 2 * inside[best] <= total:
            break
        if page.names[best] not in ARTICLES:
            behind = [i for i in kept if best not in lines[i][3]]
            if any(lines[i][4] or best not in around and prose[i] and 2 * lines[i][2] < len(lines[i][0]) for i in behind):
                break
        chosen = {best}
        if page.names[best] == "article":  # others beside it count if they have a title and prose too
            beside = [i for i in kept if len(lines[i][3]) > depth and page.names[lines[i][3][depth]] == "article"]
            chosen |= ({lines[i][3][depth] for i in beside if lines[i][4]}
                       & {lines[i][3][depth] for i in beside if prose[i] and not lines[i][4]})
        kept = [i for i in kept if len(lines[i][3]) > depth and lines[i][3][depth] in chosen]
        depth += 1
        if page.names[best] == "article":
            return "\n\n".join(lines[i][0] for i in kept)
    # Without an article element, lists of links are menus.
    return "\n\n".join(lines[i][0] for i in kept if prose[i] or 2 * lines[i][2] < len(lines[i][0]))


@F.arrow_udf(StringType())
def article_text(pages: pa.Array) -> pa.Array:
    """Main text of a column of HTML pages; empty for a null page or one without text."""
    return pa.array([main_text(html.as_py()) for html in pages], pa.string())


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).

    Repeated rows stay; other columns are ignored.
    """
    return (pages.select("page_id", "url", article_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
