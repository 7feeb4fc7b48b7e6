"""Main text of web pages by scoring the containers of their element tree.

Every paragraph passes points for its length and commas to the containers around it, less with each
level, and a container's sum is discounted by the share of its text that is links. The whole article
element around the container with the most points is taken. Where there is none, it is what holds all
containers with nearly as many points, with those siblings that carry text too. Articles side by side are kept together. Menus, notices, forms and the like are left out by element, role and class name on the way.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.texts import in_python, runs

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
#: One attribute after the other, so that a name inside a value is none. A quote opens a value only after =.
ATTRIBUTE = re.compile(r"""([^\s"'>/=][^\s>/=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")

words = lambda text: frozenset(text.split())
#: Elements that end a block of text where they begin and end.
BLOCKS = words("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul")
EMPTY = words("area base br col embed hr img input link meta source track wbr")
#: Elements whose content is not markup, up to their own end tag.
RAW = words("script style textarea title iframe noembed noframes xmp")
#: Elements that are never part of the article.
LEFT_OUT = words("aside button canvas datalist dialog fieldset footer form head iframe input label menu nav noscript object option script search select style svg template textarea title video audio")
ROLES = words("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar")
#: Words in class names and ids of what surrounds an article, and of its readers' comments.
AROUND = words("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies dropdown footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets")
COMMENTS = words("comment comments disqus replies respond")
#: Words that mark the article itself, whatever else its class says.
WITHIN = words("article body content entry main page post story text")
ARTICLES = words("article main")
#: Words that say nothing of their own in the name of a surrounding part, as in 'related-posts'.
PLAIN = WITHIN | words("area bar block bottom box btn button buttons col column container discussion form global group header holder icons inner item items left links list module outer page panel posts primary right row secondary section site slot stories thread title top unit wrap wrapper")
HEADINGS = words("h1 h2 h3 h4 h5 h6 hgroup")
#: What an element's start tag closes besides an open paragraph.
CLOSES = {"li": words("li"), "dt": words("dt dd"), "dd": words("dt dd"), "tr": words("tr td th"), "td": words("td th"), "th": words("td th"), "option": words("option")}
SCOPES = words("table ul ol dl td th article section div body html")


class Page:
    """The block elements of a page as a tree, in page order, and its blocks of text."""

    def __init__(self, source: str, by_name: bool = True):
        self.tags, self.parents, self.dropped = ["html"], [0], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.by_name = by_name
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.count = defaultdict(int, html=1)  # open elements by tag
        pieces: list[tuple[str, bool]] = []
        at = 0
        while found := TOKEN.search(source, at):
            if found.start() > at:
                self._add(pieces, source[at : found.start()])
            at = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if tag in BLOCKS:
                self._end_block(pieces)
            elif tag == "br":
                pieces.append((" ", False))
            if closing:
                self._close(tag)
                continue
            if tag in RAW:
                end = re.compile(rf"</{tag}[\s/>]", re.I).search(source, at)
                at = end.start() if end else len(source)
            self._start(tag, found[3] or "")
        self._add(pieces, source[at:])
        self._end_block(pieces)

    def _add(self, pieces: list[tuple[str, bool]], text: str) -> None:
        if not self.dropped[self.open[-1][1]]:
            pieces.append((text, self.count["a"] > 0))

    def _end_block(self, pieces: list[tuple[str, bool]]) -> None:
        text = " ".join(html.unescape("".join(p for p, _ in pieces)).split())
        if text:
            element = self.open[-1][1]
            while self.dropped[element]:
                element = self.parents[element]
            self.blocks.append((element, text, sum(len(p) for p, linked in pieces if linked)))
        pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._close("p", within=SCOPES)
            for other in CLOSES.get(tag, ()):
                self._close(other, within=SCOPES)
        if tag in EMPTY or tag in RAW:
            return
        inside = self.open[-1][1]
        out = self.dropped[inside] or self._left_out(tag, attributes)
        if tag in BLOCKS or out and not self.dropped[inside]:
            self.tags.append(tag)
            self.parents.append(inside)
            self.dropped.append(out)
            inside = len(self.tags) - 1
        self.open.append((tag, inside))
        self.count[tag] += 1

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                for name, _ in self.open[k:]:
                    self.count[name] -= 1
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def _left_out(self, tag: str, attributes: str) -> bool:
        if tag in LEFT_OUT:
            return True
        if tag == "header":  # an article's own header has its headline
            return not any(self.count[name] for name in ARTICLES)
        if not attributes or tag in ("html", "body"):
            return False
        found = {name.lower(): value.strip("\"'").lower() for name, value in reversed(ATTRIBUTE.findall(attributes))}  # the first counts
        if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", found.get("style", "")):
            return True
        if found.get("role") in ROLES:
            return True
        if not self.by_name or tag in HEADINGS:  # a heading's id is often its text
            return False
        # Only whole names count: 'related-posts' is not part of the article, 'related-work' is.
        parts = [re.findall(r"[^\W_]+", name) for name in (found.get("class", "") + " " + found.get("id", "")).split()]
        parts = [part for part in parts if part and all(word in AROUND | COMMENTS | PLAIN or word.isdigit() for word in part)]
        names = frozenset().union(*parts)
        if tag in ARTICLES and not names & COMMENTS:
            return False
        # 'post-footer' is a footer, but 'post-header' holds the headline.
        apart = any(len(part) > 1 and part[-1] in AROUND - {"header"} for part in parts)
        return bool(names & COMMENTS) or apart or bool(names & AROUND) and not names & WITHIN

    def main_blocks(self) -> list[str]:
        """The texts of the article's blocks, in page order."""
        count = len(self.tags)
        points, own, chars, linked = [0.0] * count, [0.0] * count, [0] * count, [0] * count
        for element, text, links in self.blocks:
            chars[element] += len(text)
            linked[element] += min(links, len(text))
            given = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(links, len(text)) / len(text))
            # A paragraph's container is its parent; text right in a container counts for that one.
            up, share = (self.parents[element] if self.tags[element] not in ("div", "td", "article", "section", "main") else element), 1.0
            own[up] += given
            for level in range(2, 7):
                points[up] += given * share
                if not up:
                    break
                up, share = self.parents[up], 1 / level
        for k in range(count - 1, 0, -1):
            chars[self.parents[k]] += chars[k]
            linked[self.parents[k]] += linked[k]
        density = [b / a if a else 0.0 for a, b in zip(chars, linked, strict=True)]
        score = [p * (1 - d) for p, d in zip(points, density, strict=True)]
        best = max(range(count), key=lambda k: (score[k], -k))
        up = best
        while up and self.tags[up] not in ARTICLES:
            up = self.parents[up]
        if up:  # an article is whole, with its lists of links, and so are others of its size beside it
            beside = (k for k in range(1, count) if self.parents[k] == self.parents[up] and self.tags[k] in ARTICLES)
            return self._within({up} | {k for k in beside if density[k] < 0.5 and 5 * score[k] >= score[up]})
        # Without one, the text may be dealt over several containers: take what holds them all.
        least = max(k * (1 - d) for k, d in zip(own, density, strict=True)) / 5
        near = {best} | {k for k in range(count) if own[k] and own[k] * (1 - density[k]) >= least}
        top = best
        for k in near:
            top = self._common(top, k)
        while top and chars[self.parents[top]] == chars[top]:  # only wrapped
            top = self.parents[top]
        tops = {k for k in range(1, count) if top and self.parents[k] == self.parents[top] and density[k] < 0.5} | {top}
        # Lists of links before the text are menus; later ones may be its sources.
        begin = min((k for k, _, links in self.blocks if not links and (k in near or self.parents[k] in near)), default=0)
        inside = [False] * count
        for k in range(1, count):
            inside[k] = inside[self.parents[k]] or k in near and self.tags[k] != "body"
        menus = {k for k in range(1, begin) if not inside[k] and density[k] > 0.6 and self.tags[k] in ("ul", "ol", "div", "section", "table", "dl")}
        return self._within(tops, menus)

    def _common(self, a: int, b: int) -> int:
        """The innermost element around both; parents have lower numbers."""
        while a != b:
            a, b = (self.parents[a], b) if a > b else (a, self.parents[b])
        return a

    def _within(self, tops: set[int], but: set[int] = frozenset()) -> list[str]:
        kept = [k in tops for k in range(len(self.tags))]
        for k in range(1, len(kept)):
            kept[k] = k not in but and (kept[k] or kept[self.parents[k]])
        return [text for element, text, _ in self.blocks if kept[element]]


def main_text(source: str | None) -> str:
    """The article's blocks joined by line ends; empty if there are none. White space inside a block is
    one space, and character references are decoded."""
    page = Page(source or "")
    if not page.blocks:  # what the class names rule out may be all there is
        page = Page(source or "", by_name=False)
    return "\n".join(page.main_blocks())


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's whole html. Null and empty pages have an
    empty text; repeated rows give repeated results."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (run for batch in batches for run in runs(batch, "html")):
            texts = [main_text(source) for source in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    rows = in_python(pages).select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(each, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return extract(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
