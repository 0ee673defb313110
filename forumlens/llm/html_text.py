"""The main text of web pages.

A streaming parser turns a page into lines, one for each block of text, with the tags that
each took.  Main text has much text for few tags, so the text-to-tag ratios are smoothed over
neighbouring lines and the lines above a threshold are taken as its core.  The region of the
page that holds the core is the article: its short lines belong to the text as well, while
menus, notices, forms and comments inside it do not.  Such an element is kept all the same
where it wraps the article, as when a form stands around the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumlens.llm.text import slices

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no running text.
NO_TEXT = frozenset("""audio button canvas datalist head iframe map noscript object script select style svg template textarea title
    video""".split())
# Elements that stand beside the main text, and the same by the words of an element's class, id or role.
BESIDE = frozenset("aside dialog footer form header menu nav search".split())
BESIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice notices notification pager pagination popup promo promoted promotion related replies respond share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())
# A name with one of these tells what an element has or allows, as in "has-sidebar" or "comments-open", not what it is.
STATES = frozenset("allowed closed disabled enabled has hide is no open show with without".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SIGMA = 1.5
MOST = 0.9


def _named_beside(names: str) -> bool:
    """Whether a class, id or role says that an element stands beside the main text."""
    for name in names.split():
        parts = {part.lower() for part in NAME_PARTS.findall(name)}
        if parts & BESIDE_NAMES and not parts & STATES:
            return True
    return False


class _Lines(HTMLParser):
    """Collect ``(text, tags, linked characters, region)`` of each block.

    Regions are the block elements, numbered as they open, so those inside a region follow it
    without a gap.  Region 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.open_tags: Counter[str] = Counter()
        self.parents = [0]
        self.articles: set[int] = set()
        self.beside: set[int] = set()
        self.hidden = self.tags = self.links = self.linked = 0
        self.parts: list[str] = []

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.linked, self.open[-1][1]))
            self.tags = 0
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links = 1
        if tag in BLOCKS:
            self.end_line()
            if self.open[-1][0] == "p":
                self.leave("p")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        beside = tag in BESIDE or bool(names and tag not in ("html", "body") and _named_beside(names))
        block = tag in BLOCKS
        hidden = tag in NO_TEXT or any(k == "hidden" for k, _ in attrs) or (beside and not block)
        if not hidden and not block:
            return
        region = self.open[-1][1]
        if block:
            self.parents.append(region)
            region = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(region)
            if beside:
                self.beside.add(region)
        self.open.append((tag, region, hidden))
        self.open_tags[tag] += 1
        self.hidden += hidden

    def leave(self, tag: str) -> None:
        while self.open_tags[tag]:
            name, _, hidden = self.open.pop()
            self.open_tags[name] -= 1
            self.hidden -= hidden
            if name == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = 0
        if tag in BLOCKS:
            self.end_line()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links * len(data)


def _within(parents: list[int], own: list[float]) -> list[float]:
    """Sums over each region and all inside it."""
    sums = list(own)
    for region in range(len(parents) - 1, 0, -1):
        sums[parents[region]] += sums[region]
    return sums


def _left_out(parser: _Lines, last: list[int]) -> list[bool]:
    """For every region, whether it stands beside the main text or inside an element that does.

    An element that would leave next to no text outside it wraps the article and is not left
    out, unless another article can be seen.
    """
    parents, n = parser.parents, len(parser.parents)
    own = [0.0] * n
    for text, _, linked, region in parser.lines:
        own[region] += max(0, len(text) - linked)
    inside = _within(parents, own)
    nearest = [0] * n  # the innermost element around a region that stands beside the text
    seen = [0.0] * n  # text for which a region is that element
    for region in range(n):
        nearest[region] = region if region in parser.beside else nearest[parents[region]]
        seen[nearest[region]] += own[region]
    shown, opened = seen[0], {0}
    for region in sorted(parser.beside):
        if inside[region] < MOST * inside[0] or nearest[parents[region]] not in opened:
            continue
        elsewhere = any(inside[a] and nearest[a] in opened and not a <= region <= last[a] for a in parser.articles)
        if not elsewhere and shown <= (1 - MOST) * inside[0]:
            opened.add(region)
            shown += seen[region]
    return [nearest[region] not in opened for region in range(n)]


def main_text(html: str | None) -> str:
    """The blocks of the article in page order, joined by empty lines; empty where there are none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    parents = parser.parents
    last = list(range(len(parents)))  # the last region inside each
    for region in range(len(parents) - 1, 0, -1):
        last[parents[region]] = max(last[parents[region]], last[region])
    left_out = _left_out(parser, last) if parser.beside else [False] * len(parents)
    lines, skipped = [], 0
    for text, tags, linked, region in parser.lines:
        if left_out[region]:
            skipped += tags
        else:
            lines.append((text, tags + skipped, linked, region))
            skipped = 0
    if not lines:
        return ""
    lengths = np.array([len(text) - min(linked, len(text)) for text, _, linked, _ in lines], float)
    ratios = lengths / np.maximum(1, [tags for _, tags, _, _ in lines])
    reach = np.arange(-4, 5)
    bell = np.exp(-reach**2 / (2 * SIGMA**2))
    smooth = np.convolve(np.pad(ratios, 4, mode="edge"), bell / bell.sum(), "valid")
    core = smooth >= min(smooth.std(), smooth.max())
    # An article that holds nearly all text of the core, else the innermost region with every line of
    # the core; it has several lines, as a single long paragraph is not yet the article.
    held, clusters, members = ([0.0] * len(parents) for _ in range(3))
    for (_, _, _, region), length, chosen in zip(lines, lengths, core):
        held[region] += length * chosen
        clusters[region] += chosen
        members[region] += 1
    held, clusters, members = (_within(parents, own) for own in (held, clusters, members))
    chosen = max((a for a in parser.articles if held[a] >= MOST * held[0] and members[a]), default=None)
    if chosen is None:
        chosen = max((r for r in range(len(parents)) if clusters[r] == clusters[0] and members[r] > 1), default=0)
    return "\n\n".join(text for text, _, _, region in lines if chosen <= region <= last[chosen])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")
