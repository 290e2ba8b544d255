"""Main text of web pages by composite text density.

Each block element of a page gets a density: characters per tag, lowered where much of the text is links. An element
whose child blocks have the largest sum of densities holds the article; where it lies in an element that the page marks as an
article, all of that belongs to it, and where it holds the page's only such element, that is the article. The least density on the path from that element up to the body is the threshold: other parts
of the page that reach it, and that lie beside the article under the same ancestor, belong to the text too, and so do
headings and short blocks between them or directly before them. Menus, sidebars, notices, adverts, forms and reader
comments are known by their tags and class names and don't count, unless such an element turns out to wrap the article.

Defined results: a null or empty page, or one without text, gives an empty text. Unclosed and stray tags are
repaired as browsers do for paragraphs and list items. Repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr "
    "ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED_TAGS = frozenset(
    "script style noscript template title button select textarea option iframe object svg canvas audio video".split())
EXTRA_TAGS = frozenset("nav aside footer form dialog menu search".split())
EXTRA_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
EXTRA_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumbs?|comments?|comment-list|cookies?|"
    r"disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|"
    r"replies|share|sharing|sidebar|signup|skip-link|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
CLOSED_BY = {  # an open element that ends where one of these begins
    "p": BLOCK_TAGS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
}
CLOSES = {tag: frozenset(inner for inner, ends in CLOSED_BY.items() if tag in ends) for tag in BLOCK_TAGS | {"dt", "dd", "li", "tr"}}
HOLDERS = frozenset("ul ol dl table article section div blockquote body main td th".split())
ARTICLE_TAGS = ("article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
JUDGED_BY_NAME = BLOCK_TAGS - HEADINGS - {"html", "body", "hgroup", *ARTICLE_TAGS}  # never headings or words within a line
SHORT = 250  # characters of a block that is no article by itself
SPACES = re.compile(r"\s+")


class Block:
    """A block element: its own text pieces and child blocks in order, and counts of what lies in it.

    ``extra`` marks menus, adverts and the like, which may also be elements within a line."""

    __slots__ = ("chars", "extra", "link_chars", "links", "parent", "parts", "tag", "tags")

    def __init__(self, tag: str, parent: Block | None, extra: bool = False):
        self.tag, self.parent, self.parts, self.extra = tag, parent, [], extra
        self.chars = self.link_chars = self.links = 0
        self.tags = 1


class PageParser(HTMLParser):
    """Builds the tree of blocks; what is never text is left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("html", None)
        self.open: list[tuple[str, bool]] = []  # tag, and whether it opened a block
        self.n_open: Counter[str] = Counter()  # open elements by tag
        self.skipped = 0  # depth of open elements since the one that is left out
        self.in_link = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            self.skipped += 0 if tag in VOID_TAGS else tag == self.skipped_tag
            return
        if tag in VOID_TAGS:
            self.block.tags += 1
            if tag == "hr":  # ends a line
                self.block.parts.append(Block(tag, self.block))
            elif tag == "br":
                self.block.parts.append(" ")
            return
        self._close_implied(tag)
        named = " ".join(v for k, v in attrs if k in ("class", "id") and v) if tag in JUDGED_BY_NAME else ""
        if tag in SKIPPED_TAGS:
            self.skipped, self.skipped_tag = 1, tag
            return
        extra = bool(tag in EXTRA_TAGS or (tag == "header" and not any(self.n_open[t] for t in ARTICLE_TAGS))
                     or (named and EXTRA_NAMES.search(named))
                     or any((k == "role" and v in EXTRA_ROLES) or k == "hidden" for k, v in attrs))
        is_block = tag in BLOCK_TAGS or extra
        if tag in ("td", "th"):
            self.block.parts.append(" ")
        if is_block:
            inner = Block(tag, self.block, extra)
            self.block.parts.append(inner)
            self.block = inner
        else:
            self.block.tags += 1
        if tag == "a":
            self.block.links += 1
            self.in_link += 1
        self.open.append((tag, is_block))
        self.n_open[tag] += 1

    def _close_implied(self, tag: str) -> None:
        if not any(self.n_open[inner] for inner in CLOSES.get(tag, ())):
            return
        for k in range(len(self.open) - 1, -1, -1):
            inner = self.open[k][0]
            if tag in CLOSED_BY.get(inner, ()):
                self._close(k)
                return
            if inner in HOLDERS:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.skipped -= tag == self.skipped_tag or tag in ("body", "html")
            return
        if not self.n_open[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close(k)
                return
            if self.open[k][1] and tag not in BLOCK_TAGS:
                return  # a stray inline end tag doesn't close blocks

    def _close(self, k: int) -> None:
        for tag, is_block in reversed(self.open[k:]):
            if is_block:
                self.block = self.block.parent
            self.n_open[tag] -= 1
            if tag == "a":
                self.in_link -= 1
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.block.parts.append(data)
            n = len(data) if len(data) > 200 else len(data.strip())
            self.block.chars += n
            if self.in_link:
                self.block.link_chars += n


def in_order(root: Block) -> list[Block]:
    """All blocks below and including ``root``, parents first."""
    found = [root]
    for block in found:
        found.extend(part for part in block.parts if isinstance(part, Block))
    return found


def path_up(block: Block) -> list[Block]:
    """The block and all that it lies in, up to the root."""
    path = [block]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    return path


def density(block: Block, body: Block) -> float:
    """Characters per tag, divided by a logarithm that grows with the share of links in the text."""
    if not block.chars:
        return 0.0
    plain = max(block.chars - block.link_chars, 1)
    base = math.log(block.chars / plain * block.link_chars + body.link_chars / max(body.chars, 1) * block.chars + math.e)
    share = block.chars / max(block.link_chars, 1) * block.tags / max(block.links, 1)
    return block.chars / block.tags * math.log(share + 1, base + 1)


def drop_extras(root: Block) -> None:
    """Empty the blocks marked as extra, except those that wrap the article.

    Such a wrapper holds most of the page's text, and also its title, or all but a short rest of what is no extra."""
    blocks = in_order(root)
    chars = {id(block): block.chars for block in blocks}
    plain = dict(chars)  # without the extras further inside
    titled = {id(block): block.tag in (*ARTICLE_TAGS, "h1") for block in blocks}
    for block in reversed(blocks[1:]):
        chars[id(block.parent)] += chars[id(block)]
        plain[id(block.parent)] += 0 if block.extra else plain[id(block)]
        titled[id(block.parent)] |= titled[id(block)]
    rest, dropped = plain[id(root)], set()
    for block in blocks[1:]:
        if id(block.parent) in dropped:
            dropped.add(id(block))
        elif block.extra:
            if 2 * chars[id(block)] > chars[id(root)] and (titled[id(block)] or rest < SHORT):
                rest += plain[id(block)]
                continue
            dropped.add(id(block))
            block.parts, block.chars, block.link_chars, block.links, block.tags = [], 0, 0, 0, 1
            if block.tag not in BLOCK_TAGS:  # it doesn't part the text around it
                block.parent.parts = ["" if part is block else part for part in block.parent.parts]


def _is_short(part: str | Block) -> bool:
    """Whether a part may stand beside the article as a heading or note: short, and not mostly links."""
    return len(part.strip()) <= SHORT if isinstance(part, str) else part.chars <= SHORT and 2 * part.link_chars <= part.chars


def _with_lead(chosen: list[str | Block], block: Block, start: int) -> list[str | Block]:
    """The chosen parts of ``block``, from ``start`` on, after the short parts directly before them up to a heading."""
    def has_heading(parts: list[str | Block]) -> bool:
        return any(inner.tag in HEADINGS and inner.chars for part in parts if isinstance(part, Block)
                   for inner in in_order(part))

    lead = []
    while not has_heading(chosen[:1]):
        for part in reversed(block.parts[:start]):
            if not _is_short(part):
                return chosen
            lead.insert(0, part)
            if has_heading([part]):
                return lead + chosen
        if block.parent is None:
            return chosen
        start = next(k for k, part in enumerate(block.parent.parts) if part is block)
        block = block.parent
    return chosen


def article_parts(root: Block) -> list[str | Block]:
    """The parts of the page that hold the article, in page order."""
    drop_extras(root)
    blocks = in_order(root)
    for block in reversed(blocks[1:]):
        up = block.parent
        up.chars += block.chars
        up.link_chars += block.link_chars
        up.links += block.links
        up.tags += block.tags
    dense = {id(block): density(block, root) for block in blocks}
    sums = dict.fromkeys(dense, 0.0)
    for block in blocks[1:]:
        sums[id(block.parent)] += dense[id(block)]
    if not root.chars:
        return []
    best = max(blocks, key=lambda block: (sums[id(block)], dense[id(block)]))
    path = path_up(best)
    marked = [block for block in blocks if block.tag in ARTICLE_TAGS and block.chars
              and not any(up.tag in ARTICLE_TAGS for up in path_up(block)[1:])]
    if any(block.tag in ARTICLE_TAGS for block in path):
        best = next(block for block in path if block.tag in ARTICLE_TAGS)
    elif len(marked) == 1 and best in path_up(marked[0]):
        best = marked[0]
    if best is root:
        return [root]
    parts = best.parent.parts
    threshold = min(dense[id(block)] for block in path)
    accepted = [k for k, part in enumerate(parts) if part is best or best.tag not in ARTICLE_TAGS
                and isinstance(part, Block) and part.chars and dense[id(part)] >= threshold]
    first, last = accepted[0], accepted[-1]
    chosen = [part for k, part in enumerate(parts[first:last + 1], first) if k in accepted or _is_short(part)]
    return _with_lead(chosen, best.parent, first)


def text_lines(block: Block) -> Iterator[str]:
    """The text of a subtree, one line for each run of text between block borders."""
    stack, run = [iter(block.parts)], []
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            run.append(part)
            continue
        line = SPACES.sub(" ", "".join(run)).strip()
        if line:
            yield line
        run = []
        if part is None:
            stack.pop()
        else:
            stack.append(iter(part.parts))


def main_text(html: str | None) -> str:
    """The article of a page, one line per block."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    article = Block("article", None)
    article.parts = article_parts(parser.root)
    return "\n".join(text_lines(article))


def page_texts(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every page, its main ``text``, and ``n_chars``, the text's length."""
    kept = pages.select(*keep).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*keep, "text", "n_chars"])

    return pages.select(*keep, html_column).mapInArrow(extract, kept.add("text", "string").add("n_chars", "long"))


def main_texts(spark: SparkSession, store: str) -> DataFrame:
    """The article of every row of ``pages``."""
    return page_texts(spark.read.parquet(f"{store}/pages.parquet"))
