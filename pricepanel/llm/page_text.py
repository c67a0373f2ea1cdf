"""Main text of web pages by composite text density.

For every block of the page's tree, density is characters per tag, lowered by the
share of link text.  The block whose children's densities sum up highest holds the
article.  Blocks around it that are no less dense than any block on the way up to the
page's body belong to it too.  Parts that are no article by their kind (menus, forms,
adverts, comments and so on) count as empty, unless they hold the page's only article or
nearly all its text, as a form or a wrapper named after its sidebar can.

Results for odd input: a null or empty page has an empty text; text without any tag is
one block; unclosed, crossing and stray tags are closed or ignored as browsers do in
the simple cases; repeated rows are each extracted.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricepanel.llm.words import blocks
from pricepanel.session import ensure_workers_import

# A comment, a declaration or a tag.  A tag ends at the first > outside quoted values and holds no < outside them.
_MARKUP = re.compile(r"""<!--|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^<>])*+)>""")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"br", "img", "hr", "meta", "link", "input", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
_BLOCK = set("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
             "blockquote pre figure figcaption address details summary hr header footer nav aside form fieldset dialog menu".split())
_NO_TEXT = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "fieldset", "canvas", "audio", "video", "object"}
# Class names, ids and roles of parts that are no article: the first or last word of a name ...
_FURNITURE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
                 "cookie cookies consent banner notice notices newsletter subscribe popup modal comment comments disqus respond replies pagination pager masthead "
                 "topbar".split())
# ... and words that say so only at the start of a name (share-buttons, but not market-share).
_FURNITURE_FIRST = _FURNITURE | {"widget", "widgets", "share", "sharing", "social", "related", "recommended"}
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?\w*|consent|notices?|newsletter|subscribe|"
    r"popup|modal|comments?|disqus|respond|replies|share|sharing|social|related|recommended|widget|pagination|pager|masthead|topbar|site-header)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# A start tag closes an open element of the second kind, up to an element of the third.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


# Only these can be page furniture by their name; a paragraph or heading is not.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WRITTEN = _HEADINGS | {"p", "article", "main"}


def _is_furniture(names: str) -> bool:
    for name in names.lower().split():
        parts = re.split("[-_]+", name.strip("-_"))
        if parts[0] in _FURNITURE_FIRST or parts[-1] in _FURNITURE or name == "site-header":
            return True
    return False


class Block:
    """A block element: its place in the tree, and what stands in it, in order."""

    def __init__(self, tag: str, parent: Block | None, aside: bool, names: str = ""):
        self.tag, self.parent, self.aside, self.names, self.empty = tag, parent, aside, names, False
        self.content: list[str | Block] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


def parse(page: str) -> Block:
    """The page's blocks as a tree; inline elements only add to the counts of their block."""
    root = Block("body", None, False)
    stack: list[tuple[str, Block]] = [("body", root)]
    open_tags, endless = Counter(), set()  # how many of each are open; raw elements without an end from here on
    at, links = 0, 0

    def text(until: int) -> None:
        if until > at:
            block, piece = stack[-1][1], html.unescape(page[at:until])
            block.content.append(piece)
            size = len("".join(piece.split()))
            block.chars += size
            block.link_chars += size if links else 0

    def close(names: set[str], within: set[str]) -> None:
        nonlocal links
        if not any(open_tags[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                links -= sum(name == "a" for name, _ in stack[i:])
                open_tags.subtract(name for name, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    while found := _MARKUP.search(page, at):
        text(found.start())
        at = found.end()
        tag = (found[2] or "").lower()
        if found[0] == "<!--":
            at = page.find("-->", at) + 3
            if at < 3:
                at = len(page)
        if not tag:
            continue
        if found[1]:
            close({tag}, set())
            continue
        block = stack[-1][1]
        if tag in _RAW:
            if tag == "svg" and found[3].endswith("/") or tag in endless:
                continue
            if end := re.compile(rf"</{tag}\s*>", re.I).search(page, at):
                at = end.end()
            elif tag in ("svg", "template", "noscript"):  # what follows is still the page
                endless.add(tag)
            else:
                at = len(page)
            continue
        if tag in ("html", "body"):
            continue
        if tag in _BLOCK:
            close({"p"}, {"td", "th", "button"})
            if tag in _CLOSES:
                close(*_CLOSES[tag])
            block = stack[-1][1]
        block.tags += 1
        block.link_tags += tag == "a"
        if tag == "br":
            block.content.append(" ")
        if tag in _VOID:
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])) if found[3] else ""
        inside = open_tags["article"] or open_tags["main"]
        aside = tag in _NO_TEXT or tag == "header" and not inside or tag not in _WRITTEN and _is_furniture(names)
        if tag in _BLOCK or aside:
            own = Block(tag, block, aside, names)
            block.content.append(own)
            stack.append((tag, own))
        else:
            stack.append((tag, block))
        open_tags[tag] += 1
        links += tag == "a"
    text(len(page))
    _empty_asides(root)
    return root


def _in_order(root: Block) -> list[Block]:
    found, waiting = [], [root]
    while waiting:
        found.append(block := waiting.pop())
        waiting.extend(c for c in reversed(block.content) if isinstance(c, Block))
    return found


def _empty_asides(root: Block) -> None:
    """Mark the parts that are no article by their kind, and all in them, as empty.

    While that leaves no text of the page's article elements, or under a tenth of the text
    outside links where there are none, the outermost part with most of it stays, and with
    it the parts of the same tag and names.
    """
    all_blocks = _in_order(root)
    articles = set()
    for b in all_blocks:
        if b.tag in ("article", "main") or b.parent in articles:
            articles.add(b)
    own = {b: b.chars - b.link_chars for b in all_blocks}
    if not any(own[b] for b in articles):
        articles = set()
    held = {b: own[b] if b in articles or not articles else 0 for b in all_blocks}
    needed = 1 if articles else sum(held.values()) / 10
    counted = dict(held)
    for b in reversed(all_blocks):
        if b.parent:
            held[b.parent] += held[b]
    while True:
        kept, outermost = 0, []
        for b in all_blocks:
            b.empty = b.aside or bool(b.parent and b.parent.empty)
            if not b.empty:
                kept += counted[b]
            elif not b.parent.empty:
                outermost.append(b)
        if not outermost or kept >= needed:
            return
        most = max(outermost, key=held.get)
        for b in outermost:
            if (b.tag, b.names) == (most.tag, most.names):
                b.aside = False


def main_block(root: Block) -> Block:
    """The block that holds the article; a heading that stands before it is moved into it."""
    all_blocks = _in_order(root)
    for block in reversed(all_blocks):
        if block.parent and not block.empty:
            for count in ("chars", "link_chars", "tags", "link_tags"):
                setattr(block.parent, count, getattr(block.parent, count) + getattr(block, count))
    page_share = root.link_chars / max(root.chars, 1)
    for b in all_blocks:
        if b.chars and not b.empty:
            plain = max(b.chars - b.link_chars, 1)
            base = math.log(b.chars / plain * b.link_chars + page_share * b.chars + math.e)
            ratio = b.chars / max(b.link_chars, 1) * max(b.tags, 1) / max(b.link_tags, 1)
            b.density = b.chars / max(b.tags, 1) * max(math.log(max(ratio, 1)) / math.log(max(base, 1 + 1e-9)) if base > 1 else math.log(max(ratio, 1)), 0)
    best = max(all_blocks, key=lambda b: sum(c.density for c in b.content if isinstance(c, Block)))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for block in path:  # an element that says it is the article holds all of it
        if block.tag in ("article", "main"):
            return block
    least = min(b.density for b in path)
    while best.parent and best.parent.parent and any(
            isinstance(c, Block) and c is not best and c.density >= least > 0 for c in best.parent.content):
        best = best.parent
    if best.parent:
        before = best.parent.content[:best.parent.content.index(best)]
        best.content[:0] = [b for b in before if isinstance(b, Block) and b.tag in _HEADINGS]
    return best


def block_texts(root: Block) -> list[str]:
    """Texts of a block and the blocks in it, in page order, with white space runs as single spaces."""
    found, open_ = [], []
    waiting: list[str | Block | None] = [root]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            open_.append(item)
            continue
        if open_ and (line := " ".join("".join(open_).split())):
            found.append(line)
        open_ = []
        if item is not None and not item.empty:
            waiting.append(None)
            waiting.extend(reversed(item.content))
    return found


def extract(page: str | None) -> str:
    return "\n".join(block_texts(main_block(parse(page)))) if page else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars."""
    ensure_workers_import(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [extract(page) for page in block.column("html").to_pylist()]
            yield pa.record_batch({"page_id": block.column("page_id"), "url": block.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars bigint")
