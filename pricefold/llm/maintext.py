"""Main text of web pages by two-pass block rules.

The first pass decides what it can: blocks in menus, footers and the like, or
made of links, are boilerplate; long blocks with many stop words are content,
and in languages without a list of stop words all other long blocks are.
The second pass lets each undecided short block take the label of the nearest
decided one; a long one is not dropped for its neighbours, so it stays; inside an article only blocks of the article count.
Where nothing at all is decided, a block is content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pricefold.llm.textkernel import chunks
from pricefold.session import ship_package

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
the of and to in is it that was for on are with as at be this by from or an have not but they his her you we
le la les de des du et un une en est que qui dans pour pas sur au avec par ce il elle ne se sont plus
der die das und ist von den mit zu ein eine nicht im auf dem des sich für als auch es an werden aus bei
el los las y del por con una su para es al lo como más o pero sus se no si
""".split())

LONG_BLOCK = 70          # characters from which a block can speak for itself
STOP_SHARE = 0.2         # share of stop words in running text
LINK_SHARE = 0.5         # share of characters inside links in lists of links

SKIPPED = ("script", "style", "noscript", "template", "svg", "math", "iframe", "textarea", "select", "button", "title", "object", "canvas")
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "fieldset"}
CONTENT = {"article", "main"}
WHOLE_PAGE = {"html", "body", "main"}  # never furniture, whatever their marks
CONTAINERS = BOILERPLATE | CONTENT | {"div", "section", "body", "html", "ul", "ol", "dl", "table", "figure", "details", "blockquote"}
BLOCKS = CONTAINERS | {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "td", "th", "tr", "pre", "dt", "dd", "hr", "br",
                       "figcaption", "summary", "address", "caption", "legend", "option", "thead", "tbody", "tfoot"}

# Names in class, id and role that stand for page furniture: such a word, alone or with words for its place or kind.
# Names that only mention furniture, like has-sidebar or header-fixed, say how a page is laid out.
_WORD = r"""(?:ads?|advert[a-z]*|banner|promo[a-z]*|sponsor[a-z]*|sidebar|menu[a-z]*|nav|navbar|navigation|breadcrumbs?|cookies?|
    consent|gdpr|notice|alert|popup|modal|newsletter|subscri[a-z]*|shar(?:e|ing)|social|related|recommend[a-z]*|comments?|replies|
    disqus|footer|header|masthead|widget|login|signup|search|contentinfo|complementary)"""
_KIND = r"""(?:site|page|main|top|bottom|left|right|global|primary|secondary|post|posts|entry|article|box|bar|banner|container|wrapper|inner|
    list|links?|items?|section|area|block|slot|unit|icons?|buttons?|form|body|text|title|copyright|row|column)"""
# A section for comments, whoever writes or serves them; not a word on whether a page has them.
_COMMENTS = r"(?!(?:has|no|with|without|show|hide)[-_])(?:[a-z]+[-_])*comments?(?:[-_](?!open|closed|off|on|enabled|disabled)[a-z]+)*"
_FURNITURE = re.compile(rf"""(?:class|id|role)\s*=\s*(?:"[^"]*?|'[^']*?)?(?<![^\s"'=])(?:(?:{_KIND}[-_]+)*{_WORD}\d*
    (?:[-_]+(?:{_WORD}|{_KIND}|\d+))*|{_COMMENTS})(?![^\s"'>])""", re.I | re.X)
_HIDDEN = re.compile(r"""\shidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(%s)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>"
                     % "|".join(SKIPPED), re.S | re.I)


@dataclass
class Block:
    text: str
    container: int      # number of the container it stands in
    in_content: bool    # inside an article or main element
    linked: int         # characters inside links
    boilerplate: bool   # inside page furniture


def split_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space squeezed."""
    blocks: list[Block] = []
    # Open containers: tag, number, the article or main element around, what makes them furniture (a tag or a mark).
    open_: list[tuple[str, int, str, str]] = [("", 0, "", "")]
    parts: list[str] = []
    linked, link_from, number = 0, -1, 0

    def close_block() -> None:
        nonlocal linked, link_from
        if parts:
            raw = "".join(parts)
            text = " ".join(html.unescape(raw).split())
            if text:
                inside = linked + (len(raw) - link_from if link_from >= 0 else 0)
                _, container, content, furniture = open_[-1]
                blocks.append(Block(text, container, bool(content), inside, bool(furniture)))
            parts.clear()
        linked, link_from = 0, 0 if link_from >= 0 else -1

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag, ending, attributes = tag.lower(), bool(found[2]), found[4]
        if tag == "a":
            length = sum(map(len, parts))
            if link_from >= 0:
                linked += length - link_from
            link_from = -1 if ending else length
        furniture = not ending and tag not in WHOLE_PAGE and attributes and not attributes.endswith("/") and bool(
            _FURNITURE.search(attributes) or _HIDDEN.search(attributes))
        if tag in BLOCKS or furniture:
            close_block()
            # A paragraph or list item marked as furniture ends with the next of its kind.
            if tag not in CONTAINERS and open_[-1][0] == tag:
                open_.pop()
        elif ending and open_[-1][0] == tag:
            close_block()
        if ending:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    break
        elif tag in CONTAINERS or (furniture and tag not in ("br", "hr", "img", "input", "link", "meta")):
            _, _, content, inside = open_[-1]
            number += 1
            if tag in CONTENT and content != "article":
                content = tag
                if inside == "mark":  # on a wrapper: it does not speak of the article
                    inside = ""
            page_part = tag in BOILERPLATE and tag != "form" and not (tag == "header" and content == "article")  # there it holds the title
            open_.append((tag, number, content, "tag" if inside == "tag" or page_part
                          else "mark" if inside or furniture or tag == "form" else ""))
    if at < len(page):
        parts.append(page[at:])
    close_block()
    return blocks


def is_furniture(block: Block) -> bool:
    """Whether a block stands in page furniture or is made of links."""
    return block.boilerplate or block.linked > LINK_SHARE * len(block.text)


def is_running_text(text: str) -> bool:
    """Whether a text has as many stop words as prose in a listed language."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)


def decide(block: Block, listed: bool) -> bool | None:
    """First pass: content, boilerplate, or undecided; `listed` tells whether
    the language of the page has stop words to go by."""
    if is_furniture(block):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    return True if not listed or is_running_text(block.text) else None


def main_text(page: str) -> str:
    """The main text of a page, blocks joined by one space."""
    blocks = split_blocks(page)
    # All long blocks together tell the language: a single one may be a list or a notice.
    listed = is_running_text(" ".join(b.text for b in blocks if len(b.text) >= LONG_BLOCK and not is_furniture(b)))
    first = [decide(b, listed) for b in blocks]
    kept = []
    for at, (block, label) in enumerate(zip(blocks, first)):
        if label is None and len(block.text) < LONG_BLOCK:
            near = [(abs(k - at), -k, first[k]) for k in _neighbours(blocks, first, at, block.in_content)]
            label = min(near)[2] if near else True
        if label is None or label:
            kept.append(block.text)
    return " ".join(kept)


def _neighbours(blocks: list[Block], first: list[bool | None], at: int, in_content: bool) -> list[int]:
    """The nearest decided block on either side; inside an article only blocks
    of the article count, and not its furniture."""
    found = []
    for side in (range(at - 1, -1, -1), range(at + 1, len(blocks))):
        for k in side:
            if in_content and not blocks[k].in_content:
                break
            if first[k] is not None and not (in_content and not first[k]):
                found.append(k)
                break
    return found


def extract_main_text(pages: DataFrame, markup: str = "html") -> DataFrame:
    """`pages` with its `html` column replaced by `text`, the main text.

    Character references are decoded and white space inside a block becomes
    one space.  Null or empty markup gives an empty text; rows may repeat, and
    all other columns pass through (a column named text is replaced).
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (markup, "text")]
    page = "page" + "_" * max(map(len, kept), default=0)  # no other column's name
    source = pages.select(*[pages[c] for c in kept], pages[markup].cast("string").alias(page))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, page):
                texts = [main_text(p) if p else "" for p in part.column(page).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(k) for k in range(len(kept))] + [pa.array(texts, pa.string())],
                                                 names=[*kept, "text"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]]
    return source.mapInArrow(extract, ", ".join([*schema, "text string"]))
