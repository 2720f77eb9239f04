"""The main text of web pages, found by rules on their blocks of text.

First pass: every block is judged by itself.  Blocks of menus, footers, forms,
adverts or comments and blocks made of links are boilerplate; long blocks with
many stop words are text; the rest, short ones mostly, stays undecided.  Stop words
are known for some languages that are written in Latin letters; in other scripts,
and on pages where no block has enough of them, long blocks with the marks that end
sentences are text.  Second pass: undecided blocks take the label of their nearest
decided neighbour; where nothing was found to be text, all of them are.

On a page that marks its article, only blocks inside it can be text, unless far more
long text stands outside, as with a teaser.  An element whose name says
boilerplate, but which holds the article or all the long text of the page, is read
like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Very common words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """the of and to in a is that it for on was with as be by this are at or from his not have an they which one you
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass
    le la les de des du et en un une que qui est pour dans pas sur au par avec ce il ne se plus son
    el los las y del que en una por con no su para es al lo como más o pero sus
    il di che e la per un non sono della con si da come anche più ma nel alla gli
    o a os as do da dos em um uma não com se na no mais por ao
    het een van ik niet dat op te zijn met voor er maar om aan ook bij""".split()
)
#: Letters of other scripts than Latin; those of scripts that put no spaces between words say as much as three others.
_OTHER_SCRIPT = re.compile(r"[\u0370-\u1dff\u2c00-\u2dff\u3040-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_SENTENCE_END = re.compile(r"[.!?\u037e\u0589\u061f\u06d4\u0964\u1362\u17d4\u3002\uff01\uff0e\uff1f](?:[\s\W]|\Z)|[\u3002\uff01\uff1f]|[\u0e00-\u0eff]{9}")
#: Elements whose whole content is never shown as text.
_HIDDEN = "script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|select|textarea|title"
#: Elements around the main text, and words in class, id or role that mark such parts; has-sidebar or comments-open only tell a state.
BOILERPLATE_TAGS = frozenset("nav footer header aside form button dialog menu".split())
BOILERPLATE_NAMES = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|nav(?:igation|bar)?|menu
    |breadcrumbs?|sidebar|side-bar|footer|masthead|site-header|page-header|comments?|comment-list|replies|disqus|respond|cookies?|consent|notices?|alert|popup|modal
    |newsletter|subscribe|signup|share|sharing|social|related|recommended|login|search|complementary|contentinfo|pagination|widget)(?![a-z]|[-_](?:open|closed|enabled|disabled|active|inactive)(?![a-z]))""",
    re.I | re.X,
)
_BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<hidden>{_HIDDEN})\b.*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""",
    re.I | re.S | re.X,
)
#: A block is long from this many characters on; as text it has this share of stop words, and less than this share of link text.
LONG, STOP_DENSITY, LINK_DENSITY = 70, 0.2, 0.5
#: What is marked as the article is a teaser if the long text outside it is more than this many times as long.
TEASER = 2


class _Block:
    __slots__ = ("parts", "linked", "article", "boilerplate", "named", "text")

    def __init__(self, article: bool, boilerplate: bool, named: int | None = None):
        self.parts, self.linked, self.article, self.boilerplate, self.named, self.text = [], 0, article, boilerplate, named, ""


def blocks(html: str, overruled: frozenset[int] = frozenset()) -> list[_Block]:
    """The blocks of a page in its order, with their text and what surrounds them; empty ones are left out.

    ``named`` of a block is the place of the element whose name makes it
    boilerplate; the names of elements at ``overruled`` places do not count.
    """
    found = [_Block(False, False)]
    skipped, depth = "", 0  # the boilerplate element around this place, and how many of its name are open
    articles = links = at = 0
    named = None

    def add(text: str) -> None:
        if text:
            found[-1].parts.append(text)
            found[-1].linked += len(text) if links else 0

    for mark in _MARKUP.finditer(html):
        add(html[at : mark.start()])
        at = mark.end()
        tag, closes = (mark["tag"] or "").lower(), bool(mark["close"])
        if tag == "a":
            links = 0 if closes else 1
        elif tag in ("article", "main"):
            articles = max(0, articles - 1) if closes else articles + 1
        if tag == skipped and tag:
            depth += -1 if closes else 1
            skipped = skipped if depth else ""
        elif skipped == "p" and tag in _BLOCKS or skipped == "head" and tag == "body":
            skipped = ""
        if tag and not closes and not skipped and tag not in ("html", "body", "article", "main", "br", "img", "input", "hr", "meta", "link"):
            by_tag = tag == "head" or tag in BOILERPLATE_TAGS and not (tag == "header" and articles)
            if by_tag or BOILERPLATE_NAMES.search(mark["rest"] or "") and at not in overruled:
                skipped, depth, named = tag, 1, None if by_tag else at
                found.append(_Block(bool(articles), True, named))
        if tag in _BLOCKS or bool(skipped) != found[-1].boilerplate:
            found.append(_Block(bool(articles), bool(skipped), named if skipped else None))
        elif tag == "br":
            add(" ")
    add(html[at:])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [block for block in found if block.text]


def _reads_as_text(block: _Block) -> bool:
    """Whether a block is long and has many stop words, or stands in the article."""
    text = block.text
    if block.linked > LINK_DENSITY * sum(map(len, block.parts)):
        return False
    if not text.isascii() and 2 * len(_OTHER_SCRIPT.findall(text)) > sum(map(str.isalpha, text)):
        return len(text) + 2 * len(_UNSPACED.findall(text)) >= LONG and (block.article or bool(_SENTENCE_END.search(text)))
    if len(text) < LONG:
        return False
    words = [word.strip(".,;:!?\"'()[]#$%&*|-").lower() for word in text.split()]
    return block.article or sum(word in STOP_WORDS for word in words) >= STOP_DENSITY * len(words)


def _by_itself(block: _Block) -> bool | None:
    """Whether a block is text, or None if that can't be told without its neighbours."""
    if block.boilerplate or block.linked > LINK_DENSITY * sum(map(len, block.parts)):
        return False
    return _reads_as_text(block) or None


def _misnamed(found: list[_Block]) -> int | None:
    """The place of an element that is named like boilerplate but holds the article, or all long text of the page."""
    inside = [block for block in found if block.named is not None and _reads_as_text(block)]
    if not inside:
        return None
    outside = sum(len(block.text) for block in found if not block.boilerplate and _reads_as_text(block))
    marked = any(block.article and not block.boilerplate for block in found)
    lengths: dict[int, int] = {}
    for block in inside:
        if not outside or block.article and not marked:
            lengths[block.named] = lengths.get(block.named, 0) + len(block.text)
    place = max(lengths, key=lengths.get, default=None)
    return place if place is not None and lengths[place] > outside else None


def main_text(html: str | None) -> str:
    """The text blocks of a page, joined by line breaks; empty for an empty page or one without such blocks."""
    found, overruled = blocks(html or ""), frozenset()
    while (place := _misnamed(found)) is not None:
        overruled |= {place}
        found = blocks(html, overruled)
    if any(block.article for block in found):
        inside = sum(len(block.text) for block in found if block.article and not block.boilerplate)
        outside = sum(len(block.text) for block in found if not block.article and _by_itself(block))
        if outside <= TEASER * inside:
            found = [block for block in found if block.article]
        else:
            for block in found:
                block.article = False
    labels = [_by_itself(block) for block in found]
    if True not in labels:
        # In a language without known stop words, sentences tell text; on a page of few words, all that stands there is text.
        sentences = [label is None and len(block.text) >= LONG and bool(_SENTENCE_END.search(block.text)) for block, label in zip(found, labels)]
        if not any(sentences):
            return "\n".join(block.text for block, label in zip(found, labels) if label is None)
        labels = [sentence or label for sentence, label in zip(sentences, labels)]
    nearest: list[tuple[float, bool]] = []
    for order in (range(len(found)), reversed(range(len(found)))):
        distance, label, seen = float("inf"), found[0].article if found else False, {}
        for i in order:
            if labels[i] is None:
                distance += 1
            elif not found[i].boilerplate:
                distance, label = 0, labels[i]
            seen[i] = (distance, not label)
        nearest = [min(a, seen[i]) for i, a in enumerate(nearest)] if nearest else [seen[i] for i in range(len(found))]
    return "\n".join(
        block.text for block, label, (_, rejected) in zip(found, labels, nearest, strict=True) if (not rejected if label is None else label)
    )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.record_batch(
            {
                "page_id": batch.column("page_id"),
                "url": batch.column("url"),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(text) for text in texts], pa.int64()),
            }
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html; other columns are ignored).

    The whole page is read.  Character references are decoded, white space in a
    block becomes one space, and blocks are joined by a line break in the order
    of the page.  A null or empty page, or one of boilerplate alone, gives empty
    text.  Each row stands alone, so repeated rows give repeated results.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")
