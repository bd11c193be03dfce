"""The main text of web pages, found by consensus among the pages of a host.

Pages of a host are made from few templates, so their articles sit in the
same place. Each page scores its elements by the text that they hold outside
links. The scores of all pages of a host are summed by the element's path of
tags and classes, without numbers. The deepest path that holds nearly all of the
host's text wins, so that an article split over several elements stays whole.
Each page is then read again, keeping what lies under the winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import cut_lineage

#: A comment, a declaration or a tag; attribute values may hold any character.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z][^>]*>""", re.S)
_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^>]*\Z")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that end a block of text.
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td template tfoot th thead tr ul".split()
)
_VOID = {"hr"}
#: Elements that never hold an article's text.
_ASIDE = set("nav header footer aside form dialog menu template select head svg button fieldset search".split())
#: Words that mark the same kinds of elements where a class, id or role begins or ends with them. Words inside
#: a name, and names such as has-sidebar, tell of what lies in an element or beside it.
_WORDS = (
    r"ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|header|masthead|menus?|modal|nav|navbar|navigation|newsletter|notices?|popup|promos?|"
    r"promoted|related|replies|respond|share|sharing|sidebars?|signup|social|sponsor(?:ed|s)?|subscribe|toolbar"
)
_ASIDE_NAME = re.compile(rf"(?:{_WORDS}|widgets?)(?:[^a-z].*)?|(?!(?:no|has|with|without)[^a-z]).*[^a-z](?:{_WORDS})[^a-z]*", re.S)
#: Names of reader comments and adverts, which are left out even if they are longer than the article.
_NEVER_NAME = re.compile(
    r"(?!(?:no|has|with|without|show|hide)[^a-z])(?:.*[^a-z])?(?:comments?|reply|replies|disqus|ads?|adverts?|advertisements?|advertising)"
    r"(?:[^a-z]+(?:area|banner|block|body|box|container|content|list|section|slot|thread|unit|wrap|wrapper)?)*",
    re.S,
)
#: The share of a host's text that the winning path holds at least, and how much of a page's text its main heading counts as.
_NEARLY_ALL = 0.9
_HEADING = 0.2
#: An open element of these ends where the next one of its kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _named(names: re.Pattern, attributes: str) -> bool:
    """Whether a class, id or role is one of ``names``."""
    return bool(attributes) and any(names.fullmatch(x) for found in _NAMES.findall(attributes) for x in "".join(found).lower().split())


def _step(tag: str, attributes: str) -> str:
    """An element's part of a path: the tag with its classes, in which numbers don't count."""
    found = _CLASS.search(attributes) if attributes else None
    classes = sorted(re.sub(r"[\d_-]+", "", x) for x in (found[1] or found[2] or found[3] or "").lower().split()) if found else []
    return ".".join([tag, *filter(None, classes)])


@dataclass
class Page:
    """The blocks of text of a page, and the paths at which they lie.

    A path is a number here, with that of its parent, which is always smaller.
    So a page takes memory for its elements alone, however deep they are.
    """

    #: For each path: its parent, how deep it is, and a hash of its steps that is the same on all pages.
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    keys: list[int] = field(default_factory=lambda: [0])
    #: For each block, in order: path of its container, text, and score.
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def scores(self) -> list[int]:
        """The score of each path, with all that lies in it; the first one is the whole page."""
        scores = [0] * len(self.parents)
        for path, _, score in self.blocks:
            scores[path] += score
        return _sums(self.parents, scores)

    def under(self, winner: int) -> list[str]:
        """The blocks at a path, given by its key, and in it."""
        inside = []
        for parent, key in zip(self.parents, self.keys, strict=True):
            inside.append(key == winner or parent >= 0 and inside[parent])
        return [text for path, text, _ in self.blocks if inside[path]]


def _sums(parents: list[int], values: list[int]) -> list[int]:
    """Add each value to all those above it; parents come before their children."""
    for k in range(len(values) - 1, 0, -1):
        if parents[k] >= 0:
            values[parents[k]] += values[k]
    return values


def read_page(html: str) -> Page:
    """Find the blocks of text of a page and score them.

    The score is the number of characters outside links; a main heading, short
    as it is, counts for more, since an article is not whole without it.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. An element that only its name marks as
    one of these stays if it holds most of the page's text, but for adverts and
    comments. A block's container is the outermost ``article`` or else ``main``
    around it, or else the element that holds it.
    """
    page = Page()
    marks = [-1]  # for each marked element, the one around it
    found = list(_all_blocks(html, page, marks))
    scores = [max(0, len(text) - 2 * links) for _, text, links, _, _ in found]
    held, total = [0] * len(marks), sum(scores)
    for (*_, mark, _), score in zip(found, scores, strict=True):
        held[mark] += score
    _sums(marks, held)
    stays = [True]
    for k in range(1, len(marks)):
        stays.append(stays[marks[k]] and 2 * held[k] > total)
    kept = [k for k, (*_, mark, _) in enumerate(found) if stays[mark]]
    heading = int(sum(scores) * _HEADING)
    page.blocks = [(found[k][0], found[k][1], max(scores[k], heading) if found[k][4] == "h1" and scores[k] else scores[k]) for k in kept]
    return page


def _all_blocks(html: str, page: Page, marks: list[int]) -> Iterator[tuple[int, str, int, int, str]]:
    """Container path, text, characters in links, the innermost element around it that its name marks as no article, and tag.

    Adds to the paths of ``page``, and to ``marks`` for each marked element.
    """
    stack: list[tuple[str, int, int, str, bool, int]] = [("", 0, -1, "", False, 0)]  # tag, path, container and its tag, left out, mark
    known: dict[tuple[int, str], int] = {}
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def block():
        nonlocal parts, linked
        text, links = " ".join("".join(parts).split()), linked
        parts, linked = [], 0
        tag, path, container, _, out, mark = stack[-1]
        if text and not out:
            own = page.parents[path] if tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre") else path
            yield container if container >= 0 else own, text, links, mark, tag

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][4]:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text) * in_link

    while (start := html.find("<", at)) >= 0:
        found = _MARKUP.match(html, start)
        if not found:
            if _CUT_OFF.match(html, start):
                break
            add(html[at : start + 1])
            at = start + 1
            continue
        add(html[at:start])
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in _RAW and not found[1]:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            add(" ")
        elif tag in _BLOCKS or tag in _ASIDE:
            yield from block()
            if found[1]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            elif tag not in _VOID:
                if stack[-1][0] == "p" or stack[-1][0] in _SIBLINGS.get(tag, ()):
                    stack.pop()
                _, parent, container, kind, out, mark = stack[-1]
                step = _step(tag, found[3])
                path = known.setdefault((parent, step), len(page.parents))
                if path == len(page.parents):
                    page.parents.append(parent)
                    page.depths.append(page.depths[parent] + 1)
                    page.keys.append(xxhash.xxh64_intdigest(step, page.keys[parent]) >> 1)
                if tag == "article" and kind != "article" or tag == "main" and not kind:
                    container, kind = path, tag
                out = out or tag in _ASIDE or tag not in ("html", "body", "main") and _named(_NEVER_NAME, found[3])
                if not out and tag not in ("html", "body", "main", "article") and _named(_ASIDE_NAME, found[3]):
                    marks.append(mark)
                    mark = len(marks) - 1
                stack.append((tag, path, container, kind, out, mark))
    add(html[at:start] if start >= 0 else html[at:])
    yield from block()


def main_text(html: str, winner: int | None) -> str:
    """The blocks under the path with key ``winner``, or under the deepest path with nearly all of the page's text if it has none there."""
    page = read_page(html)
    under = page.under(winner) if winner is not None else []
    if not under and page.blocks:
        scores = page.scores()
        best = max((x for x in range(len(scores)) if scores[x] >= _NEARLY_ALL * scores[0]), key=lambda x: (page.depths[x], scores[x], page.keys[x]))
        under = page.under(page.keys[best])
    return "\n".join(under)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of the article are joined by line ends, with character references
    decoded and white space inside a block turned into one space. A null or
    empty page, or one without text, gives an empty text. Pages without a valid
    url vote together. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, int, int], int] = {}
            for of, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                page = read_page(html.as_py() or "")
                for path, score in enumerate(page.scores()):
                    if score:
                        place = (of, page.keys[path], page.depths[path])
                        votes[place] = votes.get(place, 0) + score
            columns = zip(*votes, strict=True) if votes else ((), (), ())
            types = (pa.string(), pa.int64(), pa.int32())
            yield pa.record_batch([*(pa.array(x, t) for x, t in zip(columns, types, strict=True)), pa.array(votes.values(), pa.int64())], ["host", "path", "depth", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path long, depth int, score long")
    votes = cut_lineage(votes.groupBy("host", "path", "depth").agg(F.sum("score").alias("score")))
    totals = votes.where("depth = 0").select("host", F.col("score").alias("total"))
    able = votes.join(totals, "host").where(F.col("score") >= _NEARLY_ALL * F.col("total"))
    # Written out, so that the planner knows its size and need not deal out pages by host.
    winners = cut_lineage(able.groupBy("host").agg(F.max_by("path", F.struct("depth", "score", "path")).alias("winner")))

    def extract(html: pa.Array, winner: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", y.as_py()) for x, y in zip(html, winner, strict=True)], pa.string())

    texts = pages.join(winners, "host", "left").select("page_id", "url", F.arrow_udf(extract, "string")("html", "winner").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
