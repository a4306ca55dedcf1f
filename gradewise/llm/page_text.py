"""Main text of web pages, taken from the place where a host's pages usually have it.

Each page scores its containers by the text they hold outside links, and votes for the best. A
container is named by its path of tags and classes, with digits and generated suffixes removed, so the pages of a
host vote for the same path. Every page is then read again from the path its host elected on down; a
page with no text there, or far less than in its own best container, uses that one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.session import Scratch

# Elements whose content is never text. They may stand inside a sentence, all but the title.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "object", "title", "annotation", "annotation-xml"}
# Without an end tag, these reach to the end of the page; of others only the tag itself is left out.
_OPEN_ENDED = {"script", "style"}
# Elements around the article rather than in it. A header inside an article belongs to it.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
# Words in class or id attributes that mark menus, adverts, notices, comments and the like, unless the element holds the article.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
_COMMENT_WORDS = {"comment", "comments"}
# First words of names that tell what stands beside or inside an element, such as has-sidebar.
_LAYOUT_WORDS = {"has", "no", "with", "without", "show", "hide"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "math", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup",
    "msup", "mtext", "munder", "munderover", "semantics", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CONTAINERS = {"body", "main", "article", "section", "div", "table", "td", "center"}
# An element of the key closes an open element of the same row that it cannot stand in.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Containers nested deeper than this count as part of the one at this level, which bounds the length of paths.
DEEPEST = 64
# Containers further out than this many levels get no score for a text.
OUTER_LEVELS = 8
# A container's own text as a share of what the best container inside it scores, from which on both are one text.
OWN_SHARE = 0.1
# A page leaves the elected path for a container with more than this many times its text, if that is long enough for an article.
FAR_LESS = 10
ARTICLE_CHARS = 250
# Readers' comments can outgrow an article, so their text counts by this factor when it is compared with the rest of a page.
COMMENT_WEIGHT = 0.1
# An article element counts as the page's article from this share of the page's text on.
ARTICLE_SHARE = 0.1
# Elected paths up to this size, in bytes, are sent to the pages; beyond it the pages are shuffled to them.
BROADCAST_LIMIT = 32 << 20

_TAG = re.compile(r"""<!--|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>|[^>]*\Z)|<[!?/][^>]*>""")
_NAME = re.compile(r"""(?:^|\s)(class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


def _label(tag: str, names: list[str]) -> str:
    """A tag with the letters of its first class or id, so that numbered and generated names fall together."""
    words = _WORD.findall(names[0]) if names else []
    return f"{tag}.{'-'.join(words[:3])}" if words else tag


def _aside_weight(tag: str, names: list[tuple[str, str]], inside: bool) -> float | None:
    """What the text of an element counts if its class or id marks it as standing beside the article, else None.

    ``inside`` an article, headers belong to it, and ids of sections name their subject.
    """
    if tag in ("body", *_HEADINGS) or (tag == "header" and inside):
        return None
    words = set()
    for kind, name in names:
        for part in name.split():
            found = _WORD.findall(part)
            if found and found[0] not in _LAYOUT_WORDS:
                words.update(_COMMENT_WORDS.intersection(found) if inside and tag == "section" and kind == "id" else found)
    words &= _ASIDE_WORDS - {"header"} if inside else _ASIDE_WORDS
    return (COMMENT_WEIGHT if words & _COMMENT_WORDS else 1.0) if words else None


class _Part:
    """An article, or an element marked as standing beside one, with the text outside links that it holds."""

    def __init__(self, outer: _Part | None, article: bool, weight: float | None):
        self.outer, self.article, self.weight, self.size = outer, article, weight, 0
        self.kept = weight is None or article

    def chain(self) -> Iterator[_Part]:
        part: _Part | None = self
        while part:
            yield part
            part = part.outer


def _keep_parts(parts: list[_Part], total: int) -> None:
    """Decide which marked elements stay: those that hold the page's article, or most of its text."""
    articles = [p for p in parts if p.article]
    weigh = lambda p: p.size * (1.0 if p.weight is None else p.weight)
    article = max(articles, key=weigh, default=None)
    if article and article.size < ARTICLE_SHARE * total:
        article = None
    holders = set(article.chain()) if article else set()
    for part in parts:
        if not part.kept:
            within = article is None or article in part.chain()
            whole = article.size if article else total
            part.kept = part in holders or (within and weigh(part) > whole - part.size)


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """Blocks of text outside boilerplate in page order: container path, text, characters inside links."""
    # Open elements: tag, container path, whether nothing in it is text, innermost part, whether it is in an article.
    stack: list[tuple[str, str, bool, _Part | None, bool]] = []
    pieces: list[str] = []
    blocks: list[tuple[str, str, int, _Part | None]] = []
    parts: list[_Part] = []
    opened: Counter[str] = Counter()
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        _, path, skipped, part, _ = stack[-1] if stack else ("", "", False, None, False)
        if text and not skipped:
            blocks.append((path, text, linked, part))
            if part:
                part.size += max(len(text) - linked, 0)
        pieces.clear()
        linked = 0

    while True:
        tag = _TAG.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece and not (stack and stack[-1][2]):
            pieces.append(html.unescape(piece))
            linked += len(piece) if links else 0
        if not tag:
            break
        at = tag.end()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not tag[1]:
            if name == "title":
                end_block()
            if not tag[3].endswith("/>") or name in _OPEN_ENDED:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page) if name in _OPEN_ENDED else at
        elif name == "br":
            pieces.append(" ")
        elif name in _INLINE:
            links = max(0, links + (-1 if tag[1] else 1)) if name == "a" else links
        else:
            end_block()
            if name in _VOID:
                continue
            links = 0
            if tag[1]:
                while opened[name]:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == name:
                        break
            else:
                while stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(name, ())):
                    opened[stack.pop()[0]] -= 1
                path, skipped, part, inside = stack[-1][1:] if stack else ("", False, None, False)
                names = [(m[0].lower(), m[1].strip("\"'").lower()) for m in _NAME.findall(tag[3])]
                skipped = skipped or name in _ASIDE or (name == "header" and not inside)
                article = name in ("article", "main") and not inside
                weight = None if skipped else _aside_weight(name, names, inside)
                if not skipped and (article or weight is not None):
                    part = _Part(part, article, weight)
                    parts.append(part)
                # All that stands in an article or main element belongs together, whatever wraps it.
                if name in _CONTAINERS and not inside and path.count("/") < DEEPEST:
                    path = f"{path}/{_label(name, [n for _, n in names])}"
                stack.append((name, path, skipped, part, inside or article))
                opened[name] += 1
    end_block()
    # Inner parts come after outer ones, so sizes add up from the end and decisions go down from the start.
    for part in reversed(parts):
        if part.outer:
            part.outer.size += part.size
    _keep_parts(parts, sum(max(len(text) - linked, 0) for _, text, linked, _ in blocks))
    for part in parts:
        part.kept = part.kept and (part.outer is None or part.outer.kept)
    return [(path, text, linked) for path, text, linked, part in blocks if part is None or part.kept]


def _within(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path that holds most text outside links; the first by name on ties, None without text.

    Text counts in full for its own container and half as much for each one further out, since the outer ones also hold
    what stands around the article. Containers inside a text, such as quotes and tables, give way to the outermost one
    below the body that has a fair amount of text of its own.
    """
    own: dict[str, float] = {}
    for path, text, linked in blocks:
        own[path] = own.get(path, 0) + max(len(text) - 2 * linked, 0)
    scores = dict(own)
    for path, score in own.items():
        for _ in range(OUTER_LEVELS):
            path, score = path.rpartition("/")[0], score / 2
            if not path:
                break
            scores[path] = scores.get(path, 0) + score
    best = min(scores, key=lambda p: (-scores[p], p), default=None)
    below = lambda p: p and not p.rpartition("/")[2].startswith("body")
    around = [p for p in own if below(p) and best.startswith(f"{p}/") and own[p] >= OWN_SHARE * scores[best]]
    return min(around, key=len, default=best)


def main_text(blocks: list[tuple[str, str, int]], elected: str | None) -> str:
    """All blocks at or below the elected path, or the page's own best container if that holds far more text."""
    size = lambda container: sum(max(len(text) - linked, 0) for path, text, linked in blocks if _within(path, container))
    if elected is None or not any(_within(path, elected) for path, _, _ in blocks):
        elected = best_container(blocks)
    elif (there := size(elected)) * FAR_LESS < sum(len(text) for _, text, _ in blocks):
        own = best_container(blocks)
        if size(own) > max(there * FAR_LESS, ARTICLE_CHARS):
            elected = own
    return "\n".join(text for path, text, _ in blocks if _within(path, elected))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_container(list(text_blocks(h.as_py() or ""))) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, elected in zip(batch.column("html"), batch.column("path").to_pylist()):
            out.append(main_text(list(text_blocks(page.as_py() or "")), elected))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and ``text``, blocks joined by a line feed.

    A null or empty page, or one without text outside boilerplate, gives an empty text. Pages with a null or broken url
    vote together as one host. Equal votes go to the first path by name. Other columns are ignored.
    A host elects one short path, so usually only the paths travel, not the pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string").where("path is not null")
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("n"), "path"))
    elected = votes.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("place", first).where("place = 1")
    elected = Scratch(pages.sparkSession, "page-text").save(elected.select("host", "path"), "elected")
    size = elected.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 64)).first()[0] or 0
    chosen = pages.join(F.broadcast(elected) if size <= BROADCAST_LIMIT else elected, "host", "left").select("page_id", "url", "html", "path")
    return chosen.mapInArrow(_texts, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
