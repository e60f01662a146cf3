"""Main text of web pages, told from what neighbouring pages share.

Pages of a host are ordered by URL path.  Each is aligned with the nearer of its two
neighbours, and lines that both have in the same order are site furniture.  Markup
corrects this where it knows better: text inside an article is kept even if another
page repeats it, and menus, footers, adverts and the like go even if they differ."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import slices
from touchline.operators.keys import dense_number

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that flow within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no main text, and words in a class, id or role that say so.
FURNITURE = set("nav header footer aside form button select menu dialog".split())
FURNITURE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu nav navbar navigation"
    " newsletter notice popup promo related share sidebar social sponsored subscribe widget".split()
)
ARTICLE = {"article", "main"}
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)", re.I)


def is_furniture(name: str, rest: str) -> bool:
    words = (w for m in MARK.finditer(rest) for w in "".join(filter(None, m.groups())).lower().split())
    return name in FURNITURE or name not in ("html", "body", "main") and any(w in FURNITURE_WORDS for w in words)


def ends_of(tags: list[re.Match]) -> tuple[dict[int, int], set[str]]:
    """The number of the tag that ends each element, by the number of its first tag,
    and the names of elements that are somewhere left open."""
    ends: dict[int, int] = {}
    unclosed: dict[str, list[int]] = {}
    for i, m in enumerate(tags):
        name = (m["name"] or "").lower()
        if name and not m["end"]:
            unclosed.setdefault(name, []).append(i)
        elif unclosed.get(name):
            ends[unclosed[name].pop()] = i
    return ends, {name for name, starts in unclosed.items() if starts}


def lines_of(page: str) -> list[tuple[str, str]]:
    """(text, kind) for each block of text of a page in order; kind is "article",
    "furniture" or "" where the markup does not tell.

    An article inside furniture, such as a card in a sidebar, is furniture.  Only where
    elements like the surrounding one are left open does an article end it."""
    lines: list[tuple[str, str]] = []
    parts: list[str] = []
    tags = list(PIECE.finditer(page))
    ends, unclosed = ends_of(tags)
    articles, furniture, last, at = 0, "", 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, "furniture" if furniture else "article" if articles else ""))

    for i, m in enumerate(tags):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        starts = not m["end"] and name not in VOID and is_furniture(name, m["rest"]) and not (articles and name == "header")
        if name in INLINE and not starts and not (furniture and i == last):
            parts.append(" " if name == "br" else "")
            continue
        close()
        if furniture and i == last:
            furniture = ""
        elif name in ARTICLE and not starts and (not furniture or furniture in unclosed):
            articles, furniture = (max(articles - 1, 0), furniture) if m["end"] else (articles + 1, "")
        elif starts and not furniture:
            furniture, last = name, ends.get(i, len(tags))
    parts.append(page[at:])
    close()
    return lines


def aligned(a: list[int], b: list[int]) -> list[int]:
    """Positions in `a` of a longest common subsequence with `b` (bit-parallel)."""
    where: dict[int, int] = {}
    for i, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(b)) - 1
    rows = [full]
    for x in a:
        last = rows[-1]
        hit = last & where.get(x, 0)
        rows.append((last + hit | last - hit) & full)
    size = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    found, i, j = [], len(a), len(b)
    while i and j:
        if size(i - 1, j) == size(i, j):
            i -= 1
        else:
            i, j = i - 1, (~rows[i] & (1 << j) - 1).bit_length() - 1
            found.append(i)
    return found[::-1]


def _outlines(pages: DataFrame) -> DataFrame:
    """Host, path and hashed lines outside articles of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                places = [(m[1].lower(), m[2]) if (m := URL.match(url or "")) else (None, None) for url in part.column("url").to_pylist()]
                hashes = [
                    [xxhash.xxh3_64_intdigest(text) >> 1 for text, kind in lines_of(page or "") if kind != "article"]
                    for page in part.column("html").to_pylist()
                ]
                columns = [part.column("page_id"), pa.array([p[0] for p in places], pa.string()), pa.array([p[1] for p in places], pa.string()), pa.array(hashes, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "lines"])

    return pages.mapInArrow(run, "page_id bigint, host string, path string, lines array<bigint>")


def shared_lines(pages: DataFrame) -> DataFrame:
    """(page_id, shared): the lines outside articles, by number, that a page has in
    common with the neighbour whose path is most alike; the one before it wins ties."""
    outlines = _outlines(pages).where("host is not null and page_id is not null").dropDuplicates(["page_id"])
    ranked = dense_number(outlines, ["host", "path", "page_id"], "rank").checkpoint()
    beside = lambda step, name: ranked.select((F.col("rank") + step).alias("rank"), "host", F.struct("path", "lines").alias(name))
    pairs = ranked.join(beside(1, "before"), ["rank", "host"], "left").join(beside(-1, "after"), ["rank", "host"], "left")

    def alike(a: str, b: str) -> int:
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = []
            for path, lines, *others in zip(*(batch.column(c).to_pylist() for c in ("path", "lines", "before", "after"))):
                nearest = max((o for o in others if o), key=lambda o: alike(path, o["path"]), default=None)
                shared.append(aligned(lines, nearest["lines"]) if nearest else [])
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(shared, pa.list_(pa.int32()))], ["page_id", "shared"])

    return pairs.mapInArrow(run, "page_id bigint, shared array<int>")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every row, text being the blocks of main text joined by
    line breaks, with references decoded and white space inside a block made one space.

    A NULL or empty page gives the empty text.  A page without a usable URL, or alone
    on its host, has no neighbour and is judged by its markup.  Repeated rows get equal
    texts; of rows that share an id, one is compared with the neighbours.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    shared = shared_lines(pages).where("size(shared) > 0").withColumnRenamed("page_id", "at_id").checkpoint()
    joined = pages.join(shared, F.col("page_id") == F.col("at_id"), "left").drop("at_id")

    def text(page: str | None, shared: list[int] | None) -> str:
        furniture, kept, number = set(shared or ()), [], 0
        for line, kind in lines_of(page or ""):
            if kind == "article" or kind == "" and number not in furniture:
                kept.append(line)
            number += kind != "article"
        return "\n".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [text(*row) for row in zip(part.column("html").to_pylist(), part.column("shared").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return joined.mapInArrow(run, "page_id bigint, url string, text string")
