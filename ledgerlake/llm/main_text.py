"""The main text of web pages, without what surrounds it.

A page is read into lines, one for each block such as a paragraph or heading.
Menus, footers, adverts, forms, comments and the like go by their elements and
class names.

Page differencing tells what is left of the site's frame from the page's own text.
Each page is paired with the nearest one of the same host by URL path.  Their lines
are aligned by a longest common subsequence; lines that only one of them has are its own.
The main text is the ``article`` element, or else ``main``, if it holds lines of the
page's own.  It stays whole, as articles may quote each other.  An element that the
next page repeats, such as a teaser, is part of the frame.  On pages without such an
element, the lines that both pages share go.  A page that shares all its lines is a
copy, not a frame, and keeps them.

Results: a NULL or empty page, and one that holds nothing but its frame, gives an
empty text.  Unclosed elements reach to the end of the element around them.  Pages
without a URL count as pages of one host.  Repeated rows give repeated results, and
columns of ``pages`` other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator, Sequence
from html import unescape
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    # Comments and elements whose content is no text of the page; cut off, they reach to its end.
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|textarea|select|iframe|object|svg|canvas|audio|video)\b"
    + _ATTRIBUTES
    + r">.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)(" + _ATTRIBUTES + r"|[^>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:\s|^)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

# Elements that end a line.  Those of the first group hold others and are closed by name.
_HOLDERS = frozenset(
    "address article aside blockquote body center details dialog div dl fieldset figure footer form header main nav "
    "ol pre section table ul".split()
)
_BLOCKS = _HOLDERS | frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li p summary tbody tfoot thead tr".split())
_SPACED = frozenset(("br", "td", "th", "option"))

_FRAME_ELEMENTS = frozenset(("nav", "aside", "footer", "form", "dialog"))
# Words in class names, ids and roles of what surrounds the text.
_FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus navigation newsletter notice notices popup promo promotion related respond share sharing social sponsor "
    "sponsored subscribe".split()
)
# Words that also stand on elements around the whole page, where they describe its layout.
_LAYOUT_WORDS = frozenset("banner footer header masthead menu nav navbar sidebar toolbar widget".split())

_TEXT, _LAYOUT, _FRAME = 0, 1, 2
_NOWHERE, _MAIN, _ARTICLE = 0, 1, 2


def page_lines(html: str | None, trust_elements: bool = True) -> tuple[bool, list[str]]:
    """Whether an element marks the page's main text, and the lines of that text or, without one, of all but the frame.

    Without ``trust_elements``, all lines.
    """
    lines = _marked_lines(html, trust_elements)
    best = max((kind for _, kind in lines), default=_NOWHERE)
    return best > _NOWHERE, [text for text, kind in lines if kind == best]


def _marked_lines(html: str | None, trust_elements: bool) -> list[tuple[str, int]]:
    """The lines of a page without those of its frame, each with the kind of main element that it stands in."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    # Per open element: name, whether its lines are the frame's, and whether they are the main text.
    open_elements: list[tuple[str, int, int]] = []
    frame, main, line_frame = _TEXT, _NOWHERE, _TEXT

    def end_line() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text and (max(frame, line_frame) == _TEXT or not trust_elements):
                lines.append((text, main if trust_elements else _NOWHERE))
            parts.clear()

    html, at = html or "", 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(unescape(html[at : token.start()]))
        at = token.end()
        closing, name, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4)
        if name in _SPACED:
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        end_line()
        line_frame = _TEXT
        if closing:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    _, frame, main = open_elements[-1] if open_elements else ("", _TEXT, _NOWHERE)
                    break
            continue
        words = set()
        if attributes.strip():
            values = (a or b or c for a, b, c in _NAMED.findall(attributes))
            words = {w for value in values for w in re.split(r"[^a-z]+", value.lower())}
        own = _TEXT
        if name not in ("html", "body", "h1"):
            if name in _FRAME_ELEMENTS or words & _FRAME_WORDS or _HIDDEN.search(attributes):
                own = _FRAME
            elif (name == "header" or words & _LAYOUT_WORDS) and main == _NOWHERE:
                own = _LAYOUT
        if name not in _HOLDERS:
            line_frame = own
            continue
        kind = _ARTICLE if name == "article" or "articlebody" in words else _MAIN if name == "main" or "main" in words else _NOWHERE
        if kind > main and own == _TEXT:
            main = kind
            frame = _TEXT if frame == _LAYOUT else frame
        frame = max(frame, own)
        open_elements.append((name, frame, main))
    parts.append(unescape(html[at:]))
    end_line()
    return lines


def own_text(lines: list[str], kinds: list[int], shared: set[int]) -> list[str]:
    """The main text among a page's ``lines``, of which those at the positions ``shared`` also stand on the next page."""
    if len(shared) == len(lines):
        shared = set()
    best = max((kind for n, kind in enumerate(kinds) if n not in shared), default=_NOWHERE)
    return [line for n, line in enumerate(lines) if kinds[n] == best and (best > _NOWHERE or n not in shared)]


def common_lines(lines: Sequence[Hashable], others: Sequence[Hashable]) -> set[int]:
    """The positions in ``lines`` of a longest common subsequence with ``others``.

    One row of the alignment is one long integer with a bit for each line of
    ``others``, zero where the subsequence grows.  Rows are kept at intervals and
    computed again on the way back, so two pages of n lines take about n * sqrt(n) bits.
    """
    places: dict[Hashable, int] = {}
    for n, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << n
    full = (1 << len(others)) - 1

    def following(row: int, line: Hashable) -> int:
        met = row & places.get(line, 0)
        return ((row + met) | (row - met)) & full

    step = max(int(len(lines) ** 0.5), 1)
    kept = [full]
    row = full
    for n, line in enumerate(lines, start=1):
        row = following(row, line)
        if n % step == 0:
            kept.append(row)
    shared: set[int] = set()
    end, width = len(lines), len(others)
    while end and width:
        start = (end - 1) // step * step
        rows = [kept[start // step]]
        for line in lines[start:end]:
            rows.append(following(rows[-1], line))
        while end > start and width:
            width = (~rows[end - start] & ((1 << width) - 1)).bit_length()  # where this row last grew
            if width and rows[end - start - 1] >> (width - 1) & 1:  # the row before had not grown there
                shared.add(end - 1)
                width -= 1
            end -= 1
    return shared


_BATCH_ROWS = 256
_PARSED = "page_id {id}, url string, host string, path string, lines array<string>, kinds array<int>"


def _parsed(batches: Iterable[pa.RecordBatch], trust_elements: bool) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, _BATCH_ROWS):
            batch = whole.slice(start, _BATCH_ROWS)
            hosts, paths, lines, kinds = [], [], [], []
            for url, html in zip(batch["url"].to_pylist(), batch["html"].to_pylist(), strict=True):
                try:
                    parts = urlsplit((url or "").strip())
                    host, path = (parts.netloc.rpartition("@")[2].lower(), parts.path)
                except ValueError:
                    host, path = "", url
                found = _marked_lines(html, trust_elements)
                hosts.append(host)
                paths.append(path)
                lines.append([text for text, _ in found])
                kinds.append([kind for _, kind in found])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"], batch["url"].cast(pa.string()), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                    pa.array(lines, pa.list_(pa.string())), pa.array(kinds, pa.list_(pa.int32())),
                ],
                names=["page_id", "url", "host", "path", "lines", "kinds"],
            )


def nearest_paths(pages: DataFrame) -> DataFrame:
    """``host, path`` of all pages, each with the path that comes before it on its host, or after it if it is the first.

    Paths are sorted over all hosts at once and looked at in runs of equal size,
    so one host may hold any share of the pages.
    """
    paths = pages.select("host", "path").distinct()
    sorted_paths = stored(paths.repartitionByRange("host", "path").withColumn("run", F.spark_partition_id()), "paths")
    in_run = Window.partitionBy("run").orderBy("host", "path")
    runs = Window.orderBy("run")  # one row for each run
    key = F.struct("host", "path")
    ends = sorted_paths.groupBy("run").agg(F.min(key).alias("first"), F.max(key).alias("last")).select(
        "run", F.lag("last").over(runs).alias("last_before"), F.lead("first").over(runs).alias("first_after")
    )
    near = (
        sorted_paths.withColumns({"before": F.lag(key).over(in_run), "after": F.lead(key).over(in_run)})
        .join(ends, "run")
        .withColumns({"before": F.coalesce("before", "last_before"), "after": F.coalesce("after", "first_after")})
    )
    on_host = [F.when(F.col(f"{side}.host") == F.col("host"), F.col(f"{side}.path")) for side in ("before", "after")]
    return near.select("host", "path", F.coalesce(*on_host).alias("near_path"))


def neighbours(pages: DataFrame) -> DataFrame:
    """``host, path, others``: digests of the lines of the page nearest to each path of ``pages(page_id, url, host, path, lines)``."""
    digests = pages.where(F.size("lines") > 0).select("page_id", "url", "host", "path", _digests().alias("digests"))
    digests = stored(digests, "digests")
    # Any page stands for a path that several rows have; the smallest makes reruns agree.
    of_path = digests.groupBy("host", "path").agg(F.min_by("digests", F.struct("page_id", "url", "digests")).alias("others"))
    return nearest_paths(digests).join(of_path.withColumnRenamed("path", "near_path"), ["host", "near_path"]).drop("near_path")


def _digests() -> Column:
    return F.transform("lines", lambda line: F.xxhash64(line))


def extract_main_text(pages: DataFrame, trust_elements: bool = True) -> DataFrame:
    """``page_id, url, text`` of each row of ``pages``: the lines of its main text, joined by empty lines.

    Without ``trust_elements``, page differencing alone finds the frame.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    read = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    # Pages are read twice, which takes less than writing all their lines in between.
    parsed = read.mapInArrow(lambda b: _parsed(b, trust_elements), _PARSED.format(id=kind))

    @F.udf("array<string>", useArrow=True)
    def chosen(lines: list[str], kinds: list[int], digests: list[int], others: list[int] | None) -> list[str]:
        return own_text(list(lines), list(kinds), common_lines(list(digests), [] if others is None else list(others)))

    paired = parsed.join(neighbours(parsed), ["host", "path"], "left")
    return paired.select("page_id", "url", F.array_join(chosen("lines", "kinds", _digests(), "others"), "\n\n").alias("text"))
