"""Main text of web pages by the maximum-scoring subsequence of their words and tags.

A page is read as a sequence of words and tags.  A word scores by the place it stands in,
a tag costs a little, or more if it is mostly used outside articles; one linear scan finds the
contiguous region with the highest sum.  Weights are learned from pages that mark their
own content with an ``article`` or ``main`` element, and hold for pages that do not.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.sampling import about

#: Labelled pages that weights are learned from, at most (about; all if there are fewer).
SAMPLE = 4_000
#: Weights kept, those seen most often.
FEATURES = 10_000

# Elements whose content is never text of the page.
_HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "object", "math", "select", "canvas"}
# Elements that end one block of text and begin another.
_BLOCK = {"address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "summary", "table", "tr", "ul"}
# Elements that say what their content is for.
_PLACE = {"article", "aside", "button", "dialog", "footer", "form", "header", "main", "menu", "nav", "section"}
_ASIDE = {"aside", "button", "dialog", "footer", "form", "menu", "nav"}
# Words in a class, id or role that mark what is not the article.
_ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
                "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
                "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*+(?:>|\Z)", re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_END = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I) for name in _HIDDEN}


def _names(attributes: str) -> list[str]:
    return re.findall(r"[a-z]+", " ".join(_NAMED.findall(attributes)).lower()) if "=" in attributes else []


def parse(page: str) -> Iterator[tuple[str, str, int]]:
    """Tags as ("tag", name, aside) and blocks of text as (text, place, aside), in page order.

    A block's place is the innermost element that tells its purpose and the block's own element;
    ``aside`` is 1 inside navigation, notices, comments and the like, 2 if those stand inside
    an article, else 0.  Broken markup is
    read as far as it goes: an end tag closes the nearest element of its name, if there is one.
    """
    stack: list[tuple[str, str, int]] = [("body", "body", 0)]
    block, text, at = "body", [], 0

    def ended():
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield words, f"{stack[-1][1]} {block}", stack[-1][2]

    while at < len(page):
        found = _MARKUP.search(page, at)
        text.append(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        close, name, attributes = found.groups()
        if name is None:
            if found.group().startswith("<![CDATA["):
                text.append(html.escape(found.group()[9:].removesuffix("]]>")))
            continue
        name = name.lower()
        if name in _HIDDEN and not close:
            if not attributes.endswith("/"):
                end = _END[name].search(page, at)
                at = end.end() if end else len(page)
            text.append(" ")
            continue
        if name == "br" or name in ("td", "th"):
            text.append(" ")
        if name in _BLOCK or name in _PLACE:
            yield from ended()
            if close:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
                block = stack[-1][0]
            else:
                block = name
                names = _names(attributes)
                if name in _PLACE or names or name in ("div", "ul", "ol", "table"):
                    aside = stack[-1][2]
                    if not aside and (name in _ASIDE or not _ASIDE_NAMES.isdisjoint(names)):
                        aside = 2 if any(s[0] in ("article", "main") for s in stack) else 1
                    place = name + "".join(f".{n}" for n in names[:2]) if name in _PLACE or names else stack[-1][1]
                    if name != "p" or names:
                        stack.append((name, place, aside))
        yield "tag", name, stack[-1][2]
    yield from ended()


def _is_tag(item) -> bool:
    return item[0] == "tag" and " " not in item[1]


def _count(batches):
    """(feature, inside, outside): words by place, and tags, within and without marked content."""
    inside, outside = Counter(), Counter()
    for batch in batches:
        for page in batch.column(0).to_pylist():
            depth = 0
            for item in parse(page):
                if _is_tag(item):
                    depth += item[1] in ("article", "main")
                    (outside if item[2] or not depth else inside)["<" + item[1]] += 1
                else:
                    marked = item[1].startswith(("article", "main")) or depth and not item[2] and not item[1].startswith("body")
                    (inside if marked and not item[2] else outside)[item[1]] += item[0].count(" ") + 1
    keys = list(inside | outside)
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([inside[k] for k in keys], pa.int64()), pa.array([outside[k] for k in keys], pa.int64())],
                                     ["feature", "inside", "outside"])


def fit(pages: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Weights of word places and tags, from those ``pages`` (html) that mark their content."""
    marked = about(pages.select("html").where("lower(html) rlike '<(article|main)[ >]'"), sample, "html")
    rows = (marked.mapInArrow(_count, "feature string, inside long, outside long").groupBy("feature")
            .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).orderBy(F.desc(F.col("inside") + F.col("outside")), "feature").limit(FEATURES))
    weights = {}
    for r in rows.collect():
        if r.feature[0] == "<":
            weights[r.feature] = -0.01 - r.outside / (r.inside + r.outside + 1)
        else:
            weights[r.feature] = max(-3.0, min(3.0, math.log((r.inside + 1) / (r.outside + 1))))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best region, one a line; empty if nothing scores above zero."""
    items = list(parse(page or ""))
    best, start, total, low, region = 0.0, 0, 0.0, 0.0, (0, 0)
    keep = []
    for i, item in enumerate(items):
        if _is_tag(item):
            total += weights.get("<" + item[1], -0.1)
            keep.append(False)
        else:
            # an advert between two parts of a text must not outweigh either
            weight = 0.0 if item[2] else weights.get(item[1], 1.0)
            keep.append(weight > 0)
            total += weight * (item[0].count(" ") + 1) - 3 * (item[2] == 1)
        if total <= low:
            low, start = total, i + 1
        elif total - low > best:
            best, region = total - low, (start, i + 1)
    return "\n".join(items[i][0] for i in range(*region) if keep[i])


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(page_id, url, text): the main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read.  A null or empty
    page, or one without an article, has an empty text; repeated rows each get a row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), shared.value) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
