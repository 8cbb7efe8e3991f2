"""Main text of web pages by line-block distribution.

Markup is stripped to lines of text, one per block.  The text lengths summed
over a sliding window of lines surge where the article starts and dive where it
ends; the text between these points is kept.
"""

from __future__ import annotations

import html
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
#: Characters from which a line counts no more, so that one long line doesn't make the others look short.
LONG_LINE = 400

#: Elements whose content is code and not markup.
_RAW = ("script", "style", "noscript", "template", "textarea", "title", "iframe")
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
#: A comment, a whole raw element, a tag, or a declaration.
_TOKEN = re.compile(rf"""<!--.*?(?:-->|$)
    |<(?P<raw>(?i:{"|".join(_RAW)}))(?=[\s/>]){_ATTRIBUTES}+>.*?</(?i:(?P=raw))(?=[\s/>])[^>]*>
    |<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9]*)(?P<attributes>{_ATTRIBUTES})>
    |<[!?][^>]*>""", re.S | re.X)
#: Elements that are never part of an article.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", *_RAW}
#: Elements that don't end a line.
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id and role names of reader comments, and of menus, notices and adverts.
_COMMENTS = set("comment comments disqus respond".split())
_MARKS = _COMMENTS | set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent contentinfo cookie cookies
disclaimer footer header menu modal nav navbar navigation newsletter notice notification popup promo promoted related
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that may stand beside those in a name; with any other word ("has-sidebar") it names something else.
_BESIDE = set("""area article articles bar block bottom box button buttons container form item left links list main media message
page post posts primary right secondary section site stories top wrap wrapper""".split())
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ARTICLE = {"article", "main"}
_LANDMARKS = {"article", "main", "h1"}
_HEADINGS = {"section", *_LANDMARKS}


def _marks(attributes: str) -> set[str]:
    """The words of ``_MARKS`` in those class, id and role names that consist of such words."""
    found = set()
    for name in " ".join("".join(x) for x in _MARKED.findall(attributes)).lower().split():
        words = set(re.findall(r"[^\W\d_]+", name))
        if words <= _MARKS | _BESIDE:
            found |= words & _MARKS
    return found


def _holds_article(tokens: list[re.Match], text: int, whole: int, marks: set[str]) -> bool:
    """Whether a marked element is a wrapper around the article and not side matter.

    It is if it has an article, main or h1 element without marks, or more than
    half of the page's ``whole`` characters.  Reader comments can be longer
    than the article.
    """
    if any(t["name"] and not t["end"] and t["name"].lower() in _LANDMARKS and not _marks(t["attributes"]) for t in tokens):
        return True
    return marks.isdisjoint(_COMMENTS) and 2 * text > whole


def page_lines(page: str) -> tuple[list[str], list[int]]:
    """Lines of visible text without side matter, and the number of each line's article (0: in none).

    Side matter runs to its own end tag; where that is missing, to the next
    article, section or first heading.
    """
    lines, articles, current = [], [], []
    article = depth = at = 0
    tokens = list(_TOKEN.finditer(page))
    ends = [0, *(t.end() for t in tokens)]
    #: Characters of text before each token, and in the whole page.
    texts = list(accumulate(len(page[a:b].strip()) for a, b in zip(ends, [*(t.start() for t in tokens), len(page)], strict=True)))

    def end_line() -> None:
        line = " ".join(html.unescape("".join(current)).split())
        if line:
            lines.append(line)
            articles.append(article if depth else 0)
        current.clear()

    k = 0
    while k < len(tokens):
        token = tokens[k]
        current.append(page[at:token.start()])
        at = token.end()
        k += 1
        if token["raw"]:
            end_line()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_line()
        if token["end"]:
            depth -= name in _ARTICLE and depth > 0
        elif name in _ASIDE or name == "header" and not depth:
            k, at = _skip(page, tokens, k, name)
        elif name in _ARTICLE:
            article += depth == 0
            depth += 1
        elif name not in _VOID and name not in ("html", "body") and (marks := _marks(token["attributes"])):
            after, end = _skip(page, tokens, k, name)
            text = texts[after - (end == tokens[after - 1].end())] - texts[k - 1]
            if not _holds_article(tokens[k:after], text, texts[-1], marks):
                k, at = after, end
    current.append(re.sub(r"<[a-zA-Z/!][^>]*$", "", page[at:]))
    end_line()
    return lines, articles


def _skip(page: str, tokens: list[re.Match], k: int, name: str) -> tuple[int, int]:
    """The token and the character after an element that began just before token ``k``."""
    nested, fallback = 1, None
    for n in range(k, len(tokens)):
        other = (tokens[n]["name"] or "").lower()
        if other == name:
            nested += -1 if tokens[n]["end"] else 1
            if not nested:
                return n + 1, tokens[n].end()
        elif fallback is None and other in _HEADINGS and not tokens[n]["end"]:
            fallback = n, tokens[n].start()
    return fallback or (len(tokens), len(page))


def main_text(page: str, window: int = WINDOW) -> str:
    """The lines between the surge and the dive around the densest window.

    A window is dense if its sum is over a tenth of the peak, where no line
    counts for more than ``LONG_LINE`` characters.  From the peak, the text goes
    on in both directions as far as the dense windows outweigh the others, so it
    resumes after a short dip.  Article elements only settle the two ends: one
    that the surge or the dive cuts through stays whole, so short first and
    last lines of an article stay, and short lines next to one go.
    """
    lines, articles = page_lines(page)
    if not lines:
        return ""
    lengths = np.minimum([len(x) for x in lines], LONG_LINE)
    sums = np.convolve(lengths, np.ones(window, dtype=int))[window // 2:][:len(lines)]
    peak = int(np.lexsort((-lengths, -sums))[0])
    excess = 10 * sums - sums[peak]
    surge = peak - int(np.cumsum(excess[peak::-1]).argmax())
    dive = peak + int(np.cumsum(excess[peak:]).argmax()) + 1
    inside = np.flatnonzero(articles[surge:dive]) + surge
    if len(inside):
        text = np.flatnonzero((10 * window * lengths >= sums[peak]) | (np.array(articles) > 0))
        text = text[(text >= surge) & (text < dive)]
        own = np.flatnonzero(np.isin(articles, [articles[inside[0]], articles[inside[-1]]]))
        surge, dive = min(text[0], own[0]), max(text[-1], own[-1]) + 1
    return " ".join(lines[surge:dive])


def extracted_text(page: Column) -> Column:
    """Main text of each page; "" for null and empty pages and for pages without text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
