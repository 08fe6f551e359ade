"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one per block element. Where a page marks its
article by an article or main element, all lines in it are kept, linked or not.
On other pages, sums of text length outside links over a sliding window of lines
rise sharply where the article starts and fall to nothing where it ends;
everything between such a surge and its dive is kept.
Containers that never hold article text (menus, footers, forms, adverts,
comments, scripts) leave empty lines, so their text can't carry a window over
from the article.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 3
SURGE_CHARS = 86

# Elements whose content is never article text.
OUTSIDE = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg",
           "button", "select", "textarea", "dialog", "menu", "object", "canvas"}
# Elements that end the line before them and after them.
BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre", "section",
          "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id or role that mark furniture around an article.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|contentinfo|"
    r"cookie|cookies|disqus|footer|menu|masthead|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|"
    r"replies|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


class _Lines(HTMLParser):
    """Collects lines of text as [text, characters outside links, inside an article element]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.article = 0
        self.skip = ""
        self.depth = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.article > 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        opens_article = tag in ("article", "main")
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        furniture = tag not in ("html", "body") and any(FURNITURE.search(v) for v in named.values())
        if self.skip:
            if opens_article and not furniture and self.skip not in ("article", "main", "template"):
                self.skip = ""  # the container before it was never closed
            else:
                self.depth += tag == self.skip and tag not in VOID
                return
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_line()
            return
        if tag in OUTSIDE or furniture or tag == "header" and not self.article:
            self.end_line()
            if not self.article:
                self.lines += [("", 0, False)] * WINDOW
            self.skip, self.depth = tag, 1
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("td", "th"):
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        self.article += opens_article

    def handle_endtag(self, tag):
        if self.skip:
            self.depth -= tag == self.skip
            if not self.depth or tag in ("body", "html"):
                self.skip = ""
            return
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.in_link = False
        if tag in ("article", "main") and self.article:
            self.article -= 1

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def main_text(html: str | None) -> str:
    """Article text of one page: lines in page order joined by a newline; empty if there is none."""
    if not html:
        return ""
    reader = _Lines()
    reader.feed(html)
    reader.close()
    reader.end_line()
    lines = reader.lines
    marked = [text for text, _, inside in lines if inside]
    if marked:
        return "\n".join(marked)
    sizes = [n for _, n, _ in lines] + [0] * WINDOW
    sums = [sum(sizes[i:i + WINDOW]) for i in range(len(lines))]
    if not any(sums):
        return ""
    surge = min(SURGE_CHARS, max(sums))
    kept: list[str] = []
    i = 0
    while i < len(lines):
        if not sizes[i]:  # a window may reach text before its first line has any
            i += 1
            continue
        dive = i
        while dive < len(lines) and sums[dive]:
            dive += 1
        if max(sums[i:dive]) >= surge:
            kept += [text for text, _, _ in lines[i:dive] if text]
        i = dive
    return "\n".join(kept)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` (the article of each page) and ``n_chars`` (its code points).

    Null or empty html gives an empty text. Columns already named ``text`` or
    ``n_chars`` are replaced; all others pass through.
    """
    return pages.withColumn("text", _main_text(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
