"""Landed pages of a song-chart site: album dossiers, a crawl audit, and what critics' scores go with.

Pages are parsed by a small element tree inside a vectorised function; its JSON
becomes typed columns, and everything after that is joins and aggregates.
"""

from __future__ import annotations

import json
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..functions.text import clean_text, tokens
from ..sources.sinks import publish, side_table
from ..sources.tables import read_table
from .statistics import corr_pvalue, spearman_pairs
from .text import drop_common_terms

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Element:
    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.parts = tag, attrs, []
        self.classes = set((attrs.get("class") or "").split())

    def all(self, tag: str | None = None, cls: str | None = None, outside: Element | None = None):
        """Elements below this one in page order, by tag and class, without those inside ``outside``."""
        for part in self.parts:
            if isinstance(part, Element) and part is not outside:
                if (tag is None or part.tag == tag) and (cls is None or cls in part.classes):
                    yield part
                yield from part.all(tag, cls, outside)

    def first(self, tag: str | None = None, cls: str | None = None, outside: Element | None = None) -> Element | None:
        return next(self.all(tag, cls, outside), None)

    def children(self, tag: str) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element) and p.tag == tag]

    def text(self, without: Element | None = None) -> str:
        """Text with white space collapsed; scripts and styles have none."""
        return " ".join("".join(self._texts(without)).split())

    def _texts(self, without):
        if self.tag in ("script", "style"):
            return
        for part in self.parts:
            if isinstance(part, str):
                yield part
            elif part is not without:
                yield from part._texts(without)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs))
        if tag in ("li", "p") and self.stack[-1].tag == tag:
            self.stack.pop()  # such an element ends where the next one starts
        self.stack[-1].parts.append(element)
        if tag not in VOID:
            self.stack.append(element)

    def handle_endtag(self, tag):
        for n in range(len(self.stack) - 1, 0, -1):
            if self.stack[n].tag == tag:
                del self.stack[n:]
                return

    def handle_data(self, data):
        self.stack[-1].parts.append(data)


def parse_page(html: str) -> Element:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.stack[0]


def _text(element: Element | None) -> str | None:
    return (element.text() or None) if element else None


def album_fields(html: str) -> dict:
    """Title, labelled details, stated score and reviews of an album page."""
    page = parse_page(html)
    detail, reviews = page.first(cls="detail"), page.first(cls="reviews")
    found = {"title": _text(page.first("h1")), "stated": _text(page.first(cls="num", outside=reviews)),
             "details": {}, "reviews": []}
    for item in detail.children("li") if detail else []:
        label = item.first(cls="title")
        if label:
            found["details"].setdefault(label.text(), item.text(without=label))
    for item in reviews.children("li") if reviews else []:
        found["reviews"].append({"score": _text(item.first(cls="num")), "text": _text(item.first(cls="review"))})
    return found


def chart_fields(html: str) -> dict:
    """Count line and items of a weekly chart page."""
    page = parse_page(html)
    items = []
    for item in page.all("li", "item"):
        link, info = item.first("a"), item.first(cls="info")
        lines = dict(x.text().split(" : ", 1) for x in (info.children("li") if info else []) if " : " in x.text())
        items.append({"href": link.attrs.get("href") if link else None, "rank": _text(item.first(cls="rank")),
                      "plays": lines.get("Plays"), "total": lines.get("Total")})
    return {"count": _text(page.first(cls="count")), "items": items}


@pandas_udf(StringType())
def album_json(html: pd.Series) -> pd.Series:
    return html.map(lambda h: None if h is None else json.dumps(album_fields(h)))


@pandas_udf(StringType())
def chart_json(html: pd.Series) -> pd.Series:
    return html.map(lambda h: None if h is None else json.dumps(chart_fields(h)))


def latest_pages(pages: DataFrame, path: str, keys: dict) -> DataFrame:
    """The latest fetch with html per page of one kind; keys are columns worked out from the url."""
    rows = pages.where(F.col("html").isNotNull() & (F.expr("try_parse_url(url, 'PATH')") == path))
    rows = rows.select(*(c.alias(n) for n, c in keys.items()), "fetched_at", "page_id", "html")
    return rows.groupBy(*keys).agg(F.max_by("html", F.struct("fetched_at", "page_id")).alias("html"))


def _parameter(name: str, kind: str):
    return F.expr(f"try_cast(try_parse_url(url, 'QUERY', '{name}') as {kind})")


def _number(c, kind: str = "double"):
    return F.regexp_replace(c, "[^0-9.-]", "").try_cast(kind)


def album_pages(pages: DataFrame) -> DataFrame:
    """album_id and the parsed fields of its page; reviews with score and text."""
    schema = "title string, stated string, details map<string, string>, reviews array<struct<score string, text string>>"
    latest = latest_pages(pages, "/album", {"album_id": _parameter("album_id", "bigint")}).where("album_id is not null")
    fields = latest.select("album_id", F.from_json(album_json("html"), schema).alias("f")).select("album_id", "f.*")
    return fields.withColumn("reviews", F.transform("reviews", lambda r: F.struct(
        _number(r["score"]).alias("score"), r["text"].alias("text"))))


def dossiers(pages: DataFrame) -> DataFrame:
    detail = lambda name: F.nullif(F.trim(F.col("details")[name]), F.lit(""))
    scores = F.filter(F.transform("reviews", lambda r: r["score"]), lambda s: s.isNotNull())
    mean = F.try_divide(F.aggregate(scores, F.lit(0.0), lambda a, s: a + s), F.size(scores).cast("double"))
    return album_pages(pages).withColumn("mean_score", mean).withColumn("stated_score", _number(F.col("stated"))).select(
        "album_id", "title", F.expr("try_cast(translate(details['Released'], '.', '-') as date)").alias("released"),
        F.regexp_extract(detail("Length"), r"(\d+)", 1).try_cast("long").alias("length_minutes"),
        F.split(detail("Genre"), r"\s*,\s*").alias("genres"), detail("Country").alias("country"),
        detail("Label").alias("record_label"), F.size("reviews").cast("long").alias("reviews"),
        F.size(scores).cast("long").alias("scored"), "mean_score", "stated_score",
        (F.abs(F.col("mean_score") - F.col("stated_score")) <= 0.0051).alias("score_matches"))


def album_dossier(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per album page: details, critics' mean score and whether it agrees with the stated one."""
    return publish(spark, "album_dossier", root, dossiers(read_table(spark, root, "music_pages")), key=["album_id"])


def chart_faults(pages: DataFrame, page_size: int = 20) -> DataFrame:
    """Weeks, pages and items of the charts that never landed, and running totals that don't add up."""
    schema = "count string, items array<struct<href string, plays string, total string>>"
    keys = {"chart_id": _parameter("chart", "bigint"), "week": _parameter("week", "date"), "page": _parameter("page", "int")}
    landed = latest_pages(pages, "/weekly", keys).select(*keys, F.from_json(chart_json("html"), schema).alias("f"))
    stated = lambda n: F.regexp_extract("f.count", r"(\d+)\s*-\s*(\d+)\s+of\s+(\d+)", n).try_cast("long")
    landed = landed.select(*keys, stated(1).alias("a"), stated(2).alias("b"), stated(3).alias("n"), "f.items")
    none = F.lit(None)
    fault = lambda df, issue, expected, found, page=none, song=none: df.select(
        "chart_id", "week", page.cast("int").alias("page"), song.cast("long").alias("song_id"), F.lit(issue).alias("issue"),
        expected.cast("long").alias("expected"), found.cast("long").alias("found"))

    weeks = landed.groupBy("chart_id", "week").agg(F.max("n").alias("n"))
    calendar = weeks.groupBy("chart_id").agg(F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("interval 7 days")))
                                             .alias("week"))
    no_week = calendar.join(weeks, ["chart_id", "week"], "left_anti")
    due = weeks.where("n > 0").select("chart_id", "week", F.explode(F.sequence(
        F.lit(1), F.ceil(F.col("n") / page_size).cast("int"))).alias("page"))
    no_page = due.join(landed, list(keys), "left_anti")
    size = F.col("b") - F.col("a") + 1
    items = landed.select(*keys, F.explode("items").alias("i")).select(
        *keys, F.regexp_extract("i.href", r"[?&]song_id=(\d+)", 1).try_cast("long").alias("song_id"),
        _number(F.col("i.plays"), "bigint").alias("plays"), _number(F.col("i.total"), "bigint").alias("total"))
    before = items.select("chart_id", F.date_add("week", 7).alias("week"), "song_id", F.col("total").alias("last")).distinct()
    totals = items.join(before, ["chart_id", "week", "song_id"]).where("total != last + plays")
    parts = [fault(no_week, "missing_week", F.lit(1), F.lit(0)),
             fault(no_page, "missing_page", F.lit(1), F.lit(0), F.col("page")),
             fault(landed.where(F.size("items") != size), "item_count", size, F.size("items"), F.col("page")),
             fault(totals, "running_total", F.col("last") + F.col("plays"), F.col("total"), F.col("page"), F.col("song_id"))]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def song_runs(pages: DataFrame) -> DataFrame:
    """Entry, peak, weeks listed, biggest climb and returns of every song of every weekly chart.

    A song listed twice in a week keeps its better rank. It returns when a week is known to have
    passed without it: one whose pages hold as many distinct songs as they announce.
    """
    schema = "count string, items array<struct<href string, rank string>>"
    keys = {"chart_id": _parameter("chart", "bigint"), "week": _parameter("week", "date"), "page": _parameter("page", "int")}
    landed = latest_pages(pages, "/weekly", keys).where("chart_id is not null and week is not null").select(
        "chart_id", "week", F.from_json(chart_json("html"), schema).alias("f"))
    listed = (landed.select("chart_id", "week", F.explode("f.items").alias("i"))
              .select("chart_id", "week", F.regexp_extract("i.href", r"[?&]song_id=(\d+)", 1).try_cast("long").alias("song_id"),
                      _number(F.col("i.rank"), "int").alias("rank")).where("song_id is not null and rank is not null")
              .groupBy("chart_id", "week", "song_id").agg(F.min("rank").alias("rank")))
    announced = landed.groupBy("chart_id", "week").agg(
        F.max(F.regexp_extract("f.count", r"of\s+(\d+)", 1).try_cast("long")).alias("n"))
    whole = announced.join(listed.groupBy("chart_id", "week").agg(F.count("*").alias("songs")), ["chart_id", "week"]).select(
        "chart_id", "week", F.coalesce(F.col("songs") == F.col("n"), F.lit(False)).cast("int").alias("whole"))
    # Whole weeks of the chart up to and including each week; a chart has few weeks.
    weeks = whole.withColumn("so_far", F.sum("whole").over(Window.partitionBy("chart_id").orderBy("week")))

    run = Window.partitionBy("chart_id", "song_id").orderBy("week")
    steps = listed.join(weeks, ["chart_id", "week"]).select(
        "*", F.lag("week").over(run).alias("last_week"), F.lag("rank").over(run).alias("last_rank"),
        F.lag("so_far").over(run).alias("last_so_far"))
    climb = F.when((F.date_diff("week", "last_week") == 7) & (F.col("last_rank") > F.col("rank")),
                   F.col("last_rank") - F.col("rank"))
    return steps.groupBy("chart_id", "song_id").agg(
        F.min("week").alias("entry_week"), F.max("week").alias("last_week"), F.count("*").alias("weeks"),
        F.min("rank").alias("peak_rank"), F.min_by("week", F.struct("rank", "week")).alias("peak_week"),
        F.max(climb).alias("biggest_climb"),
        F.count_if(F.col("so_far") - F.col("whole") > F.col("last_so_far")).alias("returns"))


def chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each song's history in the landed weekly charts."""
    return song_runs(read_table(spark, root, "music_pages"))


def chart_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the landed chart pages; urls that never came through are listed beside it."""
    pages = read_table(spark, root, "music_pages")
    side_table(spark, "chart_page_audit", root, "failed_urls",
               pages.groupBy("url").agg(F.count("html").alias("landed")).where("landed = 0").select("url"))
    return publish(spark, "chart_page_audit", root, chart_faults(pages))


def critic_score_vs_plays(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Correlation of albums' critics' scores with their plays in a year, per day and over all time."""
    first, after = (F.lit(f"{y}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    plays = (read_table(spark, root, "plays").where("song_id is not null and played_at < timestamp_ntz'2026-02-01'")
             .dropDuplicates(["play_id"]))
    day = F.when((F.col("played_at") >= first) & (F.col("played_at") < after), F.to_date("played_at"))
    per_day = (plays.groupBy("song_id", day.alias("day")).agg(F.count("*").alias("n"))
               .join(read_table(spark, root, "songs").select("song_id", "album_id"), "song_id")
               .groupBy("album_id", "day").agg(F.sum("n").alias("n")))
    albums = per_day.groupBy("album_id").agg(F.sum(F.when(F.col("day").isNotNull(), F.col("n"))).alias("period_plays"),
                                             F.count("day").alias("days"), F.sum("n").alias("total_plays"))
    scores = dossiers(read_table(spark, root, "music_pages")).where("mean_score is not null").select("album_id", "mean_score")
    table = scores.join(albums.where("period_plays > 0"), "album_id").withColumn("daily_plays", F.col("period_plays") / F.col("days"))
    outcomes = ["period_plays", "daily_plays", "total_plays"]
    ranks = {r["b"]: r for r in spearman_pairs(table, ["mean_score", *outcomes], "album_id").where("a = 'mean_score'").collect()}
    linear = table.agg(F.count("*").alias("n"), *(F.corr("mean_score", F.col(o).cast("double")).alias(o) for o in outcomes)).first()
    rows = []
    for o in outcomes:
        n, r, rho = linear["n"], linear[o], ranks[o]["rho"]
        r, rho = (None if x is None or x != x or n < 3 else float(x) for x in (r, rho))
        rows.append((o, n, r, corr_pvalue(r, n), rho, corr_pvalue(rho, n)))
    return spark.createDataFrame(rows, "outcome string, n long, pearson_r double, pearson_p double, spearman_rho double, "
                                       "spearman_p double")


def content_words(texts: DataFrame, lexicon: DataFrame, text: str = "text", min_chars: int = 3) -> DataFrame:
    """One row per content word of each text, as its lemma: nouns, verbs, adjectives and adverbs that aren't stop words."""
    entry = lexicon.groupBy(F.lower("word").alias("term")).agg(
        F.min(F.struct("entry_id", "word", "lemma", "pos", "is_stop")).alias("e"))
    entry = (entry.where(F.col("e.pos").isin("noun", "verb", "adjective", "adverb") & ~F.coalesce("e.is_stop", F.lit(False)))
             .select("term", F.lower(F.coalesce("e.lemma", "e.word")).alias("lemma")))
    words = texts.withColumn("term", F.explode(tokens(clean_text(text)))).where(F.length("term") >= min_chars)
    return words.join(entry, "term").drop("term", text)


def review_score_words(spark: SparkSession, root: str, low: float = 6, high: float = 8, common: int = 80) -> DataFrame:
    """Content words of critics' high-scored against low-scored reviews, in uses per 100 content words."""
    reviews = album_pages(read_table(spark, root, "music_pages")).select(F.inline("reviews")).where("text is not null")
    label = F.when(F.col("score") <= low, "low").when(F.col("score") >= high, "high")
    words = content_words(reviews.select(label.alias("label"), "text").where("label is not null"),
                          read_table(spark, root, "word_lexicon"))
    counts = (drop_common_terms(words, "label", "lemma", common).groupBy("lemma")
              .agg(F.count_if(F.col("label") == "high").alias("high_count"), F.count_if(F.col("label") == "low").alias("low_count")))
    total = counts.agg(F.sum("high_count").alias("high"), F.sum("low_count").alias("low")).first()
    rate = lambda side: (100.0 * F.col(f"{side}_count") / total[side] if total[side] else F.lit(0.0)).alias(f"{side}_rate")
    return (counts.where("high_count + low_count >= 2").select("lemma", "high_count", "low_count", rate("high"), rate("low"))
            .withColumn("difference", F.col("high_rate") - F.col("low_rate")))
