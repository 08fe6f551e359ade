"""Chart-site pages. All pages and words here are made up for the tests."""

import datetime as dt

from orrery.plans import music_pages as M


def chart(week, page, rows, count):
    items = "".join(f'<li class="item"><a href="/song?song_id={s}&amp;ref=c"><b class="title">T</b></a><ul class="info">'
                    f"<li>Plays : {p:,}</li><li>Total : {t:,}</li></ul></li>" for s, p, t in rows)
    return (f"https://c.test/weekly?chart=7&week={week}&page={page}",
            f"<script>var t=\"<li class='item'>\";</script><p class='count'>Songs {count}</p><ol>{items}</ol>")


def table(spark, pages):
    rows = [(i, url, dt.datetime(2025, 1, 1, 0, i), html) for i, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")


ALBUM = """<h1>Blue &amp;  Green</h1> <span class="num">7.00</span><ul class="detail"><li><p class="title">Released</p> 2024.03.01</li>
<li><p class="title">Length</p> 41 min</li><li><p class="title">Genre</p> <span>Pop</span>, <span>Folk</span></li></ul>
<ul class="reviews"><li><span class="num">9</span><div class="review">Bright songs songs</div></li>
<li><span class="num">5</span><div class="review">Dull song, dull</div></li><li><div class="review">Unscored</div></li></ul>"""


def test_album_page(spark):
    pages = table(spark, [("https://c.test/album?album_id=3", "<h1>Old</h1>"), ("https://c.test/album?album_id=3", ALBUM),
                          ("https://c.test/album?album_id=3", None), ("https://c.test/album?album_id=4", "<h1>Bare</h1>")])
    full, bare = M.dossiers(pages).orderBy("album_id").collect()
    assert tuple(full) == (3, "Blue & Green", dt.date(2024, 3, 1), 41, ["Pop", "Folk"], None, None, 3, 2, 7.0, 7.0, True)
    assert tuple(bare) == (4, "Bare", None, None, None, None, None, 0, 0, None, None, None)


def test_chart_faults(spark):
    pages = [chart("2025-01-06", 1, [(1, 10, 100), (2, 5, 50)], "1-2 of 22"),
             chart("2025-01-20", 1, [(1, 10, 120)], "1-2 of 2"),
             chart("2025-01-27", 1, [(1, 7, 127), (2, 1, 60)], "1-2 of 2"),
             chart("2025-02-03", 1, [(1, 7, 130), (2, 1, 61)], "1-2 of 2")]
    day = lambda m, d: dt.date(2025, m, d)
    assert {tuple(r)[1:] for r in M.chart_faults(table(spark, pages)).collect()} == {
        (day(1, 13), None, None, "missing_week", 1, 0), (day(1, 6), 2, None, "missing_page", 1, 0),
        (day(1, 20), 1, None, "item_count", 2, 1), (day(2, 3), 1, 1, "running_total", 134, 130)}


def test_content_words(spark):
    words = spark.createDataFrame(
        [(1, "songs", "song", "noun", False), (2, "Songs", "other", "verb", False), (3, "dull", None, "adjective", False),
         (4, "the", None, "other", True), (5, "is", "be", "verb", True)],
        "entry_id long, word string, lemma string, pos string, is_stop boolean")
    texts = spark.createDataFrame([("a", "The songs, the DULL songs is it")], "label string, text string")
    assert sorted(r["lemma"] for r in M.content_words(texts, words).collect()) == ["dull", "song", "song"]


def test_jobs_on_landed_pages(spark, sf):
    rows = M.critic_score_vs_plays(spark, sf).collect()
    assert {r["outcome"] for r in rows} == {"period_plays", "daily_plays", "total_plays"}
    assert all(r["pearson_r"] is None or -1 <= r["pearson_r"] <= 1 for r in rows)
    words = M.review_score_words(spark, sf)
    assert words.where("high_count + low_count < 2 or abs(high_rate - low_rate - difference) > 1e-9").count() == 0
    assert M.album_dossier(spark, sf).where("score_matches").count() > 0
    assert M.chart_page_audit(spark, sf).count() > 0


def test_chart_runs_of_made_up_weeks(spark):
    """Songs 1 to 4 over six weeks; the third week lacks a card, the fifth never landed."""
    weeks = {"2025-01-06": (3, [1, 2, 3]), "2025-01-13": (2, [2, 3]), "2025-01-20": (3, [3, 2]),
             "2025-01-27": (3, [3, 1, 2]), "2025-02-10": (3, [2, 1, 4])}
    rows = []
    for n, (week, (count, songs)) in enumerate(weeks.items()):
        cards = "".join(f'<li class="item"><a href="/song?song_id={s}">x</a><b class="rank">{r}</b></li>'
                        for r, s in enumerate(songs, 1))
        html = f'<p class="count">Songs 1-{count} of {count}</p><ul>{cards}<li class="item"><b class="rank">9</b></li></ul>'
        rows.append((n, f"https://charts.example/weekly?chart=7&week={week}&page=1", dt.datetime(2025, 3, 1), html))
    rows.append((99, rows[0][1], dt.datetime(2025, 2, 1), "<p>older fetch</p>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")
    day = dt.date.fromisoformat
    found = {r["song_id"]: tuple(r)[2:] for r in M.song_runs(pages).collect()}
    assert found == {
        1: (day("2025-01-06"), day("2025-02-10"), 3, 1, day("2025-01-06"), None, 1),
        2: (day("2025-01-06"), day("2025-02-10"), 5, 1, day("2025-01-13"), 1, 0),
        3: (day("2025-01-06"), day("2025-01-27"), 4, 1, day("2025-01-20"), 1, 0),
        4: (day("2025-02-10"), day("2025-02-10"), 1, 3, day("2025-02-10"), None, 0)}
