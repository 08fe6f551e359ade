"""Article text of small pages. All pages are made up for the tests."""

from orrery.llm.page_text import extract_main_text, main_text

LONG = "A sentence that is long enough to count as article text, with some more words at its end."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
    <header><p>{LONG} site header</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <div class="cookie-notice">{LONG} notice</div>
    <article><header><h1>Title &amp; more</h1></header><p>First <b>part</b>,
      &eacute;t&#233;.<p>{LONG}</p><script>var t = "</p><p>no";</script><aside>{LONG} side</aside>
      <div class="ad">{LONG} advert</div><ul><li>One</li><li>Two</li></ul><p>End.</p>
      <section id="comments"><p>{LONG} comment</p></section></article>
    <form><p>{LONG} form</p></form><footer>{LONG} footer</footer></body></html>"""
    assert main_text(page) == f"Title & more\nFirst part, été.\n{LONG}\nOne\nTwo\nEnd."


def test_linked_lines_of_an_article_stay():
    links = "".join(f'<li><a href="/{i}">Source {i}</a></li>' for i in range(4))
    for tag in ("article", "main"):
        page = f"""<body><p>{LONG} outside</p><{tag}><h1><a href="/">Headline</a></h1><p>{LONG}</p><ul>{links}</ul>
        <h2>Note</h2><p>Short end.</p></{tag}></body>"""
        assert main_text(page) == f"Headline\n{LONG}\nSource 0\nSource 1\nSource 2\nSource 3\nNote\nShort end."


def test_page_without_article_element():
    menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(9))
    page = f"<body><ul>{menu}</ul><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><ul>{menu}</ul></body>"
    assert main_text(page) == f"Title\n{LONG}\nShort.\n{LONG}"


def test_broken_and_empty_pages():
    assert main_text(f"<nav><a>x</a><article><p>{LONG}<p>Cut <b>off he") == f"{LONG}\nCut off he"
    assert main_text("<article><p>Tiny</p></article>") == "Tiny"
    assert [main_text(x) for x in (None, "", "   ", "<nav>only a menu</nav>", "<script>x")] == [""] * 5
    assert main_text("<article>" + "<p>line</p>" * 5000).count("\n") == 4999


def test_table_form(spark):
    pages = spark.createDataFrame([(1, f"<article><p>{LONG}é</p>", "old"), (2, None, "old")],
                                  "page_id long, html string, text string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    assert found == {1: (LONG + "é", len(LONG) + 1), 2: ("", 0)}
    assert extract_main_text(pages.limit(0)).count() == 0
