import re
import time

from motionml.llm import main_text as m
from motionml.llm import url_filter as u

TEXT = "This paragraph has some length, a comma or two, and says what the page is about."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body class="no-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, many, many, many cookies.</p></div>
<div id=content><h1>Title &amp; more</h1><p><b>First.<br>{TEXT}<p>Caf&eacute; &#8212;\n\n&nbsp;two   words</p>
<ul><li>one<li>two</ul><div class="ad">Buy, buy, buy</div><form><p>Your name, please</p></form>
<blockquote>Said <i>so</i>mebody</blockquote><p>{TEXT}</p></div>
<aside><p>{TEXT}</p></aside><section id="comments"><h2>Comments</h2><p>{TEXT} {TEXT}</p></section>
<footer><p>&copy; nobody, {TEXT}</p></footer></body></html>"""
BLOCKS = ["Title & more", f"First. {TEXT}", "Café — two words", "one", "two", "Said somebody", TEXT]


def test_article_without_the_rest():
    assert m.main_text(PAGE) == "\n\n".join(BLOCKS)
    marked = PAGE.replace("<div id=content>", "<article><header><p>By me</p></header><div>").replace(
        f"<p>{TEXT}</p></div>\n<aside>", f"</div><p>{TEXT}</p></article>\n<aside>")
    assert m.main_text(marked) == "\n\n".join(["By me", *BLOCKS])


def test_odd_pages():
    for empty in (None, "", " ", "<", "<!-- x", "<html></html>", "<script>var x = 1", "<nav>menu</nav>"):
        assert m.main_text(empty).strip("<") == "", empty
    assert m.main_text("just text") == "just text"
    assert m.main_text("</p></div>a<p>b</b>c") == "a\n\nbc"
    assert m.main_text("<div>" * 5000 + "deep") == "deep"


def test_layout_words_around_and_in_an_article():
    text = "\n\n".join(BLOCKS)
    around = ['<div class="content has-sidebar">', '<div class="sidebar-layout">', '<form action="./page.aspx">',
              '<form><div id="social">']
    for start in around:
        page = PAGE.replace("<div id=content>", f"{start}<div id=content>").replace("<aside>", "</div></form><aside>")
        assert m.main_text(page) == text, start
    widgets = "".join(f'<div class="widget"><p>{i} {TEXT}</p></div>' for i in range(5))
    assert m.main_text(f"<body><div>{widgets}</div></body>").count(TEXT) == 5
    for page in ("<article>{}</article>", "<div>{}</div>"):
        parts = (f'<p>{TEXT}</p><section id="related-work"><h2>Related work</h2><p>{TEXT}</p></section>'
                 f'<h2 id="social-history">Social history</h2><p>{TEXT}</p>')
        links = '<section id="related-posts"><h2>Related posts</h2><ul><li><a href=/>Another page</a></ul></section>'
        assert m.main_text(page.format(parts + links)) == "\n\n".join(
            [TEXT, "Related work", TEXT, "Social history", TEXT])
    comments = f'<div id="comments"><h2>Comments</h2>{f"<p>{TEXT}</p>" * 20}</div>'
    assert m.main_text(f"<div><p>First. {TEXT}</p><p>{TEXT}</p></div>{comments}") == f"First. {TEXT}\n\n{TEXT}"


def test_head_without_an_end():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p{}</style>"
    for rest in (f"<body><p>{TEXT}</p></body></html>", f"<p>{TEXT}", f"<div><p>{TEXT}</p></div>", TEXT,
                 f"</head><body><p>{TEXT}"):
        assert m.main_text(head + rest) == TEXT, rest
    assert m.main_text(PAGE.replace("</head>", "")) == m.main_text(PAGE)


def test_all_parts_of_an_unmarked_article():
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    long, end = f"<div>{f'<p>{TEXT}</p>' * 30}</div>", "<div><p>One closing paragraph.</p></div>"
    want = [TEXT] * 30 + ["One closing paragraph."]
    assert m.main_text(f"<body>{menu}<div>{long}{end}</div></body>").split("\n\n") == want
    assert m.main_text(f"<body>{menu}{long}{end}<div>In <a href=/>one</a> line of text</div></body>").split(
        "\n\n") == [*want, "In one line of text"]
    table = f"<table><tbody>{'<tr><td>1<td>2<td>3<td>4</tr>' * 40}</tbody></table>"
    for held in (table, f"<div>{table}</div>", f"<div><div>{table}</div></div>"):
        text = m.main_text(f"<body>{menu}<div>{f'<p>{TEXT}</p>' * 5}{held}{f'<p>{TEXT}</p>' * 5}</div></body>")
        assert text.count(TEXT) == 10 and text.count("4") == 40 and "Home" not in text
    column = f"<table><tr><td>{menu}</td><td>{f'{TEXT}<br>' * 9}</td></tr></table>"
    assert m.main_text(f"<body>{column}</body>") == " ".join([TEXT] * 9)


def test_comments_after_a_short_article():
    comment = "I had to read this twice, but now I see what it is about, and I will tell my friends."
    for page in ("<body><h1>Site</h1><div><p>{}</p></div><div class=comments><p>{}</p></div>",
                 "<article>{}<section id=comments><h3>One comment</h3><p>{}</p></section></article>",
                 "<main><h1></h1><p>{}</p></main><ol class=comment-list><li>{}</ol>"):
        assert m.main_text(page.format("Short.", comment)) in ("Short.", "Site\n\nShort."), page
    # Without any other text, what is called a comment is the text.
    assert comment in m.main_text(f"<body><h1>Site</h1><div class=comment><p>{comment}</p></div>")


def test_broken_pages_take_linear_time():
    many = 50_000
    pages = ['<div id="share-1 x">' * many + "deep", '<div id="share-1 x">a' * many, "<div>" * many + "</p></table></b>" * many,
             "<main>" + "<header>" * many + "x", "<table>" * many + "x", "<table>a" * many, "<td><ul>" + "<div>" * many + "<td>a" * many,
             "<p>" + "<b>" * many + "</i><p>" * many, "<li><div>" * many + "</li>" * many, '<a id="share-x">' * many + "x",
             "<i>" + "<div>" * many + "</i>" * many]
    for page in pages:
        start = time.monotonic()
        m.main_text(page)
        assert time.monotonic() - start < 10, page[:30]


def test_no_pages(spark):
    assert m.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_table(spark, odd):
    rows = {r.page_id: r for r in m.page_texts(spark, odd).collect()}
    pages = spark.read.parquet(f"{odd}/pages.parquet").collect()
    assert m.page_texts(spark, odd).count() == len(pages)
    for page in pages:
        if page.html and page.page_id is not None:
            article = re.search("<article>(.*)</article>", page.html, re.S)[1]
            blocks = [m.main_text(x) for x in re.split("</?(?:p|h1)>", article)]
            assert rows[page.page_id].text == "\n\n".join(b for b in blocks if b)
            assert rows[page.page_id].n_chars == len(rows[page.page_id].text)


def test_urls(spark):
    cases = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no scheme/casino": ("", "", None, "block"),
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://www.example.com/de/a/b#c?d": ("www.example.com", "/de/a/b", "example.com/de/", "block"),
        "https://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "https://my-casino.org/en": ("my-casino.org", "/en", None, "block"),
        "https://casinova.org/": ("casinova.org", "/", None, "allow"),
        "https://free.org/free": ("free.org", "/free", None, "allow"),
        "https://free.org/?q=http://bets": ("free.org", "/", None, "block"),
    }
    pages = spark.createDataFrame([(i, x, "x") for i, x in enumerate(cases)], "page_id long, url string, rule string")
    rows = sorted(u.judge_urls(pages).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())
    assert u.judge_urls(pages.limit(0)).count() == 0
