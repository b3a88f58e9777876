from itertools import combinations

from ledgerhouse.llm import page_text

# Pages made up for the test.
ARTICLE = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
    "<nav><ul><li><a href=/x>Menu</a></li></ul></nav><!-- ad --><div class='ad'>Buy</div><header>Site</header>"
    "<article><header><h1>Title &amp;\n more</h1></header><p><b>First<br>line &copy; <i>x</i>y<p>Second&nbsp; one</p><div id=comments-1><p>Nice!</div>"
    "<form>Mail</form><ul><li>One<li>Two</ul></div><p>After a stray end tag</article><footer>&copy; host<p>foot</footer>"
)


def _plain(*own):
    return "<body><div>Welcome to our site</div>" + "".join(f"<p>{x}</p>" for x in own) + "<div>All rights reserved</div></body>"


def test_article_blocks():
    text = page_text.main_text(page_text.page_lines(ARTICLE), [])
    assert text.split("\n\n") == ["Title & more", "First line © xy", "Second one", "One", "Two", "After a stray end tag"]
    for odd in (None, "", "<", "<![odd[ x ]]>", "<p", "<article>", "a < b & c", "</p></div>"):
        page_text.page_lines(odd)
    assert page_text.main_text(page_text.page_lines("a < b &amp; c"), []) == "a < b & c"


def test_class_names_never_empty_an_article():
    read = lambda html: page_text.main_text(page_text.page_lines(html), [])
    for html in (
        '<article class="post has-sidebar">own</article>',
        '<div class="comments-open"><article>own</article></div>',
        '<div class="sidebar"><article>own</article></div>',
        '<main class="search">own<div class="share">x</div></main><div class="ad">x</div>',
        '<body class="menu"><div id="ad-free">own</div><nav>x</nav>',
        '<article>own</article><div class="comments"><article class="comment">x</article></div>',
    ):
        assert read(html) == "own", html
    assert read('<div class="ad">x</div><footer>y</footer><nav><article>z</article></nav>') == ""


def test_common_lines_are_as_many_as_possible():
    a, b = "abcabba", "cbabac"
    found = page_text.common_lines(a, b)
    is_part = lambda s: all(x in it for it in [iter(b)] for x in s)
    best = max(n for n in range(len(a) + 1) if any(is_part(s) for s in combinations(a, n)))
    assert len(found) == best and is_part([a[i] for i in found]) and found == sorted(found)


def test_lines_shared_with_the_nearest_page_go(spark):
    pages = [
        (1, "http://A.example/en/1?x=1", _plain("own one", "quoted")),
        (2, "http://a.example/en/2", _plain("own two")),
        (3, "http://a.example/en/2/", _plain("own two")),
        (4, "http://b.example/", _plain("alone")),
        (5, None, _plain("no url")),
        (6, "http://a.example/en/4", None),
        (7, "http://a.example/fr/5", ARTICLE),
        (8, "http://a.example/fr/6", ARTICLE),
        (9, "not a url", ""),
    ]
    for tasks in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
        got = {r.page_id: r for r in page_text.extracted(table).collect()}
        assert [got[i].url for i, _, _ in pages] == [u for _, u, _ in pages]
        whole = "Welcome to our site\n\n{}\n\nAll rights reserved"
        assert got[1].text == "own one\n\nquoted" and got[2].text == "own two"
        assert got[4].text == whole.format("alone") and got[5].text == whole.format("no url")
        assert got[6].text == got[9].text == "" and got[7].text == got[8].text != ""
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert page_text.extracted(table.limit(0)).collect() == []
