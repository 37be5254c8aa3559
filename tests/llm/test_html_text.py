import math

import pytest

from tessera.llm.html_text import extract, main_text, unimportant


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>t</title><body><p>one<br>two <b>thr</b>ee</p> four\n\n five", "t one two three four five"),
        ("<head><title>t</title></head><nav>n</nav><article><header><h1>H</h1></header><p>a</p><aside>s</aside></article><footer>f", "H a"),
        ("<div class='Cookie-notice'>x</div><main>m<form>q</form></main><div id=comments>c</div>", "m"),
        ("<article><script>var t='</p>';</script><style>p{}</style><!-- c -->ok &#233; &copy;</article></div>", "ok é ©"),
        ("<header>top</header><article>a<div>b</article>after", "a b after"),
        ("<article><p>a</p><p class='advert'>Buy</p>b<section id='share-prices'><p>Up</p></section><div class=search>c</div></article>", "a b Up c"),
        ("<div class=search>find</div><p class=advert>Buy<br>more</p><article>a</article>", "more a"),
    ],
)
def test_declared_furniture(html, text):
    assert main_text(html, []) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ("<body class='has-sidebar'><article>a</article><div class=sidebar>s</div>", "a"),
        ("<div class='no-sidebar'>t<article class='comments-open'>a</article></div><footer>f</footer>", "t a"),
        ("<html class=no-ads><body>a<div class=ads>x</div>", "a"),
        ("<main id=search>m</main><div class=widget><article>b</article></div>", "m b"),
        ("<article>a</article><div id=comments><article class=comment>c</article></div>", "a"),
        ("<aside><article>x</article></aside><div class=no-sidebar><article>a</article></div>", "a"),
    ],
)
def test_words_of_containers_around_an_article_do_not_hide_it(html, text):
    assert main_text(html, []) == text


def test_site_tree_finds_what_a_site_repeats(spark):
    page = "<div class=top>Same words</div><div class=story><p>Story {0}</p><p>More {0}</p></div><div class=end>Bye</div>"
    rows = [(n, f"http://a.example/{n}", page.format(n), 1) for n in range(8)]
    rows += [(10, "http://b.example/", page.format(10), 1), (11, None, None, 1), (None, "no url", "<p>x</p>", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in extract(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[n] == f"Story {n} More {n}" for n in range(8))
    # One page can't show what its site repeats.
    assert got[10] == "Same words Story 10 More 10 Bye" and got[11] == "" and got[None] == "x"
    assert extract(pages.limit(0)).count() == 0


def test_site_tree_decides_inside_articles(spark):
    page = "<article><h1>Title {0}</h1>{1}<p>Share this</p><div>Read <ul><li>One</li><li>Two</li></ul></div><div>End {0}</div></article>"
    story = lambda n: "".join(f"<p>Part {k} of {n}</p>" for k in range(n % 3 + 1))
    rows = [(n, f"http://a.example/{n}", page.format(n, story(n))) for n in range(9)]
    # Copies of a single page are no sign of furniture.
    rows += [(20 + n, f"http://b.example/{n}", page.format(1, story(1))) for n in range(9)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    for n in range(9):
        assert got[n] == " ".join([f"Title {n}", *(f"Part {k} of {n}" for k in range(n % 3 + 1)), f"End {n}"])
        assert got[20 + n] == "Title 1 Part 0 of 1 Part 1 of 1 Share this Read One Two End 1"


def test_arrangement_of_children_counts():
    same = {"path": "/div", "pages": 16, "texts": 1, "logs": math.log(16)}
    assert unimportant([same | {"arrangements": 1, "spread": 16 * math.log(16)}]) == ["/div"]
    assert unimportant([same | {"arrangements": 16, "spread": 0.0}]) == []
