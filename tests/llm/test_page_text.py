"""Main text of built pages whose articles are known."""

from __future__ import annotations

import html
import random

from shoplytics.llm.page_text import main_texts

SCHEMA = "page_id long, url string, html string, text int"


def page(title, blocks, body):
    inner = f"<h1>{html.escape(title)}</h1>" + "".join(f"<p>{html.escape(b)}</p>" for b in blocks)
    return (
        f'<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t="</p>";</script></head><body><header>Site</header>'
        f'<nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- x --><div class="ad">Buy now</div>{body.format(inner)}'
        f'<div id="comments"><p>First!</p></div><form>Mail</form><footer>&copy; us</footer></body></html>'
    )


def test_articles_of_two_templates(spark):
    draw = random.Random(1)
    words = ["alpha", "b&b", "<c>", "délta", "e  e"]
    rows, expected = [], {}
    for i in range(60):
        blocks = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(draw.randrange(1, 6))]
        body = ("<article>{}<aside>See also</aside></article>", '<div class="wrap"><div class="box">{}</div></div>')[i % 2]
        rows.append((i, f"https://{'ab'[i % 2]}.example/{i}", page("Title " + words[i % 5], blocks, body), 1))
        expected[i] = "\n".join(" ".join(b.split()) for b in ["Title " + words[i % 5], *blocks])
    odd = [(100, None, "<p><b>One&nbsp;two<br><p>three &amp; four", 1), (101, "x", None, 1), (102, "x", "", 1), (None, "x", "<p>a</p" + "b" * 9, 1)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert {i: got[i] for i in expected} == expected
    assert got[100] == "One two\nthree & four" and got[101] == got[102] == "" and got[None] == "a"


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def texts_of(spark, bodies):
    rows = [(i, f"https://c.example/{i}", body, 1) for i, body in enumerate(bodies)]
    return [r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_article_split_over_sibling_blocks(spark):
    body = '<body><nav>Menu</nav><div class="post"><h1>Title {0}</h1><div class="intro">Intro {0}</div><div class="entry"><p>Long text {0}</p></div></div></body>'
    assert texts_of(spark, [body.format(i) for i in range(8)]) == [f"Title {i}\nIntro {i}\nLong text {i}" for i in range(8)]


def test_class_words_do_not_empty_pages(spark):
    bodies = [
        '<body class="no-sidebar"><p>One</p><div class="sidebar-left">Aside</div></body>',
        '<body class="sidebar"><article class="comments-open category-social"><p>Two</p></article></body>',
        '<body><div class="related"><p>Three is nearly all the text of this page</p><div class="comments">No</div></div><p>end</p></body>',
    ]
    assert texts_of(spark, bodies) == ["One", "Two", "Three is nearly all the text of this page\nend"]


def test_text_on_all_pages_is_template(spark):
    body = '<body><article><p>Text {0} <b>and</b> more</p><p>Read <b>more</b> here</p></article><div><a href="/{0}">Link {0}</a></div></body>'
    assert texts_of(spark, [body.format(i) for i in range(8)]) == [f"Text {i} and more" for i in range(8)]


def test_headings_that_introduce_text_stay_on_hosts_of_any_size(spark):
    body = (
        '<body><div id="main-wrapper"><header>Kitchen</header><article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>Item {0}</li></ul>'
        "<h2>Method</h2><p>Cook {0} long.</p><p>Enjoy your meal</p><h2>More dishes</h2></article></div></body>"
    )
    expected = [f"Dish {i}\nIngredients\nItem {i}\nMethod\nCook {i} long." for i in range(8)]
    assert texts_of(spark, [body.format(i) for i in range(8)]) == expected
    assert texts_of(spark, [body.format(i) for i in range(4)]) == expected[:4]


def test_asides_by_name(spark):
    """The comments and adverts are made up for the test."""
    names = ["reader-comments", "ad-slot", "newsletter-signup", "related-articles", "site_notice", "comment-list"]
    body = '<body class="with-sidebar"><div class="story">Story {0} of the day, told at length</div>{1}</body>'
    asides = "".join(f'<div class="{n}"><p>Aside {{0}}</p></div>' for n in names)
    assert texts_of(spark, [body.format(i, asides.format(i)) for i in range(5)]) == [f"Story {i} of the day, told at length" for i in range(5)]


def test_an_article_at_two_addresses_stays_whole(spark):
    bodies = ["<body><article><p>Same text</p><p>Second part</p></article></body>"] * 2 + ["<body><article><p>Other</p></article></body>"]
    assert texts_of(spark, bodies) == ["Same text\nSecond part"] * 2 + ["Other"]


def test_a_long_advert_beside_a_short_article(spark):
    """The advert is made up for the test."""
    body = '<body><div class="ad">Buy a great many things here, today and tomorrow</div><article><p>Short {0}.</p></article></body>'
    assert texts_of(spark, [body.format(i) for i in range(4)]) == [f"Short {i}." for i in range(4)]
