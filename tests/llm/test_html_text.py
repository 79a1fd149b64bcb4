import html
import re

import pytest
from pyspark.sql import functions as F

from kestrel.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body>
<header><h1>The site's name</h1></header><div class="cookie-notice"><p>We use cookies on all of our pages.</p></div>
<ul id="main-menu"><li><a href="/a>b">One</a></li><li><a>Two</a></li></ul>
<div class="content"><h2>Hello&nbsp;W&ouml;rld</h2><p>First  para with f<b>o</b>o,<br>text &lt;b&gt; &amp;
more.<!-- <p>gone</p> --><aside>See also this</aside><form><label>Your address</label></form>
<p>Second one.<div class="ad box">Buy this great thing now</div></div>
<section class="comments"><p>I like it very much, says a reader with many words</p></section><footer>Imprint</footer></body></html>"""
TEXT = "Hello Wörld First para with foo, text <b> & more. Second one."


@pytest.fixture(scope="module")
def weights(spark, sf):
    return html_text.learn_weights(spark.read.parquet(f"{sf}/pages.parquet"), "html")


def test_page_of_another_layout(weights):
    assert html_text.main_text(PAGE, weights) == TEXT


@pytest.mark.parametrize("before, after", [
    ('<body class="has-sidebar">', "</body>"), ('<article class="post comments-open">', "</article>"), ('<div id="page" class="no-sidebar wide"><div>', "</div></div>"),
    ('<html class="cookie"><main id="social">', "</main></html>"), ('<article class="post social">', "</article>"),
])
def test_wrappers_named_after_other_parts(weights, before, after):
    page = before + "<p>The text of this page has quite a few words.</p><div class='sidebar'>Other things</div><div class='share-links'>Send it</div>" + after
    assert html_text.main_text(page, weights) == "The text of this page has quite a few words."


def test_long_comments_stay_out(weights):
    page = "<body><p>A short text.</p><section id='comments'>" + "<p>A reader says a lot.</p>" * 20 + "</section></body>"
    assert html_text.main_text(page, weights) == "A short text."


def test_without_labelled_pages(spark):
    untaught = html_text.learn_weights(spark.createDataFrame([("<p>a</p>",), (None,)], "page string"), "page")
    assert html_text.main_text(PAGE, untaught) == TEXT


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p", "<p"), ("plain text &amp; more", "plain text & more"), ("<nav>menu</nav>", ""), ("<p>a</p><p>b", "a b"),
    ("<article></article>", ""), ("a < b", "a < b"), ("<!-- open", ""), ("<p>x</p><script>open", "x"), ("</div></p>x", "x"), ("<article>" + "w " * 500_000, ("w " * 500_000).strip()),
])
def test_odd_pages(weights, page, text):
    assert html_text.main_text(page, weights) == text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marked_articles_are_found(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    told = html_text.page_texts(spark, f"{data_root}/{folder}")
    for row in told.join(pages.select("page_id", "html"), "page_id").collect():
        article = re.sub(r"</?b>", "", re.search(r"<article>(.*?)(</article>|\Z)", row.html or "<article>", re.DOTALL)[1])
        assert row.text == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        assert row.n_chars == len(row.text)
    assert told.count() == pages.count()


def test_empty_table(spark, weights):
    assert spark.createDataFrame([], "html string").select(html_text.extract_text(spark, F.col("html"), weights)).count() == 0
