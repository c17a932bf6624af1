"""Main text: marked articles in full, unmarked pages by their text distribution."""

from __future__ import annotations

import os
import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from attainlens.llm.main_text import dense_lines, extracted_text, main_text

# Made-up pages for the test.
PROSE = "This paragraph goes on for long enough that a window over it holds a good deal of text."


def test_sample_pages_give_their_articles(spark):
    pages = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/pages.parquet")
    rows = pages.select("html", extracted_text(F.col("html")).alias("text")).collect()
    for r in rows:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        # a block's tags part words, a mark within a line doesn't
        plain = unescape(re.sub("</?b>", "", article) and re.sub("<[^>]*>", " ", re.sub("</?b>", "", article)))
        assert r.text == " ".join(plain.split())
    assert rows


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<article>Hi.</article><p>" + PROSE, "Hi."),
    ("<main><header><h1>Ti<b>tle</b></h1></header><p>a<br>b\n\t c<p>d <a href=x>link</a></main>", "Title a b c d link"),
    ("<article>a<div class='ad'>Buy</div><nav>x</nav><section class='comments'><p>" + PROSE + "</section>b</article>", "a b"),
    ("<body class='has-sidebar'><script>if (a < b) '</p>'</script><p>" + PROSE + "<!-- no --></body>", PROSE),
    ("<article>1 &lt; 2 &copy; &#233; &nbsp; x", "1 < 2 © é x"),
    ("<head><title>t<style>p{}</style></title><body><article><p>x</article>", "x"),
], ids=range(10))
def test_markup(html, text):
    assert main_text(html) == text


def test_unmarked_pages_are_cut_at_surge_and_dive():
    menu = "".join(f"<li><a href=/{i}>Section {i}</a></li>" for i in range(9))
    page = (f"<div><ul>{menu}</ul></div><div><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div>"
            f"<div><ul>{menu}</ul><p>Imprint</p></div>")
    assert main_text(page) == f"Heading {PROSE} Short. {PROSE}"


def test_dense_lines():
    assert list(dense_lines([0, 0, 5, 90, 0, 3, 0, 0, 0, 7, 0, 0, 0, 0, 80])) == [range(2, 6), range(14, 15)]
    assert list(dense_lines([0, 4, 0])) == [range(1, 2)] and list(dense_lines([])) == [] == list(dense_lines([0]))


def test_very_long_and_deep_pages():
    assert main_text("<article>" + "<p>word " * 50_000) == " ".join(["word"] * 50_000)
    assert main_text("<article>" + "<div>" * 3_000 + "deep") == "deep"


def test_columns_with_clashing_names(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "<p>a</p>", "y"), (None, "<p>a</p>", "y")], "page_id long, html string, text string")
    assert [r.t for r in df.select(extracted_text(F.col("html")).alias("t")).collect()] == ["", "a", "a"]
    assert df.limit(0).select(extracted_text(F.col("html")).alias("t")).count() == 0
