"""Page texts, quality measures and toxicity scores."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from keyedflow.llm.html_text import extract_main_text, main_text
from keyedflow.llm.quality import apply_quality_rules
from keyedflow.llm.toxicity import score_texts, train


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>unclosed <b>bold<p>next", "unclosed bold\nnext"),
    ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p>One,\n two <a href=y>three</a></article><footer>f</footer>",
     "T\nOne, two three"),
    ("<body><header><h1>Site</h1></header><main><p>Body, of the text</p><div class='share-box'>Share</div></main>"
     "<section id=comments><p>A long, long, long comment by a reader</p></section>", "Body, of the text"),
    ("<article><p>x<script>var a='</p>';</script> y</p><form>mail</form><aside>more</aside></article>", "x y"),
    ("<a <a <a", ""),
])
def test_main_text(page, text):
    assert main_text(page) == text


_LONG = "A full paragraph, with commas, and text of the article. " * 6
_PARAGRAPH = " ".join(_LONG.split())


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content has-sidebar'><article><p>Body</p></article><div class=sidebar>Side</div></div>", "Body"),
    ("<div id=page-with-comments><main><p>Body</p></main><div id=comments><article class=comment>Long, long, long"
     "</article></div></div>", "Body"),
    (f"<div class='page has-header no-ads'><div><p>{_LONG}</p></div><div class=ads>Buy</div></div><a href=x>End</a>",
     _PARAGRAPH),
    (f"<article><p>Body</p></article><div class=related><article><p>{_LONG}</p></article></div>", "Body"),
    ("<main>Path<div class='content has-sidebar'><div class=no-ads><article><p>Body</p></article></div></div></main>",
     "Path\nBody"),
    (f"<article><h1>T</h1><div class='text no-sidebar'><p>{_LONG}</p></div></article>", f"T\n{_PARAGRAPH}"),
    (f"<div id=page-with-comments><p>{_LONG}</p><div id=comments><p>{_LONG * 2}</p></div></div>", _PARAGRAPH),
    (f"<div><p>{_LONG}</p></div><div class=sidebar><article>Other news</article></div>", _PARAGRAPH),
    (f"<div><p>Short body</p></div><div id=comments><p>{_LONG}</p></div>", "Short body"),
    ("<article><section id=related-work><h2 id=comment-faire>Comment faire</h2><p class=share-price>Up</p></section>"
     "<h2 id=how-login-works>Login</h2><section id=notifications><p>Alerts</p></section></article>",
     "Comment faire\nUp\nLogin\nAlerts"),
    ("<article><p>Sources:</p><ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul></article>",
     "Sources:\nOne\nTwo\nThree"),
    ("<article><p>So <math><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></math> holds</p></article>",
     "So a=b2 holds"),
])
def test_names_do_not_cut_the_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("other", [
    "<div class=ad>Buy</div>", "<p class=advert>Buy</p>", "<div id=ad-top-2>Buy</div>", "<div class='social share-box'>x</div>",
    "<section id=comments><p>Nice, very, very nice</p></section>", "<div class=relatedPosts><a href=x>More</a></div>",
    "<ul class=post-nav role=navigation><li><a href=x>Next</a></ul>", "<div class='newsletter-signup box'>Mail</div>"])
def test_other_parts_go_from_within_the_article(other):
    assert main_text(f"<article><h1>T</h1><p>{_LONG}</p>{other}<p>End</p></article>") == f"T\n{_PARAGRAPH}\nEnd"


def test_page_of_plain_sections_keeps_them_all():
    page = (f"<body><div id=nav><a href=x>Home</a></div><h1>Title</h1><p>Lead.</p><div>{f'<p>{_LONG}</p>' * 20}</div>"
            f"<div><div><h2>Next</h2>{f'<p>{_LONG}</p>' * 3}</div></div>"
            "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul><div><a href=d>More</a></div>")
    assert main_text(page).split("\n") == ["Title", "Lead.", *[_PARAGRAPH] * 20, "Next", *[_PARAGRAPH] * 3]


def test_deep_page_keeps_its_text():
    assert main_text("<div>" * 5000 + "deep text") == "deep text"


def test_pages_keep_rows_and_order_of_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a b</p>"), (1, "u", "<p>a b</p>"), (2, None, None)],
                                  "page_id long, url string, html string")
    got = sorted(tuple(r) for r in extract_main_text(pages).collect())
    assert got == [(1, "u", "a b", 3), (1, "u", "a b", 3), (2, None, "", 0)]


def test_odd_tables_of_pages(spark):
    rows = [(1, "<p>" + "long text, " * 100_000, "x", 5), (2, "", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = {r["page_id"]: r for r in extract_main_text(pages, keep=("page_id",)).collect()}
    assert got[1]["text"] == ("long text, " * 100_000).strip() and got[2]["n_chars"] == 0
    assert extract_main_text(pages.limit(0), keep=("page_id",)).collect() == []


def test_quality_measures_equal_a_plain_count(odd_docs, odd_texts, no_docs):
    got = apply_quality_rules(odd_docs, keep=["id"]).collect()
    for r in got:
        text = odd_texts[r["id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert apply_quality_rules(no_docs).collect() == []


def test_toxicity_finds_held_out_insults(spark, odd_docs, no_docs):
    # Made-up sentences; the insults are mild words chosen for the test.
    calm = ["the garden was quiet", "we walked along the river", "tea and bread were ready", "rain fell on the roof"]
    rude = ["you silly nincompoop", "what a blockhead", "such a nincompoop and blockhead"]
    rows = [(f"{calm[i % 4]} {calm[i % 3]} {i} " + (rude[i % 3] if i % 2 else calm[(i + 1) % 4]), i % 2) for i in range(120)]
    model = train(spark.createDataFrame(rows, "text string, toxic int"))
    new = spark.createDataFrame([(1, "near the mill a blockhead shouted nincompoop"), (2, "near the mill the river was quiet"),
                                 (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_texts(new, model).collect()}
    assert got[1]["predicted"] == 1 and got[2]["predicted"] == 0
    assert got[3]["score"] == got[4]["score"] and 0 <= got[3]["score"] < 0.7
    assert score_texts(odd_docs, model).count() == odd_docs.count()
    assert train(odd_docs.selectExpr("text", "1 as toxic")).score("x") == 0.5
    assert score_texts(no_docs, model).collect() == []
