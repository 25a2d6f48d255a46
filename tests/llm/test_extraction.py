"""Text extraction on pages made up for the test, and on stored pages."""

import re
import time
from html import unescape

from clientele.llm.extraction import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/x">Menu</a></ul></nav><!-- ad > --><div class="ad">Buy</div><article><h1>A &amp; B</h1>
<p><b>Bold<br><p>one  <i>t</i>wo\n three</p><form><input value=">">Mail</form><aside>More</aside><p title='a>b'>1 &lt; 2 &eacute;</p>
<section class="comments"><p>First!</p></section></article><footer>&copy; all</footer></body></html>"""


def test_article_text():
    assert main_text(PAGE) == "A & B Bold one two three 1 < 2 é"
    assert main_text(PAGE[:PAGE.index("wo\n")]) == "A & B Bold one t"
    assert [main_text(x) for x in (None, "", "<", "<p", "plain  text", "a < b", "<!-- open")] == ["", "", "<", "", "plain text", "a < b", ""]


def test_templates_of_pages_without_articles(spark):
    rows = [(k, f"http://h.org/{k}", f"<html><body><div><p>Always here</p></div><div><p>News {k} of {k * 7}</p></div></body></html>", "old") for k in range(12)]
    rows += [(20, "http://h.org/q", None, "old"), (21, None, "<p>alone</p>", "old"), (22, "http://one.org", "<p>Always here</p>", "old")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {k: f"News {k} of {k * 7}" for k in range(12)} | {20: "", 21: "alone", 22: "Always here"}
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_repeated_inside_articles(spark):
    page = "<html><body><article><h1>News {0}</h1><p>Get our app</p><p>Story {0}</p>{1}</article></body></html>"
    rows = [(k, f"http://h.org/{k}", page.format(k, "<div class='x'>Read on</div>" if k % 4 else "")) for k in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"News {k} Story {k}" for k in range(12)}


def test_copies_of_one_page_are_no_template(spark):
    copy = "<html><body><nav>Menu {0}</nav><{1}><p>The only story</p><p>Its end</p></{1}></body></html>"
    rows = [(k, f"http://{tag}.org/{k}" if tag != "main" else None, copy.format(k % 3, tag)) for tag in ("div", "article", "main") for k in range(8)]
    texts = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("text").collect()
    assert [r.text for r in texts] == ["The only story Its end"] * 24


def test_wrappers_named_after_an_aside():
    story = "<p>Whole</p><p>story</p>"
    for wrapped in (f'<body class="has-sidebar"><div>{story}</div></body>', f'<body class="sidebar"><div>{story}</div></body>',
                    f'<div class="content-sidebar-wrap"><article>{story}</article></div>', f'<article class="post has-comments">{story}</article>',
                    f'<body><form id="page"><div>{story}</div></form></body>', f'<div><form><article>{story}</article></form></div>',
                    f'<div class="widget"><main>{story}<div class="comments">First!</div></main></div>',
                    f'<article>{story}</article><div class="related"><article>Another story, with a long teaser</article></div>',
                    f'<div>{story}</div><div class="related"><article>Teaser</article></div><div class="site-footer">End</div>'):
        assert main_text(wrapped) == "Whole story", wrapped


def test_stored_pages_keep_their_whole_article(spark, sf001):
    rows = extract_text(spark.read.parquet(f"{sf001}/pages.parquet")).collect()
    assert len(rows) > 100
    for r in rows:
        article = re.sub(r"(?s).*?<article>(.*?)(</article>.*|$)", r"\1", r.html)
        want = " ".join(unescape(re.sub(r"</?(?:p|h1|br|div)>", " ", re.sub("</?b>", "", article))).split())
        assert r.text == want


def test_headings_that_pages_share_stay_before_their_text(spark):
    page = ("<html><body><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><h3>Step</h3><p>Stir {0} times</p>"
            "<h2>Our app</h2><p>Get it now</p></article></body></html>")
    rows = [(k, f"http://h.org/{k}", page.format(k)) for k in range(12)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Dish {k} Ingredients {k} eggs Method Step Stir {k} times" for k in range(12)}


def test_apostrophes_and_stray_end_tags():
    assert main_text("<a title=don't>Link</a><p>Two it's three</p>") == "Link Two it's three"
    assert main_text("""<p a="x>y" b = '>' c=d"e>One</p>""") == "One"
    began = time.process_time()
    assert main_text("<div><p>One" + "</i></section>" * 100_000 + "<b>" * 20_000 + "two") == "One two"
    assert time.process_time() - began < 10
