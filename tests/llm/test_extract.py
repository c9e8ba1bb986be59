from docketflow.llm.extract import extract, fit, main_text

# Pages made up for the test.
MARKED = """<!DOCTYPE html><html><head><title>T one</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad <p>no</p> --><div class="ad">Buy now, buy cheap &amp; buy more</div>
<article><h1>Head {0}</h1><p><b>First  line {0} &amp;\n more.<br>\n<p>Second <i>li</i>ne &eacute;&#33; with a &lt;tag&gt; in it.</p><aside>Related: other things to read</aside><p>End.</p>
<section class="comments"><p>I do not agree with this at all</p></section></article><footer>&copy; site {0} <a href="#">terms</a></footer></body></html>"""
PLAIN = """<div id="menu"><a href=x>Home</a> <a href=y>News</a></div><div class="cookie-notice"><p>We use cookies to do many things for you</p><button>OK</button></div>
<div class="content"><h2>Title</h2><p>The text itself is here and is long enough.<p>It has two parts.</div><form><p>Your name <input> and address</p></form>"""


def test_main_text(spark):
    rows = [(i, f"u{i}", MARKED.format(i), "x") for i in range(8)] + [(8, "p", PLAIN, "x"), (9, None, None, None), (10, "", "", ""), (11, "u", "<nav>Only a menu", ""), (None, "t", "a plain text <", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    got = {r.page_id: r.text for r in extract(pages, fit(pages)).collect()}
    assert len(got) == len(rows)
    assert got[3] == "Head 3\nFirst line 3 & more.\nSecond line é! with a <tag> in it.\nEnd."
    assert got[8] == "Title\nThe text itself is here and is long enough.\nIt has two parts."
    assert got[9] == got[10] == got[11] == ""
    assert got[None] == "a plain text <"
    assert extract(pages.where("false"), fit(pages.where("false"))).count() == 0


def test_broken_markup_takes_linear_time():
    page = "<p class='a" * 20_000 + "<" * 20_000 + "text" + "</div>" * 20_000
    assert isinstance(main_text(page, {}), str)
