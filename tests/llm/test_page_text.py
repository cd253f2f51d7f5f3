from tickwright.llm.page_text import align, expression, extract_text, infer_wrappers, text_blocks

# Invented pages of two sites: one marks its article, the other doesn't.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use</div>
<article><h1>Title {0}</h1><p>One &amp; <b>t</b>wo<br>three&nbsp;&lt;4&gt;<p>A{0}
 b<script>var x = "</p>";</script><div class="ad">Buy</div><form>Mail</form></article>
<section id="comments"><p>First!</p></section><aside>More</aside><footer>&copy; us</footer>"""
PLAIN = """<html><body><div class="menu">Home</div><div class="top">Welcome to our long standing site,
dear reader of fine words</div><div class="text"><p>Story {0} tells of {0}</p><p>End {0}</p></div></body>"""


def test_articles_of_both_sites(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i)) for i in range(4)]
    rows += [(10 + i, f"http://B.example/{i}", PLAIN.format(i)) for i in range(4)]
    rows += [(20, None, None), (21, "x", ""), (22, "https://a.example/t", "just text &eacute;")]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == f"Title {i} One & two three <4> A{i} b"
        assert got[10 + i] == f"Story {i} tells of {i} End {i}"
    assert (got[20], got[21], got[22]) == ("", "", "just text é")


def test_containers_around_the_article_are_kept(spark):
    # Invented layouts that wrap the whole page in a form or in a div named after other parts.
    inner = "<nav>Home</nav><{0}><h1>Title</h1><p>Text of the article</p><form>Mail us</form></{0}>" \
            "<div class='widget'>Weather</div><section id='comments'><article>A comment longer than all the rest " \
            "of this page, which still is no part of it</article></section>"
    around = ["<form id='aspnetForm'>%s</form>", "<div class='layout no-sidebar'>%s</div>", "<div>%s</div>",
              "<div class='elementor elementor-widget wrap'>%s</div>", "<form><div class='share wrap'>%s</div></form>"]
    rows = [(i, f"https://{i}.example/", f"<html><body>{a % inner.format(tag)}</body></html>")
            for i, (a, tag) in enumerate((a, tag) for a in around for tag in ("article", "main"))]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 10 and {r.text for r in got} == {"Title Text of the article"}


def test_wrapper_has_optional_repeated_and_field_parts():
    first = [("a", False, "x"), ("b", False, "y"), ("c", False, "z")]
    second = [("a", False, "x"), ("c+", False, "w")]
    assert expression(align(first, second)) == "a b? c#+"


def test_unclosed_and_quoted_markup():
    assert [t for _, _, t in text_blocks('<p title="a>b">x<i>y</i> <p>z <!-- <p>no --> 1 < 2')] == [
        "xy", "z 1 < 2"]


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(none).count() == 0 and infer_wrappers(none).count() == 0
