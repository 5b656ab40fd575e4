"""Page texts and address rules on small made-up pages."""

from __future__ import annotations

from ballpark.llm import template_extraction, url_rules

PAGE = (
    '<html><head><title>{t}</title><script>var a="<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>'
    '<div class="cookie-notice">We use cookies</div><div class="story"><h1>{t}</h1><p>{b} &amp; <b>more</b><p>Last\n  line'
    '<div class="comments"><p>Nice!</p></div></div><footer>Imprint</footer>'
)


def _texts(spark, rows):
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    return {r.row.page_id: r.text for r in template_extraction.extract_pages(frame).collect()}


def test_main_text_of_pages_from_one_template(spark):
    pages = [(i, f"http://a.org/{i}", PAGE.format(t=f"Title {i}", b=f"Body {i} text"), "x") for i in range(4)]
    got = _texts(spark, [*pages, (9, None, None, None), (10, "http://b.org", "", None), (11, "c", "a <b", None)])
    assert got[2] == "Title 2\n\nBody 2 text & more\n\nLast line"
    assert got[9] == "" and got[10] == "" and got[11] == "a <b"


def test_copies_of_one_page_keep_their_text(spark):
    page = "<html><body><nav>Menu</nav><article><p>Same text</p></article></body></html>"
    assert set(_texts(spark, [(i, "http://a.org/", page, None) for i in range(3)]).values()) == {"Same text"}


def test_longest_rule_wins(spark):
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "com", "/de/")]
    urls = [
        "https://www.Example.ORG/es/1?q", "http://example.org/en", "http://xexample.org/es/", "http://a.com/de", "http://a.com/de/",
        "http://org", "no-scheme/es/", None, "http://b.net?x=http://c.com/de/",
    ]
    frame = spark.createDataFrame([(u, "taken") for u in urls], "url string, rule string")
    judged = url_rules.judge_urls(frame, url_rules.publish_rules(spark, rules)).collect()
    got = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert got[urls[0]] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got[urls[1]][2:] == ("org/", "allow") and got[urls[2]][2:] == ("org/", "allow")
    assert got[urls[3]][2:] == (None, "allow") and got[urls[4]][2:] == ("com/de/", "block")
    assert got[urls[5]] == ("org", "", None, "allow")
    assert got[urls[6]] == ("", "", None, "allow") == got[None]
    assert got[urls[8]] == ("b.net", "", None, "allow")


def test_no_rules_allow_everything(spark):
    judged = url_rules.judge_urls(spark.createDataFrame([("http://a.b/",)], "url string"), url_rules.publish_rules(spark, []))
    assert judged.first()["verdict"] == "allow"
