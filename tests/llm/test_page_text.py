"""Main text of small invented pages."""

from staffline.llm.page_text import extract_main_text, main_text, page_lines, shared_lines


def test_longest_common_subsequence():
    assert shared_lines(list("abcbdab"), list("bdcaba")) and len(shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert shared_lines(["a"], ["b"]) == set()


def test_main_text(spark):
    article = """<html><head><title>T</title><style>p {}</style></head><body><nav><a>Home</a></nav><div class="cookie-notice">OK?</div>
<article><h1>Fish &amp; chips</h1><p>First  <b>bold</b>\n text.</p><script>var x = "<p>no</p>";</script><p>Second &#8211; one.</p></article>
<section class="comments"><p>First!</p></section><footer>Imprint</footer></body></html>"""
    pages = [(1, "https://a.example/x", article, "k"), (2, "https://a.example/y", None, None), (3, None, "", None), (None, "https://c.example/", "plain <i>words</i>", None)]
    for k in range(5):
        body = f"<div>All our offers</div><div>Story {k} tells of case {k}.</div><div>Made by us</div>"
        pages.append((10 + k, f"https://b.example/news/{k}", body, None))
    pages.append(pages[0])
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, _host string")
    rows = extract_main_text(frame.coalesce(1)).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert found[1] == "Fish & chips First bold text. Second – one."
    assert found[2] == found[3] == "" and found[None] == "plain words"
    assert all(found[10 + k] == f"Story {k} tells of case {k}." for k in range(5))
    assert extract_main_text(frame.limit(0)).count() == 0


def test_wrappers_named_after_what_they_lack_or_hold_keep_their_article():
    inside = '<article><p>Story.</p></article><div class="comments"><article class="comment">First!</article><article>Second!</article></div>'
    for name in ("site no-sidebar", "content-sidebar-wrap", "page-content with-comments", "sidebar"):
        text = main_text(page_lines(f'<body><div class="{name}">{inside if name != "sidebar" else inside[:34]}</div></body>'), None)
        assert text == "Story.", name
    assert main_text(page_lines('<div>Open story.</div><div class="comment-list">First!</div>'), None) == "Open story."


def test_pages_told_apart_by_query_and_copies_lose_their_template(spark):
    pages = [(10 * k + copy, f"https://d.example/index.php?id={k}", f"<div>All offers</div><div>Story {k}.</div><div>Made by us</div>")
             for k in range(12) for copy in range(4)]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Story {i // 10}." for i, *_ in pages} and len(rows) == len(pages)
