import hashlib
from functools import cache

import pytest

from tabweave.llm import main_text, warc
from tabweave.llm.page_blocks import blocks, example_page
from tabweave.session import run_dir

LABELLER = cache(main_text.example_labeller)
PAGES = "page_id long, url string, html string, text string"


def test_labels_of_example_pages_that_training_left_out():
    labeller = main_text.example_labeller(200)
    right = total = 0
    for seed in range(1000, 1100):
        page = blocks(example_page(seed))
        found = {id(b) for b in labeller.main_blocks(page)}
        right += sum((id(b) in found) == b.main for b in page)
        total += len(page)
    assert right > 0.98 * total


def test_main_text_of_odd_pages(spark):
    page = ("<head><title>No</title><style>p{}</style></head><nav><a href=/>Home</a></nav><div class=cookie-notice>We use "
            "cookies.</div><article><h1>A &amp; B</h1><p>First \n <b>line<br>goes</b> on.<p>Second &eacute;.<script>x='</p>'"
            "</script></article><section class=comments><p>Nice one, thanks.</p></section><footer>&copy; We</footer>")
    rows = [(0, None, None, "kept"), (1, "u", "", "kept"), (2, "u", page, None), (2, "u", page, None), (3, "u", "<<p></b>", ""),
            (4, "u", "<article>" + "<div>" * 3000 + "Deep text stands here." + "</article>", "")]
    labeller = main_text.example_labeller(200)
    found = main_text.main_text(spark.createDataFrame(rows, PAGES), labeller).collect()
    texts = sorted((r.page_id, r.text, r.n_chars) for r in found)
    assert texts[:2] == [(0, "", 0), (1, "", 0)]
    assert texts[2] == texts[3] == (2, "A & B\nFirst line goes on.\nSecond é.", 35)
    assert texts[5][1] == "Deep text stands here."


PROSE = "The river rose twice that spring, and the lower fields stood under water until May."
ARTICLE = f"<p>{PROSE}</p><p>Nobody in the village had seen anything like it, said the miller.</p>"
TEXT = PROSE + "\nNobody in the village had seen anything like it, said the miller."


@pytest.mark.parametrize("html, text", [
    (f"<html><head><title>t</title><article>{ARTICLE}</article></html>", TEXT),
    (f"<title>t</title>{PROSE}", PROSE),
    (f"<div class='loaded has-sidebar'><article>{ARTICLE}</article><div class=sidebar><ul><li><a href=/>More</a></ul></div></div>", TEXT),
    (f"<body class='with-footer main-menu-open'><main>{ARTICLE}</main><footer>&copy; 2020 Mill Press</footer>", TEXT),
    (f"<article><header><h1>High water</h1></header>{ARTICLE}</article><footer>About us</footer>", "High water\n" + TEXT),
    (f"<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><h1>High water</h1>{ARTICLE}<p>&copy; 2020 Mill Press</p>", "High water\n" + TEXT),
    (f"<table><tr><td><a href=/>Home</a><br><a href=/a>About us</a><td><h1>High water</h1>{ARTICLE}</table>", "High water\n" + TEXT),
    (f"<div class=content><nav><a href=/>Home</a></nav><div class=post>{ARTICLE}<div class=post-comments><p>So sad to read.</p></div></div></div>", TEXT),
])
def test_main_text_of_pages_written_by_hand(html, text):
    found = LABELLER().main_blocks(blocks(html))
    assert "\n".join(b.text for b in found) == text


def test_table_without_pages(spark):
    assert main_text.main_text(spark.createDataFrame([], PAGES), LABELLER()).count() == 0


def test_archives_give_every_payload_back(spark):
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    htmls = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, f"<pre>{quoted * 3}</pre>", quoted + "x" * 100,
             "WARC/1.1\r\n", "line\r\n\r\nline\r\n\r\n", "y" * 200_000]
    pages = spark.createDataFrame([(i, "http://a/\r\nb" if i else None, h, "") for i, h in enumerate(htmls)], PAGES)
    path = run_dir(spark, "archives")
    warc.write_archives(warc.with_revisits(pages), path, per_archive=5)
    records = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert set(records) == {f"urn:page:{i}" for i in range(len(htmls))}
    for i, html in enumerate(htmls):
        record, payload = records[f"urn:page:{i}"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = i in (5, 6)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:4" if revisit else None)
        assert bytes(record.payload) == (b"" if revisit else payload)
