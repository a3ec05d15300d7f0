"""Test main text extraction on synthetic pages, including malformed HTML."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aerolag.llm.html_blocks import extract_page_text
from aerolag.llm.html_extraction import extract_main_text, remove_frequent_runs
from tests.builders import make_df
from tests.llm.corpora import collect_sorted_by_id, generate_text

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style>
<script>var t = "</p><article>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>old -->
<div id=cookie-notice>Accept</div><article><header><h1>Title</h1><p>By someone</header>
<p><b>One &amp;\n two<br><p>Th<i>re</i>e <a href="a>b">four</a></p><div class="ad slot">Buy</div>
<ul><li>Five<li>Six</ul><form><p>Sign up</p></form>
<section class="comments"><article>Nice!</article></section></article>
<aside>More</aside><div>Unmarked</div><footer>&copy; Site"""
EXPECTED_LINES_BY_HTML = {
    FULL_PAGE: ["Title", "One & two", "Three four", "Five", "Six"],
    "": [],
    "plain 1 < 2 &lt;b&gt; &#233;&#x41;": ["plain 1 < 2 <b> éA"],
    "<p class=ad>Buy<p>Kept<br>too<br> <br>Next": ["Kept too", "Next"],
    "<P>Kept</b></div><p hidden>No<p style='display: none'>No<script>cut off": ["Kept"],
    "<div class='page sidebar-left'><div class=sidebar>No</div><article>Kept": ["Kept"],
    "<div class=sidebar>No</div><article></article>": [],
    "<div class=main-header><h1>Site</h1></div><p>Kept": ["Kept"],
    "<p class=post-date>1<p>The story itself": ["1", "The story itself"],
    "<div><h1>T</h1><p>One<p>Two<p>Three</div><div><p>A longer remark": "T One Two Three".split(),
    "<form><main><p>Kept</main><p>No</form>": ["Kept"],
    "<div><a href=/>Home</a> | <a href=/>About</a></div><p>Kept <a href=/>it</a>": [
        "Kept it"
    ],
    "<div>Hi</div><div><h1>Title</h1><p>The long story</div><p>Bye": [
        "Title",
        "The long story",
    ],
    "<table><tr><td class=menu>No<td>Kept<tr><td>Too</table><p title='": [
        "Kept",
        "Too",
    ],
    "<p>&#" + "9" * 5000 + ";&#0000000065;": ["�A"],
    "<div><b>" * 20_000 + "Deep" + "</i>" * 20_000: ["Deep"],
}


@pytest.mark.parametrize(
    "html", EXPECTED_LINES_BY_HTML, ids=range(len(EXPECTED_LINES_BY_HTML))
)
def test_removes_boilerplate_based_on_markup(html):
    assert extract_page_text(html).blocks == EXPECTED_LINES_BY_HTML[html]


@pytest.mark.parametrize("min_words", [1, 3, 5])
def test_frequent_run_removal_matches_brute_force(min_words):
    rng = Random(min_words)
    pages = [
        [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(4)] for _ in range(30)
    ]

    def extract_runs(line):
        starts = range(max(len(line) - min_words + 1, 1))
        return {start: tuple(line[start : start + min_words]) for start in starts}

    runs_by_page = [
        {run for line in page for run in extract_runs(line).values()} for page in pages
    ]

    def clean_line(line):
        starts = [
            pos
            for pos, run in extract_runs(line).items()
            if sum(run in runs for runs in runs_by_page) >= 3
        ]
        words = (
            w
            for i, w in enumerate(line)
            if not any(0 <= i - s < min_words for s in starts)
        )
        return " ".join(words)

    texts = pa.array(["\n".join(map(" ".join, page)) for page in pages])
    expected = ["\n".join(filter(None, map(clean_line, page))) for page in pages]
    assert (
        remove_frequent_runs(texts, np.full(len(pages), 3), min_words).to_pylist()
        == expected
    )


def test_removes_host_boilerplate_and_preserves_duplicate_pages_and_other_hosts(spark):
    rng = Random(3)
    boilerplate = "If you liked this story then please tell all your friends"
    stories = [generate_text(rng, 30) for _ in range(300)]
    rows = [
        (
            f"HTTPS://big.test:80/{n}",
            f"<article><p>{story} {boilerplate}<p>Print</article>",
            story,
        )
        for n, story in enumerate(stories)
    ]
    rows += [(f"//copies.test/{n}", f"<p>{stories[0]}", stories[0]) for n in range(20)]
    rows += [(None, f"<p>{n} {boilerplate}", f"{n} {boilerplate}") for n in range(10)]
    rows += [
        ("http://small.test", f"<p>{boilerplate}", boilerplate),
        ("http://big.test", None, ""),
    ]
    page_rows = ((n, url, html) for n, (url, html, _) in enumerate(rows))
    pages_df = make_df(spark, "page_id long, url string, html string", page_rows)
    actual = collect_sorted_by_id(
        extract_main_text(pages_df, shard_bytes=10_000), "url", "text"
    )
    assert actual == [(url, text) for url, _, text in rows]


@pytest.mark.parametrize("shard_bytes", [1 << 30, 1000])
def test_detects_boilerplate_per_host_regardless_of_sharding(spark, shard_bytes):
    rng = Random(8)
    notice = generate_text(rng, 12, "bb")
    aside = generate_text(rng, 12, "cc")
    rows = []
    # Unmarked text is boilerplate once it appears on 400 of 1,000 pages; article text needs 600.
    for n in range(1000):
        story = generate_text(rng, 20)
        expected_text = story + f" {aside}" * (n >= 601)
        html = f"<p>{expected_text}" + f" {notice}" * (n < 400) + "<p>Print" * (n < 600)
        if n < 9:
            html, expected_text = f"<article>{html}", f"{expected_text} {notice}"
        rows.append(("news", html, expected_text))
    story = generate_text(rng, 40)
    texts = [f"{story} v{n}" for n in range(10)] * 200 + [
        generate_text(rng, 40) for _ in range(100)
    ]
    rows += [("copies", f"<p>{text}", text) for text in texts]
    rows += [("", f"<p>{n} {notice}", f"{n} {notice}") for n in range(200)]
    rows += [("news", None, ""), *[("blank", "", "")] * 200]
    page_rows = ((n, f"//{host}/{n}", html) for n, (host, html, _) in enumerate(rows))
    pages_df = make_df(spark, "page_id long, url string, html string", page_rows)
    actual = collect_sorted_by_id(
        extract_main_text(pages_df, shard_bytes=shard_bytes), "text"
    )
    assert sum(text != row[2] for text, row in zip(actual, rows, strict=True)) == 0
