"""Extraction on small pages written for the test, and the cut against brute force."""

import itertools
import random
import time

import pytest

from joblens.llm import extract

PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="has-sidebar"><header><a href="/">Site</a> <p>Our motto is a full sentence, and a long one at that.</p></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for all of our readers.</div>
<!-- comment --><article><h1>A &amp; B</h1><p><b>First   line&nbsp;here.<br>More<p>Of.</p><p>One &lt;tag&gt;
and <a href="x">a link</a> in text.</p><ul><li>item one<li>item two</ul>
<div class="ad">Buy this wonderful thing today, it is the best thing ever made.</div><p>End</p>
<section id="comments"><p>I read this article and liked it very much, thank you.</p></section></article>
<aside><p>Another story that you may want to read, in a sentence of its own.</p></aside>
<form><label>Your name</label><textarea>text</textarea></form><footer>&copy; Someone, all rights are reserved.</footer>"""
TEXT = "A & B\nFirst line here. More\nOf.\nOne <tag> and a link in text.\nitem one\nitem two\nEnd"


def test_article_without_its_surroundings():
    assert extract.main_text(PAGE) == TEXT


def test_page_without_semantic_elements():
    body = "".join(f"<p>This is sentence number {i} of a longer text about nothing.</p>" for i in range(4))
    html = f'<div><a href="/">Home</a> <a href="/x">Contact</a></div><div>{body}<p>Yes.</p>{body}</div>'
    lines = extract.main_text(html).split("\n")
    assert len(lines) == 9 and lines[4] == "Yes." and "Home" not in lines[0]


def test_cut_is_minimal():
    pick = random.Random(4)
    for _ in range(200):
        n = pick.randint(1, 8)
        scores = [pick.randint(-6, 6) for _ in range(n)]
        edges = [(i, j, pick.randint(1, 4)) for i in range(n) for j in range(i) if pick.random() < 0.5]

        def cost(labels, scores=scores, edges=edges):
            return (sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x and s)
                    + sum(w for i, j, w in edges if labels[i] != labels[j]))

        assert cost(extract.cut(scores, edges)) == min(map(cost, itertools.product([True, False], repeat=n)))


def test_table_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 1), (1, "u", PAGE, 1), (2, None, None, 2), (None, "v", "", 3), (4, "w", "<p>", 4),
                                   (5, "x", "<div>" * 3000 + "word", 5)], "page_id int, url string, html string, text int")
    rows = extract.extract_text(pages).collect()
    assert sorted(r.n_chars for r in rows)[-2:] == [len(TEXT)] * 2 and len(rows) == 6
    assert {r.text for r in rows if r.page_id in (2, None, 4)} == {""}
    assert extract.extract_text(pages.limit(0)).count() == 0


ARTICLE = "<p>The harbour was rebuilt after the storm, and the old crane went to the museum.</p><p>It still works, as visitors can see.</p>"
MENU = "<nav><a href=/>Home</a> <a href=/a>About</a></nav>"


@pytest.mark.parametrize("page", [
    f"<body><form action=/>{MENU}<div class=content>{ARTICLE}</div></form></body>",
    f"<body><form action=/>{MENU}<div>{ARTICLE}</div></form></body>",
    f"<body><div class='page has-sidebar'>{MENU}<div>{ARTICLE}</div><div class=sidebar>Latest news and more</div></div></body>",
    f"<body class=x><div class=no-banner>{MENU}{ARTICLE}</div></body>",
    f"<body>{MENU}<article id=search-engines>{ARTICLE}</article></body>",
    f"<body>{MENU}<article>{ARTICLE}</article><div>© 2024 Harbour News. All rights reserved.</div></body>",
    f"<body>{MENU}<main>{ARTICLE}</main><article class=comment-body><p>I liked the old crane better, to be honest.</p></article></body>",
])
def test_no_single_name_decides(page):
    assert extract.main_text(page) == (
        "The harbour was rebuilt after the storm, and the old crane went to the museum.\nIt still works, as visitors can see.")


def test_time_grows_with_the_page():
    def seconds(n):
        page = f"<body>{MENU}<div>" + "<p>Each day has a line of its own in this long diary.</p>" * n + "</div><footer>Contact</footer></body>"
        start = time.perf_counter()
        assert extract.main_text(page).count("\n") == n - 1
        return time.perf_counter() - start

    seconds(500)
    assert seconds(16_000) < 8 * seconds(4_000)
