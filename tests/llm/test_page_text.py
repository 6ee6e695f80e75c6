"""The main text of small pages, and of odd ones."""

from __future__ import annotations

import pytest

from linewise.llm.page_text import main_text, with_main_text

LONG = "A long remark, with commas, stops and more; it goes on, as remarks do, for quite a while. " * 3
PAGES = {
    "article": ("<body class='no-sidebar'><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article><h1>Cats &amp; dogs</h1>"
                "<p>One.\n<b>Two</b> <br>three.<p>Four.</p><ul><li><a href=1>Menu</a><li><a href=2>More</a></ul>"
                f"<form><p>Mail: <input></form><section class=comments><p>{LONG}</section></article><footer>&copy; us</footer>",
                "Cats & dogs\nOne. Two three.\nFour."),
    "divisions": (f"<div id=header>Site</div><div class=text><h1>Title</h1><div><p>{LONG}</p><p>Short.</p></div></div>"
                  f"<div class='ad'>{LONG}</div><div id=sideBar class=sidebar>{LONG}</div><div hidden>{LONG}</div>",
                  f"Title\n{LONG.strip()}\nShort."),
    "table": (f"<table><tr><td><a href=1>One</a><br><a href=2>Two</a><td><p>{LONG}<p>{LONG}</table>", f"{LONG.strip()}\n{LONG.strip()}"),
    "scripts": ("<style>p{}</style><script>var t='</p><p>no</p>';</script><p>a < b &lt; c<!-- <p>no</p> --><script>no", "a < b < c"),
    "quotes": ("<p title='a > b'>yes</p><p>it's</p><a b=\"never closed <p>no", "yes\nit's"),
    "plain": ("no markup", "no markup"),
    "nothing": ("<nav>a</nav><article></article>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_and_deep_pages():
    assert main_text("<article>" + "<p>word, " * 50_000) == "\n".join(["word,"] * 50_000)
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "<p>z", None)], "page_id long, html string, text string")
    got = with_main_text(pages)
    assert got.columns == pages.columns and [r.text for r in got.collect()] == ["", "", "z"]
    assert with_main_text(pages.limit(0), "main").columns == [*pages.columns, "main"]
