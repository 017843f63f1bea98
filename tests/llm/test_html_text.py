"""Test main text extraction on the sample pages and on synthetic pages with other layouts."""

from __future__ import annotations

import html
import re

import pytest

from parcelflow.llm import queries
from parcelflow.llm.html_text import extract_main_text
from parcelflow.sources.storage import create_local_dataframe
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder

FIRST_PARAGRAPH = "The harbour froze in January, and the ferries, all four of them, stayed at the quay."
SECOND_PARAGRAPH = "By March the ice had gone, though nobody trusted the channel until it was surveyed."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + "<li><a href='/x'>Another page, well worth a visit</a>" * 8 + "</ul>"
USER_COMMENTS = (
    "<p>Great piece, thanks, I agree, and I could go on, and on, at some length.</p>"
    * 9
)

PAGES = {
    "unnamed containers": (
        f"<div>{LINKS}</div><div>{STORY}</div><div>Est. 1901</div>",
        TOLD,
    ),
    "comments longer than the story": (
        f"<div><h1>Ice</h1>{STORY}</div><div id=readerComments><article>{USER_COMMENTS}</article></div>",
        f"Ice\n{TOLD}",
    ),
    "furniture inside the article": (
        f"<article><header><h1>Ice</h1><p>By a writer</p></header><p>{FIRST_PARAGRAPH}</p><aside>{USER_COMMENTS}"
        f"</aside><div class='ad-slot'>Buy</div><form><p>Sign up</p></form><p>{SECOND_PARAGRAPH}</p>{LINKS}",
        f"Ice\n{TOLD}",
    ),
    "a story in sibling parts": (
        f"<h1>Ice</h1><div class=part>{STORY * 2}</div><div>{LINKS}</div><div class=part>End.",
        f"Ice\n{TOLD}\n{TOLD}\nEnd.",
    ),
    "wrappers named like furniture": (
        f"<form><div class=has-sidebar><main>{STORY}</main><div class=sidebar>Tags</div></form>",
        TOLD,
    ),
    "a title in a header of its own": (
        f"<div class=post-header><h1>Ice</h1><p>Monday</p></div><div>{STORY * 2}</div>",
        f"Ice\n{TOLD}\n{TOLD}",
    ),
    "an article tagged like furniture": (
        f"<article class=tag-social><h1>Ice</h1>{STORY}</article><aside>{USER_COMMENTS}</aside>",
        f"Ice\n{TOLD}",
    ),
    "meaningless class names": (
        f"<div class=c1>{STORY}</div><div class=c2>Visit us</div>",
        TOLD,
    ),
    "a layout table": (
        f"<table><tr><td>{LINKS}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        TOLD,
    ),
    "lists, quotes and links in the story": (
        f"<div>{STORY}<ol><li>Salt<li>Rope</ol><blockquote><p>See <a href=x>this</a>.</blockquote>",
        f"{TOLD}\nSalt\nRope\nSee this.",
    ),
    "references, space and inline tags": (
        "<p> Caf&eacute;\n &amp;&#32;b<i>ar</i>&#x21;<br>&lt;p&gt; </p><p>&nbsp;</p>",
        "Café & bar! <p>",
    ),
    "invisible parts": (
        f"<title>T</title><script>a='</p>'</script><!-- c -->{STORY}<p hidden>h</p>"
        "<p style='display: none'>n</p><noscript><p>Enable scripts</p></noscript>",
        TOLD,
    ),
    "broken markup": (
        f"</div></b><![odd]><p><b>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</span></html>",
        TOLD,
    ),
    "an absurd reference": ("<p>a&#" + "9" * 5000 + ";b</p>", "a�b"),
    "deep nesting": ("<div>" * 20_000 + STORY, TOLD),
    "a very long story": (STORY * 10_000, "\n".join([TOLD] * 10_000)),
    "two halves that tie with the whole": (
        f"<div><p>{FIRST_PARAGRAPH}</p></div>" * 2,
        f"{FIRST_PARAGRAPH}\n{FIRST_PARAGRAPH}",
    ),
    "only a menu": (f"<div>{LINKS}</div><footer>Imprint</footer>", ""),
    "plain text": ("no tags", "no tags"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, page) for name, (page, _) in PAGES.items()]
    pages = create_local_dataframe(spark, rows, "name string, html string")
    return {row.name: row.text for row in extract_main_text(pages).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_layout(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_extracts_article_text_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_folder("sf0.01")), expected)


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    pages = with_conflicting_columns(
        create_local_dataframe(spark, [("<p>😀</p>",)] * 2, "html string"),
        "text",
        "other",
    )
    assert_same_rows(extract_main_text(pages), [("😀", "mine", 1)] * 2)
    assert extract_main_text(pages.limit(0)).count() == 0
