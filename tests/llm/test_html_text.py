"""Tests for main text extraction on synthetic pages with and without semantic markup."""

import html
import math
import re

import pytest

from tests.llm.support import collect_by_id, prose, read_rows
from tickloom.llm.html_text import composite_density, extract_main_text
from tickloom.llm.queries import page_texts

PARAGRAPHS = [prose(seed, n_words) for seed, n_words in enumerate([80, 3, 60, 120])]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
USER_COMMENTS = "".join(
    f'<div><a href="/u">user</a><p>{prose(-n, 25)}</p></div>' for n in range(3)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1>{LINKS}</header><article><header><h1>Title</h1></header>{BODY}"
        f"<footer>tags</footer></article><aside>{prose(9, 900)}</aside>",
        f"<div>{LINKS}</div><div>{prose(8, 12)}</div><div><h1>Title</h1>{BODY}</div>"
        f"<div>{USER_COMMENTS}</div><div>{prose(7, 9)}{LINKS}</div>",
        f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br>'.join(PARAGRAPHS)}<td>{LINKS}</table>",
        f"<form><div class='has-sidebar'>{LINKS}<h1>Title</h1><div>{BODY}{LINKS}</div></div>",
        f"<main><h1>Title</h1>{BODY}<div class='adBox'>buy</div><form>Your name</form></main>"
        f"<section id='comments'><article><p>{prose(6, 900)}</p></article></section>",
        f"<article><h2>Teaser</h2><p>{prose(5, 9)}</p></article><article><h1>Title</h1>{BODY}",
        f"<article><h1>Title</h1><section>{BODY}</section><p hidden>no</p></article>",
        f"<div><h1>Site</h1>motto</div><div><h1>Title</h1>{BODY}</div><div>{USER_COMMENTS * 20}</div>",
        f"<div><h1>Title</h1><p>{PARAGRAPHS[0]}<ul><li>{'<li>'.join(PARAGRAPHS[1:])}</ul></div>",
    ],
    ids="semantic divs table form comments teaser sections long-thread list".split(),
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == "\n".join(["Title", *PARAGRAPHS])


def test_extracts_multipart_article_in_full():
    part = f"<div class='text'>{BODY}</div>"
    page = f"<div>{LINKS}</div><div>{part}<div>{prose(1, 8)}</div>{part}</div>"
    assert extract_main_text(page) == "\n".join(PARAGRAPHS * 2)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav>a</nav><script>var p = '<p>b</p>'</script><!-- c -->", ""),
        ("no markup", "no markup"),
        ("<p> a\n\t<b>b</b>c&nbsp;&amp; &#x41;&lt;p&gt; <p>d", "a bc & A<p>\nd"),
        ("<title>t</title></b></div><p>1 < 2<![x]>&#" + "9" * 5000, "1 < 2\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a" * 20_000, "\n".join("a" * 20_000)),
        ("x" + "<a " * 100_000, "x"),
        ("x" + "<!--" * 100_000, "x"),
    ],
    ids=[
        "empty",
        "no content",
        "plain",
        "spacing",
        "broken",
        "deep",
        "long",
        "tag",
        "comment",
    ],
)
def test_handles_edge_case_pages(page, text):
    assert extract_main_text(page) == text


def test_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert (
        composite_density(100, 4, 100, 4, 0.1) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_query_extracts_all_blocks_from_sample_articles(spark, sample_corpus):
    actual = collect_by_id(page_texts(spark, sample_corpus), "page_id")
    for page in read_rows(sample_corpus, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert actual[page["page_id"]][1:] == (page["url"], text, len(text))
