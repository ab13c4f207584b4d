"""Test main text extraction on synthetic HTML pages with known article text."""

import random

import pytest

from costloom.llm.html_text import extract_main_text, main_text
from tests.llm.samples import generate_text

FIRST, SECOND, THIRD, OTHER = (
    " ".join(generate_text(seed, 60).split()) for seed in range(4)
)
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 12 + "</ul>"
BODY = f"<p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>{THIRD}</p>"
ARTICLE = f"Headline {FIRST} Short. {SECOND} {THIRD}"
READER_COMMENT = f"<div><b>A reader</b><p>{OTHER}</p></div>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Headline</h1>
        </header>{BODY}<footer>Filed under</footer></article><section id=comments><article><p>{OTHER * 9}</p></article>
        </section></main><aside>{OTHER}</aside><form>Your name <input><button>Send</button></form>""",
    "telling classes": f"""<div class=cookieBanner>{OTHER}</div><div class='page has-sidebar'><div class=post>
        <h1>Headline</h1><div class=text>{BODY}<div class=ad-slot>Buy</div></div></div>
        <div class=sidebar>{OTHER}</div><div class=comment-list>{f"<p>{OTHER}</p>" * 9}</div></div>""",
    "no hints": f"""<div class=a>{LINKS}</div><div class=b>We use small files.</div><div class=c><h1>Headline</h1>
        {BODY}<div>{LINKS}</div></div><div class=d><div><a href=/u>Reader</a><p>{OTHER}</p></div></div>""",
    "split by links": f"""<div><h1>Headline</h1><div class=part><p>{FIRST}</p></div>{LINKS}
        <div class=part><p>Short.<p>{SECOND}<p>{THIRD}</div></div><div>Imprint</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><b>Headline</b><br>{FIRST}<br>Short.<br>{SECOND}<br>{THIRD}
        <tr><td>Imprint</table>""",
    "plain sections": f"""<div>{LINKS}</div><div>We use small files.</div><div><div><h1>Headline</h1></div>
        <div><p>{FIRST}<p>Short.</div><div><p>{SECOND}<p>{THIRD}</div></div><div><p>{OTHER}</div>""",
    "header of the post": f"""<div class=site-header><h1>Site</h1>{LINKS}</div><div><div class=post-header>
        <h1>Headline</h1></div><div class=post-body>{BODY}</div><div class=post-footer>Tags</div></div>""",
    "paragraphs as divs": f"""<div class=box>{LINKS}</div><div class=box>A short notice.</div><div class=box>
        <h2>Headline</h2><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div><div>{THIRD}</div></div>""",
    "all in a form": f"<form>{LINKS}<div><h1>Headline</h1>{BODY}<p hidden>Unseen</div></form>",
    "a form without an h1": f"<form>{LINKS}<article><h2>Headline</h2>{BODY}</article></form>",
    "wrapper named after its sidebar": f"""<div class='layout sidebar-right'><div><h2>Headline</h2>{BODY}</div>
        <div class=sidebar>{LINKS}</div></div>""",
    "article named after its comments": f"""<article class='post comments-open'><h1>Headline</h1>{BODY}</article>
        <div class=comments>{READER_COMMENT * 9}</div>""",
    "long sidebar with a heading": f"""<div class=sidebar><h2>About</h2>{READER_COMMENT * 9}</div>
        <div><h1>Headline</h1>{BODY}</div>""",
    "comments under a heading": f"<div><h1>Headline</h1>{BODY}</div><div><h3>12 Comments</h3>{READER_COMMENT * 12}</div>",
    "comments within the article": f"<article><h1>Headline</h1>{BODY}<h2>Kommentare (2)</h2>{READER_COMMENT * 2}</article>",
    "comments as microdata": f"""<article><h1>Headline</h1>{BODY}<div itemprop=comment>{OTHER}</div>
        <ol class=commentlist><li>{OTHER}</ol></article>""",
    "adverts within a line": f"<article><h1>Headline</h1>{BODY}<span class=ad>Buy</span><a class=promo>it</a>",
    "unmarked comments": f"<div><h1>Headline</h1>{BODY}</div><div>{READER_COMMENT * 30}</div>",
    "unmarked comments in a list": f"""<div><div><h1>Headline</h1><div>{BODY}</div></div>
        <div><ol>{f"<li><div><a href=/u>Reader</a> today</div><div>{OTHER * 5}</div>" * 4}</ol></div></div>""",
    "unmarked long notice": f"<div><p>{OTHER * 5}</div><div><h1>Headline</h1>{BODY}</div>",
    "unmarked site name": f"<div><h1>Site</h1><p>Motto</div>{LINKS}<div><h1>Headline</h1></div><div>{BODY}</div>",
    "links under the headline": f"<div><h1>Headline</h1></div>{LINKS}<div>{BODY}</div><aside><h1>About</h1></aside>",
    "main element": f"<main><h1>Headline</h1>{BODY}</main><div>{f'<p>{OTHER}' * 6}</div>",
    "main role": f"<div role=main><h1>Headline</h1>{BODY}</div><div>{f'<p>{OTHER}' * 6}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>t='</p>'</script></head><!-- note -->"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}</body>") == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; &#x1F600; caf&eacute;\n\t un<b>break</b>able<br>next",
            "a &lt; 😀 café unbreakable next",
        ),
        ("x&#" + "1" * 5000 + ";y", "x\ufffdy"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<p><b>open<p>see <a href=x>this</a></i></div> too<a href='cut",
            "open see this too",
        ),
        ("<![odd[ x ]]><p>kept</p><script>never closed", "kept"),
        (
            f"<div class=ad>{OTHER}</div><article><h1>Of.</h1><p>A</p></article>",
            "Of. A",
        ),
        (
            f"<div>{OTHER * 2}</div><article><h1>Of.</h1><p>{FIRST}</p></article>",
            f"Of. {FIRST}",
        ),
        (
            f"<article>A teaser</article><div><p>{FIRST}<p>{SECOND}</div>",
            f"{FIRST} {SECOND}",
        ),
        (f"<nav>{LINKS}</nav><div class=ad>Buy</div><article></article>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (
            "<article><h1>Comments</h1><p>a<h2>Comments</h2><h3>b</h3><p>c<h2>More</h2><p>d",
            "Comments a More d",
        ),
        (
            "<article><h2 id=ad-hoc>Comments on x</h2><pre>y <span class=comment># z</span>",
            "Comments on x y # z",
        ),
        ("<h2>x" * 20_000, " ".join("x" * 20_000)),
        ("<p>kept" + "<a " * 50_000, "kept"),
        ("<p>kept" + "<a b='>' " * 50_000, "kept"),
        ("<p>kept<!-- never <p>closed", "kept"),
        ("<p>fish &amp chips &c", "fish & chips &c"),
    ],
    ids=range(17),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "section",
    ["<h2>Part</h2><p>{}", "<p><b>Part</b> {}<p>"],
    ids=["headed", "bold opening"],
)
def test_sections_after_long_intro_are_not_classified_as_comments(section):
    sections = "".join(
        f"<div>{section.format(text * 3)}</div>" for text in (SECOND, THIRD, OTHER)
    )
    text = main_text(
        f"<div><div><h1>Headline</h1><p>{FIRST}</div><div>{sections}</div></div>"
    )
    assert (
        text == f"Headline {FIRST} Part {SECOND * 3} Part {THIRD * 3} Part {OTHER * 3}"
    )


def test_extracts_comment_thread_when_page_has_no_article():
    assert (
        main_text(f"{LINKS}<div><h1>Topic</h1><div>{READER_COMMENT * 5}</div></div>")
        == "Topic" + f" A reader {OTHER}" * 5
    )


def test_fuzzed_markup_does_not_raise_or_duplicate_text():
    rng = random.Random(0)
    tags = (
        "div p a h1 article header li td tr b br form script section main svg".split()
    )
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        "<a href=x>",
        "<p hidden>",
        "<!--",
        "<?",
    ]
    for _ in range(3000):
        words = main_text(
            "".join(rng.choice([*fragments, *[f" w{n} "] * 20]) for n in range(40))
        ).split()
        positions = [int(word[1:]) for word in words if word[1:].isdigit()]
        assert positions == sorted(set(positions))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (None, ""),
        (3, "<p>same</p>"),
        (3, "<p>same</p>"),
        (4, f"<p>{FIRST}</p>" * 5000),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
        "*", "7 AS text"
    )
    texts = [row.text for row in extract_main_text(pages).collect()]
    assert texts == ["", "", "same", "same", " ".join([FIRST] * 5000)]
    assert extract_main_text(pages.filter("page_id < 0")).collect() == []
