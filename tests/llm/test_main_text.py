"""Tests for main text extraction on synthetic HTML pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.main_text import extract_main_text, main_text
from tests.builders import collect_tuples
from tests.llm.corpus import documents, generate_text

PARAGRAPHS = [
    f"{generate_text(25, n)}, {generate_text(20, -n)}. {generate_text(9, n + 50)}."
    for n in range(1, 5)
]
PARAGRAPHS += ["Yes"]
FRAGMENTS = "<p> </p> <li> <td> <b> </b> <div> </div> <![ <! &# < > x".split()
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
OTHER_TEXT = f"{generate_text(12, 70)}, {generate_text(8, 71)}."
LINKS_HTML = (
    "<ul>" + "<li><a href='/'>Somewhere else entirely, today</a>" * 12 + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header>
        <h1>Title</h1></header>{ARTICLE_HTML}<footer>{OTHER_TEXT}</footer></article><section id="comments">
        {f"<article><p>{OTHER_TEXT * 9}</p></article>" * 9}</section></main>
        <aside>{OTHER_TEXT * 30}</aside>""",
    "named boxes": f"""<div class="page with-sidebar"><div class="cookieNotice">{OTHER_TEXT}</div>
        <div class="post"><h1>Title</h1><div class="body">{ARTICLE_HTML}<div class="ad-slot">{OTHER_TEXT}</div>
        </div></div><form><label>{OTHER_TEXT}</label><select><option>x</select></form></div>""",
    "boxes without telling names": f"""<div class="xa">{LINKS_HTML}</div><div class="xb">{OTHER_TEXT}</div>
        <div class="xc"><h1>Title</h1>{ARTICLE_HTML}<div class="xd">{OTHER_TEXT}</div>{LINKS_HTML}</div>
        <div class="xe">{f"<div class='xf'><p>{OTHER_TEXT}</p></div>" * 3}</div>""",
    "table": f"""<table><tr><td class="left">{LINKS_HTML}{OTHER_TEXT}<td class="middle"><h1>Title</h1>{ARTICLE_HTML}
        <tr><td class="bottom">{OTHER_TEXT}</table>""",
    "form around the page": f"<form><nav>{OTHER_TEXT}</nav><div><h1>Title</h1>{ARTICLE_HTML}</div></form>",
    "unmarked comments": f"""<article><h1>Title</h1>{ARTICLE_HTML}</article>
        <section><h2>Said</h2>{f"<p>{OTHER_TEXT * 20}</p>" * 9}</section>""",
    "comments by microdata": f"""<article><h1>Title</h1>{ARTICLE_HTML}
        <div itemprop="comment"><p>{OTHER_TEXT * 9}</p></div></article>""",
    "misleading wrappers": f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap">
        <article class="post comments-open"><h2>Title</h2>{ARTICLE_HTML}</article>
        <div class="sidebar">{OTHER_TEXT}</div></div>""",
    "no end tags": f"<nav>{LINKS_HTML}</nav><h1>Title</h1>"
    + ARTICLE_HTML.replace("</p>", "<br><b>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><script>s = '</p>'</script><style>p{}</style>"
    page = f"{head}<body><!-- note -->{LAYOUTS[layout]}"
    assert extract_main_text(page) == " ".join(["Title", *PARAGRAPHS])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b>\n <a href=x>c</a><br>d&amp;lt;&#233;&nbsp;e", "ab c d&lt;é e"),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table>",
            "a b c d e f",
        ),
        ("<p>a<span hidden>b</span></i></div><p style='display: none'>c<p>d", "a d"),
        (
            f"<div class=ad>{OTHER_TEXT}</div><article><p>Hi</article><footer>{OTHER_TEXT}",
            "Hi",
        ),
        (f"<nav>{LINKS_HTML}</nav><footer>{OTHER_TEXT}</footer>", ""),
        ("<div class=a>one.</div><div class=b>two.</div>", "one. two."),
        ("plain < text", "plain < text"),
        ("<p>salt &amp", "salt &"),
        ("<p>cut off <a href='/some", "cut off"),
        (
            "<article><h2 id=side-effects>Side effects</h2><p>None.",
            "Side effects None.",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
    ],
)
def test_small_pages(html, text):
    assert extract_main_text(html) == text


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<?", "<a b='"])
def test_drops_unterminated_markup(opening):
    assert extract_main_text("<p>kept" + opening * 100_000) == "kept"


def test_handles_null_empty_deeply_nested_and_long_pages(spark):
    long_text = generate_text(200_000)
    pages = [
        None,
        "",
        "<div>" * 20_000 + "deep" + "</b>" * 20_000,
        f"<p>{long_text}",
        f"<p>{long_text}",
    ]
    actual = collect_tuples(documents(spark, pages), main_text("text"))
    assert actual == [("",), ("",), ("deep",), (long_text,), (long_text,)]


def unmarked_page(seed: int) -> tuple[str, str]:
    """Return (HTML, article text) for a random page with no semantic containers or class names."""
    rng = random.Random(seed)
    tag = rng.choice(["div", "div", "td"])
    has_class = rng.random() < 0.5

    def wrap(*content: str) -> str:
        class_attr = f" class='{generate_text(3, rng.random())}'" * has_class
        return f"<{tag}{class_attr}>{''.join(content)}</{tag}>"

    def generate_sentences(count: int) -> str:
        lengths = (rng.randint(4, 18) for _ in range(count))
        return " ".join(
            f"{generate_text(num_words, rng.random())}." for num_words in lengths
        )

    title = generate_sentences(1)
    paragraphs = [
        generate_sentences(rng.randint(1, 6)) for _ in range(rng.randint(2, 9))
    ]
    template = rng.choice(
        ["<p>{}</p>"] * 3 + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br>"]
    )
    article_html = rng.choice(["{}", "<div>{}</div>"]).format(
        "".join(map(template.format, paragraphs))
    )
    comments = [
        f"<div><h4>Name</h4><p>{generate_sentences(rng.randint(1, 3))}</p></div>"
        for _ in range(6)
    ]
    sections = [
        wrap(f"<h1>{title}</h1>", article_html),
        wrap(LINKS_HTML),
        wrap(f"<h3>More</h3><p>{generate_sentences(2)}</p>"),
    ]
    sections += [
        wrap(generate_sentences(1)),
        wrap("<h3>Said</h3>", *comments[: rng.randint(0, 6)]),
    ]
    render_page = ("<div>{}</div>" if tag == "div" else "<table><tr>{}</table>").format
    return render_page("".join(rng.sample(sections, len(sections)))), " ".join(
        [title, *paragraphs]
    )


def test_ratio_heuristics_find_article_without_semantic_markup():
    exact_matches = [
        extract_main_text(html) == article
        for html, article in map(unmarked_page, range(400))
    ]
    assert sum(exact_matches) > 0.95 * len(exact_matches)
