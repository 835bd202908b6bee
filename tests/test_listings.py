"""Tests for link extraction from synthetic directory listings."""

import html

import pytest

from skyledger.functions.html_text import extract_visible_text
from skyledger.operators.listings import (
    build_file_manifest,
    listing_links,
    build_listing_urls,
)
from tests.builders import make_dataframe, make_listing_page, collect_sorted_tuples

ROWS_AND_LINKS = [
    (
        '<tr><td><a href="other">1.csv</a></td><td><a href="x">second</a></td></tr>',
        "1.csv",
    ),
    ("<TR CLASS='odd'>\n<TD><A\n HREF='x'>2.csv</A ></TD>\n</TR >", "2.csv"),
    ("<tr><td>no link</td></tr> <a>between rows</a> <track src='x'>", None),
    ('<tr><td><abbr title="t">T</abbr> <a><b>3</b>.csv</a></td></tr>', "3.csv"),
    ('<tr title="a>b"><td><a title="c>d" href=it\'s>4.csv</a></td></tr>', "4.csv"),
    ("<!-- <tr><a>hidden</a></tr> --><tr><a>5<!-- x -->.csv</a></tr>", "5.csv"),
    ("<script>'<tr><a>code</a></tr>'</script><tr><a> 6\n.csv </a></tr>", " 6\n.csv "),
    (
        "<tr><a>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&apos;&nbsp;</a></tr>",
        "<b> &amp; ééé'\xa0",
    ),
    ("<tr><a>1 < 2 > 0 & 3</a></tr>", "1 < 2 > 0 & 3"),
    ('<tr><a href="i"><img src="i.png"></a></tr>', ""),
]


def pages(spark, page_html: str):
    df = make_dataframe(
        spark, "listing_pages", [{"url": "u/", "list_year": 1930, "html": page_html}]
    )
    return df.withColumnRenamed("list_year", "year")


def test_extracts_visible_text_of_first_link_per_row(spark):
    rows_html = "".join(row for row, _ in ROWS_AND_LINKS)
    page_html = f"<a>before</a><table>{rows_html}</table><a>after</a>"
    expected = [
        (pos, link) for pos, (_, link) in enumerate(ROWS_AND_LINKS) if link is not None
    ]
    assert (
        collect_sorted_tuples(
            listing_links(pages(spark, page_html), skip=0), "pos", "link_text"
        )
        == expected
    )


def test_manifest_skips_headers_duplicates_and_unsafe_names(spark):
    unsafe_names = ["", "../up", "x..y", "sub/dir", "back\\slash", "&#47;"]
    manifest_df = build_file_manifest(
        pages(spark, make_listing_page("a b.txt", "a b.txt", *unsafe_names))
    )
    assert collect_sorted_tuples(manifest_df) == [("u/", "a b.txt", 1930, "u/a b.txt")]


def test_large_pages_are_parsed_completely(spark):
    file_names = [f"{n}.csv" for n in range(20_000)] + ["x" * 100_000]
    assert build_file_manifest(
        pages(spark, make_listing_page(*file_names))
    ).count() == len(file_names)


def test_rejects_reversed_year_range(spark):
    with pytest.raises(ValueError, match="lies after"):
        build_listing_urls(make_dataframe(spark, "archive_roots", []), 1931, 1930)


def test_character_reference_decoding_matches_html_unescape(spark):
    texts = [f"a&{name}b" for name in html.entities.html5]
    code_points = (0, 9, 38, 128, 129, 233, 0xD800, 0xFEFF, 0x1F327)
    texts += [f"&#{code};&#x{code:X} " for code in code_points]
    texts += [
        "",
        "&",
        "&&amp;amp;",
        "&notit;",
        "&nothing",
        "&zz;",
        "&#;",
        "&#x;",
        "&#1114112;",
    ]
    texts += ["&#" + "9" * 30, "&#x" + "F" * 30 + ";", "&#x" + "0" * 30 + "41g"]
    df = spark.createDataFrame(list(zip(texts)), "markup string")
    actual = [text for text, in df.select(extract_visible_text(df.markup)).collect()]
    assert actual == list(map(html.unescape, texts))
