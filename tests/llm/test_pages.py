"""Tests for URL filtering and HTML main text extraction. All hosts and pages are synthetic."""

import pyarrow as pa
import pytest

from rillworks.llm.html_text import extract_main_text, main_text
from rillworks.llm.plans import URL_RULES
from rillworks.llm.url_filter import build_cascade, classify_urls
from tests.llm.support import make_documents_df, random_text
from tests.support import make_df, sort_rows, collect_tuples

URL_COLUMNS = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_host = "x." * 50_000 + "bad.net"
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
            False,
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
            False,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow", False),
        ("http://example.org?x=/es/", "example.org", "", None, "allow", False),
        ("http://bad.com/fr/", "bad.com", "/fr/", "com/fr/", "allow", True),
        ("http://m.bad.com/FR/", "m.bad.com", "/FR/", None, "block", True),
        ("http://user@bad.net.:80/", "user@bad.net.:80", "/", None, "block", True),
        (
            "http://notbad.net/a://bad.net",
            "notbad.net",
            "/a://bad.net",
            None,
            "allow",
            False,
        ),
        ("http://É.net/Page", "É.net", "/Page", None, "block", True),
        ("http://É.net/page", "É.net", "/page", None, "allow", False),
        (f"a://{long_host}", long_host, "", None, "block", True),
        ("bad.com/de/", "", "", None, "allow", False),
        ("", "", "", None, "allow", False),
        (None, "", "", None, "allow", False),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[5])]
    pages_df = make_documents_df(
        spark, [(page_id, case[0]) for page_id, case in rows], URL_COLUMNS
    )
    blocklist_df = make_df(
        spark,
        [("BAD.com",), ("bad.net",), ("bad.net",), ("É.net/Page",), ("",), (None,)],
        "entry string",
    )
    classified_df = classify_urls(pages_df, blocklist_df, URL_RULES)
    assert collect_tuples(classified_df) == sort_rows(
        (page_id, *case[1:]) for page_id, case in rows
    )
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()
    assert classify_urls(pages_df.limit(0), blocklist_df).isEmpty()
    assert collect_tuples(
        classify_urls(pages_df, blocklist_df.limit(0)).select("verdict").distinct()
    ) == [("allow",)]


def test_cascade_eliminates_first_level_false_positives(spark):
    keys = [f"host{n}.test" for n in range(200_000)]
    all_keys_df, blocklist_df = (
        make_df(spark, zip(values), "key string") for values in (keys, keys[::40])
    )
    cascade = build_cascade(all_keys_df, blocklist_df)
    assert cascade.is_complete and len(cascade.levels) >= 3
    assert (
        cascade._replace(levels=cascade.levels[:1]).probe(pa.array(keys))[0].sum()
        > 5000
    )
    is_listed, is_unresolved = cascade.probe(pa.array(keys))
    assert is_listed.nonzero()[0].tolist() == list(range(0, 200_000, 40))
    assert not is_unresolved.any()

    truncated_cascade = build_cascade(all_keys_df, blocklist_df, max_bytes=5000)
    assert not truncated_cascade.is_complete
    assert sum(bloom.value.words.nbytes for bloom in truncated_cascade.levels) <= 5000
    is_listed, is_unresolved = truncated_cascade.probe(pa.array(keys))
    assert (
        not is_listed.any() and is_unresolved[::40].all() and is_unresolved.mean() < 0.1
    )


@pytest.mark.parametrize(
    "max_bytes", [0, 200, 2016], ids=["no_filter", "crowded_filter", "two_filters"]
)
def test_results_are_exact_when_blocklist_exceeds_cascade_size_limit(spark, max_bytes):
    hosts = [*(f"www.host{n}.test" for n in range(30_000)), *["host0.test"] * 15_000]
    rows = [
        *((n, f"http://{host}/{n}") for n, host in enumerate(hosts)),
        *[(None, "a://host30.test")] * 2,
        (7, None),
    ]
    blocklist_df = make_df(
        spark, [(f"host{n}.test",) for n in range(0, 30_000, 30)], "entry string"
    )
    classified_df = classify_urls(
        make_documents_df(spark, rows, URL_COLUMNS), blocklist_df, max_bytes=max_bytes
    )
    expected = ((n, n is None or n >= 30_000 or n % 30 == 0) for n, _ in rows)
    assert collect_tuples(classified_df.select("page_id", "listed")) == sort_rows(
        expected
    )


ONE = f"{random_text(1, 30)}, {random_text(2, 20)}."
TWO = f"{random_text(3, 25)}. {random_text(4, 15)}!"
NAVIGATION_HTML = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 8 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<ul><li>one<li>two</ul><p>{TWO}</p>"
COMMENT_HTML = f"<p>{random_text(5, 200)}, {random_text(6, 90)}!</p>"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{NAVIGATION_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
        f"<div>{NAVIGATION_HTML}</div><div><div>{ARTICLE_HTML}</div><div><div><p>Buy now</div></div></div><div>All rights kept</div>",
        f"<div id=cookieNotice>{COMMENT_HTML}</div><div class=post>{ARTICLE_HTML}</div><div id=comments>{COMMENT_HTML * 5}</div>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{COMMENT_HTML}</div><aside>{COMMENT_HTML}</aside><div>{NAVIGATION_HTML}</div></article>",
        f"<article>{ARTICLE_HTML}<form>Your mail, please.</form><p hidden>x</p></article><div>{COMMENT_HTML}</div>",
        f"<form><div class=has-sidebar><main>{ARTICLE_HTML}</main><div class=sidebar><p>About us.</div></div></form>",
        f"<title>T</title><script>a='<p>{ONE}</p>'</script><style>p{{}}</style><!-- <p>{TWO} --><![odd]>{ARTICLE_HTML}",
        "<article>"
        + ARTICLE_HTML.replace(
            "<h1>Title</h1>", "<header><h1>Title</h1><p>Filed under news</p></header>"
        ),
        "<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000,
        f"<table><tr><td>Site name</td><tr><td>{ARTICLE_HTML}<td>{NAVIGATION_HTML}<td>About us, briefly.<tr><td>All rights kept</table>",
        f"<div id=q><h1>Title</h1><div><p>{ONE}</div><div><p>Yes.</div><ul><li>one<li>two</ul><div>{TWO}</div></div>",
        f"<div><section id=a><h1>Title</h1><p>{ONE}</section><section id=b>Yes. one two</section><section>{TWO}",
        f"<div class=a>{ARTICLE_HTML}</div><div class=b><h3>2 so far</h3>"
        + f"<div class=c><b>Al</b><p>{ONE}</div>" * 2,
    ],
    ids=(
        "semantic plain_divs named_divs inner_furniture forms wrapped scripts article_header deep layout_table "
        "div_per_paragraph sections unmarked_comments"
    ).split(),
)
def test_extracts_full_article_without_boilerplate(html):
    assert main_text(html) == f"Title {ONE} Yes. one two {TWO}"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p> Fish &amp;\n chips,&nbsp;caf&eacute; &#x263A;<br>un<b>bro<i>ken</b> <a href=x>link</a>. &lt;p&gt;"
    assert main_text(html) == "Fish & chips, café ☺ unbroken link. <p>"
    assert main_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = random_text(1, 100_000)
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", "bare text", "bare text"),
        (3, "u", f"<p>{long_text}", long_text),
    ]
    cases += [
        (4, "u", f"<nav>{NAVIGATION_HTML}</nav><footer>Only this.</footer>", "")
    ] * 2
    pages_df = make_documents_df(
        spark, [case[:3] for case in cases], f"{URL_COLUMNS}, html string"
    )
    assert collect_tuples(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
