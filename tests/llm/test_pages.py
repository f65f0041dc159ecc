"""Tests for HTML text extraction, boilerplate removal by nearest-URL diffing, and URL rules."""

import html
import random
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.errors import UnusableDataError
from holdfast.llm.html_lines import Zone, text_lines
from holdfast.llm.page_difference import lcs_mask, extract_main_text
from holdfast.llm.queries import URL_RULES, page_texts
from holdfast.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleTrie,
    UrlRule,
    create_rules_df,
    with_url_verdict,
)
from tests.llm import made_up
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>\n c&amp;d&nbsp;&#233;<br>e<p>f", ["ab c&d é", "e", "f"]),
        (
            "<head><title>t</title><style>p{}</style><body><script>'</p>'</script><!-- c -->a",
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p class="ad">buy<p>a<div id="cookieNotice">c</div><div role="alert">r</div>',
            ["a"],
        ),
        ('<p>a <span class="sponsored">s</span><span hidden>h</span>b</p>', ["a b"]),
        (
            "<ul><li><a>Home</a><li>see <a>this</a></ul><div><a>x</a> | <a>y</a></div>",
            ["see this"],
        ),
        (
            "<div>x</div><article><header><h1>t</h1>by me</header><p>body</article>",
            ["t", "body"],
        ),
        (
            '<article><p>a</p><div class="comments"><article><p>first!</article></div>',
            ["a"],
        ),
        (
            '<form><div class="has-sidebar"><article class="tag-ads"><p>a</article></form>',
            ["a"],
        ),
        (
            "<div>the real story is here</div><article>ad</article>",
            ["the real story is here", "ad"],
        ),
        ("</div></b><![x[ y ]]>a < b", ["a < b"]),
        pytest.param("<div>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"], id="deep"),
    ],
)
def test_extracts_content_lines(page, expected):
    assert [
        line.text for line in text_lines(page) if line.zone != Zone.FURNITURE
    ] == expected


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
@settings(deadline=None)
def test_lcs_mask_selects_a_longest_common_subsequence(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = lengths[i, j] + (left[i] == right[j])
        lengths[i + 1, j + 1] = max(diagonal, lengths[i, j + 1], lengths[i + 1, j])
    lcs = np.array(left, int)[lcs_mask(np.array(left, int), np.array(right, int))]
    right_iter = iter(right)
    assert len(lcs) == lengths[-1, -1] and all(value in right_iter for value in lcs)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pd.read_parquet(Path(sample_dir, "pages.parquet"))
    texts = list(map(extract_article, pages.html))
    expected = zip(pages.page_id, pages.url, texts, map(len, texts))
    assert_rows_equal(
        page_texts(spark, sample_dir).drop("paired_url", "n_shared"), expected
    )


@pytest.mark.parametrize("block_pages", [1, 64])
def test_removes_unmarked_boilerplate_per_section_and_host(spark, block_pages):
    rng, rows, expected = random.Random(1), [], []
    sections = [("a", "news", 9), ("a", "shop", 2), ("a", "wiki", 4), ("b", "news", 1)]
    for host, section, count in sections:
        for i in range(count):
            first, second = (" ".join(made_up.words(rng, 12)) for _ in range(2))
            lines = [
                "Our site",
                f"All about {section}",
                first,
                "Read on",
                second,
                "Goodbye",
            ]
            rows.append(
                (len(rows), f"http://{host}.test/{section}/{i}", "<div>".join(lines))
            )
            is_only_page = count == 1
            text = " ".join(lines if is_only_page else [first, second])
            expected.append((len(expected), text, 0 if is_only_page else 4))
    result = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), block_pages)
    assert_rows_equal(result.select("page_id", "text", "n_shared"), expected)


@pytest.mark.parametrize("block_pages", [1, 64])
def test_page_pairing_skips_any_number_of_duplicates(spark, block_pages):
    # The sites, articles and timestamps are synthetic.
    rng, cases = random.Random(2), []
    article, other_article, offer = (" ".join(made_up.words(rng, 60)) for _ in range(3))
    for host, count, ts_template in [
        ("a", 150, "Seen at {}"),
        ("b", 7, ""),
        ("c", 7, "Seen at {}"),
    ]:
        paired_url = None if host == "c" else f"http://{host}.test/news/2"
        for i in range(count):
            content_lines = [article, ts_template.format(i)]
            lines = ["Our site", "All the news", *content_lines]
            text = " ".join(content_lines if paired_url else lines).strip()
            cases.append(
                (f"http://{host}.test/news/1?from={i}", lines, text, paired_url)
            )
    # Each version of a growing article contains the first, but is not a duplicate of the previous.
    parts = [" ".join(made_up.words(rng, 60)) for _ in range(7)]
    cases.append(
        ("http://d.test/1", ["Our site", parts[0]], parts[0], "http://d.test/8")
    )
    neighbours = [
        (f"http://d.test/{size}", ["Our site", *parts[:size]]) for size in range(2, 8)
    ]
    neighbours.append(("http://d.test/8", ["Our site", other_article]))
    for host in "ab":
        neighbours.append((f"http://{host}.test/market/1", ["Our site", offer]))
        neighbours.append(
            (f"http://{host}.test/news/2", ["Our site", "All the news", other_article])
        )

    rows = [
        (i, page[0], "<div>".join(page[1])) for i, page in enumerate(cases + neighbours)
    ]
    result = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA), block_pages)
    assert_rows_equal(
        result.where(f"page_id < {len(cases)}").select("url", "text", "paired_url"),
        [(url, text, paired_url) for url, _, text, paired_url in cases],
    )


def test_handles_duplicates_edge_cases_and_long_pages(spark):
    article_html = "<p>Menu<p>The same story"
    many_lines = [f"line {i}" for i in range(30_000)]
    template = "<article><p>{}<p>A saying.<div>Tell a friend</div></article>"
    cases = [
        (1, "http://a.test/1", article_html, "The same story"),
        (1, "http://a.test/1", article_html, "The same story"),
        (2, "http://a.test/1?print", article_html, "The same story"),
        (
            None,
            "http://a.test/2",
            "<p>Menu<p>" + "<p>".join(many_lines),
            " ".join(many_lines),
        ),
        (3, "http://a.test/3", None, ""),
        (4, "http://a.test/4", "", ""),
        (5, None, "<p>Menu<p>One", "Menu One"),
        (6, "no host", "<p>Menu<p>Two", "Menu Two"),
        (7, "http://b.test/1", template.format("First."), "First. A saying."),
        (8, "http://b.test/2", template.format("Second."), "Second. A saying."),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    result = extract_main_text(
        pages.selectExpr("*", "1 AS text", "2 AS lines", "3 AS host")
    )
    assert_rows_equal(
        result.select("page_id", "url", "text"),
        [(*case[:2], case[3]) for case in cases],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("trie_chars", [1, 1000])
def test_url_verdicts_match_known_values(spark, trie_chars):
    cases = [
        (
            "https://WWW.Example.ORG/en/1291/?a=/",
            "www.example.org",
            "/en/1291/",
            "example.org/en/1",
        ),
        ("http://example.org/es/#top", "example.org", "/es/", "example.org/es/"),
        ("http://example.org/es", "example.org", "/es", "org/"),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
        ("http://example.org?x=/es/", "example.org", "", None),
        ("x://É.com/de/y://org/", "É.com", "/de/y://org/", "com/de/"),
        ("http://a.com/DE/", "a.com", "/DE/", None),
        ("http://a.com:80/de/", "a.com:80", "/de/", None),
        (
            "http://a.com/fr/" + "x/" * 50_000,
            "a.com",
            "/fr/" + "x/" * 50_000,
            "com/fr/",
        ),
        *[(url, "", "", None) for url in ("example.org/es/", "", None, None)],
    ]
    pages = spark.createDataFrame(
        [(case[0], 1) for case in cases], "url string, verdict int"
    )
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    expected = [(*case, verdicts.get(case[3], "review")) for case in cases]
    rules = create_rules_df(spark, [*URL_RULES, UrlRule(ALLOW, "COM", "/de/")])
    assert_rows_equal(with_url_verdict(pages, rules, "review", trie_chars), expected)
    assert with_url_verdict(pages.limit(0), rules.limit(0)).collect() == []


HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("x/", max_size=4).map(lambda text: text and "/" + text[1:])


@given(
    st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
    matches = [rule for rule in host_rules if path.startswith(rule.path)]
    longest = max(
        matches, key=lambda r: (len(r.name), len(r.host), r.verdict), default=None
    )
    assert RuleTrie(rules).longest_match(host, path) == longest


@pytest.mark.parametrize(
    "rule", [("maybe", "org", ""), (BLOCK, "", "/"), (BLOCK, "org/a", "")]
)
def test_rejects_malformed_rule(rule):
    with pytest.raises(UnusableDataError):
        RuleTrie([rule])
